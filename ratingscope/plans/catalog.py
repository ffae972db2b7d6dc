"""Catalog jobs: typing the raw feed, categories, sales ranks, prices and imputation.

The typed catalog (``products``) carries nested columns: category paths
(``array<array<string>>``), sales ranks (``map<string,int>``) and related ids
(``map<string,array<string>>``). The raw feed (``product_feed``) holds the same cells
as Python literal text and may repeat a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.functions.columns import first_category, nan_to_null, safe_size
from ratingscope.functions.literals import parse_category_paths, parse_related_lists, parse_sales_ranks
from ratingscope.operators.models import fit_imputers, surrogate
from ratingscope.operators.profiling import missing_percent, moments, summary_stats
from ratingscope.operators.quantiles import DEFAULT_ACCURACY
from ratingscope.session import new_run_dir
from ratingscope.sources.sinks import write_json_record, write_table
from ratingscope.sources.tables import read_table

LITERAL_COLUMNS = ("categories", "salesRank", "related")
TYPED_CATALOG_COLUMNS = ("asin", "title", "price", "brand", "categories", "salesRank", "related", "bad_columns")


# ---- raw feed -------------------------------------------------------------------------

def parse_feed_literals(feed: DataFrame) -> DataFrame:
    """Feed rows with ``categories_p``, ``salesRank_p``, ``related_p`` parse structs added.

    One Arrow-batched Python pass evaluates the three parsers together.
    """
    return feed.select(
        "*",
        parse_category_paths(F.col("categories")).alias("categories_p"),
        parse_sales_ranks(F.col("salesRank")).alias("salesRank_p"),
        parse_related_lists(F.col("related")).alias("related_p"),
    )


def type_catalog_feed(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """The typed catalog: one row per distinct feed row, literal cells parsed.

    Feed rows with equal ``asin`` are copies, so repeats collapse on the key before any
    parsing. A cell that is not a literal of the required shape (or holds ``None``)
    becomes null and its column joins ``bad_columns``; null cells stay null and are not
    bad. ``keep_raw`` adds the raw literal text as ``raw_<column>``.
    """
    parsed = parse_feed_literals(feed.dropDuplicates(["asin"]))
    typed = {c: F.when(F.col(f"{c}_p.status") == "ok", F.col(f"{c}_p.value")) for c in LITERAL_COLUMNS}
    bad = F.array_compact(
        F.array(*[F.when(F.col(f"{c}_p.status").isin("bad", "loose"), F.lit(c)) for c in LITERAL_COLUMNS])
    )
    raw = [F.col(c).alias(f"raw_{c}") for c in LITERAL_COLUMNS] if keep_raw else []
    return parsed.select(
        "asin", "title", "price", "brand",
        *[typed[c].alias(c) for c in LITERAL_COLUMNS],
        bad.alias("bad_columns"),
        *raw,
    )


def write_typed_catalog(typed_with_raw: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Write the typed catalog, and rows with bad cells (raw text kept) to quarantine."""
    write_table(typed_with_raw.drop(*[f"raw_{c}" for c in LITERAL_COLUMNS]), typed_path)
    write_table(typed_with_raw.where(F.size("bad_columns") > 0), quarantine_path)


def run_catalog_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw feed into a catalog table and quarantine rows with bad literal cells."""
    run = new_run_dir(spark, "catalog_feed_ingest")
    write_table(type_catalog_feed(read_table(spark, data_dir, "product_feed"), keep_raw=True), f"{run}/parsed")
    write_typed_catalog(spark.read.parquet(f"{run}/parsed"), f"{run}/typed", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/typed")


def run_catalog_missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every raw feed column, before any parsing."""
    return missing_percent(read_table(spark, data_dir, "product_feed"))


# ---- categories and nested sizes --------------------------------------------------------

def product_category_table(products: DataFrame) -> DataFrame:
    """``(asin, category)``: element 0 of path 0, null if absent or empty text."""
    return products.select("asin", first_category(F.col("categories")).alias("category"))


def top_category_counts(products: DataFrame) -> DataFrame:
    """``(category, product_count, rank)``: products per top-level category, ranked.

    Rank 1 is the largest count; ties go to the smaller text. The ranking window runs
    over the aggregated categories only.
    """
    counts = (
        product_category_table(products)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count("*").alias("product_count"))
    )
    rank = F.row_number().over(Window.orderBy(F.desc("product_count"), F.asc("category")))
    return counts.select("category", "product_count", rank.cast("int").alias("rank"))


def products_missing_sales_rank(products: DataFrame) -> DataFrame:
    """``(asin, state)`` of products whose sales-rank map is null or empty."""
    state = F.when(F.col("salesRank").isNull(), "null").when(F.size("salesRank") == 0, "empty")
    return products.select("asin", state.alias("state")).where(F.col("state").isNotNull())


def catalog_collection_sizes(products: DataFrame) -> DataFrame:
    """Entry counts of each product's nested columns; null for a null column."""
    ids = F.aggregate(F.map_values("related"), F.lit(0), lambda acc, ids: acc + F.coalesce(safe_size(ids), F.lit(0)))
    return products.select(
        "asin",
        safe_size(F.col("categories")).alias("n_category_paths"),
        safe_size(F.col("salesRank")).alias("n_rank_entries"),
        safe_size(F.col("related")).alias("n_relations"),
        F.when(F.col("related").isNotNull(), ids).cast("int").alias("n_related_ids"),
    )


def title_category_processing(products: DataFrame, placeholder: str = "unknown") -> DataFrame:
    """``(asin, title, category)`` inputs of the word-vector and category-encoding jobs.

    Titles are lower-cased, every character other than a letter, digit or whitespace
    becomes a space, and whitespace runs collapse to one space. The category is the
    top-level category. Products without a usable title (null, empty after cleaning, or
    exactly the fill ``placeholder`` the imputation job writes) or without a category
    are left out.
    """
    title = F.trim(
        F.regexp_replace(F.regexp_replace(F.lower("title"), r"[^\p{L}\p{N}\s]", " "), r"\s+", " ")
    )
    usable = F.col("title").isNotNull() & (F.col("title") != F.lit(placeholder))
    out = products.where(usable).select(
        "asin", title.alias("title"), first_category(F.col("categories")).alias("category")
    )
    return out.where((F.col("title") != "") & F.col("category").isNotNull())


# ---- sales ranks ------------------------------------------------------------------------

def sales_rank_entries(products: DataFrame) -> DataFrame:
    """``(asin, sales_category, sales_rank)``: one row per sales-rank map entry."""
    return products.select("asin", F.explode("salesRank").alias("sales_category", "sales_rank"))


def sales_rank_by_category(products: DataFrame) -> DataFrame:
    """Per sales-rank category: entries, mean, best (least) and worst rank."""
    return sales_rank_entries(products).groupBy("sales_category").agg(
        F.count("*").alias("n_entries"),
        F.avg("sales_rank").alias("mean_rank"),
        F.min("sales_rank").alias("min_rank"),
        F.max("sales_rank").alias("max_rank"),
    )


def category_rank_stats(products: DataFrame) -> DataFrame:
    """One row profiling top-level categories and every sales-rank entry.

    Two aggregations, one over products and one over exploded rank entries, each with
    partial aggregation; distinct counts are exact.
    """
    cat = first_category(F.col("categories"))
    per_product = products.agg(
        F.count("*").alias("count_total"),
        F.count_if(cat.isNull()).alias("numNulls_category"),
        F.count_distinct(cat).alias("countDistinct_category"),
        F.count_if(F.col("salesRank").isNull() | (F.size("salesRank") == 0)).alias("numNulls_bestSalesCategory"),
    )
    entries = sales_rank_entries(products).agg(
        F.avg("sales_rank").alias("mean_bestSalesRank"),
        F.var_samp("sales_rank").alias("variance_bestSalesRank"),
        F.count_distinct("sales_category").alias("countDistinct_bestSalesCategory"),
    )
    return per_product.crossJoin(entries).select(
        "count_total", "mean_bestSalesRank", "variance_bestSalesRank", "numNulls_category",
        "countDistinct_category", "numNulls_bestSalesCategory", "countDistinct_bestSalesCategory",
    )


# ---- prices -----------------------------------------------------------------------------

def price_summary(products: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: n, max, mean, exact median, min and sample std of present prices."""
    return summary_stats(products, "price", accuracy)


def price_median_approx(products: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: exact count and an observed median within rank error ``n/accuracy``."""
    p = nan_to_null(F.col("price"))
    return products.agg(
        F.count(p).alias("n"),
        F.percentile_approx(p, 0.5, accuracy).cast("double").alias("median_price"),
    )


def imputed_price_table(products: DataFrame, mean_fill: float | None, median_fill: float | None) -> DataFrame:
    """Per product: price, mean- and median-filled prices, and the title with nulls filled."""
    missing = F.col("price").isNull() | F.isnan("price")
    return products.select(
        "asin",
        "price",
        F.when(missing, F.lit(mean_fill).cast("double")).otherwise(F.col("price")).alias("meanImputedPrice"),
        F.when(missing, F.lit(median_fill).cast("double")).otherwise(F.col("price")).alias("medianImputedPrice"),
        F.coalesce(F.col("title"), F.lit("unknown")).alias("unknownImputedTitle"),
    )


def fitted_imputed_price_table(products: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """:func:`imputed_price_table` with fill values fitted on ``products``."""
    mean_model, median_model = fit_imputers(products, "price", relative_error)
    return imputed_price_table(products, surrogate(mean_model, "price"), surrogate(median_model, "price"))


def imputation_stats(imputed: DataFrame) -> DataFrame:
    """One row of moments of the filled prices and the count of 'unknown' titles."""
    return imputed.agg(
        F.count("*").alias("count_total"),
        *moments(["meanImputedPrice", "medianImputedPrice"]),
        F.count_if(F.col("unknownImputedTitle") == "unknown").alias("numUnknowns_unknownImputedTitle"),
    )


# ---- entry points -----------------------------------------------------------------------

def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def run_product_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_category_table(_products(spark, data_dir))


def run_top_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_category_counts(_products(spark, data_dir))


def run_products_missing_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_missing_sales_rank(_products(spark, data_dir))


def run_catalog_collection_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_collection_sizes(_products(spark, data_dir))


def run_title_category_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_category_processing(_products(spark, data_dir))


def run_sales_rank_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rank_entries(_products(spark, data_dir))


def run_sales_rank_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rank_by_category(_products(spark, data_dir))


def run_category_rank_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile categories and sales ranks; save the one-row report."""
    run = new_run_dir(spark, "category_rank_stats")
    write_table(category_rank_stats(_products(spark, data_dir)), f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    write_json_record(report, f"{run}/report.json")
    return report


def run_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_summary(_products(spark, data_dir))


def run_price_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_median_approx(_products(spark, data_dir))


def run_imputed_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_imputed_price_table(_products(spark, data_dir))


def run_imputation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill prices and titles, profile the filled columns; save the one-row report."""
    run = new_run_dir(spark, "imputation_stats")
    write_table(imputation_stats(fitted_imputed_price_table(_products(spark, data_dir))), f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    write_json_record(report, f"{run}/report.json")
    return report


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

CATALOG_MISSING_PERCENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0::DOUBLE * count_if({c} IS NULL{' OR isnan(' + c + ')' if c == 'price' else ''}) "
    f"/ count(*) AS percent_missing FROM product_feed"
    for c in ("asin", "title", "price", "brand", "categories", "salesRank", "related")
)

PRODUCT_CATEGORY_TABLE_SQL = "SELECT asin, nullif(categories[1][1], '') AS category FROM products"

TOP_CATEGORY_COUNTS_SQL = """
SELECT category, count(*)::BIGINT AS product_count,
       (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS rank
FROM (SELECT nullif(categories[1][1], '') AS category FROM products)
WHERE category IS NOT NULL
GROUP BY category
"""

PRODUCTS_MISSING_SALES_RANK_SQL = """
SELECT asin, CASE WHEN salesRank IS NULL THEN 'null' ELSE 'empty' END AS state
FROM products WHERE salesRank IS NULL OR cardinality(salesRank) = 0
"""

CATALOG_COLLECTION_SIZES_SQL = """
SELECT asin,
       len(categories)::INT AS n_category_paths,
       cardinality(salesRank)::INT AS n_rank_entries,
       cardinality(related)::INT AS n_relations,
       CASE WHEN related IS NOT NULL THEN
         coalesce(list_sum(list_transform(map_values(related), lambda x: coalesce(len(x), 0))), 0) END::INT AS n_related_ids
FROM products
"""

SALES_RANK_ENTRIES_SQL = """
SELECT asin, kv.key AS sales_category, kv.value AS sales_rank
FROM (SELECT asin, unnest(map_entries(salesRank)) AS kv FROM products)
"""

SALES_RANK_BY_CATEGORY_SQL = f"""
SELECT sales_category, count(*)::BIGINT AS n_entries, avg(sales_rank) AS mean_rank,
       min(sales_rank) AS min_rank, max(sales_rank) AS max_rank
FROM ({SALES_RANK_ENTRIES_SQL}) GROUP BY sales_category
"""

CATEGORY_RANK_STATS_SQL = f"""
WITH c AS (SELECT nullif(categories[1][1], '') AS category, salesRank FROM products),
e AS ({SALES_RANK_ENTRIES_SQL})
SELECT (SELECT count(*) FROM c)::BIGINT AS count_total,
       (SELECT avg(sales_rank) FROM e) AS mean_bestSalesRank,
       (SELECT var_samp(sales_rank) FROM e) AS variance_bestSalesRank,
       (SELECT count_if(category IS NULL) FROM c)::BIGINT AS numNulls_category,
       (SELECT count(DISTINCT category) FROM c)::BIGINT AS countDistinct_category,
       (SELECT count_if(salesRank IS NULL OR cardinality(salesRank) = 0) FROM c)::BIGINT AS numNulls_bestSalesCategory,
       (SELECT count(DISTINCT sales_category) FROM e)::BIGINT AS countDistinct_bestSalesCategory
"""

PRICE_SUMMARY_SQL = """
SELECT count(price)::BIGINT AS n, max(price) AS max, avg(price) AS mean,
       quantile_cont(price, 0.5) AS median, min(price) AS min, stddev_samp(price) AS std
FROM (SELECT price FROM products WHERE price IS NOT NULL AND NOT isnan(price))
"""
