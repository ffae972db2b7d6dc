"""Jobs that link reviews and related ids to the catalog.

Reviews are heavily skewed (one product may hold a large share of all rows) and
related lists often name the same hot product. Wherever a job needs only aggregates,
rows are aggregated per key before they meet the catalog, so a hot key becomes one
row; row-level joins salt the hot keys (:func:`ratingscope.operators.joins.skew_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.columns import first_category, nan_to_null
from ratingscope.operators.correlation import paired_correlation
from ratingscope.operators.joins import skew_join
from ratingscope.operators.profiling import moments
from ratingscope.operators.relations import (
    RELATIONS,
    referenced_prices,
    related_entries,
    relation_price_table,
    single_relation_price_table,
)
from ratingscope.session import new_run_dir
from ratingscope.sources.sinks import write_json_record, write_table
from ratingscope.sources.tables import read_table


def review_price_pairs(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every review paired with its catalog product's price (inner join on exact asin).

    Hot products are salted so their reviews spread over several join tasks.
    """
    r = reviews.select("reviewerID", "asin", "overall", "unixReviewTime")
    return skew_join(r, products.select("asin", "price"), "asin").select(
        "reviewerID", "asin", "overall", "unixReviewTime", "price"
    )


def price_rating_correlation(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """``(n_points, correlation)`` of price and rating, one point per review of a catalogued product."""
    return paired_correlation(reviews, products, "asin", "overall", "price")


def dangling_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review rows whose asin is null or names no catalog product, unchanged.

    The dangling ids are found from the key columns first and stored. Few ids dangle as a
    rule, and the planner then broadcasts them instead of shuffling whole reviews.
    """
    ids = reviews.select("asin").where(F.col("asin").isNotNull()).distinct()
    path = new_run_dir(reviews.sparkSession, "dangling_review_ids")
    ids.join(products.select("asin"), "asin", "left_anti").withColumn("_dangles", F.lit(True)).write.parquet(path)
    dangling = reviews.sparkSession.read.schema("asin string, _dangles boolean").parquet(path)
    return reviews.join(dangling, "asin", "left").where("asin IS NULL OR _dangles").select(*reviews.columns)


def dangling_related_ids(products: DataFrame) -> DataFrame:
    """``(asin, relation, position, related_asin)`` of references to no catalog product.

    Many lists name the same hot product, so the anti join salts hot referenced ids.
    """
    refs = related_entries(products)
    targets = products.select(F.col("asin").alias("related_asin")).where(F.col("related_asin").isNotNull())
    return skew_join(refs, targets, "related_asin", "left_anti").select(*refs.columns)


def related_links(products: DataFrame) -> DataFrame:
    """Every related reference with ``in_catalog`` marking an exact catalog match.

    Many lists name the same hot product, so the lookup join salts hot referenced ids.
    """
    refs = related_entries(products)
    targets = products.select(F.col("asin").alias("related_asin"), F.lit(True).alias("found")).where(
        F.col("related_asin").isNotNull()
    )
    marked = skew_join(refs, targets, "related_asin", "left")
    return marked.select(*refs.columns, F.coalesce(F.col("found"), F.lit(False)).alias("in_catalog"))


def review_key_counts(reviews: DataFrame) -> DataFrame:
    """``(asin, n_rows, n_ratings, sum_ratings)`` per review asin (null asin kept as a group).

    The pre-aggregation that lets linkage jobs join one row per product instead of every
    review of a hot product.
    """
    rating = nan_to_null(F.col("overall"))
    return reviews.groupBy("asin").agg(
        F.count("*").alias("n_rows"), F.count(rating).alias("n_ratings"), F.sum(rating).alias("sum_ratings")
    )


def dangling_counts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Dangling review and related ids, against all products and categorised ones only.

    Categorised products are those whose ``categories`` is not null. Reviews are counted
    per asin before the join and references per (id, referrer categorised), so every join
    sees one row per key.
    """
    keys = products.select(F.col("asin").alias("k"), F.col("categories").isNotNull().alias("key_categorised"))
    rv = review_key_counts(reviews).join(keys, F.col("asin") == F.col("k"), "left")
    review_side = rv.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n_rows"))), F.lit(0)).alias("reviews_vs_all"),
        F.coalesce(
            F.sum(F.when(F.col("k").isNull() | ~F.col("key_categorised"), F.col("n_rows"))), F.lit(0)
        ).alias("reviews_vs_categorised"),
    )
    refs = (
        products.select("asin", F.col("categories").isNotNull().alias("from_categorised"), "related")
        .select("from_categorised", F.explode("related").alias("relation", "ids"))
        .select("from_categorised", F.explode("ids").alias("ref"))
        .groupBy("ref", "from_categorised")
        .agg(F.count("*").alias("n"))
        .join(keys, F.col("ref") == F.col("k"), "left")
    )
    related_side = refs.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("related_vs_all"),
        F.coalesce(
            F.sum(
                F.when(F.col("from_categorised") & (F.col("k").isNull() | ~F.col("key_categorised")), F.col("n"))
            ),
            F.lit(0),
        ).alias("related_vs_categorised"),
    )
    return review_side.crossJoin(related_side).select(
        *[F.col(c).cast("bigint") for c in ("reviews_vs_all", "reviews_vs_categorised", "related_vs_all", "related_vs_categorised")]
    )


def product_rating_table(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """``(asin, meanRating, countRating)`` per product; null for both when unreviewed.

    Reviews are aggregated by asin (partial aggregation absorbs a hot product) and the
    one-row-per-asin result is left-joined to the catalog once.
    """
    rating = nan_to_null(F.col("overall"))
    per_asin = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.avg(rating).alias("meanRating"), F.count(rating).alias("countRating")
    )
    return products.select("asin").join(per_asin, "asin", "left")


def product_rating_stats(table: DataFrame) -> DataFrame:
    """One row: product count and moments of ``meanRating`` and ``countRating``."""
    return table.agg(F.count("*").alias("count_total"), *moments(["meanRating", "countRating"]))


def also_viewed_price_table(products: DataFrame) -> DataFrame:
    """``(asin, countAlsoViewed, meanPriceAlsoViewed)`` per product."""
    t = single_relation_price_table(products, "also_viewed")
    return t.select(
        "asin", F.col("count").alias("countAlsoViewed"), F.col("meanPrice").alias("meanPriceAlsoViewed")
    )


def also_viewed_reference_prices(products: DataFrame) -> DataFrame:
    """``(asin, position, viewed_asin, viewed_price)`` per also-viewed reference.

    Products without such references keep one row, with nulls.
    """
    return referenced_prices(products, "also_viewed").select(
        "asin", "position", F.col("ref").alias("viewed_asin"), F.col("ref_price").alias("viewed_price")
    )


def also_viewed_stats(table: DataFrame) -> DataFrame:
    """One row: product count and moments of the also-viewed price and count."""
    return table.agg(
        F.count("*").alias("count_total"), *moments(["meanPriceAlsoViewed", "countAlsoViewed"])
    ).select(
        "count_total", "mean_meanPriceAlsoViewed", "variance_meanPriceAlsoViewed", "numNulls_meanPriceAlsoViewed",
        "mean_countAlsoViewed", "variance_countAlsoViewed", "numNulls_countAlsoViewed",
    )


def relation_price_stats(spark: SparkSession, products: DataFrame, relations=RELATIONS) -> DataFrame:
    """Per relation kind: the also-viewed profile with that relation's lists.

    Products without the relation (or with only null ids) count as nulls of both measures.
    """
    total = products.where(F.col("asin").isNotNull()).agg(F.count("*").alias("count_total"))
    per = relation_price_table(products, relations).groupBy("relation").agg(
        F.avg("meanPrice").alias("mean_meanPrice"),
        F.var_samp("meanPrice").alias("variance_meanPrice"),
        F.count("meanPrice").alias("n_meanPrice"),
        F.avg("count").alias("mean_count"),
        F.var_samp("count").alias("variance_count"),
        F.count("count").alias("n_count"),
    )
    kinds = spark.createDataFrame([(r,) for r in relations], "relation string")
    out = kinds.join(per, "relation", "left").crossJoin(total)
    return out.select(
        "relation",
        "count_total",
        "mean_meanPrice",
        "variance_meanPrice",
        (F.col("count_total") - F.coalesce(F.col("n_meanPrice"), F.lit(0))).alias("numNulls_meanPrice"),
        "mean_count",
        "variance_count",
        (F.col("count_total") - F.coalesce(F.col("n_count"), F.lit(0))).alias("numNulls_count"),
    )


def category_rating_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per top-level category: products, reviewed products, ratings and mean rating."""
    cats = products.select("asin", first_category(F.col("categories")).alias("category")).where(
        F.col("category").isNotNull()
    )
    per_asin = review_key_counts(reviews.where(F.col("asin").isNotNull()))
    return cats.join(per_asin, "asin", "left").groupBy("category").agg(
        F.count("*").alias("n_products"),
        F.count("n_rows").alias("n_reviewed_products"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.try_divide(F.sum("sum_ratings"), F.sum("n_ratings")).alias("mean_rating"),
    )


# ---- entry points -----------------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")


def run_review_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_price_pairs(*_inputs(spark, data_dir))


def run_price_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_rating_correlation(*_inputs(spark, data_dir))


def run_dangling_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_reviews(*_inputs(spark, data_dir))


def run_dangling_related_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_related_ids(read_table(spark, data_dir, "products"))


def run_related_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_links(read_table(spark, data_dir, "products"))


def run_dangling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_counts(*_inputs(spark, data_dir))


def run_product_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-product rating table."""
    out = new_run_dir(spark, "product_rating_table")
    write_table(product_rating_table(*_inputs(spark, data_dir)), out)
    return spark.read.parquet(out)


def run_product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-product rating table, then save its one-row report."""
    run = new_run_dir(spark, "product_rating_stats")
    write_table(product_rating_table(*_inputs(spark, data_dir)), f"{run}/table")
    report = product_rating_stats(spark.read.parquet(f"{run}/table"))
    write_json_record(report, f"{run}/report.json")
    return report


def run_also_viewed_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_viewed_reference_prices(read_table(spark, data_dir, "products"))


def run_also_viewed_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-product also-viewed table."""
    out = new_run_dir(spark, "also_viewed_price_table")
    write_table(also_viewed_price_table(read_table(spark, data_dir, "products")), out)
    return spark.read.parquet(out)


def run_also_viewed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-product also-viewed table, then save its one-row report."""
    run = new_run_dir(spark, "also_viewed_stats")
    write_table(also_viewed_price_table(read_table(spark, data_dir, "products")), f"{run}/table")
    report = also_viewed_stats(spark.read.parquet(f"{run}/table"))
    write_json_record(report, f"{run}/report.json")
    return report


def run_relation_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return relation_price_stats(spark, read_table(spark, data_dir, "products"))


def run_category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rating_summary(*_inputs(spark, data_dir))


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

REVIEW_PRICE_PAIRS_SQL = """
SELECT r.reviewerID, r.asin, r.overall, r.unixReviewTime, p.price
FROM reviews r JOIN products p ON r.asin = p.asin
"""

PRICE_RATING_CORRELATION_SQL = """
SELECT count(*)::BIGINT AS n_points,
       CASE WHEN count(*) >= 2 AND min(price) < max(price) AND min(overall) < max(overall)
            THEN corr(price, overall) END AS correlation
FROM reviews r JOIN products p ON r.asin = p.asin
WHERE r.overall IS NOT NULL AND NOT isnan(r.overall) AND p.price IS NOT NULL AND NOT isnan(p.price)
"""

DANGLING_REVIEWS_SQL = """
SELECT * FROM reviews r
WHERE r.asin IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
"""

RELATED_ENTRIES_SQL = """
SELECT asin, relation, (generate_subscripts(ids, 1) - 1)::INT AS position, unnest(ids) AS related_asin
FROM (SELECT asin, kv.key AS relation, kv.value AS ids
      FROM (SELECT asin, unnest(map_entries(related)) AS kv FROM products))
"""

DANGLING_RELATED_IDS_SQL = f"""
SELECT * FROM ({RELATED_ENTRIES_SQL}) e
WHERE e.related_asin IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = e.related_asin)
"""

RELATED_LINKS_SQL = f"""
SELECT e.*, EXISTS (SELECT 1 FROM products p WHERE p.asin = e.related_asin) AS in_catalog
FROM ({RELATED_ENTRIES_SQL}) e
"""

DANGLING_COUNTS_SQL = """
WITH refs AS (
  SELECT from_c, unnest(ids) AS ref
  FROM (SELECT categories IS NOT NULL AS from_c, unnest(map_values(related)) AS ids FROM products)
)
SELECT
  (SELECT count(*) FROM reviews r WHERE r.asin IS NULL
     OR NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin))::BIGINT AS reviews_vs_all,
  (SELECT count(*) FROM reviews r WHERE r.asin IS NULL
     OR NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin AND p.categories IS NOT NULL))::BIGINT
     AS reviews_vs_categorised,
  (SELECT count(*) FROM refs WHERE ref IS NULL
     OR NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = refs.ref))::BIGINT AS related_vs_all,
  (SELECT count(*) FROM refs WHERE from_c AND (ref IS NULL
     OR NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = refs.ref AND p.categories IS NOT NULL)))::BIGINT
     AS related_vs_categorised
"""

PRODUCT_RATING_TABLE_SQL = """
SELECT p.asin, r.meanRating, r.countRating
FROM products p LEFT JOIN (
  SELECT asin, avg(v) AS meanRating, count(v)::BIGINT AS countRating
  FROM (SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS v FROM reviews WHERE asin IS NOT NULL)
  GROUP BY asin
) r ON p.asin = r.asin
"""


def _moments_sql(columns) -> str:
    return ", ".join(
        f"avg({c}) AS mean_{c}, var_samp({c}) AS variance_{c}, count_if({c} IS NULL)::BIGINT AS numNulls_{c}"
        for c in columns
    )


PRODUCT_RATING_STATS_SQL = f"""
SELECT count(*)::BIGINT AS count_total, {_moments_sql(["meanRating", "countRating"])}
FROM ({PRODUCT_RATING_TABLE_SQL})
"""


def relation_price_table_sql(relation: str) -> str:
    """Reference SQL of the per-product count and mean referenced price of one relation."""
    return f"""
WITH b AS (SELECT asin, related['{relation}'] AS ids FROM products WHERE asin IS NOT NULL),
pr AS (SELECT asin AS ref, price FROM products WHERE price IS NOT NULL AND NOT isnan(price)),
refs AS (SELECT asin, unnest(ids) AS ref FROM b),
m AS (SELECT refs.asin, avg(pr.price) AS mean_price FROM refs JOIN pr ON refs.ref = pr.ref GROUP BY refs.asin)
SELECT b.asin, nullif(len(list_filter(ids, lambda x: x IS NOT NULL)), 0)::BIGINT AS n, m.mean_price
FROM b LEFT JOIN m ON b.asin = m.asin
"""


ALSO_VIEWED_PRICE_TABLE_SQL = f"""
SELECT asin, n AS countAlsoViewed, mean_price AS meanPriceAlsoViewed FROM ({relation_price_table_sql("also_viewed")})
"""

ALSO_VIEWED_STATS_SQL = f"""
SELECT count(*)::BIGINT AS count_total, {_moments_sql(["meanPriceAlsoViewed", "countAlsoViewed"])}
FROM ({ALSO_VIEWED_PRICE_TABLE_SQL})
"""

RELATION_PRICE_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r}' AS relation, count(*)::BIGINT AS count_total, avg(mean_price) AS mean_meanPrice,
       var_samp(mean_price) AS variance_meanPrice, count_if(mean_price IS NULL)::BIGINT AS numNulls_meanPrice,
       avg(n) AS mean_count, var_samp(n) AS variance_count, count_if(n IS NULL)::BIGINT AS numNulls_count
FROM ({relation_price_table_sql(r)})"""
    for r in RELATIONS
)

CATEGORY_RATING_SUMMARY_SQL = """
WITH c AS (SELECT asin, nullif(categories[1][1], '') AS category FROM products),
r AS (SELECT asin, count(*) AS n_rows, count(v) AS n_ratings, sum(v) AS s
      FROM (SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS v FROM reviews WHERE asin IS NOT NULL)
      GROUP BY asin)
SELECT category, count(*)::BIGINT AS n_products, count(r.n_rows)::BIGINT AS n_reviewed_products,
       coalesce(sum(r.n_ratings), 0)::BIGINT AS n_ratings,
       CASE WHEN coalesce(sum(r.n_ratings), 0) > 0 THEN sum(r.s) / sum(r.n_ratings) END AS mean_rating
FROM c LEFT JOIN r ON c.asin = r.asin
WHERE category IS NOT NULL
GROUP BY category
"""

ALSO_VIEWED_REFERENCE_PRICES_SQL = """
WITH refs AS (
  SELECT asin, unnest(range(len(ids)))::INT AS position, unnest(ids) AS viewed_asin
  FROM (SELECT asin, related['also_viewed'] AS ids FROM products) WHERE len(ids) > 0
)
SELECT p.asin, r.position, r.viewed_asin, v.price AS viewed_price
FROM products p LEFT JOIN refs r ON p.asin = r.asin LEFT JOIN products v ON r.viewed_asin = v.asin
"""
