"""The seven-question data-quality audit over raw reviews and the raw catalog feed.

Questions: missing shares of both tables (q1, q2), price-rating correlation (q3),
price summary (q4), products per top-level category (q5), and whether any review id
(q6) or related id (q7) dangles. Every answer is a row ``(question, item, value)``
rounded half-even to two decimals; all work stays on the executors and only the
finished report reaches the sink.

``categorised_only`` restricts the reference targets of q5 to q7 to feed rows whose
``categories`` cell is not null; without it every feed row is a valid target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.columns import is_missing, nan_to_null, round_half_even
from ratingscope.functions.literals import parse_category_paths, parse_related_lists
from ratingscope.operators.correlation import correlation_from_moments, moment_aggregates
from ratingscope.operators.profiling import is_floating, summary_stats
from ratingscope.session import new_run_dir, scratch_root
from ratingscope.sources.csv import NA_TOKENS, read_csv_declared
from ratingscope.sources.sinks import write_json_document, write_table
from ratingscope.sources.tables import PRODUCT_FEED_SCHEMA, REVIEWS_SCHEMA, read_table

VALID_LITERAL = ("ok", "loose")


def _rows(question: str, df: DataFrame, item, value) -> DataFrame:
    return df.select(F.lit(question).alias("question"), item.cast("string").alias("item"), value.cast("double").alias("value"))


def review_profile_by_asin(reviews: DataFrame) -> DataFrame:
    """One pass over reviews: per asin (null included) the rows, each column's missing
    count and the rating moments. The audit's review-side questions all derive from it,
    so the largest table is scanned once; it is checkpointed (one row per product)."""
    columns = reviews.columns
    rating = nan_to_null(F.col("overall").cast("double"))
    profile = reviews.groupBy(F.col("asin").alias("k")).agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(is_missing(F.col(c), is_floating(reviews, c))).alias(f"missing_{c}") for c in columns],
        *moment_aggregates(rating, "y"),
    )
    scratch_root(reviews.sparkSession)
    return profile.checkpoint(eager=True)


def feed_profile_by_asin(feed: DataFrame) -> DataFrame:
    """One pass over the feed: per asin (null included) the rows, each column's missing
    count, the price moments and whether any row is categorised; checkpointed."""
    columns = feed.columns
    price = nan_to_null(F.col("price").cast("double"))
    profile = feed.groupBy(F.col("asin").alias("k")).agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(is_missing(F.col(c), is_floating(feed, c))).alias(f"missing_{c}") for c in columns],
        *moment_aggregates(price, "x"),
        F.max(F.col("categories").isNotNull()).alias("categorised"),
    )
    scratch_root(feed.sparkSession)
    return profile.checkpoint(eager=True)


def _missing_from_profile(profile: DataFrame, columns) -> DataFrame:
    totals = profile.agg(
        *[F.try_divide(F.sum(f"missing_{c}").cast("double") * F.lit(100.0), F.sum("n_rows")).alias(c) for c in columns]
    )
    return totals.unpivot([], list(columns), "column_name", "percent_missing")


def catalog_audit(reviews: DataFrame, feed: DataFrame, categorised_only: bool = True) -> DataFrame:
    """``(question, item, value)`` rows answering the seven audit questions."""
    profile = review_profile_by_asin(reviews)
    feed_profile = feed_profile_by_asin(feed)
    q1 = _missing_from_profile(profile, reviews.columns)
    q2 = _missing_from_profile(feed_profile, feed.columns)
    q3 = correlation_from_moments(profile.where(F.col("k").isNotNull()), feed_profile.where(F.col("k").isNotNull()))
    q4 = summary_stats(feed, "price").unpivot([], ["max", "mean", "median", "min", "std"], "item", "value")

    targets = feed.where(F.col("categories").isNotNull()) if categorised_only else feed
    keyed = feed_profile.where(F.col("k").isNotNull())
    target_keys = (keyed.where(F.col("categorised")) if categorised_only else keyed).select("k")

    paths = targets.select(parse_category_paths(F.col("categories")).alias("p")).where(
        F.col("p.status").isin(*VALID_LITERAL)
    )
    top = F.get(F.get("p.value", 0), 0)
    q5 = (
        paths.select(top.alias("category"))
        .where(F.col("category").isNotNull() & (F.col("category") != ""))
        .groupBy("category")
        .agg(F.count("*").alias("n"))
    )

    review_ids = profile.select(F.col("k").alias("asin"))
    q6 = review_ids.join(target_keys, F.col("asin") == F.col("k"), "left_anti").agg(
        F.least(F.count("*"), F.lit(1)).alias("v")
    )
    rel = targets.select(parse_related_lists(F.col("related")).alias("r")).where(F.col("r.status").isin(*VALID_LITERAL))
    ref_ids = (
        rel.select(F.explode("r.value").alias("relation", "ids"))
        .select(F.explode("ids").alias("ref"))
        .groupBy("ref")
        .agg(F.count("*").alias("n"))
    )
    q7 = ref_ids.join(target_keys, F.col("ref") == F.col("k"), "left_anti").agg(
        F.least(F.count("*"), F.lit(1)).alias("v")
    )

    parts = [
        _rows("q1", q1, F.col("column_name"), F.col("percent_missing")),
        _rows("q2", q2, F.col("column_name"), F.col("percent_missing")),
        _rows("q3", q3, F.lit("price_overall"), F.col("correlation")),
        _rows("q4", q4, F.col("item"), F.col("value")),
        _rows("q5", q5, F.col("category"), F.col("n")),
        _rows("q6", q6, F.lit("any"), F.col("v")),
        _rows("q7", q7, F.lit("any"), F.col("v")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("question", "item", round_half_even(F.col("value")).alias("value"))


def audit_document(rows: DataFrame) -> DataFrame:
    """One row holding the report ``{q1: {...}, q2: {...}, q3: v, ..., q7: v}``."""
    def as_map(q):
        return F.map_from_entries(
            F.collect_list(F.when(F.col("question") == q, F.struct("item", "value")))
        ).alias(q)

    def as_value(q):
        return F.max(F.when(F.col("question") == q, F.col("value"))).alias(q)

    return rows.agg(
        F.struct(as_map("q1"), as_map("q2"), as_value("q3"), as_map("q4"), as_map("q5"), as_value("q6"), as_value("q7")).alias("report")
    )


def _write_audit(reviews: DataFrame, feed: DataFrame, categorised_only: bool, run: str) -> DataFrame:
    spark = reviews.sparkSession
    write_table(catalog_audit(reviews, feed, categorised_only), f"{run}/rows")
    stored = spark.read.parquet(f"{run}/rows")
    write_json_document(audit_document(stored), "report", f"{run}/report.json")
    return stored


def _run(spark: SparkSession, data_dir: str, categorised_only: bool, label: str) -> DataFrame:
    tables = read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "product_feed")
    return _write_audit(*tables, categorised_only, new_run_dir(spark, label))


def run_catalog_audit_csv(spark: SparkSession, reviews_path: str, feed_path: str) -> DataFrame:
    """As :func:`run_catalog_audit`, from both tables exported as CSV files.

    The feed is read several times, so its text is parsed once and kept as Parquet.
    """
    run = new_run_dir(spark, "catalog_audit_csv")
    write_table(read_csv_declared(spark, feed_path, PRODUCT_FEED_SCHEMA, NA_TOKENS), f"{run}/feed")
    reviews = read_csv_declared(spark, reviews_path, REVIEWS_SCHEMA, NA_TOKENS)
    return _write_audit(reviews, spark.read.parquet(f"{run}/feed"), True, run)


def run_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit with categorised feed rows as the only valid reference targets."""
    return _run(spark, data_dir, True, "catalog_audit")


def run_catalog_audit_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit with every feed row as a valid reference target."""
    return _run(spark, data_dir, False, "catalog_audit_all_products")
