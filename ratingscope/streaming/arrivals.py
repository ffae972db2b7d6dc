"""Attaching products to reviews while both arrive as streams.

A review may come before its product. It then waits in a table until the product arrives,
however long that takes, and expires only once both streams have ended. Every batch looks at
what came before it and writes its own partitions, so a batch that is repeated after a crash
replaces what it wrote. A product counts in the first batch that brings it, so a waiting
review is matched in exactly one batch and the waiting table is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.operators.joins import skew_join
from ratingscope.session import new_run_dir
from ratingscope.sources.tables import PRODUCT_FEED_SCHEMA, REVIEWS_SCHEMA
from ratingscope.streaming.jobs import StreamPaths, StreamSource, read_stream, process_batches, table_source
from ratingscope.streaming.tables import is_complete, read_or_empty, write_batch_partition

REVIEW = "reviewerID string, asin string, overall double, unixReviewTime bigint"
PRODUCT = "asin string, title string, price double"
ATTACHED = f"{REVIEW}, status string, title string, price double"
REVIEW_COLUMNS = ("reviewerID", "asin", "overall", "unixReviewTime")


def _with_status(rows: DataFrame, status: str) -> DataFrame:
    return rows.select(*REVIEW_COLUMNS, F.lit(status).alias("status"), "title", "price")


def stream_reviews_with_products(
    spark: SparkSession, reviews: StreamSource, feed: StreamSource, paths: StreamPaths,
    max_files_per_trigger: int | None = None, ended: bool = False,
) -> DataFrame:
    """Every review that is settled so far, with its product's title and price.

    ``status`` is 'matched', or 'expired' for reviews whose product never came. Reviews expire
    only with ``ended``, which says that both sources have brought all their files; later
    calls return the same result and read nothing new.
    """
    if not is_complete(spark, paths.table("expired")):
        _take_batches(spark, reviews, feed, paths, max_files_per_trigger)
        if ended:
            left = skew_join(_before(spark, paths, "waiting", REVIEW), _before(spark, paths, "products", PRODUCT), "asin", "left_anti")
            nothing = left.select("*", F.lit(None).cast("string").alias("title"), F.lit(None).cast("double").alias("price"))
            _with_status(nothing, "expired").write.mode("overwrite").parquet(paths.table("expired"))
    settled = read_or_empty(spark, paths.table("matched"), ATTACHED, ("batch_id",))
    return settled.union(read_or_empty(spark, paths.table("expired"), ATTACHED))


def _before(spark: SparkSession, paths: StreamPaths, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """What earlier batches wrote, or all of them."""
    rows = read_or_empty(spark, paths.table(name), f"{schema}, batch_id bigint")
    return (rows if batch_id is None else rows.where(F.col("batch_id") < batch_id)).drop("batch_id")


def _take_batches(spark: SparkSession, reviews: StreamSource, feed: StreamSource, paths: StreamPaths, max_files: int | None) -> None:
    came = read_stream(spark, reviews, REVIEWS_SCHEMA, max_files).select(F.lit(True).alias("is_review"), *REVIEW_COLUMNS)
    products = read_stream(spark, feed, PRODUCT_FEED_SCHEMA, max_files).select(F.lit(False).alias("is_review"), "asin", "title", "price")

    def attach(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            known = _before(spark, paths, "products", PRODUCT, batch_id)
            own = batch.where(~F.col("is_review")).select("asin", "title", "price").dropDuplicates(["asin"])
            write_batch_partition(own.join(known, "asin", "left_anti"), paths.table("products"), batch_id)
            new = read_or_empty(spark, paths.table("products"), f"{PRODUCT}, batch_id bigint").where(F.col("batch_id") == batch_id).drop("batch_id")
            arrived = batch.where("is_review").select(*REVIEW_COLUMNS)
            every = known.union(new).withColumn("found", F.lit(True))
            looked_up = skew_join(arrived, every, "asin", "left").persist()
            woken = skew_join(_before(spark, paths, "waiting", REVIEW, batch_id), new, "asin")
            matched = _with_status(looked_up.where("found"), "matched").union(_with_status(woken, "matched"))
            write_batch_partition(matched, paths.table("matched"), batch_id)
            write_batch_partition(looked_up.where("found IS NULL").select(*REVIEW_COLUMNS), paths.table("waiting"), batch_id)
            looked_up.unpersist()
        finally:
            batch.unpersist()

    process_batches(came.unionByName(products, allowMissingColumns=True), paths, attach, "append")


def run_review_product_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and the whole feed, and let what is left expire."""
    paths = StreamPaths(new_run_dir(spark, "review_product_stream_join"))
    return stream_reviews_with_products(spark, table_source(data_dir, "reviews"), table_source(data_dir, "product_feed"), paths, ended=True)


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

REVIEW_PRODUCT_STREAM_JOIN_SQL = """
SELECT "reviewerID", r.asin, overall, "unixReviewTime", CASE WHEN f.asin IS NULL THEN 'expired' ELSE 'matched' END AS status, f.title, f.price
FROM reviews r LEFT JOIN (SELECT asin, any_value(title) AS title, any_value(price) AS price FROM product_feed GROUP BY asin) f ON r.asin = f.asin
"""
