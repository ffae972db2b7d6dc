"""Runs of reviews in quick succession per product, kept current while reviews arrive.

A burst ends where the next review of the product comes more than a gap later. Spark's own
session windows drop rows that arrive behind the watermark, and a late review may even join
two bursts. So every batch is first added to the stored reviews, and then the bursts of just
the products that it names are found anew. Reviews are stored by groups of products, and only
the groups that a batch touches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.functions.columns import nan_to_null
from ratingscope.session import new_run_dir
from ratingscope.sources.tables import REVIEWS_SCHEMA
from ratingscope.streaming.jobs import StreamPaths, StreamSource, read_stream, process_batches, table_source
from ratingscope.streaming.tables import DEFAULT_BUCKETS, bucket_of, read_or_empty, upsert_by_key

GAP_SECONDS = 7 * 86_400
STORED_REVIEWS = "asin string, unixReviewTime bigint, reviewerID string, overall double, bucket int, batch_id bigint"
BURST_SCHEMA = "asin string, first_time bigint, last_time bigint, n_reviews bigint, n_reviewers bigint, mean_rating double"


def review_bursts(reviews: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per burst of ``reviews``; those without a product or time are left out.

    Reviews of one time are added up first, so the walk along a hot product's history has a
    step per time, not per review.
    """
    dated = reviews.select("asin", "unixReviewTime", "reviewerID", nan_to_null(F.col("overall")).alias("rating"))
    dated = dated.where("asin IS NOT NULL AND unixReviewTime IS NOT NULL")
    times = dated.groupBy("asin", "unixReviewTime").agg(F.count("*").alias("n"), F.count("rating").alias("n_ratings"), F.sum("rating").alias("total"))
    in_order = Window.partitionBy("asin").orderBy("unixReviewTime")
    since = F.col("unixReviewTime") - F.lag("unixReviewTime").over(in_order)
    begins = times.withColumn("begins", F.when(since.isNull() | (since > gap_seconds), F.col("unixReviewTime")))
    placed = begins.withColumn("first_time", F.last("begins", ignorenulls=True).over(in_order))
    bursts = placed.groupBy("asin", "first_time").agg(
        F.max("unixReviewTime").alias("last_time"),
        F.sum("n").alias("n_reviews"),
        F.try_divide(F.sum("total"), F.sum("n_ratings")).alias("mean_rating"),
    )
    who = dated.select("asin", "unixReviewTime", "reviewerID").distinct().join(placed.select("asin", "unixReviewTime", "first_time"), ["asin", "unixReviewTime"])
    reviewers = who.groupBy("asin", "first_time").agg(F.count_distinct("reviewerID").alias("n_reviewers"))
    found = bursts.join(reviewers, ["asin", "first_time"])
    return found.select("asin", "first_time", "last_time", "n_reviews", "n_reviewers", "mean_rating")


def stream_review_bursts(
    spark: SparkSession, source: StreamSource, paths: StreamPaths,
    gap_seconds: int = GAP_SECONDS, max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep the bursts current while reviews arrive, however late; returns their table."""
    stream = read_stream(spark, source, REVIEWS_SCHEMA, max_files_per_trigger).select("asin", "unixReviewTime", "reviewerID", "overall")
    stored = paths.table("reviews")

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("asin IS NOT NULL AND unixReviewTime IS NOT NULL").withColumn("bucket", bucket_of("asin", buckets))
        placed = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(stored)
        known = read_or_empty(spark, stored, STORED_REVIEWS).where(F.col("batch_id") <= batch_id)
        new = known.where(F.col("batch_id") == batch_id)
        touched = [row["bucket"] for row in new.select("bucket").distinct().collect()]  # at most ``buckets``
        changed = known.where(F.col("bucket").isin(touched)).join(new.select("asin").distinct(), "asin", "left_semi")
        upsert_by_key(review_bursts(changed, gap_seconds), paths.table("bursts"), f"{paths.staging('bursts')}/{batch_id}", "asin", buckets)

    process_batches(stream, paths, update, "append")
    return read_or_empty(spark, paths.table("bursts"), BURST_SCHEMA, ("bucket",))


def run_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return the bursts, a gap of over seven days between them."""
    return stream_review_bursts(spark, table_source(data_dir, "reviews"), StreamPaths(new_run_dir(spark, "review_bursts")))


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

REVIEW_BURSTS_SQL = """
WITH dated AS (
    SELECT asin, "unixReviewTime" AS t, "reviewerID" AS reviewer, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS rating
    FROM reviews WHERE asin IS NOT NULL AND "unixReviewTime" IS NOT NULL
), gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY asin ORDER BY t) AS since FROM dated
), numbered AS (
    SELECT *, count_if(since IS NULL OR since > 604800) OVER (PARTITION BY asin ORDER BY t RANGE UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT asin, min(t)::BIGINT AS first_time, max(t)::BIGINT AS last_time, count(*)::BIGINT AS n_reviews,
       count(DISTINCT reviewer)::BIGINT AS n_reviewers, avg(rating) AS mean_rating
FROM numbered GROUP BY asin, burst
"""
