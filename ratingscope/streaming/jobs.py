"""Streaming jobs over reviews and the raw catalog feed.

* reviewer and product rollups: the batch rollup expressions run as a streaming
  aggregation (state per key in the state store, output mode ``update``) and each
  batch's changed rows are upserted into a bucketed output table;
* a missing-value monitor: one global streaming aggregation, its few result rows
  rewritten each batch;
* a dangling-review monitor: each batch is split against the catalog keys into a
  quarantine table and a table of linked rows;
* the feed ingest: streaming deduplication by ``asin`` (a product is emitted once,
  whichever batch repeats it), literal parsing, typed and quarantine tables.

All run with ``Trigger.AvailableNow``: they process what is there and stop, and a
later run continues from the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.columns import nan_to_null
from ratingscope.operators.joins import skew_join
from ratingscope.operators.profiling import missing_counts
from ratingscope.plans.catalog import LITERAL_COLUMNS, type_catalog_feed
from ratingscope.plans.reviews import reviewer_rollup
from ratingscope.session import new_run_dir
from ratingscope.sources.tables import PRODUCT_FEED_SCHEMA, REVIEWS_SCHEMA, read_table
from ratingscope.streaming.tables import (
    DEFAULT_BUCKETS,
    latest_by_key,
    read_or_empty,
    upsert_by_key,
    write_batch_partition,
)

ROLLUP_SCHEMA = (
    "reviewerID string, number_products_rated bigint, avg_ratings double, reviewing_since double, "
    "helpful_votes bigint, total_votes bigint"
)
PRODUCT_RATING_SCHEMA = "asin string, n_reviews bigint, countRating bigint, meanRating double"
QUALITY_SCHEMA = "column_name string, rows_seen bigint, n_missing bigint, percent_missing double"
TYPED_FEED_SCHEMA = (
    "asin string, title string, price double, brand string, categories array<array<string>>, "
    "salesRank map<string,int>, related map<string,array<string>>, bad_columns array<string>"
)


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging_{name}"


@dataclass(frozen=True)
class StreamSource:
    """Parquet files of one table: a folder, or a path with wildcards, and a file-name pattern."""

    folder: str
    pattern: str = "*.parquet"


def table_source(data_dir: str, name: str) -> StreamSource:
    """Table ``name`` of ``data_dir`` as a stream source, be it one file or a folder of part files.

    File streams take a path to a single file only if it has a wildcard, hence the brackets.
    """
    return StreamSource(f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")


#: Files that one batch takes unless told otherwise, so that a large backlog comes in pieces.
DEFAULT_FILES_PER_BATCH = 1_000


def read_stream(spark: SparkSession, source: StreamSource, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema, files taken oldest first."""
    reader = (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .option("pathGlobFilter", source.pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_BATCH)
    )
    return reader.parquet(source.folder)


def process_batches(df: DataFrame, paths: StreamPaths, handler, output_mode: str) -> None:
    """Hand every batch that is there to ``handler``, then stop; a later call goes on from the checkpoint."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def product_rating_rollup(reviews: DataFrame) -> DataFrame:
    """Per non-null asin: review rows, present ratings and their mean."""
    rating = nan_to_null(F.col("overall"))
    return reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count("*").alias("n_reviews"), F.count(rating).alias("countRating"), F.avg(rating).alias("meanRating")
    )


WRITE_MODES = ("upsert", "changelog")


def _keyed_output(spark, rows: DataFrame, paths: StreamPaths, name: str, key: str, schema: str, buckets: int, write_mode: str) -> DataFrame:
    """Run a keyed streaming aggregation; each batch's changed rows either replace their
    keys in a bucketed table (``upsert``) or are appended to a change log (``changelog``).
    Returns the current table."""
    if write_mode not in WRITE_MODES:
        raise ValueError(f"write_mode must be one of {WRITE_MODES}")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, paths.table(name), f"{paths.staging(name)}/{batch_id}", key, buckets)

    def log(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, paths.table(name), batch_id)

    process_batches(rows, paths, upsert if write_mode == "upsert" else log, "update")
    if write_mode == "upsert":
        return read_or_empty(spark, paths.table(name), schema, ("bucket",))
    return latest_by_key(spark, paths.table(name), key, schema)


def stream_reviewer_rollup(
    spark, source, paths: StreamPaths, max_files_per_trigger=None, buckets=DEFAULT_BUCKETS, write_mode: str = "upsert"
) -> DataFrame:
    """Keep the per-reviewer rollup current; returns the output table."""
    rollup = reviewer_rollup(read_stream(spark, source, REVIEWS_SCHEMA, max_files_per_trigger))
    return _keyed_output(spark, rollup, paths, "rollup", "reviewerID", ROLLUP_SCHEMA, buckets, write_mode)


def stream_product_ratings(
    spark, source, paths: StreamPaths, max_files_per_trigger=None, buckets=DEFAULT_BUCKETS, write_mode: str = "upsert"
) -> DataFrame:
    """Keep per-product rating counts and means current; returns the output table."""
    ratings = product_rating_rollup(read_stream(spark, source, REVIEWS_SCHEMA, max_files_per_trigger))
    return _keyed_output(spark, ratings, paths, "ratings", "asin", PRODUCT_RATING_SCHEMA, buckets, write_mode)


def stream_review_quality(spark, source, paths: StreamPaths, max_files_per_trigger=None) -> DataFrame:
    """Track rows seen and missing values per review column; returns the result table."""
    stream = read_stream(spark, source, REVIEWS_SCHEMA, max_files_per_trigger)
    columns = list(stream.columns)
    counts = missing_counts(stream, columns)

    def publish(batch: DataFrame, batch_id: int) -> None:
        long = batch.unpivot(["rows"], columns, "column_name", "n_missing").select(
            "column_name",
            F.col("rows").alias("rows_seen"),
            "n_missing",
            F.try_divide(F.col("n_missing").cast("double") * F.lit(100.0), F.col("rows")).alias("percent_missing"),
        )
        long.write.mode("overwrite").parquet(paths.table("quality"))

    process_batches(counts, paths, publish, "complete")
    return read_or_empty(spark, paths.table("quality"), QUALITY_SCHEMA)


def stream_dangling_reviews(spark, source, products: DataFrame, paths: StreamPaths, max_files_per_trigger=None) -> DataFrame:
    """Quarantine streamed reviews naming no catalog product; pass linked rows on.

    Returns the quarantine table.
    """
    stream = read_stream(spark, source, REVIEWS_SCHEMA, max_files_per_trigger)
    keys = products.select("asin", F.lit(True).alias("in_catalog")).where(F.col("asin").isNotNull())

    def route(batch: DataFrame, batch_id: int) -> None:
        looked_up = skew_join(batch.persist(), keys, "asin", "left").persist()
        try:
            write_batch_partition(looked_up.where("in_catalog IS NULL").select(*batch.columns), paths.table("quarantine"), batch_id)
            write_batch_partition(looked_up.where("in_catalog").select(*batch.columns), paths.table("linked"), batch_id)
        finally:
            looked_up.unpersist()
            batch.unpersist()

    process_batches(stream, paths, route, "append")
    return read_or_empty(spark, paths.table("quarantine"), REVIEWS_SCHEMA, ("batch_id",))


def stream_catalog_feed(spark, source, paths: StreamPaths, max_files_per_trigger=None) -> DataFrame:
    """Type the streamed feed into a catalog with quarantine; returns the typed table.

    Deduplication by ``asin`` is stateful, so a product repeated in a later batch adds
    nothing.
    """
    typed = type_catalog_feed(read_stream(spark, source, PRODUCT_FEED_SCHEMA, max_files_per_trigger), keep_raw=True)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_partition(batch.drop(*[f"raw_{c}" for c in LITERAL_COLUMNS]), paths.table("typed"), batch_id)
            write_batch_partition(batch.where(F.size("bad_columns") > 0), paths.table("quarantine"), batch_id)
        finally:
            batch.unpersist()

    process_batches(typed, paths, store, "append")
    return read_or_empty(spark, paths.table("typed"), TYPED_FEED_SCHEMA, ("batch_id",))


# ---- entry points: stream a table of ``data_dir`` into a fresh run folder ---------------

def run_reviewer_rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths(new_run_dir(spark, "reviewer_rollup_incremental"))
    return stream_reviewer_rollup(spark, table_source(data_dir, "reviews"), paths)


def run_product_rating_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths(new_run_dir(spark, "product_rating_incremental"))
    return stream_product_ratings(spark, table_source(data_dir, "reviews"), paths)


def run_review_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths(new_run_dir(spark, "review_quality_monitor"))
    return stream_review_quality(spark, table_source(data_dir, "reviews"), paths)


def run_dangling_review_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths(new_run_dir(spark, "dangling_review_monitor"))
    products = read_table(spark, data_dir, "products")
    return stream_dangling_reviews(spark, table_source(data_dir, "reviews"), products, paths)


def run_catalog_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths(new_run_dir(spark, "catalog_feed_stream_ingest"))
    return stream_catalog_feed(spark, table_source(data_dir, "product_feed"), paths)


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

PRODUCT_RATING_INCREMENTAL_SQL = """
SELECT asin, count(*)::BIGINT AS n_reviews, count(v)::BIGINT AS countRating, avg(v) AS meanRating
FROM (SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS v FROM reviews WHERE asin IS NOT NULL)
GROUP BY asin
"""

REVIEW_QUALITY_MONITOR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows_seen, "
    f"count_if({c} IS NULL{' OR isnan(' + c + ')' if c == 'overall' else ''})::BIGINT AS n_missing, "
    f"100.0::DOUBLE * count_if({c} IS NULL{' OR isnan(' + c + ')' if c == 'overall' else ''}) / count(*) AS percent_missing "
    f"FROM reviews"
    for c in ("reviewerID", "asin", "reviewerName", "helpful", "reviewText", "overall", "summary", "unixReviewTime", "reviewTime")
)
