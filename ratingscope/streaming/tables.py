"""Idempotent per-batch writes used by the streaming jobs.

* :func:`upsert_by_key` replaces the rows of changed keys in a table hash-partitioned
  into buckets; only buckets holding a changed key are rewritten. The incoming rows
  carry final values (state-store aggregates), so replaying a batch rewrites the same
  values.
* :func:`write_batch_partition` writes a batch's rows into partition ``batch_id=N``
  with dynamic partition overwrite, so a replayed batch replaces its own output.
* :func:`latest_by_key` reads a change log written that way (each batch's changed rows
  with their final values) as the current table: the row of the latest batch per key.
  Writing a change log costs only the changed rows per batch, where an upsert rewrites
  whole buckets; reading it costs one aggregation over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ended well."""
    return path_exists(spark, f"{path}/_SUCCESS")


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_by_key(changed: DataFrame, table_path: str, staging_path: str, key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Make ``table_path`` hold ``changed``'s rows for their keys, other keys untouched.

    The merged contents of the touched buckets are first written to ``staging_path``, which
    belongs to this batch alone (the table cannot be read and overwritten in one job), then
    swapped in by dynamic partition overwrite of those buckets only. A swap that was
    interrupted may have left buckets out of the table, so a replayed batch whose staging
    copy is complete only swaps it in again. The batch is persisted while it is used
    twice, so the stateful plan behind it runs once.
    """
    spark = changed.sparkSession
    if not is_complete(spark, staging_path) and not _stage(changed, table_path, staging_path, key, buckets):
        return
    (
        spark.read.parquet(staging_path)
        .hint("rebalance", "bucket")  # a large bucket is written by several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_path)
    )


def _stage(changed: DataFrame, table_path: str, staging_path: str, key: str, buckets: int) -> bool:
    """Write the touched buckets' new contents; false if the batch has no rows."""
    spark = changed.sparkSession
    rows = changed.withColumn("bucket", bucket_of(key, buckets)).persist()
    try:
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return False
        if table_exists(spark, table_path):
            kept = (
                spark.read.parquet(table_path)
                .where(F.col("bucket").isin(touched))
                .join(rows.select(key), key, "left_anti")
            )
            merged = kept.unionByName(rows)
        else:
            merged = rows
        merged.write.mode("overwrite").parquet(staging_path)
        return True
    finally:
        rows.unpersist()


def write_batch_partition(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write ``rows`` as partition ``batch_id`` of ``path``, replacing an earlier attempt."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def latest_by_key(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """The current rows of a change log: per key, the row of its latest batch."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    columns = [c for c in log.columns if c not in (key, "batch_id")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("row"))
    return latest.select(key, "row.*")


def read_or_empty(spark: SparkSession, path: str, schema: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """The table at ``path`` without helper columns, or an empty frame of ``schema``."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path).drop(*drop)  # given, as empty batches leave no file to read it from
    return spark.createDataFrame([], schema)
