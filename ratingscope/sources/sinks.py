"""Result sinks: Parquet tables and JSON report documents.

Reports keep null values (``ignoreNullFields=false``) so that an undefined statistic
reads back as ``null`` rather than disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table at ``path`` (fails if it exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_document(document: DataFrame, column: str, path: str) -> None:
    """Write the single value of ``column`` as one JSON document, nulls kept.

    ``document`` holds one row (a report); it is written by one task as one line.
    """
    document.select(F.to_json(F.col(column), JSON_OPTIONS).alias("value")).coalesce(1).write.mode(
        "errorifexists"
    ).text(path)


def write_json_record(record: DataFrame, path: str) -> None:
    """Write a one-row report as one JSON object whose keys are its columns."""
    write_json_document(record.select(F.struct(*record.columns).alias("record")), "record", path)


def nested_object(long_df: DataFrame, outer: str, inner: str, value: str) -> DataFrame:
    """One row holding ``{outer: {inner: value}}`` built from long-form report rows."""
    per_outer = long_df.groupBy(outer).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(inner), F.col(value)))).alias("inner")
    )
    return per_outer.agg(F.map_from_entries(F.collect_list(F.struct(F.col(outer), F.col("inner")))).alias("object"))
