"""CSV readers for exported review and catalog files.

Exports quote fields that hold a comma, quote or line break and double inner quotes
(``""``), so both readers set ``escape='"'`` and ``multiLine``; backslashes stay
literal text. An empty field reads as null.

A multi-line CSV file cannot be split between tasks, so large exports should be written
as many files (one task reads each); type inference over all values is a full extra
pass, which ``sampling_ratio`` shortens.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nanValue": "NaN",
    "mode": "PERMISSIVE",
}


# Texts that pandas' CSV reader takes as missing by default, in its documented order.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_csv_inferred(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0, na_tokens: tuple[str, ...] | None = None
) -> DataFrame:
    """Read CSV with a header, inferring each column's type from its values.

    Integers take the narrowest type holding every value. ``sampling_ratio`` below 1
    infers from a sample, for large exports. With ``na_tokens`` (e.g. :data:`NA_TOKENS`),
    text cells equal to one of them read as null, and a text column whose remaining
    values are all whole numbers (or all numbers) is retyped to ``bigint`` (or
    ``double``); one aggregation over the file decides.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )
    return df if not na_tokens else retype_after_na(df, na_tokens)


def retype_after_na(df: DataFrame, na_tokens) -> DataFrame:
    """Null out ``na_tokens`` in text columns, then retype the all-numeric ones."""
    tokens = list(na_tokens)
    text = [c for c, t in df.dtypes if t == "string"]
    cleaned = df.select(
        *[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns]
    )
    if not text:
        return cleaned
    checks = cleaned.agg(
        *[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("bigint").isNull()).alias(f"{c}__long") for c in text],
        *[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull()).alias(f"{c}__double") for c in text],
    ).first()

    def typed(c):
        if c in text and checks[f"{c}__long"] == 0:
            return F.col(c).try_cast("bigint").alias(c)
        if c in text and checks[f"{c}__double"] == 0:
            return F.col(c).try_cast("double").alias(c)
        return F.col(c)
    return cleaned.select(*[typed(c) for c in cleaned.columns])


def pinned_schema(inferred: T.StructType, pinned: Mapping[str, T.DataType]) -> T.StructType:
    """``inferred`` with the types of the ``pinned`` columns replaced."""
    return T.StructType([T.StructField(f.name, pinned.get(f.name, f.dataType), True) for f in inferred.fields])


def read_csv_pinned(
    spark: SparkSession,
    path: str,
    pinned: Mapping[str, T.DataType],
    sampling_ratio: float = 1.0,
    na_tokens: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read CSV with some column types pinned and the others inferred.

    Pinning ids and literal cells to text keeps leading zeros and exact characters.
    ``na_tokens`` (e.g. :data:`NA_TOKENS`) read as null in every column.
    """
    inferred = read_csv_inferred(spark, path, sampling_ratio, na_tokens).schema
    return read_csv_declared(spark, path, pinned_schema(inferred, pinned), na_tokens)


def read_csv_declared(
    spark: SparkSession, path: str, schema: str | T.StructType, na_tokens: tuple[str, ...] | None = None
) -> DataFrame:
    """Read CSV with a declared schema: no inference pass, columns typed as declared.

    Cells that do not parse as their declared type become null (permissive mode), and so
    do cells equal to one of ``na_tokens``, quoted or not.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if not na_tokens:
        return reader.schema(schema).csv(path)
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    cells = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in declared])).csv(path)
    present = {f.name: F.when(~F.col(f.name).isin(*na_tokens), F.col(f.name)) for f in declared}
    return cells.select(*[present[f.name].try_cast(f.dataType).alias(f.name) for f in declared])


CATALOG_TEXT_COLUMNS = {c: T.StringType() for c in ("asin", "categories", "salesRank", "related")}


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog feed export: ``asin`` and the literal columns as text, others inferred."""
    return read_csv_pinned(spark, path, CATALOG_TEXT_COLUMNS)
