"""Column profiles: missing shares, moments, and describe-style summaries.

Each profile is one aggregation pass with partial (map-side) aggregation, so the
shuffle carries one small buffer per task whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.functions.columns import is_missing, nan_to_null
from ratingscope.operators.quantiles import DEFAULT_ACCURACY, exact_quantiles

FLOATING = (T.FloatType, T.DoubleType)
QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, FLOATING)


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``rows`` and, per column, the rows where it is null (or NaN if floating)."""
    columns = list(columns or df.columns)
    return df.agg(
        F.count("*").alias("rows"),
        *[F.count_if(is_missing(F.col(c), is_floating(df, c))).alias(c) for c in columns],
    )


def missing_percent(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, percent_missing)``: 100 * missing rows / rows, per column.

    Missing is null, or NaN in a floating-point column; empty text is present. A table
    without rows gives null percentages.
    """
    columns = list(columns or df.columns)
    counts = missing_counts(df, columns)
    pct = counts.select(
        *[F.try_divide(F.col(c).cast("double") * F.lit(100.0), F.col("rows")).alias(c) for c in columns]
    )
    return pct.unpivot([], columns, "column_name", "percent_missing")


def moments(columns: Sequence[str]) -> list:
    """Aggregates ``mean_X``, ``variance_X`` (sample) and ``numNulls_X`` of each column."""
    out = []
    for c in columns:
        out += [
            F.avg(c).alias(f"mean_{c}"),
            F.var_samp(c).alias(f"variance_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"numNulls_{c}"),
        ]
    return out


def long_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Rows ``(measure, value)`` of the named columns, as doubles, NaN read as null."""
    cast = df.select(*[nan_to_null(F.col(m).cast("double")).alias(m) for m in measures])
    return cast.unpivot([], list(measures), "measure", "value")


def describe(
    df: DataFrame,
    measures: Sequence[str],
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``(measure, statistic, value)``: count, mean, std, min, quartiles and max per measure.

    Statistics skip null and NaN. ``count`` is a double; ``std`` is the sample form and
    null below two values. Quartiles interpolate linearly at ``p*(n-1)`` when ``exact``,
    or are observed values within rank error ``n/accuracy`` otherwise.
    """
    longf = long_measures(df, measures)

    def moments_of(col: str) -> list:
        return [
            F.count(col).cast("double").alias("count"),
            F.avg(col).alias("mean"),
            F.stddev_samp(col).alias("std"),
            F.min(col).alias("min"),
            F.max(col).alias("max"),
        ]

    names = list(DESCRIBE_STATISTICS)
    if exact:
        # Moments ride along in the quantile sketch pass; measures without any value
        # still get a row from the measure list.
        quant, per = exact_quantiles(
            longf, "measure", "value", QUARTILES, accuracy,
            extra_aggregates=moments_of("v"), with_stats=True,
        )
        wide = quant.groupBy("measure").agg(
            *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(f"{int(p * 100)}%") for p in QUARTILES]
        )
        all_measures = df.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
        base = (
            all_measures.join(per.select("measure", "count", "mean", "std", "min", "max"), "measure", "left")
            .join(wide, "measure", "left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0.0)))
        )
    else:
        base = longf.groupBy("measure").agg(
            *moments_of("value"), F.percentile_approx("value", list(QUARTILES), accuracy).alias("approx_q")
        )
        base = base.select(
            "*", *[F.get("approx_q", i).alias(f"{int(p * 100)}%") for i, p in enumerate(QUARTILES)]
        ).drop("approx_q")
    stats = base.select("measure", *[F.col(f"`{s}`").cast("double").alias(s) for s in names])
    return stats.unpivot(["measure"], names, "statistic", "value")


def summary_stats(values: DataFrame, column: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row ``(n, max, mean, median, min, std)`` over non-missing values; median exact.

    Always one row: every statistic is null (and ``n`` 0) when there is no value. The
    moments ride along in the median's sketch pass.
    """
    v = values.select(nan_to_null(F.col(column).cast("double")).alias("value"), F.lit("v").alias("g"))
    med, per = exact_quantiles(
        v, "g", "value", [0.5], accuracy,
        extra_aggregates=[
            F.max("v").alias("max"), F.avg("v").alias("mean"), F.min("v").alias("min"), F.stddev_samp("v").alias("std")
        ],
        with_stats=True,
    )
    one = values.sparkSession.createDataFrame([("v",)], "g string")
    out = one.join(per, "g", "left").join(med.select("g", F.col("quantile").alias("median")), "g", "left")
    return out.select(F.coalesce(F.col("n"), F.lit(0)).alias("n"), "max", "mean", "median", "min", "std")
