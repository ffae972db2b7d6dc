"""Pearson correlation over an equi-join, computed from per-key moments.

Joining reviews to prices row by row sends every review of a hot product to one
task. Both sides are instead reduced to one row per key first (count, mean, sum of
squared deviations, min, max), joined, and merged with the parallel-variance
formulas: for key ``a`` with ``n_a`` left and ``m_a`` right rows, its ``n_a * m_a``
points have means ``(x_a, y_a)``, within-key cross deviation 0 and within-key squared
deviations ``n_a * M2x_a`` and ``m_a * M2y_a``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.columns import nan_to_null
from ratingscope.session import scratch_root


def moment_aggregates(v, prefix: str) -> list:
    """Count, mean, sum of squared deviations, min and max of a value column (nulls skipped)."""
    return [
        F.count(v).alias(f"{prefix}n"),
        F.avg(v).alias(f"{prefix}mean"),
        (F.var_pop(v) * F.count(v)).alias(f"{prefix}m2"),
        F.min(v).alias(f"{prefix}min"),
        F.max(v).alias(f"{prefix}max"),
    ]


def key_moments(df: DataFrame, key: str, col: str, prefix: str) -> DataFrame:
    """Per non-null key, the moments of ``col`` over rows where it is present (NaN missing)."""
    v = nan_to_null(F.col(col).cast("double"))
    return (
        df.select(F.col(key).alias("k"), v.alias("v"))
        .where(F.col("k").isNotNull() & F.col("v").isNotNull())
        .groupBy("k")
        .agg(*moment_aggregates(F.col("v"), prefix))
    )


def paired_correlation(left: DataFrame, right: DataFrame, key: str, y_col: str, x_col: str) -> DataFrame:
    """One row ``(n_points, correlation)`` over all pairs of rows with equal non-null keys.

    ``y_col`` comes from ``left`` and ``x_col`` from ``right``; a pair is a point when both
    values are present (not null, not NaN). The correlation is null with fewer than two
    points or when either variable is constant.
    """
    return correlation_from_moments(key_moments(left, key, y_col, "y"), key_moments(right, key, x_col, "x"))


def correlation_from_moments(y_moments: DataFrame, x_moments: DataFrame) -> DataFrame:
    """:func:`paired_correlation` from per-key moments (columns ``k``, ``yn``... and ``k``, ``xn``...).

    Keys with no present value (count 0) are ignored.
    """
    per_key = y_moments.where(F.col("yn") > 0).join(x_moments.where(F.col("xn") > 0), "k")
    per_key = per_key.withColumn("w", F.col("yn") * F.col("xn"))
    # The per-key moments (one row per key) feed two passes; storing them once in the
    # shared checkpoint folder keeps the inputs from being scanned and shuffled twice.
    scratch_root(per_key.sparkSession)
    per_key = per_key.checkpoint(eager=True)
    totals = per_key.agg(
        F.sum("w").alias("n_points"),
        (F.sum(F.col("w") * F.col("xmean")) / F.sum("w")).alias("mx"),
        (F.sum(F.col("w") * F.col("ymean")) / F.sum("w")).alias("my"),
        (F.min("xmin") < F.max("xmax")).alias("x_varies"),
        (F.min("ymin") < F.max("ymax")).alias("y_varies"),
    )
    dx = F.col("xmean") - F.col("mx")
    dy = F.col("ymean") - F.col("my")
    sums = per_key.crossJoin(totals.select("mx", "my")).agg(
        F.sum(F.col("yn") * F.col("xm2") + F.col("w") * dx * dx).alias("sxx"),
        F.sum(F.col("xn") * F.col("ym2") + F.col("w") * dy * dy).alias("syy"),
        F.sum(F.col("w") * dx * dy).alias("sxy"),
    )
    out = totals.crossJoin(sums)
    defined = (F.col("n_points") >= 2) & F.col("x_varies") & F.col("y_varies")
    corr = F.when(defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return out.select(F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"), corr.alias("correlation"))
