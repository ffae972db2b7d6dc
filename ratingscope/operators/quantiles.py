"""Exact and approximate quantiles that never hold a whole column in one task.

``percentile`` and ``median`` keep every value of a group in one aggregation buffer,
so on a large table one task receives the whole column. :func:`exact_quantiles`
instead selects the order statistics in two distributed passes, each of which stores its
small result in the shared folder:

1. ``percentile_approx`` (a bounded-size sketch, merged map-side) gives, per group and
   probability, a bracket ``[lo, hi]`` that must contain the wanted order statistics;
2. one aggregation counts, per group and probability, the values below ``lo`` and the
   multiplicity of each distinct value inside the bracket.

Only the bracketed distinct values (at most about ``20 * n / accuracy`` per quantile,
ties collapsed) reach the final window that walks cumulative counts to the exact
positions; for columns of many billions of distinct values, raise ``accuracy`` so that
window stays small (the sketches grow in proportion).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.session import new_run_dir
from ratingscope.sources.sinks import write_table

DEFAULT_ACCURACY = 10_000


def _stored(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exact_quantiles(
    values: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    extra_aggregates: Sequence = (),
    with_stats: bool = False,
):
    """Rows ``(group, p, quantile)`` over the non-null values of each group.

    The quantile is the linear interpolation between the sorted values at 0-based
    positions ``floor(p*(n-1))`` and ``ceil(p*(n-1))``, as NumPy's default method.
    Groups are expected to be few (the measures of a report): the per-group bracket
    table is broadcast. ``extra_aggregates`` (over column ``v``) ride along in the sketch
    pass; with ``with_stats`` the per-group pass result is returned too, as
    ``(quantiles, stats)``, so callers need no further scan for them.
    """
    probs = [float(p) for p in probs]
    m = len(probs)
    delta = 10.0 / accuracy
    v = values.select(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    lo_ps = [max(p - delta, 0.0) for p in probs]
    hi_ps = [min(p + delta, 1.0) for p in probs]
    run = new_run_dir(values.sparkSession, "quantiles")
    stats = v.groupBy("g").agg(
        F.count("*").alias("n"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
        F.percentile_approx("v", lo_ps + hi_ps, accuracy).alias("cuts"),
        *extra_aggregates,
    )
    stats = _stored(stats, f"{run}/stats")
    # A sketch answer at p -/+ delta is off by at most n/accuracy = delta*n/10 ranks, so for
    # n > 4/delta it lies more than 2 ranks outside the wanted positions. Smaller groups
    # bracket their whole range, which holds at most that many values.
    small = F.col("n") <= F.lit(int(4 / delta))
    bounds = [stats["g"], stats["n"]]
    for i in range(m):
        lo = F.when(small | F.lit(lo_ps[i] == 0.0), F.col("vmin")).otherwise(F.get("cuts", i))
        hi = F.when(small | F.lit(hi_ps[i] == 1.0), F.col("vmax")).otherwise(F.get("cuts", m + i))
        bounds += [lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
    brackets = stats.select(*bounds)

    # Values per group are counted once: below each bracket, or by distinct value inside one.
    tagged = v.join(F.broadcast(brackets), "g")
    inside = [(F.col("v") >= F.col(f"lo{i}")) & (F.col("v") <= F.col(f"hi{i}")) for i in range(m)]
    any_inside = inside[0]
    for c in inside[1:]:
        any_inside = any_inside | c
    hist = tagged.groupBy("g", F.when(any_inside, F.col("v")).alias("k")).agg(
        F.count("*").alias("c"), *[F.count_if(F.col("v") < F.col(f"lo{i}")).alias(f"b{i}") for i in range(m)]
    )
    hist = _stored(hist, f"{run}/histogram")
    # Long form per (group, probability): bracket bounds and the count below the bracket.
    per_p = F.explode(
        F.array(
            *[
                F.struct(F.lit(p).alias("p"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"), F.col(f"below{i}").alias("below"))
                for i, p in enumerate(probs)
            ]
        )
    )
    below = hist.groupBy("g").agg(*[F.sum(f"b{i}").alias(f"below{i}") for i in range(m)])
    targets = brackets.join(below, "g").select("g", "n", per_p.alias("t")).select("g", "n", "t.*")
    cand = (
        hist.where(F.col("k").isNotNull())
        .select("g", "k", "c")
        .join(F.broadcast(targets), "g")
        .where((F.col("k") >= F.col("lo")) & (F.col("k") <= F.col("hi")))
        .select("g", "n", "k", "c", "below", "p")
    )
    w = Window.partitionBy("g", "p").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = F.col("p") * (F.col("n") - 1)
    cand = cand.withColumn("cum", F.col("below") + F.sum("c").over(w)).withColumns(
        {"pos": pos, "k0": F.floor(pos), "k1": F.ceil(pos)}
    )
    picked = cand.groupBy("g", "p").agg(
        F.first("pos").alias("pos"),
        F.first("k0").alias("k0"),
        F.min(F.when(F.col("cum") > F.col("k0"), F.col("k"))).alias("v0"),
        F.min(F.when(F.col("cum") > F.col("k1"), F.col("k"))).alias("v1"),
    )
    q = F.when(F.col("v0") == F.col("v1"), F.col("v0")).otherwise(
        F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("pos") - F.col("k0"))
    )
    result = picked.select(F.col("g").alias(group_col), "p", q.alias("quantile"))
    if with_stats:
        return result, stats.withColumnRenamed("g", group_col)
    return result
