"""Joins of a large, skewed table to a table with one row per key.

A single product can hold a large share of all reviews, so a plain shuffle join sends
all of that product's rows to one task. :func:`skew_join` finds the hot keys first
(keys holding at least ``hot_share`` of the rows; there are at most ``1 / hot_share`` of
them, which bounds the broadcast) and spreads each hot key's rows over several salt
values, replicating only the matching one-row-per-key side for those keys. Cold keys
join as usual. Counting keys reads only the key column.

:func:`numbered` gives long text keys short numbers, for jobs that shuffle them many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.session import settled

DEFAULT_HOT_SHARE = 0.01
NULL_KEY_SALTS = 1 << 16


def hot_keys(df: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """``(key, salts)`` for keys holding at least ``hot_share`` of the non-null-key rows.

    ``salts`` splits a hot key's rows into pieces of about ``hot_share`` of the table, so
    every piece is no larger than the largest cold key. At most ``1 / hot_share`` rows.
    """
    counts = df.select(key).where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    hot = counts.crossJoin(total).where(F.col("n") >= F.col("total") * F.lit(hot_share))
    salts = F.ceil(F.col("n") / (F.col("total") * F.lit(hot_share))).cast("int")
    return hot.select(key, F.greatest(salts, F.lit(1)).alias("salts"))


def skew_join(
    big: DataFrame,
    per_key: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float | None = None,
) -> DataFrame:
    """``big.join(per_key, key, how)`` with hot keys of ``big`` salted.

    ``per_key`` must hold at most one row per key. ``how`` is one of ``inner``, ``left``,
    ``left_semi`` or ``left_anti`` (the big side is kept whole in each). A row's salt is a
    hash of its own values, so retried tasks route rows the same way. Null keys match
    nothing and are spread by that hash too. Unless ``hot_share`` is given, a key is hot if it
    fills a shuffle partition of average size, or holds 1% of the rows.
    """
    if hot_share is None:
        hot_share = min(DEFAULT_HOT_SHARE, 1 / int(big.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hot = F.broadcast(hot_keys(big, key, hot_share))
    # Map columns cannot be hashed; every other column takes part in the row's salt.
    hashable = [c for c, t in big.dtypes if "map<" not in t]
    row_hash = F.xxhash64(*[F.col(c) for c in hashable])
    salted_big = (
        big.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(NULL_KEY_SALTS)))
            .when(F.col("salts").isNull(), F.lit(0))
            .otherwise(F.pmod(row_hash, F.col("salts"))),
        )
        .drop("salts")
    )
    replicated = (
        per_key.join(hot, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)))
        .drop("salts")
    )
    joined = salted_big.join(replicated, [key, "_salt"], how).drop("_salt")
    return joined


def numbered(keys: DataFrame, name: str) -> DataFrame:
    """``keys`` with ``name``: whole numbers from 0 without gaps, in the order of sorted ``keys``.

    Rows are counted within their tasks, and the sizes of the tasks before are added.
    """
    placed = settled(keys.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part, at = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))  # one row per task
    before = sizes.select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("_before"))
    return placed.withColumn("_part", part).join(F.broadcast(before), "_part").select(*keys.columns, (at + F.col("_before")).cast("int").alias(name))
