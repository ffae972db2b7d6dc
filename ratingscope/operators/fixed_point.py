"""Values that depend linearly on each other, found by repeated passes over a table.

Each pass computes every value anew from the others. Plain repetition needs many passes where
it converges slowly, so every few passes the iterates are combined: the combination whose
last changes cancel best becomes the next start (reduced rank extrapolation). The driver
sees only the sums of products that this takes, a few numbers per round.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.session import settled

PASSES = 5
MOST_ROUNDS = 60


def fixed_point(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    key: str,
    base: float = 0.0,
    offset: float = 0.0,
    tolerance: float = 1e-5,
    slowest: float = 0.85,
) -> DataFrame:
    """``(key, x)`` such that ``x`` equals ``base`` plus what ``step`` makes of all ``x``.

    ``start`` holds one row ``(key, x)`` per key. ``step`` maps such a table to ``(key, x)``;
    keys that it leaves out get ``base`` alone. The result is within ``tolerance`` of the
    solution, relative to ``offset + x``, if a pass shrinks the error at least by the factor
    ``slowest``. Raises an error if that takes too many rounds.
    """
    current = start.select(key, F.array("x").alias("xs"))
    for _ in range(MOST_ROUNDS):
        current = settled(current, "fixed_point")
        for at in range(PASSES):
            new = step(current.select(key, F.get("xs", F.lit(at)).alias("x"))).select(key, F.col("x").alias("_new"))
            value = F.lit(base) + F.coalesce("_new", F.lit(0.0))
            current = settled(current.join(new, key, "left").select(key, F.concat("xs", F.array(value)).alias("xs")), "fixed_point")
        iterates = [F.get("xs", F.lit(at)) for at in range(PASSES + 1)]
        scale = F.abs(F.lit(offset) + iterates[-1])
        changes = [F.try_divide(after - before, scale) for before, after in zip(iterates, iterates[1:])]
        products = [F.sum(changes[i] * changes[j]) for i in range(PASSES) for j in range(PASSES)]
        last, *sums = current.agg(F.max(F.abs(changes[-1])), *products).first()
        if last is None or last * slowest / (1 - slowest) <= tolerance:
            return current.select(key, iterates[-1].alias("x"))
        matrix = np.array(sums, float).reshape(PASSES, PASSES)
        weights = np.linalg.lstsq(matrix + 1e-14 * np.trace(matrix) * np.eye(PASSES), np.ones(PASSES), rcond=None)[0]
        weights = weights / weights.sum()
        combined = sum((F.lit(float(weight)) * value for weight, value in zip(weights, iterates[1:])), F.lit(0.0))
        current = current.select(key, F.array(combined).alias("xs"))
    raise RuntimeError(f"no fixed point within {MOST_ROUNDS} rounds")
