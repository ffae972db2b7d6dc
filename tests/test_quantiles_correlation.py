"""Distributed exact quantiles and pre-aggregated correlation against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingscope.operators.correlation import paired_correlation
from ratingscope.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("seed,accuracy", [(1, 200), (2, 500), (3, 10_000)])
def test_exact_quantiles_match_numpy(spark, seed, accuracy):
    rnd = random.Random(seed)
    rows = []
    for g, n in (("ties", 3000), ("spread", 2500), ("one", 1), ("two", 2)):
        for _ in range(n):
            v = float(rnd.choice([1, 1, 1, 2, 3, 50])) if g == "ties" else rnd.gauss(0, 100)
            rows.append((g, v))
    rows += [("spread", None), ("ties", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "g", "v", probs, accuracy=accuracy).collect()}
    for g in ("ties", "spread", "one", "two"):
        vals = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-9)


def test_paired_correlation_matches_joined_rows(spark):
    rnd = random.Random(7)
    left = [(rnd.choice("abcdefg") if rnd.random() > 0.05 else None, rnd.choice([1.0, 2.0, 3.0, 4.0, 5.0, None, float("nan")])) for _ in range(3000)]
    left += [("hot", float(rnd.randint(1, 5))) for _ in range(2000)]
    right = [(k, rnd.choice([10.0, 20.5, None, 99.0])) for k in "abcdefghot"] + [("a", 33.0), ("hot", 12.0), ("hot", 14.0)]
    l = spark.createDataFrame(left, "asin string, overall double")
    r = spark.createDataFrame(right, "asin string, price double")
    got = paired_correlation(l, r, "asin", "overall", "price").first()
    xs, ys = [], []
    for lk, y in left:
        for rk, x in right:
            if lk is not None and lk == rk and y is not None and not np.isnan(y) and x is not None:
                xs.append(x)
                ys.append(y)
    assert got["n_points"] == len(xs)
    assert got["correlation"] == pytest.approx(float(np.corrcoef(xs, ys)[0, 1]), rel=1e-10)


def test_paired_correlation_is_null_for_constant_or_single_point(spark):
    l = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0)], "asin string, overall double")
    r = spark.createDataFrame([("a", 0.1), ("b", 0.1)], "asin string, price double")
    got = paired_correlation(l, r, "asin", "overall", "price").first()
    assert got["n_points"] == 3 and got["correlation"] is None
    one = paired_correlation(l.where(F.col("asin") == "b"), r, "asin", "overall", "price").first()
    assert one["n_points"] == 1 and one["correlation"] is None
