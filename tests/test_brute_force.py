"""Jobs without reference SQL, checked against plain-Python computations of the same rules."""

import ast
import math
from collections import Counter

import numpy as np
import pandas as pd

from ratingscope.plans import catalog, reviews, text
from ratingscope.sources.tables import read_table


def _present_prices(spark, data_dir):
    p = pd.read_parquet(f"{data_dir}/products.parquet")["price"]
    return np.sort(p[p.notna()].to_numpy())


def _rank_range(sorted_vals, v):
    """1-based ranks that value ``v`` occupies in ``sorted_vals``."""
    lo = int(np.searchsorted(sorted_vals, v, side="left")) + 1
    hi = int(np.searchsorted(sorted_vals, v, side="right"))
    return lo, hi


def test_imputed_prices_and_stats(spark, sf001):
    products = read_table(spark, sf001, "products")
    table = catalog.fitted_imputed_price_table(products).toPandas()
    vals = _present_prices(spark, sf001)
    n = len(vals)
    missing = table["price"].isna()
    assert np.allclose(table.loc[missing, "meanImputedPrice"], vals.mean())
    fills = table.loc[missing, "medianImputedPrice"].unique()
    assert len(fills) == 1 and fills[0] in vals
    lo, hi = _rank_range(vals, fills[0])
    mid = (n + 1) / 2
    assert lo - 0.001 * n - 1 <= mid <= hi + 0.001 * n + 1
    raw = pd.read_parquet(f"{sf001}/products.parquet")
    stats = catalog.imputation_stats(catalog.fitted_imputed_price_table(products)).first()
    assert stats["count_total"] == len(raw)
    assert stats["numUnknowns_unknownImputedTitle"] == int((raw["title"].isna() | (raw["title"] == "unknown")).sum())
    filled = np.where(raw["price"].isna(), vals.mean(), raw["price"])
    assert math.isclose(stats["mean_meanImputedPrice"], filled.mean(), rel_tol=1e-9)
    assert math.isclose(stats["variance_meanImputedPrice"], filled.var(ddof=1), rel_tol=1e-9)


def test_price_median_approx_rank_error(spark, sf001):
    row = catalog.price_median_approx(read_table(spark, sf001, "products")).first()
    vals = _present_prices(spark, sf001)
    n = len(vals)
    assert row["n"] == n and row["median_price"] in vals
    lo, hi = _rank_range(vals, row["median_price"])
    target = math.ceil(n / 2)
    assert lo - math.ceil(0.001 * n) <= target <= hi + math.ceil(0.001 * n)


def test_reviewer_summary_approx_quartiles(spark, sf001):
    rollup = reviews.reviewer_rollup(read_table(spark, sf001, "reviews")).toPandas()
    approx = {(r["measure"], r["statistic"]): r["value"] for r in reviews.reviewer_summary(
        reviews.reviewer_rollup(read_table(spark, sf001, "reviews")), exact=False).collect()}
    exact = {(r["measure"], r["statistic"]): r["value"] for r in reviews.reviewer_summary(
        reviews.reviewer_rollup(read_table(spark, sf001, "reviews")), exact=True).collect()}
    for m in reviews.REVIEWER_MEASURES:
        vals = np.sort(rollup[m].dropna().astype(float).to_numpy())
        n = len(vals)
        for s in ("count", "mean", "std", "min", "max"):
            assert approx[(m, s)] == exact[(m, s)]
        for p, s in ((0.25, "25%"), (0.5, "50%"), (0.75, "75%")):
            # the reported value is rounded; some observed value within the rank error rounds to it
            ok = [v for v in vals if np.rint(v * 100) / 100 == approx[(m, s)]]
            assert ok
            lo = _rank_range(vals, min(ok))[0]
            hi = _rank_range(vals, max(ok))[1]
            target = p * (n - 1) + 1
            assert lo - math.ceil(0.01 * n) <= target <= hi + math.ceil(0.01 * n)


def _python_typed(cell, kind):
    """Plain-Python rule: literal of the required shape, else bad (None keeps it bad)."""
    if cell is None:
        return None, False
    try:
        v = ast.literal_eval(cell)
    except Exception:
        return None, True
    if kind == "categories":
        ok = isinstance(v, (list, tuple)) and all(
            isinstance(p, (list, tuple)) and all(isinstance(x, str) for x in p) for p in v
        )
        return ([list(p) for p in v] if ok else None), not ok
    if kind == "salesRank":
        ok = isinstance(v, dict) and all(
            isinstance(k, str) and type(x) is int and -(2**31) <= x < 2**31 for k, x in v.items()
        )
        return (dict(v) if ok else None), not ok
    ok = isinstance(v, dict) and all(
        isinstance(k, str) and isinstance(x, (list, tuple)) and all(isinstance(e, str) for e in x) for k, x in v.items()
    )
    return ({k: list(x) for k, x in v.items()} if ok else None), not ok


def test_catalog_feed_typing_matches_python_rules(spark, odd):
    got = {r["asin"]: r for r in catalog.type_catalog_feed(read_table(spark, odd, "product_feed")).collect()}
    feed = pd.read_parquet(f"{odd}/product_feed.parquet").drop_duplicates("asin")
    assert set(got) == set(feed["asin"])
    for rec in feed.to_dict("records"):
        row = got[rec["asin"]]
        bad = []
        for kind in catalog.LITERAL_COLUMNS:
            cell = rec[kind]
            value, is_bad = _python_typed(None if cell is None or (isinstance(cell, float) and math.isnan(cell)) else cell, kind)
            spark_value = row[kind]
            if isinstance(spark_value, dict) or hasattr(spark_value, "items"):
                spark_value = dict(spark_value)
            assert spark_value == value, (rec["asin"], kind, cell)
            if is_bad:
                bad.append(kind)
        assert row["bad_columns"] == bad


def test_document_vocabulary_counts_are_exact(spark, tmp_path):
    from conftest import tables_dir

    data_dir = tables_dir("sf0.001")
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    counts = Counter(t for s in docs["text"].dropna() for t in s.lower().split(" "))
    tokens = text.tokenize_documents(read_table(spark, data_dir, "documents"))
    model, vocab = text.word_vectors(tokens, min_count=100, partitions=2)
    table = {r["word"]: r for r in text.vocabulary_table(spark, model, vocab).collect()}
    assert {w: r["occurrences"] for w, r in table.items()} == {w: c for w, c in counts.items() if c >= 100}
    assert all(len(r["vector"]) == 16 and all(math.isfinite(x) for x in r["vector"]) for r in table.values())
