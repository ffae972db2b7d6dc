"""Link scores and adjusted ratings against a direct solution of their equations."""

import random

import numpy as np
import pytest

from ratingscope.operators.fixed_point import fixed_point
from ratingscope.plans import standing
from ratingscope.sources.tables import PRODUCTS_SCHEMA, read_table


def direct_link_scores(related):
    """``related``: product to the set of its links."""
    names = sorted(related)
    n, moves = len(names), np.zeros((len(names), len(names)))
    for column, name in enumerate(names):
        for target in related[name] or names:
            moves[names.index(target), column] += 1 / len(related[name] or names)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def test_link_scores_solve_their_equations(spark):
    rng = random.Random(1)
    names = [f"p{n:02d}" for n in range(40)]
    lists = {name: [[rng.choice([*names[: n + 2], "gone", None]) for _ in range(rng.randint(0, 6))] for _ in range(2)] for n, name in enumerate(names)}
    lists["p05"] = []
    lists["p01"] = [["p02"] * 3 + ["p01"], ["p02"]]
    rows = [(name, None, None, None, None, None, dict(zip(("also_viewed", "also_bought"), found)) or None, None) for name, found in lists.items()]
    links = {name: {target for one in found for target in one if target in lists and target != name} for name, found in lists.items()}
    expected = direct_link_scores(links)
    found = standing.product_link_rank(spark.createDataFrame(rows, PRODUCTS_SCHEMA)).collect()
    assert {row["asin"]: row["n_links_in"] for row in found} == {name: sum(name in other for other in links.values()) for name in names}
    assert all(abs(row["score"] - expected[row["asin"]]) <= 1e-4 * expected[row["asin"]] for row in found)
    assert abs(sum(row["score"] for row in found) - 1) < 1e-9
    lone = [row["score"] for row in found if not row["n_links_in"]]
    assert max(lone) - min(lone) < 1e-12 and min(lone) == min(row["score"] for row in found)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_adjusted_ratings_solve_their_equations(spark, tables):
    from conftest import tables_dir

    reviews = read_table(spark, tables_dir(tables), "reviews")
    rows = [(row["asin"], row["reviewerID"], row["overall"]) for row in reviews.select("asin", "reviewerID", "overall").collect()]
    rows = [row for row in rows if None not in row and row[2] == row[2]]
    products, reviewers = ({name: at for at, name in enumerate(sorted({row[part] for row in rows}))} for part in (0, 1))
    mean, size = sum(row[2] for row in rows) / len(rows), len(products) + len(reviewers)
    equations, known = 5 * np.eye(size), np.zeros(size)
    for asin, reviewer, rating in rows:
        p, r = products[asin], len(products) + reviewers[reviewer]
        equations[p, p] += 1
        equations[p, r] += 1
        equations[r, r] += 1
        equations[r, p] += 1
        known[[p, r]] += rating - mean
    effects = np.linalg.solve(equations, known)
    found = {row["asin"]: row for row in standing.adjusted_product_ratings(reviews).collect()}
    assert set(found) == set(products)
    for asin, at in products.items():
        own = [row[2] for row in rows if row[0] == asin]
        assert found[asin]["n_ratings"] == len(own) and abs(found[asin]["mean_rating"] - sum(own) / len(own)) < 1e-9
        assert abs(found[asin]["adjusted_rating"] / (mean + effects[at]) - 1) <= 1e-4


def test_empty_tables(spark):
    assert standing.product_link_rank(spark.createDataFrame([], PRODUCTS_SCHEMA)).count() == 0
    reviews = spark.createDataFrame([("r", "p", float("nan"))], "reviewerID string, asin string, overall double")
    assert standing.adjusted_product_ratings(reviews).count() == 0


def test_values_that_never_settle_are_an_error(spark, monkeypatch):
    monkeypatch.setattr("ratingscope.operators.fixed_point.MOST_ROUNDS", 1)
    start = spark.createDataFrame([("a", 1.0)], "k string, x double")
    with pytest.raises(RuntimeError, match="no fixed point"):
        fixed_point(start, lambda values: values.selectExpr("k", "2 * x AS x"), "k", base=1.0)


def test_long_lists_of_ratings_are_split(spark, monkeypatch):
    monkeypatch.setattr(standing, "LISTED", 2)
    rows = [("a", "p", 1.0), ("a", "q", 3.0), ("b", "p", 5.0), ("b", "p", 5.0), ("c", "p", 4.0), ("c", "q", 2.0), ("d", "p", 2.0)]
    found = standing.adjusted_product_ratings(spark.createDataFrame(rows, "reviewerID string, asin string, overall double"))
    mean, given, taken = 22 / 7, dict.fromkeys("abcd", 0.0), dict.fromkeys("pq", 0.0)
    effect = lambda own: sum(own) / (len(own) + 5)
    for _ in range(100):
        given = {name: effect([rating - mean - taken[asin] for reviewer, asin, rating in rows if reviewer == name]) for name in given}
        taken = {name: effect([rating - mean - given[reviewer] for reviewer, asin, rating in rows if asin == name]) for name in taken}
    assert {row["asin"]: row["adjusted_rating"] for row in found.collect()} == {name: pytest.approx(mean + x, rel=1e-4) for name, x in taken.items()}
