"""The category tree, catalog reconciliation, reviewer periods and review topics."""

import os
from collections import defaultdict
from datetime import date, datetime, timezone

import numpy as np
import pyarrow as pa
import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from ratingscope.operators import topic_model
from ratingscope.plans import category_tree, periods, reconciliation, topics
from ratingscope.plans.catalog import type_catalog_feed
from ratingscope.session import scratch_root
from ratingscope.sources.tables import PRODUCT_FEED_SCHEMA, PRODUCTS_SCHEMA, REVIEWS_SCHEMA, read_table


def test_nodes_end_before_gaps_and_count_once(spark):
    paths = [[["A", "B", "", "C"], ["A", None], [None, "X"], [""], [], ["A", "D"]], [["A", "B"]], None, [], [[]], [["B"]]]
    prices = [1.0, 4.0, 9.0, 9.0, 9.0, float("nan")]
    products = [(f"p{n}", None, price, None, found, None, None, None) for n, (found, price) in enumerate(zip(paths, prices))]
    reviews = [("r", asin, None, None, None, rating, None, None, None) for asin, rating in (("p0", 5.0), ("p0", 5.0), ("p1", 2.0), ("p5", None), (None, 1.0))]
    report = category_tree.category_tree_report(spark.createDataFrame(products, PRODUCTS_SCHEMA), spark.createDataFrame(reviews, REVIEWS_SCHEMA))
    assert {tuple(row["node"]): tuple(row)[1:] for row in report.collect()} == {
        ("A",): (2, 2.5, 3, 4.0), ("A", "B"): (2, 2.5, 3, 4.0), ("A", "D"): (1, 1.0, 2, 5.0), ("B",): (1, None, 0, None),
    }


def test_disagreements_of_catalog_and_feed(spark):
    nan = float("nan")
    products = [
        ("same", "t", nan, "b", [["A"]], {"A": 1, "B": 2}, {"x": ["1", "2"]}, "d"), ("other", "t", 1.0, None, [], {}, {"x": ["1", "2"]}, None),
        ("ours", "t", 1.0, None, None, None, None, None), ("bad", None, None, None, None, None, None, None),
    ]
    feed = [
        ("same", "t", nan, "b", "[['A']]", "{'B': 2, 'A': 1}", "{'x': ['1', '2']}"), ("other", "T", None, None, None, "{}", "{'x': ['2', '1']}"),
        ("theirs", "t", 1.0, None, None, None, None), ("bad", None, nan, None, "[['A'", None, None),
    ]
    found = reconciliation.catalog_feed_reconciliation(spark.createDataFrame(products, PRODUCTS_SCHEMA), spark.createDataFrame([*feed, feed[0]], PRODUCT_FEED_SCHEMA))
    assert {tuple(row) for row in found.collect()} == {
        ("other", "title", "different"), ("other", "price", "different"), ("other", "categories", "different"), ("other", "related", "different"),
        ("ours", "asin", "not_in_feed"), ("theirs", "asin", "not_in_products"), ("bad", "price", "different"), ("bad", "categories", "bad_cell"),
    }


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reconciliation_matches_a_plain_comparison(spark, tables):
    data_dir = tables_dir(tables)
    ours = {row["asin"]: row for row in read_table(spark, data_dir, "products").collect()}
    theirs = {row["asin"]: row for row in type_catalog_feed(read_table(spark, data_dir, "product_feed")).collect()}
    expected = {(asin, "asin", "not_in_feed") for asin in ours.keys() - theirs.keys()} | {(asin, "asin", "not_in_products") for asin in theirs.keys() - ours.keys()}
    for asin in ours.keys() & theirs.keys():
        for name in reconciliation.COMPARED:
            if name in theirs[asin]["bad_columns"]:
                expected.add((asin, name, "bad_cell"))
            elif repr(ours[asin][name]) != repr(theirs[asin][name]) and ours[asin][name] != theirs[asin][name]:
                expected.add((asin, name, "different"))
    rows = reconciliation.run_catalog_feed_reconciliation(spark, data_dir).collect()
    assert {tuple(row) for row in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reviewers_of_any_period_are_nearly_exact(spark, tables):
    data_dir = tables_dir(tables)
    by_month = defaultdict(set)
    for reviewer, time in read_table(spark, data_dir, "reviews").select("reviewerID", "unixReviewTime").collect():
        if time is not None:
            day = datetime.fromtimestamp(time, timezone.utc)
            by_month[12 * day.year + day.month - 1].add(reviewer)
    found = {12 * row["month"].year + row["month"].month - 1: tuple(row)[1:] for row in periods.run_active_reviewers_by_period(spark, data_dir).collect()}
    assert sorted(found) == list(range(min(by_month), max(by_month) + 1))
    for month, numbers in found.items():
        for number, first in zip(numbers, (month, month - 11, 0)):
            exact = len(set().union(*(who for at, who in by_month.items() if first <= at <= month)))
            assert abs(number - exact) <= 0.05 * exact


def test_summaries_stored_apart_can_be_merged(spark):
    day = lambda year, month: int(datetime(year, month, 3, tzinfo=timezone.utc).timestamp())
    rows = [(f"r{n}", day(2001, 1 + n % 2 * 2)) for n in range(40)] + [("r0", day(2001, 3)), ("r1", None)]
    reviews = spark.createDataFrame(rows, "reviewerID string, unixReviewTime long")
    stored = periods.monthly_reviewers(reviews.where("unixReviewTime < 980000000")).union(periods.monthly_reviewers(reviews.where("unixReviewTime >= 980000000")))
    assert [tuple(row) for row in periods.active_reviewers_by_period(stored).orderBy("month").collect()] == [
        (date(2001, 1, 1), 20.0, 20.0, 20.0), (date(2001, 2, 1), 0.0, 20.0, 20.0), (date(2001, 3, 1), 21.0, 40.0, 40.0),
    ]
    assert periods.active_reviewers_by_period(stored.limit(0)).count() == 0


def test_topic_shares(spark, odd):
    reviews = read_table(spark, odd, "reviews")
    first, second = topics.run_review_topics(spark, odd), topics.run_review_topics(spark, odd)
    texts = reviews.where("reviewText IS NOT NULL")
    assert first.select("reviewerID", "asin", "overall", "unixReviewTime").exceptAll(texts.select("reviewerID", "asin", "overall", "unixReviewTime")).count() == 0
    rows, again = first.collect(), second.collect()
    assert len(rows) == texts.count() and all(len(row["topic_shares"]) == 10 and abs(sum(row["topic_shares"]) - 1) < 1e-9 for row in rows)
    key = lambda row: (repr(tuple(row)[:4]), row["topic_shares"])
    for one, other in zip(sorted(rows, key=key), sorted(again, key=key)):
        assert max(abs(a - b) for a, b in zip(one["topic_shares"], other["topic_shares"])) < 0.01
    runs = [entry for entry in os.scandir(f"{scratch_root(spark)}/ratingscope") if entry.name.startswith("review_topics-")]
    words = spark.read.parquet(f"{max(runs, key=lambda run: run.stat().st_mtime).path}/topic_words")
    assert words.count() == 100 and words.where("word IS NULL OR weight <= 0").count() == 0


def test_topics_tell_subjects_apart(spark):
    """Made-up reviews of four subjects; texts without a known word belong to all topics alike."""
    subjects = ["piano music sound keys play", "rice kitchen cook taste food", "boots walk leather size feet", "lamp light bulb bright desk"]
    texts = [" ".join(subjects[n % 4].split()[(n + k) % 5] for k in range(12)) for n in range(160)] + ["", "zzz", "PIANO MUSIC"]
    rows = [(f"r{n}", "p", None, None, text, 5.0, None, 0, None) for n, text in enumerate(texts)]
    found, words = topics.review_topics(spark.createDataFrame(rows, REVIEWS_SCHEMA), topics=4)
    shares = {row["reviewerID"]: row["topic_shares"] for row in found.collect()}
    for subject in range(4):
        assert len({shares[f"r{n}"].index(max(shares[f"r{n}"])) for n in range(subject, 160, 4)}) == 1
    assert shares["r160"] == shares["r161"] == [0.25] * 4 != shares["r162"]
    assert words.where("rank = 1").count() == 4


def test_topic_counts_equal_plain_steps_in_any_batch():
    """Made-up texts: extrapolated steps end where plain ones do, and a text's neighbours change nothing."""
    random = np.random.default_rng(7)
    factors = topic_model.TopicModel(random.gamma(0.3, 50, (3, 40)) + 0.1, np.full(3, 1 / 3)).word_factors()
    texts = [random.integers(0, 40, n).tolist() for n in random.integers(0, 30, 500)]
    prior = np.array([0.2, 0.3, 0.5])

    def counts(chosen):
        result = {}
        for rows, words, often in topic_model._padded(pa.array([texts[n] for n in chosen], pa.list_(pa.int32())), 40):
            result |= {chosen[row]: found for row, found in zip(rows, topic_model._topic_counts(factors, prior, words, often))}
        return result

    together, few = counts(range(500)), counts(range(3, 500, 7))
    assert set(together) == {n for n, text in enumerate(texts) if text}
    assert all((found == together[n]).all() for n, found in few.items())
    for n in list(few)[::7]:
        plain = prior + len(texts[n]) / 3
        for _ in range(1000):
            share = topic_model._exp_digamma(plain)
            plain = prior + sum(share * factors[:, word] / (share @ factors[:, word]) for word in texts[n])
        assert abs(together[n].sum() - prior.sum() - len(texts[n])) < 1e-3 and np.abs(together[n] - plain).max() < 0.05
