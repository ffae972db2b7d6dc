"""Bursts of reviews and products that come late: batches, restarts and order change nothing."""

import os
import random

import pytest
from compare import assert_same_rows, duckdb_rows
from conftest import tables_dir
from test_streaming import _release, _stage

from ratingscope.sources.tables import PRODUCT_FEED_SCHEMA, REVIEWS_SCHEMA, read_table
from ratingscope.streaming import arrivals, bursts, jobs

DAY = 86_400


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_bursts_of_a_restarted_stream_match_reference_sql(spark, scratch, tables):
    data_dir = tables_dir(tables)
    paths, live = _stage(f"{data_dir}/reviews.parquet", scratch, 4)
    out = jobs.StreamPaths(os.path.join(scratch, "out"))
    _release(paths, live, 2)
    bursts.stream_review_bursts(spark, jobs.StreamSource(live), out, max_files_per_trigger=1, buckets=4)
    _release(paths, live, 4)
    result = bursts.stream_review_bursts(spark, jobs.StreamSource(live), out, max_files_per_trigger=2, buckets=4)
    columns, expected = duckdb_rows(data_dir, bursts.REVIEW_BURSTS_SQL)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def _reviews(spark, rows):
    """Made-up reviews ``(reviewer, product, rating, day)``."""
    full = [(r, p, None, None, None, rating, None, None if day is None else day * DAY, None) for r, p, rating, day in rows]
    return spark.createDataFrame(full, REVIEWS_SCHEMA)


def test_a_late_review_joins_two_bursts(spark, scratch):
    days = lambda out: sorted((row["first_time"] // DAY, row["last_time"] // DAY, row["n_reviews"], row["n_reviewers"], row["mean_rating"]) for row in out.collect())
    source, out = jobs.StreamSource(f"{scratch}/live"), jobs.StreamPaths(f"{scratch}/out")
    first = [("a", "p", 5.0, 0), ("a", "p", 1.0, 7), ("b", "p", None, 15), ("c", "p", float("nan"), 15), ("d", None, 1.0, 3), ("d", "p", 1.0, None)]
    _reviews(spark, first).coalesce(1).write.parquet(f"{scratch}/live")
    assert days(bursts.stream_review_bursts(spark, source, out)) == [(0, 7, 2, 1, 3.0), (15, 15, 2, 2, None)]
    _reviews(spark, [("b", "p", 3.0, 8)]).coalesce(1).write.mode("append").parquet(f"{scratch}/live")
    assert days(bursts.stream_review_bursts(spark, source, out)) == [(0, 15, 5, 3, 3.0)]


@pytest.mark.parametrize("ahead", ["reviews", "products"])
def test_reviews_meet_their_products_in_any_order(spark, scratch, ahead):
    data_dir = tables_dir("odd")
    for name in ("reviews", "product_feed"):
        os.makedirs(f"{scratch}/{name}")
    (reviews, live), (feed, feed_live) = (_stage(f"{data_dir}/{name}.parquet", f"{scratch}/{name}", 3) for name in ("reviews", "product_feed"))
    out, sources = jobs.StreamPaths(f"{scratch}/out"), (jobs.StreamSource(live), jobs.StreamSource(feed_live))
    _release(reviews, live, 3 if ahead == "reviews" else 1)
    _release(feed, feed_live, 3 if ahead == "products" else 1)
    so_far = arrivals.stream_reviews_with_products(spark, *sources, out, max_files_per_trigger=1)
    assert so_far.where("status = 'expired'").count() == 0 < so_far.count()
    _release(reviews, live, 3)
    _release(feed, feed_live, 3)
    for _ in range(2):  # asking again changes nothing
        result = arrivals.stream_reviews_with_products(spark, *sources, out, max_files_per_trigger=1, ended=True)
        columns, expected = duckdb_rows(data_dir, arrivals.REVIEW_PRODUCT_STREAM_JOIN_SQL)
        assert result.columns == columns
        assert_same_rows(result.collect(), expected)


def test_a_repeated_batch_replaces_itself(spark, scratch):
    """The last batch's commit is lost, as after a crash, so it runs again."""
    rng = random.Random(1)
    _reviews(spark, [(f"r{n}", rng.choice(["p", "q", "gone"]), 1.0, n) for n in range(30)]).coalesce(1).write.parquet(f"{scratch}/reviews")
    feed = [(asin, asin, 1.0, None, None, None, None) for asin in ("p", "q", "p")]
    spark.createDataFrame(feed, PRODUCT_FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed")
    out, sources = jobs.StreamPaths(f"{scratch}/out"), (jobs.StreamSource(f"{scratch}/reviews"), jobs.StreamSource(f"{scratch}/feed"))
    arrivals.stream_reviews_with_products(spark, *sources, out)
    commits = sorted(name for name in os.listdir(f"{out.checkpoint}/commits") if name.isdigit())
    for name in (commits[-1], f".{commits[-1]}.crc"):
        os.remove(f"{out.checkpoint}/commits/{name}")
    result = arrivals.stream_reviews_with_products(spark, *sources, out, ended=True)
    assert sorted(row["reviewerID"] for row in result.collect()) == sorted(f"r{n}" for n in range(30))


def test_streams_set_bad_rows_aside(spark, odd, scratch):
    """The quarantine tables of the streamed feed and the dangling-review monitor."""
    feed_out, review_out = jobs.StreamPaths(f"{scratch}/feed"), jobs.StreamPaths(f"{scratch}/reviews")
    typed = jobs.stream_catalog_feed(spark, jobs.table_source(odd, "product_feed"), feed_out)
    aside = spark.read.parquet(feed_out.table("quarantine"))
    bad = typed.where("size(bad_columns) > 0")
    assert {row["asin"] for row in aside.collect()} == {row["asin"] for row in bad.collect()} and {"raw_related", "raw_salesRank"} <= set(aside.columns)
    products = read_table(spark, odd, "products")
    jobs.stream_dangling_reviews(spark, jobs.table_source(odd, "reviews"), products, review_out)
    aside, linked = (spark.read.parquet(review_out.table(name)) for name in ("quarantine", "linked"))
    catalog = {row["asin"] for row in products.select("asin").collect()}
    assert not {row["asin"] for row in aside.collect()} & catalog and {row["asin"] for row in linked.collect()} <= catalog
    assert aside.count() + linked.count() == read_table(spark, odd, "reviews").count()
