"""Streaming jobs read several batches, survive a restart, and end equal to the batch jobs."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows

from ratingscope.plans.catalog import type_catalog_feed
from ratingscope.plans.linkage import dangling_reviews
from ratingscope.plans.reviews import reviewer_rollup
from ratingscope.sources.tables import read_table
from ratingscope.streaming import jobs
from ratingscope.streaming.tables import upsert_by_key


def _split(src_file: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in table order; returns their paths."""
    table = pq.read_table(src_file)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _stage(src_file, scratch, parts):
    staged = os.path.join(scratch, "staged")
    live = os.path.join(scratch, "live")
    os.makedirs(staged)
    os.makedirs(live)
    return _split(src_file, staged, parts), live


def _release(paths, live, upto):
    for p in paths[:upto]:
        target = os.path.join(live, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.mark.parametrize("tables,write_mode", [("sf0.01", "upsert"), ("odd", "upsert"), ("odd", "changelog")])
def test_reviewer_rollup_stream_restarts(spark, scratch, tables, write_mode):
    from conftest import tables_dir

    data_dir = tables_dir(tables)
    paths, live = _stage(f"{data_dir}/reviews.parquet", scratch, 5)
    out = jobs.StreamPaths(os.path.join(scratch, "out"))
    source = jobs.StreamSource(live)
    _release(paths, live, 2)
    jobs.stream_reviewer_rollup(spark, source, out, max_files_per_trigger=1, buckets=4, write_mode=write_mode)
    _release(paths, live, 5)
    result = jobs.stream_reviewer_rollup(spark, source, out, max_files_per_trigger=2, buckets=4, write_mode=write_mode)
    expected = reviewer_rollup(read_table(spark, data_dir, "reviews"))
    assert_same_rows(result.select(*expected.columns).collect(), expected.collect())


def test_dangling_monitor_and_quality_stream(spark, scratch, sf001):
    paths, live = _stage(f"{sf001}/reviews.parquet", scratch, 4)
    products = read_table(spark, sf001, "products")
    source = jobs.StreamSource(live)
    q_out = jobs.StreamPaths(os.path.join(scratch, "quarantine"))
    m_out = jobs.StreamPaths(os.path.join(scratch, "quality"))
    _release(paths, live, 1)
    jobs.stream_dangling_reviews(spark, source, products, q_out, max_files_per_trigger=1)
    jobs.stream_review_quality(spark, source, m_out, max_files_per_trigger=1)
    _release(paths, live, 4)
    quarantine = jobs.stream_dangling_reviews(spark, source, products, q_out, max_files_per_trigger=1)
    quality = jobs.stream_review_quality(spark, source, m_out, max_files_per_trigger=1)
    reviews = read_table(spark, sf001, "reviews")
    assert_same_rows(quarantine.collect(), dangling_reviews(reviews, products).collect())
    seen = {r["column_name"]: r["rows_seen"] for r in quality.collect()}
    assert set(seen.values()) == {reviews.count()}


def test_feed_stream_collapses_repeats_across_batches(spark, scratch, odd):
    paths, live = _stage(f"{odd}/product_feed.parquet", scratch, 3)
    out = jobs.StreamPaths(os.path.join(scratch, "feed"))
    source = jobs.StreamSource(live)
    _release(paths, live, 1)
    jobs.stream_catalog_feed(spark, source, out, max_files_per_trigger=1)
    _release(paths, live, 3)
    typed = jobs.stream_catalog_feed(spark, source, out, max_files_per_trigger=1)
    expected = type_catalog_feed(read_table(spark, odd, "product_feed"))
    assert_same_rows(typed.select(*expected.columns).collect(), expected.collect())


def test_product_rating_stream_restarts(spark, scratch, odd):
    paths, live = _stage(f"{odd}/reviews.parquet", scratch, 4)
    out = jobs.StreamPaths(os.path.join(scratch, "ratings"))
    source = jobs.StreamSource(live)
    _release(paths, live, 3)
    jobs.stream_product_ratings(spark, source, out, max_files_per_trigger=1, buckets=3)
    _release(paths, live, 4)
    got = jobs.stream_product_ratings(spark, source, out, max_files_per_trigger=1, buckets=3)
    expected = jobs.product_rating_rollup(read_table(spark, odd, "reviews"))
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_upsert_is_idempotent_and_replaces_by_key(spark, scratch):
    from ratingscope.streaming.tables import latest_by_key, upsert_by_key, write_batch_partition

    table, staging = os.path.join(scratch, "t"), os.path.join(scratch, "s")
    first = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v bigint")
    upsert_by_key(first, table, staging, "k", buckets=2)
    upsert_by_key(first, table, staging, "k", buckets=2)
    upsert_by_key(spark.createDataFrame([("b", 20), ("d", 4)], "k string, v bigint"), table, f"{staging}-next", "k", buckets=2)
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("k", "v").collect())
    assert got == [("a", 1), ("b", 20), ("c", 3), ("d", 4)]

    log = os.path.join(scratch, "log")
    write_batch_partition(first, log, 0)
    write_batch_partition(spark.createDataFrame([("b", 20)], "k string, v bigint"), log, 1)
    write_batch_partition(spark.createDataFrame([("b", 20)], "k string, v bigint"), log, 1)
    current = sorted(tuple(r) for r in latest_by_key(spark, log, "k", "k string, v bigint").collect())
    assert current == [("a", 1), ("b", 20), ("c", 3)]


@pytest.mark.parametrize("parts", [1, 3])
def test_registered_streams_read_files_and_folders(spark, scratch, sf001, parts):
    for name in ("reviews", "product_feed", "products"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        if parts > 1:
            rows.repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
        else:
            shutil.copyfile(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    reviews = read_table(spark, sf001, "reviews")
    rollup = reviewer_rollup(reviews)
    assert_same_rows(jobs.run_reviewer_rollup_incremental(spark, scratch).select(*rollup.columns).collect(), rollup.collect())
    ratings = jobs.product_rating_rollup(reviews)
    assert_same_rows(jobs.run_product_rating_incremental(spark, scratch).select(*ratings.columns).collect(), ratings.collect())
    dangling = dangling_reviews(reviews, read_table(spark, sf001, "products"))
    assert jobs.run_dangling_review_monitor(spark, scratch).count() == dangling.count() > 0
    assert jobs.run_review_quality_monitor(spark, scratch).first()["rows_seen"] == reviews.count()
    feed = read_table(spark, sf001, "product_feed")
    assert jobs.run_catalog_feed_stream_ingest(spark, scratch).count() == feed.select("asin").distinct().count()


def test_upsert_replay_completes_an_interrupted_swap(spark, scratch):
    """The swap removed a bucket and stopped; the replayed batch brings all its keys back."""
    table, staging = f"{scratch}/table", f"{scratch}/staging"
    rows = lambda value, keys: spark.createDataFrame([(key, value) for key in keys], "key string, value int")
    upsert_by_key(rows(1, "abcdef"), table, f"{staging}/0", "key", 2)
    upsert_by_key(rows(2, "a"), table, f"{staging}/1", "key", 2)
    bucket = spark.read.parquet(f"{staging}/1").first()["bucket"]
    os.rename(f"{table}/bucket={bucket}", f"{scratch}/lost")
    upsert_by_key(rows(2, "a"), table, f"{staging}/1", "key", 2)
    found = {row["key"]: row["value"] for row in spark.read.parquet(table).collect()}
    assert found == {"a": 2, **dict.fromkeys("bcdef", 1)}
