"""Ingest jobs set aside the rows that they find fault with, raw text included."""

import glob
import os

from pyspark.sql import functions as F

from ratingscope.plans import catalog, reviews
from ratingscope.session import scratch_root
from ratingscope.sources.tables import read_table


def _table_of_last_run(spark, job: str, name: str):
    runs = glob.glob(os.path.join(scratch_root(spark).removeprefix("file:"), "ratingscope", f"{job}-*"))
    return spark.read.parquet(os.path.join(max(runs, key=os.path.getmtime), name))


def test_faulty_reviews_are_set_aside_with_their_raw_text(spark, scratch):
    # Made up for this test: one sound review and three with a malformed field each.
    rows = [
        ("good", "a", "[1, 2]", 5.0, "01 2, 2013"),
        ("votes", "a", "[1, two]", 5.0, "01 2, 2013"),
        ("rating", "a", "[1, 2]", float("nan"), "01 2, 2013"),
        ("date", "a", "[1, 2]", 5.0, "someday"),
    ]
    schema = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "reviews").schema
    given = spark.createDataFrame(rows, "reviewerID string, asin string, helpful string, overall double, reviewTime string")
    columns = [
        (F.col(field.name) if field.name in given.columns else F.lit(None)).cast(field.dataType).alias(field.name) for field in schema
    ]
    given.select(*columns).write.parquet(f"{scratch}/reviews.parquet")
    assert reviews.run_review_ingest_validation(spark, scratch).count() == 4
    aside = {row["reviewerID"]: row for row in _table_of_last_run(spark, "review_ingest_validation", "quarantine").collect()}
    assert set(aside) == {"votes", "rating", "date"}
    assert aside["votes"]["raw_helpful"] == "[1, two]"
    assert aside["date"]["raw_reviewTime"] == "someday"


def test_feed_rows_with_bad_cells_are_set_aside(spark, odd):
    typed = catalog.run_catalog_feed_ingest(spark, odd)
    aside = _table_of_last_run(spark, "catalog_feed_ingest", "quarantine")
    bad = typed.where(F.size("bad_columns") > 0).select("asin", "bad_columns")
    assert sorted(map(tuple, aside.select("asin", "bad_columns").collect())) == sorted(map(tuple, bad.collect()))
