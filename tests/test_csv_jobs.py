"""Jobs that start from CSV files give the results of the same rows held as tables."""

import csv

import pytest
from compare import assert_same_rows, duckdb_rows
from pyspark.sql import types as T

from ratingscope.plans.audit import catalog_audit, run_catalog_audit_csv
from ratingscope.plans.reviews import reviewer_rollup, reviewer_summary, run_reviewer_summary_csv
from ratingscope.sources.csv import NA_TOKENS, read_csv_declared, read_csv_pinned
from ratingscope.sources.tables import PRODUCT_FEED_SCHEMA, REVIEWS_SCHEMA


def export(folder, data_dir, table, files):
    """The table's rows dealt over CSV files with a header each; some nulls become tokens.

    Returns the rows as they should read back.
    """
    columns, rows = duckdb_rows(data_dir, f"SELECT * FROM {table}")
    folder.mkdir()
    outs = [open(folder / f"part-{number}.csv", "w", newline="", encoding="utf-8") for number in range(files)]
    writers = [csv.writer(out, lineterminator="\n") for out in outs]
    for writer in writers:
        writer.writerow(columns)
    tokens = ["", "N/A", "NULL", "nan"]
    for at, row in enumerate(rows):
        writers[at % files].writerow([tokens[at % 4] if cell is None else cell for cell in row])
    for out in outs:
        out.close()
    return [tuple(None if str(cell) in NA_TOKENS else cell for cell in row) for row in rows]


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory, odd):
    root = tmp_path_factory.mktemp("csv")
    reviews = export(root / "reviews", odd, "reviews", 3)
    feed = export(root / "feed", odd, "product_feed", 2)
    return root, spark.createDataFrame(reviews, REVIEWS_SCHEMA), spark.createDataFrame(feed, PRODUCT_FEED_SCHEMA)


def test_declared_reader_keeps_rows_and_reads_tokens_as_missing(spark, exported):
    root, reviews, feed = exported
    assert_same_rows(read_csv_declared(spark, f"{root}/reviews", REVIEWS_SCHEMA, NA_TOKENS).collect(), reviews.collect())
    assert_same_rows(read_csv_declared(spark, f"{root}/feed", PRODUCT_FEED_SCHEMA, NA_TOKENS).collect(), feed.collect())


def test_pinned_reader_types_numbers_beside_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text('asin,price,title\n0012,1.5,"x, y"\nN/A,N/A,NULL\n7,2,None of it\n')
    read = read_csv_pinned(spark, str(tmp_path), {"asin": T.StringType()}, na_tokens=NA_TOKENS)
    assert dict(read.dtypes) == {"asin": "string", "price": "double", "title": "string"}
    assert {tuple(row) for row in read.collect()} == {("0012", 1.5, "x, y"), (None, None, None), ("7", 2.0, "None of it")}


def test_reviewer_summary_from_csv(spark, exported):
    root, reviews, _ = exported
    expected = reviewer_summary(reviewer_rollup(reviews)).collect()
    assert_same_rows(run_reviewer_summary_csv(spark, f"{root}/reviews").collect(), expected)


def test_catalog_audit_from_csv(spark, exported):
    root, reviews, feed = exported
    expected = catalog_audit(reviews, feed).collect()
    assert_same_rows(run_catalog_audit_csv(spark, f"{root}/reviews", f"{root}/feed").collect(), expected)
