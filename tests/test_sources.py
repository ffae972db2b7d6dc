"""CSV readers and report sinks, by exact round trips through a fresh folder."""

import json
import os

from pyspark.sql import types as T

from ratingscope.sources.csv import NA_TOKENS, read_catalog_csv, read_csv_declared, read_csv_inferred
from ratingscope.sources.tables import PRODUCT_FEED_SCHEMA
from ratingscope.sources.sinks import nested_object, write_json_document

# Made-up export: quoted commas, doubled quotes, a line break, backslashes, leading zeros.
CSV_TEXT = (
    'asin,title,price,brand,categories,salesRank,related\n'
    '0000000147,"Red, ""big"" piano",12.5,,"[[\'Caf\\xe9\', ""Kids\' Sets""]]",{\'Books\': 3},\n'
    'B0CGVU2SK5,"two\nlines",NaN,acme,,,"{\'also_viewed\': [\'0000000147\']}"\n'
)


def test_catalog_csv_pins_text_columns(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    df = read_catalog_csv(spark, path)
    assert [f.dataType for f in df.schema.fields] == [
        T.StringType(), T.StringType(), T.DoubleType(), T.StringType(), T.StringType(), T.StringType(), T.StringType()
    ]
    rows = df.collect()
    assert rows[0]["asin"] == "0000000147" and rows[0]["title"] == 'Red, "big" piano'
    assert rows[0]["categories"] == "[['Caf\\xe9', \"Kids' Sets\"]]"
    assert rows[1]["title"] == "two\nlines" and rows[1]["brand"] == "acme" and rows[1]["categories"] is None


def test_na_tokens_read_as_null_and_columns_retype(spark, scratch):
    path = os.path.join(scratch, "na.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,score,votes,note\n0012,N/A,3,NA\n0013,4.5,NULL,ok\n0014,2,n/a,\n")
    plain = read_csv_inferred(spark, path)
    assert dict(plain.dtypes)["score"] == "string"
    df = read_csv_inferred(spark, path, na_tokens=NA_TOKENS)
    assert dict(df.dtypes) == {"id": "int", "score": "double", "votes": "bigint", "note": "string"}
    rows = df.orderBy("id").collect()
    assert [r["score"] for r in rows] == [None, 4.5, 2.0] and [r["votes"] for r in rows] == [3, None, None]
    assert [r["note"] for r in rows] == [None, "ok", None]


def test_declared_schema_csv(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    df = read_csv_declared(spark, path, PRODUCT_FEED_SCHEMA)
    assert df.dtypes[2] == ("price", "double")
    assert [r["asin"] for r in df.collect()] == ["0000000147", "B0CGVU2SK5"]


def test_inferred_csv_types(spark, scratch):
    path = os.path.join(scratch, "r.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("reviewerID,overall,unixReviewTime\nA1,5.0,928281600\nA2,NaN,\n")
    df = read_csv_inferred(spark, path)
    assert df.dtypes == [("reviewerID", "string"), ("overall", "double"), ("unixReviewTime", "int")]


def test_nested_json_keeps_nulls(spark, scratch):
    rows = spark.createDataFrame([("m", "std", None), ("m", "mean", 1.5)], "measure string, statistic string, value double")
    out = os.path.join(scratch, "report.json")
    write_json_document(nested_object(rows, "measure", "statistic", "value"), "object", out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-"))
    assert json.loads(text) == {"m": {"std": None, "mean": 1.5}}


def test_command_line_runs_a_job(spark, scratch):
    from conftest import tables_dir

    from ratingscope.__main__ import available_jobs, main

    assert "reviews.run_reviewer_rollup" in available_jobs()
    out = os.path.join(scratch, "rollup")
    assert main(["reviews.run_reviewer_rollup", tables_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["no.such_job", "x", "y"]) == 2
