"""Jobs that save reports leave one JSON document in their run folder."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ratingscope.plans import activity, audit, catalog, encoding, linkage, ratings, reviews, text
from ratingscope.session import scratch_root
from ratingscope.sources.tables import REVIEWS_SCHEMA, read_table


def _latest_report(spark, label: str, name: str) -> dict:
    runs = sorted(glob.glob(os.path.join(scratch_root(spark).removeprefix("file:"), "ratingscope", f"{label}-*")), key=os.path.getmtime)
    parts = glob.glob(os.path.join(runs[-1], name, "part-*"))
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    assert len(lines) == 1
    return json.loads(lines[0])


@pytest.mark.parametrize(
    "job,label,name,keys",
    [
        (reviews.run_reviewer_summary, "reviewer_summary", "report.json",
         {"number_products_rated", "avg_ratings", "reviewing_since", "helpful_votes", "total_votes"}),
        (audit.run_catalog_audit, "catalog_audit", "report.json", {"q1", "q2", "q3", "q4", "q5", "q6", "q7"}),
        (linkage.run_product_rating_stats, "product_rating_stats", "report.json",
         {"count_total", "mean_meanRating", "variance_meanRating", "numNulls_meanRating",
          "mean_countRating", "variance_countRating", "numNulls_countRating"}),
        (catalog.run_category_rank_stats, "category_rank_stats", "report.json",
         {"count_total", "mean_bestSalesRank", "variance_bestSalesRank", "numNulls_category",
          "countDistinct_category", "numNulls_bestSalesCategory", "countDistinct_bestSalesCategory"}),
    ],
    ids=lambda v: v if isinstance(v, str) else None,
)
def test_job_saves_its_report(spark, sf001, job, label, name, keys):
    result = job(spark, sf001).collect()
    doc = _latest_report(spark, label, name)
    assert set(doc) == keys
    if label == "reviewer_summary":
        assert set(doc["avg_ratings"]) == {"count", "mean", "std", "min", "25%", "50%", "75%", "max"}
        assert {(r["measure"], r["statistic"]) for r in result} == {(m, s) for m in doc for s in doc[m]}


@pytest.mark.parametrize(
    "job,label",
    [
        (linkage.run_also_viewed_stats, "also_viewed_stats"),
        (catalog.run_imputation_stats, "imputation_stats"),
        (ratings.run_forest_test_rmse, "forest_test_rmse"),
        (ratings.run_tree_tuning_report, "tree_tuning_report"),
        (encoding.run_category_encoding_stats, "category_encoding_stats"),
    ],
    ids=lambda v: v if isinstance(v, str) else None,
)
def test_saved_report_is_the_returned_row(spark, sf001, job, label):
    (row,) = job(spark, sf001).collect()
    assert _latest_report(spark, label, "report.json") == row.asDict()


def test_title_synonyms_saves_what_it_returns(spark, sf001):
    common = text.run_title_tokens(spark, sf001).selectExpr("explode(tokens) AS word").groupBy("word").count()
    words = [row["word"] for row in common.where("word <> ''").orderBy(F.desc("count"), "word").limit(2).collect()]
    rows = text.title_synonyms(spark, sf001, queries=words, min_count=2).collect()
    record = _latest_report(spark, "title_synonyms", "record.json")
    assert set(record) == {"count_total", "size_vocabulary", "word_0_synonyms", "word_1_synonyms"}
    assert {(row["count_total"], row["size_vocabulary"]) for row in rows} == {(record["count_total"], record["size_vocabulary"])}
    for number, query in enumerate(words):
        returned = sorted((row["rank"], row["word"], row["similarity"]) for row in rows if row["query"] == query)
        assert len(returned) == 10 and [tuple(pair.values()) for pair in record[f"word_{number}_synonyms"]] == [pair[1:] for pair in returned]


def test_reviews_with_a_text_in_another_column_are_no_copies(spark):
    rows = [("r", "p", None, None, "good", 5.0, None, 0, None), ("r", "p", None, None, None, 5.0, "good", 0, None)] + [("r", "q", None, None, "x", 1.0, "x", 0, None)] * 2
    found = activity.repeat_reviews(spark.createDataFrame(rows, REVIEWS_SCHEMA)).collect()
    assert {row["asin"]: (row["n_rows"], row["n_distinct_rows"]) for row in found} == {"p": (2, 2), "q": (2, 1)}
