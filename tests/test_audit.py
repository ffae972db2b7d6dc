"""The seven-question audit on a small made-up review set and catalog feed."""

import pytest

from ratingscope.plans.audit import catalog_audit

REVIEWS = [
    ("u1", "A", None, "[1, 2]", None, 5.0, None, None, "09 13, 2009"),
    ("u1", "B", None, "[0, 0]", None, 3.0, None, None, "01 2, 2011"),
    ("u2", "A", None, "[3, 4]", None, 4.0, None, None, None),
    ("u2", None, None, "[1, 1]", None, 2.0, None, None, "05 5, 2012"),
    ("u3", "C", None, "[0, 1]", None, None, None, None, "12 31, 2013"),
    ("u4", "Z", None, "[2, 2]", None, 1.0, None, None, "07 4, 2010"),
]
FEED = [
    ("A", "Red  Piano", 10.0, None, "[['Music', 'Keys']]", "{'Music': 7}", "{'also_viewed': ['B', 'B', 'C', 'D', 'Z']}"),
    ("B", None, 20.0, None, "[[''], ['Toys']]", "{'Toys': 9, 'Home': 2}", "{'also_viewed': []}"),
    ("C", "", None, None, None, "{}", "{'also_bought': ['Y']}"),
    ("D", "unknown", 50.0, None, "[[]]", None, None),
    ("E", "rice", 100.0, None, "[['Food']]", "{'Food': 4}", "{'also_viewed': ['Z']}"),
]
REVIEW_SCHEMA = (
    "reviewerID string, asin string, reviewerName string, helpful string, reviewText string, "
    "overall double, summary string, unixReviewTime bigint, reviewTime string"
)
FEED_SCHEMA = "asin string, title string, price double, brand string, categories string, salesRank string, related string"


@pytest.mark.parametrize("categorised_only", [True, False])
def test_audit_answers(spark, categorised_only):
    reviews = spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)
    feed = spark.createDataFrame(FEED, FEED_SCHEMA)
    got = {(r["question"], r["item"]): r["value"] for r in catalog_audit(reviews, feed, categorised_only).collect()}
    assert got[("q1", "asin")] == 16.67 and got[("q1", "helpful")] == 0.0 and got[("q1", "reviewerName")] == 100.0
    assert got[("q2", "price")] == 20.0 and got[("q2", "brand")] == 100.0 and got[("q2", "categories")] == 20.0
    assert got[("q3", "price_overall")] == -0.87
    assert (got[("q4", "max")], got[("q4", "mean")], got[("q4", "median")], got[("q4", "min")]) == (100.0, 45.0, 35.0, 10.0)
    assert got[("q4", "std")] == 40.41
    q5 = {k[1]: v for k, v in got.items() if k[0] == "q5"}
    assert q5 == {"Music": 1.0, "Food": 1.0}
    assert got[("q6", "any")] == 1.0 and got[("q7", "any")] == 1.0


def test_flags_tell_dangling_ids_from_linked_ones(spark):
    """Every id is in the feed, but C has no categories: only the categorised mode finds dangling ids."""
    reviews = spark.createDataFrame([row for row in REVIEWS if row[1] in ("A", "B", "C")], REVIEW_SCHEMA)
    feed = spark.createDataFrame(
        [
            ("A", None, 1.0, None, "[['Music']]", None, "{'also_viewed': ['B', 'C']}"),
            ("B", None, 2.0, None, "[['Toys']]", None, None),
            ("C", None, 3.0, None, None, None, None),
        ],
        FEED_SCHEMA,
    )

    def flags(reviews, feed, categorised_only):
        rows = catalog_audit(reviews, feed, categorised_only).where("question IN ('q6', 'q7')").collect()
        return {r["question"]: r["value"] for r in rows}

    assert flags(reviews, feed, True) == {"q6": 1.0, "q7": 1.0}
    assert flags(reviews, feed, False) == {"q6": 0.0, "q7": 0.0}
    assert flags(reviews.where("asin <> 'C'"), feed, True) == {"q6": 0.0, "q7": 1.0}


def test_audit_document_shape(spark, scratch):
    import json
    import os

    from ratingscope.plans.audit import audit_document
    from ratingscope.sources.sinks import write_json_document

    rows = catalog_audit(spark.createDataFrame(REVIEWS, REVIEW_SCHEMA), spark.createDataFrame(FEED, FEED_SCHEMA))
    out = os.path.join(scratch, "audit.json")
    write_json_document(audit_document(rows), "report", out)
    doc = json.loads("".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-")))
    assert list(doc) == ["q1", "q2", "q3", "q4", "q5", "q6", "q7"]
    assert doc["q3"] == -0.87 and doc["q6"] == 1.0 and doc["q7"] == 1.0
    assert doc["q4"] == {"max": 100.0, "mean": 45.0, "median": 35.0, "min": 10.0, "std": 40.41}
    assert doc["q5"] == {"Music": 1.0, "Food": 1.0}
