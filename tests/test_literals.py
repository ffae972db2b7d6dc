"""Python-literal catalog cells: valid shapes, dirty cells and the quarantine flag.

The cells below are made up for the test.
"""

from pyspark.sql import functions as F

from ratingscope.functions import literals as L
from ratingscope.plans.catalog import type_catalog_feed


def test_category_paths_shapes():
    assert L.category_paths("[['Books', 'Novels'], ('Caf\\xe9',)]") == ([["Books", "Novels"], ["Café"]], "ok")
    assert L.category_paths('[["Kids\' Sets"],]') == ([["Kids' Sets"]], "ok")
    assert L.category_paths("[['a', None]]") == ([["a", None]], "loose")
    assert L.category_paths("[['a'], None]") == ([["a"], None], "loose")
    assert L.category_paths("[['a'") == (None, "bad")
    assert L.category_paths("NaN") == (None, "bad")
    assert L.category_paths("") == (None, "bad")
    assert L.category_paths("['a']") == (None, "bad")
    assert L.category_paths(None) == (None, None)


def test_sales_ranks_and_related_shapes():
    assert L.sales_ranks("{u'Books': 3, 'Toys': 9,}") == ([{"key": "Books", "value": 3}, {"key": "Toys", "value": 9}], "ok")
    assert L.sales_ranks("{'a': 1.5}") == (None, "bad")
    assert L.sales_ranks("{'a': True}") == (None, "bad")
    assert L.sales_ranks("{'a': None}")[1] == "loose"
    assert L.related_lists("{'also_viewed': ('B1', 'B1')}") == ([{"key": "also_viewed", "value": ["B1", "B1"]}], "ok")
    assert L.related_lists("{'also_viewed': ['B1', None]}")[1] == "loose"
    assert L.related_lists("{'x': 'B1'}") == (None, "bad")
    assert L.related_lists("{'x': None, 'y': ['B']}") == ([{"key": "x", "value": None}, {"key": "y", "value": ["B"]}], "loose")


def test_type_catalog_feed_quarantines_bad_cells_and_collapses_copies(spark):
    feed = spark.createDataFrame(
        [
            ("A", "t", 1.0, None, "[['Books']]", "{'Books': 3}", "{'also_viewed': ['B']}"),
            ("A", "t", 1.0, None, "[['Books']]", "{'Books': 3}", "{'also_viewed': ['B']}"),
            ("B", None, float("nan"), "x", "[['Toys'", "NaN", None),
            ("C", "", None, None, None, "{}", "{'also_bought': ['A', None]}"),
        ],
        "asin string, title string, price double, brand string, categories string, salesRank string, related string",
    )
    rows = {r["asin"]: r for r in type_catalog_feed(feed).collect()}
    assert sorted(rows) == ["A", "B", "C"]
    assert rows["A"]["categories"] == [["Books"]] and rows["A"]["salesRank"] == {"Books": 3}
    assert rows["A"]["bad_columns"] == []
    assert rows["B"]["categories"] is None and rows["B"]["salesRank"] is None and rows["B"]["related"] is None
    assert rows["B"]["bad_columns"] == ["categories", "salesRank"]
    assert rows["C"]["salesRank"] == {} and rows["C"]["related"] is None
    assert rows["C"]["bad_columns"] == ["related"]


def test_parser_runs_in_one_python_stage(spark):
    feed = spark.createDataFrame([("[[]]", "{}", "{}")], "c string, s string, r string")
    df = feed.select(L.parse_category_paths(F.col("c")), L.parse_sales_ranks(F.col("s")), L.parse_related_lists(F.col("r")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


# Made-up edge cells: repeated keys, odd spacing, leading zeros, long ints, escapes,
# trailing commas, a leading newline, a colon inside a list element.
EDGE_CELLS = [
    ("[['a', 'b'], []]", "{'a': 1, 'a': 2}", "{'x': ['A'], 'x': ['B']}"),
    ("  [ [ 'a' ,\n 'b' ] ]\n", "{ 'a' : -0 }", "{}"),
    ("[['a'],]", "{'a': 007}", "{'x': ['A', 'B',]}"),
    ("\n[['a']]", "{'a': 1234567890}", "{'x': [\"B's\"]}"),
    ('[["x\\\\y"]]', "{'a':1}", '{"k":[]}'),
    ("[['é', \"z\"]]", "{'b': 2, \"a\": 3}", "{'also_viewed': [':x', 'B'], ':x': []}"),
]


def test_jvm_fast_path_equals_python_parsing(spark, odd):
    from ratingscope.sources.tables import read_table

    feed = read_table(spark, odd, "product_feed").select("categories", "salesRank", "related")
    feed = feed.unionByName(spark.createDataFrame(EDGE_CELLS, feed.schema))
    fast = feed.select(
        L.parse_category_paths(F.col("categories")),
        L.parse_sales_ranks(F.col("salesRank")),
        L.parse_related_lists(F.col("related")),
    ).collect()
    slow = feed.select(
        L._parse_category_paths(F.col("categories")),
        L._entries_to_map(L._parse_sales_ranks(F.col("salesRank"))),
        L._entries_to_map(L._parse_related_lists(F.col("related"))),
    ).collect()
    assert [tuple(r) for r in fast] == [tuple(r) for r in slow]


def test_long_lists_and_surrogates(spark):
    """Cells are made up for the test."""
    ids = [f"B{n:09d}" for n in range(50_000)]
    high, low = "\\u" + "d83d", "\\u" + "de00"
    cells = [str({"also_viewed": ids}), f"{{'also_viewed': ['{high}{low}']}}", f"{{'also_viewed': ['{high}']}}"]
    rows = spark.createDataFrame([(n, cell) for n, cell in enumerate(cells)], "n int, cell string")
    found = rows.select("n", L.parse_related_lists(F.col("cell")).alias("p")).orderBy("n").collect()
    assert found[0]["p"]["value"] == {"also_viewed": ids}
    assert found[1]["p"]["value"] == {"also_viewed": ["\U0001f600"]}
    assert found[2]["p"]["value"] is None and found[2]["p"]["status"] == "bad"
    path = spark.createDataFrame([(str([["Books"] * 5_000] * 3),)], "cell string")
    assert len(path.select(L.parse_category_paths(F.col("cell"))["value"].alias("v")).first()["v"][2]) == 5_000
