"""Typing of raw review fields and nested catalog columns on small hand-made rows."""

from pyspark.sql import functions as F

from ratingscope.functions.columns import first_category, space_tokens, vote_pair, year_from_suffix


def test_vote_pair_parses_only_whole_numbers(spark):
    rows = [("[2, 3]",), ("[2,3]",), ("[]",), ("[2, n/a]",), ("[2, 3, 0]",), (None,), ("[[4, 5]]",), ("[ 7 ,8 ]",)]
    df = spark.createDataFrame(rows, "helpful string")
    h, t = vote_pair(F.col("helpful"))
    got = [tuple(r) for r in df.select(h, t).collect()]
    assert got == [(2, 3), (2, 3), (None, None), (2, None), (2, None), (None, None), (4, 5), (7, 8)]


def test_year_from_suffix(spark):
    rows = [("09 13, 2009",), ("2014-07-23",), (None,), ("01 2, 2011",), ("abc",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(year_from_suffix(F.col("t"))).collect()]
    assert got == [2009.0, None, None, 2011.0, None]


def test_first_category_reads_only_the_first_path(spark):
    rows = [([["Music", "Keys"]],), ([[""], ["Toys"]],), (None,), ([[]],), ([],), ([["Food"]],)]
    df = spark.createDataFrame(rows, "c array<array<string>>")
    got = [r[0] for r in df.select(first_category(F.col("c"))).collect()]
    assert got == ["Music", None, None, None, None, "Food"]


def test_title_tokens_keep_empty_tokens_and_punctuation(spark):
    df = spark.createDataFrame([(" Red  Piano, X ",)], "t string")
    assert df.select(space_tokens(F.col("t"))).first()[0] == ["", "red", "", "piano,", "x", ""]


def test_title_category_processing_matches_processed_table(spark, sf001):
    from ratingscope.plans.catalog import title_category_processing
    from ratingscope.sources.tables import read_table

    mine = {r["asin"]: (r["title"], r["category"]) for r in title_category_processing(read_table(spark, sf001, "products")).collect()}
    given = {r["asin"]: (r["title"], r["category"]) for r in read_table(spark, sf001, "product_text").collect()}
    assert set(mine) == set(given)
    assert all(mine[a][1] == given[a][1] for a in given)
    same = sum(mine[a][0] == given[a][0] for a in given)
    assert same >= 0.95 * len(given)


def test_empty_inputs_give_null_statistics(spark):
    from ratingscope.operators.profiling import missing_percent, summary_stats

    empty = spark.createDataFrame([], "asin string, price double")
    assert {r["column_name"]: r["percent_missing"] for r in missing_percent(empty).collect()} == {"asin": None, "price": None}
    row = summary_stats(empty, "price").first()
    assert row["n"] == 0 and all(row[c] is None for c in ("max", "mean", "median", "min", "std"))
    only_nan = spark.createDataFrame([("a", float("nan")), ("b", None)], "asin string, price double")
    assert summary_stats(only_nan, "price").first()["n"] == 0
