"""Physical-plan properties that matter at scale."""

import re
from ratingscope.plans import linkage, reviews
from ratingscope.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_jobs_stay_in_the_jvm(spark, sf001):
    r, p = read_table(spark, sf001, "reviews"), read_table(spark, sf001, "products")
    for df in (reviews.reviewer_rollup(r), linkage.product_rating_table(r, p), linkage.dangling_counts(r, p),
               linkage.price_rating_correlation(r, p), linkage.also_viewed_price_table(p)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_product_rating_table_joins_once_after_aggregating(spark, sf001):
    r, p = read_table(spark, sf001, "reviews"), read_table(spark, sf001, "products")
    plan = linkage.product_rating_table(r, p)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("Aggregate") == 1


def test_rollup_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reviews.reviewer_rollup(read_table(spark, sf001, "reviews")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else ""
    assert "reviewText" not in plan and "reviewerName" not in plan, schema


def test_skew_join_salts_hot_keys_and_keeps_results(spark):
    import random

    from ratingscope.operators.joins import hot_keys, skew_join

    rnd = random.Random(5)
    big = spark.createDataFrame(
        [("hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 300)}", i) for i in range(6000)] + [(None, -1), ("zz", -2)],
        "k string, v int",
    )
    small = spark.createDataFrame([(f"k{i}", i) for i in range(0, 300, 2)] + [("hot", 999)], "k string, w int")
    hot = {r["k"]: r["salts"] for r in hot_keys(big, "k", 0.05).collect()}
    assert set(hot) == {"hot"} and hot["hot"] >= 8
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = sorted(map(tuple, skew_join(big, small, "k", how, 0.05).collect()), key=repr)
        want = sorted(map(tuple, big.join(small, "k", how).collect()), key=repr)
        assert got == want, how


def test_skew_join_with_map_columns(spark):
    from ratingscope.operators.joins import skew_join

    big = spark.createDataFrame([("hot", {"a": 1}, i) for i in range(50)] + [("k1", None, 1)], "k string, m map<string,int>, v int")
    small = spark.createDataFrame([("hot", 1), ("k1", 2)], "k string, w int")
    assert skew_join(big, small, "k", "inner", 0.05).count() == 51


def _scans_of(df, table: str) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(1 for line in plan.splitlines() if "Scan parquet" in line and f"{table}.parquet" in line)


def test_salted_joins_broadcast_only_the_hot_key_list(spark, sf001):
    r, p = read_table(spark, sf001, "reviews"), read_table(spark, sf001, "products")
    plan = linkage.review_price_pairs(r, p)._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan and "broadcast" in plan.lower()


def test_audit_reads_reviews_in_one_pass(spark, sf001):
    from ratingscope.plans.audit import review_profile_by_asin

    profile = review_profile_by_asin(read_table(spark, sf001, "reviews"))
    # the profile is stored once; everything downstream reads the stored copy
    assert _scans_of(profile, "reviews") == 0


def test_correlation_reads_inputs_only_while_storing_key_moments(spark, sf001):
    r, p = read_table(spark, sf001, "reviews"), read_table(spark, sf001, "products")
    df = linkage.price_rating_correlation(r, p)
    assert _scans_of(df, "reviews") == 0 and _scans_of(df, "products") == 0


def test_exact_quartiles_scan_twice_and_use_no_whole_column_buffer(spark, sf001, monkeypatch):
    from ratingscope.operators import quantiles
    from ratingscope.operators.profiling import describe, summary_stats

    def plan_of(df):
        return df._jdf.queryExecution().optimizedPlan().toString().lower()

    def scans(plan):
        return len(re.findall(r"relation \[[^\n]*overall#", plan))

    stored = []
    write_table = quantiles.write_table
    monkeypatch.setattr(quantiles, "write_table", lambda df, path: (stored.append(plan_of(df)), write_table(df, path)))
    r = read_table(spark, sf001, "reviews")
    for job in (lambda: describe(reviews.parse_review_fields(r), ["overall", "review_year"]), lambda: summary_stats(r, "overall")):
        stored.clear()
        result = plan_of(job())
        assert "percentile_approx" in stored[0]
        assert [scans(plan) for plan in (*stored, result)] == [1, 1, 0]
        for plan in (*stored, result):
            assert "percentile(" not in plan and "median(" not in plan
