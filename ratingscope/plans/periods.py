"""Distinct reviewers over any period, from stored monthly summaries.

Distinct counts can't be added up, but sketches of them can be merged. So every month's
reviewers are kept as one sketch of at most 16 KB (HyperLogLog), and longer periods come from
merging months. The reviews are read once, when their month is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.session import new_run_dir
from ratingscope.sources.sinks import write_table
from ratingscope.sources.tables import read_table

#: 2^14 registers: a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_reviewers(reviews: DataFrame) -> DataFrame:
    """``(month, reviewers)``: a sketch of each UTC month's distinct reviewers."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    dated = reviews.where("unixReviewTime IS NOT NULL").select(F.trunc(day, "month").alias("month"), "reviewerID")
    return dated.groupBy("month").agg(F.hll_sketch_agg("reviewerID", F.lit(SKETCH_BITS)).alias("reviewers"))


def active_reviewers_by_period(monthly: DataFrame) -> DataFrame:
    """Distinct reviewers per month, over twelve months and to date, from :func:`monthly_reviewers`.

    Months without reviews have a row, too. The windows run over one row per month.
    """
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    in_order = Window.orderBy("month")
    year, to_date = in_order.rowsBetween(-11, 0), in_order.rowsBetween(Window.unboundedPreceding, 0)
    merged = lambda period: F.hll_sketch_estimate(F.hll_union_agg("reviewers").over(period))
    number = lambda estimate, name: F.coalesce(estimate, F.lit(0)).cast("double").alias(name)
    return months.join(monthly, "month", "left").select(
        "month",
        number(F.hll_sketch_estimate("reviewers"), "n_reviewers"),
        number(merged(year), "n_reviewers_12_months"),
        number(merged(to_date), "n_reviewers_to_date"),
    )


def run_active_reviewers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly summaries and count every period from them."""
    stored = f"{new_run_dir(spark, 'active_reviewers_by_period')}/monthly"
    write_table(monthly_reviewers(read_table(spark, data_dir, "reviews")), stored)
    return active_reviewers_by_period(spark.read.parquet(stored))
