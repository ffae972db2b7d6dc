"""Where the typed catalog and the raw catalog feed disagree.

Both tables hold one row per product once the feed is typed, so one full join on the product
id finds products that only one of them has, and the columns of the others are compared in
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.plans.catalog import type_catalog_feed
from ratingscope.sources.tables import read_table

COMPARED = ("title", "price", "brand", "categories", "salesRank", "related")


def _comparable(table: DataFrame, name: str) -> Column:
    """The value of a column; maps as their sorted entries, since their order doesn't count."""
    is_map = dict(table.dtypes)[name].startswith("map<")
    return (F.array_sort(F.map_entries(name)) if is_map else F.col(name)).alias(name)


def catalog_feed_reconciliation(products: DataFrame, feed: DataFrame) -> DataFrame:
    """``(asin, column_name, problem)``, one row per disagreement.

    ``problem`` is 'not_in_feed' or 'not_in_products' for a product that one table lacks,
    'bad_cell' where the feed's cell can't be read, else 'different'. Null equals only null,
    NaN only NaN, and the order of lists counts.
    """
    typed = type_catalog_feed(feed)
    ours = products.select("asin", F.struct(*(_comparable(products, name) for name in COMPARED)).alias("ours"))
    theirs = typed.select("asin", F.struct(*(_comparable(typed, name) for name in COMPARED)).alias("theirs"), "bad_columns")

    def problem(name: str) -> Column:
        found = F.when(F.array_contains("bad_columns", name), "bad_cell").when(~F.col(f"ours.{name}").eqNullSafe(F.col(f"theirs.{name}")), "different")
        return F.struct(F.lit(name).alias("column_name"), found.alias("problem"))

    absent = F.when(F.col("theirs").isNull(), "not_in_feed").when(F.col("ours").isNull(), "not_in_products")
    alone = F.array(F.struct(F.lit("asin").alias("column_name"), absent.alias("problem")))
    problems = F.when(absent.isNotNull(), alone).otherwise(F.array(*map(problem, COMPARED)))
    found = ours.join(theirs, "asin", "full").select("asin", F.explode(problems).alias("found"))
    return found.select("asin", "found.column_name", "found.problem").where("problem IS NOT NULL")


def run_catalog_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_feed_reconciliation(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_feed"))
