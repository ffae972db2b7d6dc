"""Products, prices and ratings for every node of the category tree.

A node is a category path from the top level down, of any length. Ratings are added up per
product first, so the largest table is shuffled once, by product, and the tree only sees
one row per product and node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.columns import nan_to_null
from ratingscope.sources.tables import read_table


def category_nodes(categories: Column) -> Column:
    """The distinct nodes on any path; a path ends before its first null or empty name."""

    def beginnings(path: Column) -> Column:
        gap = F.array_position(F.transform(path, lambda name: F.coalesce(name, F.lit(""))), "")
        length = F.when(gap > 0, gap - 1).otherwise(F.size(path)).cast("int")
        return F.when(length > 0, F.transform(F.sequence(F.lit(1), length), lambda n: F.slice(path, 1, n)))

    return F.array_distinct(F.flatten(F.array_compact(F.transform(categories, beginnings))))


def category_tree_report(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(node, n_products, median_price, n_ratings, mean_rating)``, one row per node.

    A product counts once per node, with its price if it has one and all its ratings. Equal
    prices are counted together, so the exact median needs a node's distinct prices only.
    """
    rating = nan_to_null(F.col("overall"))
    rated = reviews.where("asin IS NOT NULL").groupBy("asin").agg(F.count(rating).alias("n"), F.sum(rating).alias("total"))
    placed = products.select("asin", nan_to_null(F.col("price")).alias("price"), category_nodes(F.col("categories")).alias("nodes"))
    nodes = placed.join(rated, "asin", "left").select("price", "n", "total", F.explode("nodes").alias("node"))
    priced = nodes.groupBy("node", "price").agg(F.count("*").alias("n_products"), F.sum("n").alias("n"), F.sum("total").alias("total"))
    return priced.groupBy("node").agg(
        F.sum("n_products").alias("n_products"),
        F.percentile("price", F.lit(0.5), F.col("n_products")).alias("median_price"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_rating"),
    )


def run_category_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_tree_report(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "reviews"))


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

CATEGORY_TREE_REPORT_SQL = """
WITH paths AS (
    SELECT asin, price, unnest(categories) AS path FROM products
), ended AS (
    SELECT asin, price, path, coalesce(list_position(list_transform(path, lambda x: coalesce(x, '')), ''), len(path) + 1) - 1 AS depth FROM paths
), nodes AS (
    SELECT DISTINCT asin, price, path[1:k] AS node FROM ended, range(1, 100) AS steps(k) WHERE k <= depth
), rated AS (
    SELECT asin, count(*) AS n, sum(overall) AS total FROM reviews WHERE overall IS NOT NULL AND NOT isnan(overall) GROUP BY asin
)
SELECT node, count(*)::BIGINT AS n_products, median(CASE WHEN isnan(price) THEN NULL ELSE price END) AS median_price,
       coalesce(sum(n), 0)::BIGINT AS n_ratings, sum(total) / sum(n) AS mean_rating
FROM nodes LEFT JOIN rated USING (asin) GROUP BY node
"""
