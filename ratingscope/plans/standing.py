"""Scores that depend on each other: products by their links, and ratings by who gave them.

* link rank: a product's standing in the network of related products, where links from
  well-linked products weigh more;
* adjusted ratings: a product's mean rating corrected for how generous its reviewers are,
  which in turn depends on the products that they rated.

Both are linear equations over all products, solved by :mod:`ratingscope.operators.fixed_point`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.columns import nan_to_null
from ratingscope.operators.fixed_point import fixed_point
from ratingscope.operators.joins import numbered, skew_join
from ratingscope.operators.relations import related_entries
from ratingscope.session import settled
from ratingscope.sources.tables import read_table

FOLLOWED = 0.85
SHRINKAGE = 5.0
#: Ratings settle more slowly than link scores where products and reviewers have many ratings.
SLOWEST_RATINGS = 0.97
#: Ratings in one list, about; products and reviewers with more have several lists.
LISTED = 10_000


def product_links(products: DataFrame) -> DataFrame:
    """Distinct ``(asin, target)`` where a product names another one of the catalog, in any relation."""
    named = related_entries(products).where("asin <> related_asin").select("asin", F.col("related_asin").alias("target")).distinct()
    return skew_join(named, products.select(F.col("asin").alias("target")), "target", "left_semi").select("asin", "target")


def product_link_rank(products: DataFrame, followed: float = FOLLOWED, tolerance: float = 1e-5) -> DataFrame:
    """``(asin, n_links_in, score)`` for every product; scores sum to 1.

    A product's score is ``(1 - followed) / N`` plus ``followed`` times what it receives: each
    product shares its score equally among its links, and those without links share with all.
    What the latter give is the same for every product. So it only scales the scores, which
    are computed without it and then scaled to sum to 1.
    """
    links = settled(product_links(products), "product_links")
    shares = settled(links.join(links.groupBy("asin").agg((F.lit(followed) / F.count("*")).alias("share")), "asin"), "link_shares")
    passed_on = lambda values: shares.join(values, "asin").groupBy(F.col("target").alias("asin")).agg(F.sum(F.col("x") * F.col("share")).alias("x"))
    start = products.select("asin", F.lit(1.0).alias("x"))
    scores = settled(fixed_point(start, passed_on, "asin", base=1.0, tolerance=tolerance, slowest=followed), "link_scores")
    total = scores.agg(F.sum("x")).first()[0]
    n_in = links.groupBy(F.col("target").alias("asin")).agg(F.count("*").alias("n_links_in"))
    return scores.join(n_in, "asin", "left").select("asin", F.coalesce("n_links_in", F.lit(0)).alias("n_links_in"), (F.col("x") / F.lit(total)).alias("score"))


def adjusted_product_ratings(reviews: DataFrame, shrinkage: float = SHRINKAGE, tolerance: float = 1e-5) -> DataFrame:
    """``(asin, n_ratings, mean_rating, adjusted_rating)`` for every rated product.

    A product's effect is the sum of its ratings' distances from the overall mean, less the
    effects of their reviewers, over their number plus ``shrinkage``; a reviewer's effect is
    defined alike by the products. ``adjusted_rating`` is the overall mean plus the product's
    effect. Repeated reviews count each time.
    """
    rated = settled(reviews.select("asin", "reviewerID", nan_to_null(F.col("overall")).alias("rating")).dropna(), "ratings")
    mean = rated.agg(F.avg("rating")).first()[0]
    counts = F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
    products = settled(numbered(rated.groupBy("asin").agg(*counts), "product"), "rated_products")
    if mean is None:
        return products.select("asin", "n_ratings", F.col("total").alias("mean_rating"), F.col("total").alias("adjusted_rating"))
    reviewers = settled(numbered(rated.groupBy("reviewerID").agg(*counts), "reviewer"), "rating_reviewers")
    known = skew_join(rated.select("asin", "reviewerID"), products.select("asin", "product", F.col("n_ratings").alias("n_product")), "asin")
    links = skew_join(known.drop("asin"), reviewers, "reviewerID").drop("reviewerID")
    links = settled(links, "rating_links")

    # Each pass reads whole numbers in lists, one per rating, as they take the least room to shuffle.
    part = lambda other, n: F.pmod(F.xxhash64(other), F.ceil(F.col(n) / LISTED)).alias("part")
    others = lambda name: F.collect_list(name).alias("others")
    of_product = settled(links.groupBy("product", part("reviewer", "n_product")).agg(others("reviewer")), "product_reviewers")
    of_reviewer = settled(links.groupBy("reviewer", "n_ratings", "total", part("product", "n_ratings")).agg(others("product")), "reviewer_products")
    effect = (F.col("total") - F.col("n_ratings") * F.lit(mean) - F.col("given")) / (F.col("n_ratings") + F.lit(shrinkage))

    def passed_on(lists: DataFrame, x: Column, to: str) -> DataFrame:
        return lists.select(x.alias("x"), F.explode("others").alias(to)).groupBy(to).agg(F.sum("x").alias("given"))

    def again(values: DataFrame) -> DataFrame:
        to_reviewers = passed_on(of_product.join(values, "product"), F.col("x"), "reviewer")
        to_products = passed_on(of_reviewer.join(to_reviewers, "reviewer"), effect, "product")
        return products.join(to_products, "product").select("product", effect.alias("x"))

    start = products.withColumn("given", F.lit(0.0)).select("product", effect.alias("x"))
    found = fixed_point(start, again, "product", offset=mean, tolerance=tolerance, slowest=SLOWEST_RATINGS)
    return products.join(found, "product").select(
        "asin", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"), (F.lit(mean) + F.col("x")).alias("adjusted_rating")
    )


def run_product_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_link_rank(read_table(spark, data_dir, "products"))


def run_adjusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted_product_ratings(read_table(spark, data_dir, "reviews"))
