"""Nested product relations: flattening, catalog membership and referenced prices.

Products name other products in ``related`` (relation -> list of ids). Lists may be
empty, repeat an id, or name ids outside the catalog, and many lists name the same hot
product, so joins on referenced ids must not send all references to one task: joins
of referenced ids to prices salt the hot ids (:func:`ratingscope.operators.joins.skew_join`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.columns import nan_to_null
from ratingscope.operators.joins import skew_join

RELATIONS = ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")


def related_entries(products: DataFrame, key: str = "asin", related: str = "related") -> DataFrame:
    """``(asin, relation, position, related_asin)``: one row per list element.

    Null maps, null lists and empty lists give no rows; null elements are kept.
    """
    return products.select(F.col(key).alias("asin"), F.explode(related).alias("relation", "ids")).select(
        "asin", "relation", F.posexplode("ids").alias("position", "related_asin")
    )


def present_prices(products: DataFrame, key: str = "asin", price: str = "price") -> DataFrame:
    """``(ref, ref_price)`` of products with a price that is neither null nor NaN."""
    p = nan_to_null(F.col(price).cast("double"))
    return products.select(F.col(key).alias("ref"), p.alias("ref_price")).where(
        F.col("ref").isNotNull() & F.col("ref_price").isNotNull()
    )


def reference_measures() -> list[Column]:
    """Of rows ``(ref, ref_price)``: how many ids there are (null if none) and their mean price."""
    return [
        F.nullif(F.count("ref"), F.lit(0)).alias("count"),
        F.avg(nan_to_null(F.col("ref_price"))).alias("meanPrice"),
    ]


def relation_price_table(
    products: DataFrame,
    relations: Sequence[str] = RELATIONS,
    key: str = "asin",
    related: str = "related",
    price: str = "price",
) -> DataFrame:
    """``(asin, relation, count, meanPrice)`` for each product and listed relation it has.

    ``count`` counts non-null ids, repeats and uncatalogued ids included (null if 0).
    ``meanPrice`` averages the present prices of referenced catalog products, one term per
    occurrence. Empty lists keep a row through the outer explode, so one join serves both.
    """
    lists = products.select(F.col(key).alias("asin"), F.explode(related).alias("relation", "ids")).where(
        F.col("asin").isNotNull() & F.col("relation").isin(list(relations))
    )
    refs = lists.select("asin", "relation", F.explode_outer("ids").alias("ref"))
    return skew_join(refs, present_prices(products, key, price), "ref", "left").groupBy("asin", "relation").agg(
        *reference_measures()
    )


def referenced_prices(
    products: DataFrame, relation: str = "also_viewed", key: str = "asin", related: str = "related", price: str = "price"
) -> DataFrame:
    """``(asin, position, ref, ref_price)``: one row per element of the relation's list.

    A product whose list is null or empty keeps one row, with nulls. ``ref_price`` is the
    referenced product's price as stored, null when the catalog has no such product.
    """
    refs = products.select(F.col(key).alias("asin"), F.posexplode_outer(F.col(related)[relation]).alias("position", "ref"))
    prices = products.select(F.col(key).alias("ref"), F.col(price).cast("double").alias("ref_price"))
    found = skew_join(refs, prices.where("ref IS NOT NULL AND ref_price IS NOT NULL"), "ref", "left")
    return found.select("asin", "position", "ref", "ref_price")


def single_relation_price_table(
    products: DataFrame, relation: str = "also_viewed", key: str = "asin", related: str = "related", price: str = "price"
) -> DataFrame:
    """``(asin, count, meanPrice)`` for one relation, one row per non-null product key."""
    refs = referenced_prices(products, relation, key, related, price).where(F.col("asin").isNotNull())
    return refs.groupBy("asin").agg(*reference_measures())
