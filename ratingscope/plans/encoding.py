"""Category encoding jobs: frequency index, full one-hot vectors and PCA projection.

The encoders' fitted state is one entry per category (tens of values), so fitting
collects only that; encoding and summarising run on the executors.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.operators.models import category_index_table, encode_categories, fit_category_encoding
from ratingscope.session import new_run_dir
from ratingscope.sources.sinks import write_json_record, write_table
from ratingscope.sources.tables import read_table

PCA_COMPONENTS = 15


def category_string_index(product_text: DataFrame) -> DataFrame:
    """``(category, n_rows, categoryIndex)``: descending frequency, ties by text."""
    return category_index_table(product_text)


def category_one_hot(product_text: DataFrame) -> DataFrame:
    """``(asin, categoryIndex, categoryOneHot)`` with one slot per category."""
    indexer, encoder, _ = fit_category_encoding(product_text, k=None)
    return encode_categories(product_text, indexer, encoder).select("asin", "categoryIndex", "categoryOneHot")


def category_pca(product_text: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """``(asin, categoryIndex, categoryPCA)``: one-hot vectors projected on ``k`` components."""
    indexer, encoder, pca = fit_category_encoding(product_text, k=k)
    return encode_categories(product_text, indexer, encoder, pca).select("asin", "categoryIndex", "categoryPCA")


def category_encoding_stats(product_text: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """One row: row count, category shares in index order, and the mean PCA projection."""
    indexer, encoder, pca = fit_category_encoding(product_text, k=k)
    encoded = encode_categories(product_text, indexer, encoder, pca)
    index = category_index_table(product_text)
    total = index.agg(F.sum("n_rows").alias("count_total"))
    shares = index.crossJoin(total).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("categoryIndex", (F.col("n_rows") / F.col("count_total")).alias("share")))),
            lambda e: e["share"],
        ).alias("meanVector_categoryOneHot")
    )
    mean_pca = encoded.agg(vector_to_array(Summarizer.mean(F.col("categoryPCAVector"))).alias("meanVector_categoryPCA"))
    return total.select(F.col("count_total").cast("bigint")).crossJoin(shares).crossJoin(mean_pca)


def run_category_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_string_index(read_table(spark, data_dir, "product_text"))


def run_category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_one_hot(read_table(spark, data_dir, "product_text"))


def run_category_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_pca(read_table(spark, data_dir, "product_text"))


def run_category_encoding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, encode and project categories; save the one-row report."""
    run = new_run_dir(spark, "category_encoding_stats")
    write_table(category_encoding_stats(read_table(spark, data_dir, "product_text")), f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    write_json_record(report, f"{run}/report.json")
    return report


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

CATEGORY_STRING_INDEX_SQL = """
SELECT category, count(*)::BIGINT AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::DOUBLE AS categoryIndex
FROM product_text GROUP BY category
"""

CATEGORY_ONE_HOT_SQL = f"""
WITH idx AS ({CATEGORY_STRING_INDEX_SQL}), k AS (SELECT count(*) AS n FROM idx)
SELECT t.asin, idx.categoryIndex,
       list_transform(range(k.n), lambda i: CASE WHEN i = idx.categoryIndex THEN 1.0 ELSE 0.0 END::DOUBLE) AS categoryOneHot
FROM product_text t JOIN idx ON t.category = idx.category, k
"""
