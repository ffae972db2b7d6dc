"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference, fixes the types a job relies on, and
lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEWS_SCHEMA = (
    "reviewerID STRING, asin STRING, reviewerName STRING, helpful STRING, reviewText STRING, "
    "overall DOUBLE, summary STRING, unixReviewTime BIGINT, reviewTime STRING"
)
PRODUCTS_SCHEMA = (
    "asin STRING, title STRING, price DOUBLE, brand STRING, "
    "categories ARRAY<ARRAY<STRING>>, salesRank MAP<STRING, INT>, "
    "related MAP<STRING, ARRAY<STRING>>, description STRING"
)
PRODUCT_FEED_SCHEMA = (
    "asin STRING, title STRING, price DOUBLE, brand STRING, "
    "categories STRING, salesRank STRING, related STRING"
)
PRODUCT_TEXT_SCHEMA = "asin STRING, title STRING, category STRING"
RATING_EXAMPLES_SCHEMA = "example_id BIGINT, split STRING, features ARRAY<DOUBLE>, overall DOUBLE"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "product_feed": PRODUCT_FEED_SCHEMA,
    "product_text": PRODUCT_TEXT_SCHEMA,
    "rating_examples": RATING_EXAMPLES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
