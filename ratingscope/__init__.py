"""Spark-native profiling, integrity checks, nested-data features and rating models
for a product catalog and its customer reviews.

Every job is a ``DataFrame -> DataFrame`` plan built from Spark SQL and ``pyspark.ml``;
reading inputs and saving results are separate calls (see :mod:`ratingscope.sources`).
"""

__version__ = "0.1.0"
