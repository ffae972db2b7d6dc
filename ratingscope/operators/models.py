"""Feature encoding and rating models on ``pyspark.ml``.

Fitting is the only step here that starts Spark jobs; predictions, errors and summaries
stay lazy DataFrames. Inputs reused across several fits are persisted for the duration
of the fits and released afterwards.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, Imputer, OneHotEncoder, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_SEED = 20_240_601
MODEL_SEED = 102
HASH_BUCKETS = 10_000


def with_feature_vector(df: DataFrame, features: str = "features", out: str = "featureVector") -> DataFrame:
    """Add a dense ``VectorUDT`` column built from an ``array<double>`` column."""
    return df.withColumn(out, array_to_vector(F.col(features)))


def hash_fraction(key: Column, seed: int = SPLIT_SEED) -> Column:
    """A number in [0, 1) fixed by the key and the seed alone, not by the data layout."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(HASH_BUCKETS)) / F.lit(float(HASH_BUCKETS))


def hash_split(df: DataFrame, key: str, validation_share: float = 0.25, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``part``: 'validation' for about ``validation_share`` of keys, else 'fit'."""
    return df.withColumn(
        "part", F.when(hash_fraction(F.col(key), seed) < validation_share, "validation").otherwise("fit")
    )


def rmse(label: str = "overall", prediction: str = "prediction") -> Column:
    """Root mean squared error as an aggregate; null over no rows."""
    err = F.col(label) - F.col(prediction)
    return F.sqrt(F.avg(err * err))


def fit_tree(train: DataFrame, max_depth: int, label: str = "overall", features: str = "featureVector", seed: int = MODEL_SEED):
    """One regression tree: variance impurity, 32 bins."""
    return DecisionTreeRegressor(
        labelCol=label, featuresCol=features, maxDepth=max_depth, maxBins=32, impurity="variance", seed=seed
    ).fit(train)


def fit_forest(
    train: DataFrame,
    max_depth: int = 5,
    num_trees: int = 20,
    label: str = "overall",
    features: str = "featureVector",
    seed: int = MODEL_SEED,
):
    """A random forest: bootstrap samples, a third of the features per split, variance impurity."""
    return RandomForestRegressor(
        labelCol=label,
        featuresCol=features,
        maxDepth=max_depth,
        numTrees=num_trees,
        maxBins=32,
        impurity="variance",
        featureSubsetStrategy="onethird",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
    ).fit(train)


def fit_imputers(df: DataFrame, column: str, relative_error: float = 0.001):
    """Mean and median fill values for ``column``; null and NaN are missing.

    The median is an observed value whose rank is within ``relative_error * n`` of the
    middle rank (Spark's approximate quantile), so no task holds the whole column.
    """
    src = df.select(F.col(column).cast("double").alias(column))
    mean_model = Imputer(inputCols=[column], outputCols=["meanImputed"], strategy="mean").fit(src)
    median_model = Imputer(
        inputCols=[column], outputCols=["medianImputed"], strategy="median", relativeError=relative_error
    ).fit(src)
    return mean_model, median_model


def surrogate(model, column: str) -> float | None:
    """The fill value a fitted imputer chose for ``column``."""
    row = model.surrogateDF.first()
    return None if row is None else row[column]


def category_index_table(df: DataFrame, category: str = "category") -> DataFrame:
    """``(category, n_rows, categoryIndex)``: 0 for the most frequent, ties by text.

    The ranking window runs over the distinct categories only.
    """
    counts = df.groupBy(category).agg(F.count("*").alias("n_rows"))
    order = Window.orderBy(F.desc("n_rows"), F.asc(category))
    return counts.select(category, "n_rows", (F.row_number().over(order) - 1).cast("double").alias("categoryIndex"))


def fit_category_encoding(df: DataFrame, category: str = "category", k: int | None = 15):
    """Fit the indexer, the full one-hot encoder and (if ``k``) PCA on one-hot vectors.

    Categories are numbered by descending frequency, ties alphabetical; no slot is
    dropped; PCA projects without centring. Fewer categories than ``k`` is an error.
    Returns ``(indexer, encoder, pca_or_None)``.
    """
    indexer = StringIndexer(
        inputCol=category, outputCol="categoryIndex", stringOrderType="frequencyDesc", handleInvalid="error"
    ).fit(df)
    indexed = indexer.transform(df)
    encoder = OneHotEncoder(inputCols=["categoryIndex"], outputCols=["categoryOneHotVector"], dropLast=False).fit(indexed)
    pca = None
    if k:
        n_categories = len(indexer.labelsArray[0])
        if n_categories < k:
            raise ValueError(f"PCA with k={k} needs at least {k} categories, found {n_categories}")
        pca = PCA(k=k, inputCol="categoryOneHotVector", outputCol="categoryPCAVector").fit(encoder.transform(indexed))
    return indexer, encoder, pca


def encode_categories(df: DataFrame, indexer, encoder, pca=None) -> DataFrame:
    """Apply fitted encoders: adds ``categoryIndex``, ``categoryOneHot`` and ``categoryPCA`` arrays."""
    out = encoder.transform(indexer.transform(df))
    out = out.withColumn("categoryOneHot", vector_to_array("categoryOneHotVector"))
    if pca is not None:
        out = pca.transform(out).withColumn("categoryPCA", vector_to_array("categoryPCAVector"))
    return out


def token_counts(tokens: DataFrame, column: str = "tokens") -> DataFrame:
    """``(word, occurrences)`` over all token arrays, repeats counted."""
    return tokens.select(F.explode(column).alias("word")).groupBy("word").agg(F.count("*").alias("occurrences"))
