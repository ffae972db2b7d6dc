"""Rating regression: layout-independent splits, trees, forests and their errors.

Examples carry ten numeric features as ``array<double>``; they are turned into dense
vectors in the plan. Splits hash ``example_id`` with a fixed seed, so the same rows land
in the same part on any cluster. Inputs to repeated fits are persisted for the fits
and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.operators.models import fit_forest, fit_tree, hash_split, rmse, with_feature_vector
from ratingscope.session import new_run_dir
from ratingscope.sources.sinks import write_json_record
from ratingscope.sources.tables import read_table

DEPTHS = (5, 7, 9, 12)


def training_rows(examples: DataFrame) -> DataFrame:
    return with_feature_vector(examples.where(F.col("split") == "train"))


def test_rows(examples: DataFrame) -> DataFrame:
    return with_feature_vector(examples.where(F.col("split") == "test"))


def regression_rmse(examples: DataFrame, prediction_feature: int = 2) -> DataFrame:
    """``(n_rows, rmse)`` on test rows, with feature ``prediction_feature`` as the prediction."""
    test = examples.where(F.col("split") == "test").select(
        "overall", F.get("features", prediction_feature).alias("prediction")
    )
    return test.agg(F.count("*").alias("n_rows"), rmse().alias("rmse"))


def train_validation_split(examples: DataFrame, validation_share: float = 0.25) -> DataFrame:
    """``(example_id, part)`` for training rows: 'fit' or 'validation' by hashed id."""
    train = examples.where(F.col("split") == "train").select("example_id")
    return hash_split(train, "example_id", validation_share)


def decision_tree_predictions(examples: DataFrame, max_depth: int = 5) -> DataFrame:
    """``(example_id, overall, prediction)`` of a tree fit on training rows, for test rows."""
    model = fit_tree(training_rows(examples), max_depth)
    return model.transform(test_rows(examples)).select("example_id", "overall", "prediction")


def forest_predictions(examples: DataFrame, max_depth: int = 5, num_trees: int = 20) -> DataFrame:
    """``(example_id, overall, prediction)`` of a random forest, for test rows."""
    model = fit_forest(training_rows(examples), max_depth, num_trees)
    return model.transform(test_rows(examples)).select("example_id", "overall", "prediction")


def forest_test_rmse(examples: DataFrame, max_depth: int = 5, num_trees: int = 20) -> DataFrame:
    """One row ``test_rmse`` of a depth-5, 20-tree forest on the test rows."""
    return forest_predictions(examples, max_depth, num_trees).agg(rmse().alias("test_rmse"))


def _depth_errors(examples: DataFrame, depths):
    """Fit one tree per depth on the fitting rows; yield lazy validation errors per depth."""
    split = hash_split(training_rows(examples), "example_id")
    fit_rows = split.where(F.col("part") == "fit").persist(StorageLevel.MEMORY_AND_DISK)
    valid_rows = split.where(F.col("part") == "validation")
    try:
        models = {d: fit_tree(fit_rows, d) for d in depths}
    finally:
        fit_rows.unpersist()
    return split, valid_rows, models


def tree_depth_sweep(examples: DataFrame, depths=DEPTHS) -> DataFrame:
    """``(depth, n_fit, n_valid, valid_rmse)``, one fitting/validation division for all depths."""
    split, valid_rows, models = _depth_errors(examples, depths)
    sizes = split.agg(
        F.count_if(F.col("part") == "fit").alias("n_fit"), F.count_if(F.col("part") == "validation").alias("n_valid")
    )
    parts = [
        models[d].transform(valid_rows).agg(F.lit(d).cast("int").alias("depth"), rmse().alias("valid_rmse"))
        for d in depths
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.crossJoin(sizes).select("depth", "n_fit", "n_valid", "valid_rmse")


def tree_tuning_report(examples: DataFrame, depths=DEPTHS) -> DataFrame:
    """One row: validation error per depth, the best depth, and its test error.

    The best depth (ties to the smaller) is refit on all training rows and scored on
    the test rows.
    """
    sweep = tree_depth_sweep(examples, depths).collect()
    errors = {r["depth"]: r["valid_rmse"] for r in sweep}
    best = min(depths, key=lambda d: (float("inf") if errors[d] is None else errors[d], d))
    model = fit_tree(training_rows(examples), best)
    test = model.transform(test_rows(examples)).agg(rmse().alias("test_rmse"))
    return test.select(
        "test_rmse",
        *[F.lit(errors[d]).cast("double").alias(f"valid_rmse_depth_{d}") for d in depths],
        F.lit(best).cast("int").alias("best_depth"),
    )


def _examples(spark, data_dir):
    return read_table(spark, data_dir, "rating_examples")


def run_regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_rmse(_examples(spark, data_dir))


def run_train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_validation_split(_examples(spark, data_dir))


def run_decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision_tree_predictions(_examples(spark, data_dir))


def run_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_predictions(_examples(spark, data_dir))


def _saved(spark: SparkSession, label: str, report: DataFrame) -> DataFrame:
    run = new_run_dir(spark, label)
    write_json_record(report, f"{run}/report.json")
    return spark.read.json(f"{run}/report.json", schema=report.schema)


def run_forest_test_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a depth-5 forest on the test rows; save the one-row report."""
    return _saved(spark, "forest_test_rmse", forest_test_rmse(_examples(spark, data_dir)))


def run_tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_depth_sweep(_examples(spark, data_dir))


def run_tree_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a depth by validation error and score it on the test rows; save the report."""
    return _saved(spark, "tree_tuning_report", tree_tuning_report(_examples(spark, data_dir)))


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

REGRESSION_RMSE_SQL = """
SELECT count(*)::BIGINT AS n_rows, sqrt(avg((overall - features[3]) * (overall - features[3]))) AS rmse
FROM rating_examples WHERE split = 'test'
"""
