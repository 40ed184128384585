"""Queries that evaluate models from their logged scores and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround

from plaudit.operators import metrics
from plaudit.sources.tables import read_table

_GROUP_KEYS = ("model_name", "split")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each model and split, with rates normalized by true class."""
    return metrics.confusion_matrix(
        _read_model_outputs(spark, data_dir, "prediction"), _GROUP_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC curve for each model and split."""
    return metrics.roc_curve(_read_model_outputs(spark, data_dir, "score"), _GROUP_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact AUC for each model and split, plus its value rounded half-to-even to two decimals."""
    return metrics.roc_auc(
        _read_model_outputs(spark, data_dir, "score"), _GROUP_KEYS
    ).withColumn("auc_rounded", bround("auc", 2))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC for each model and split from quantile sketches, without sorting the scores."""
    return metrics.approx_roc_auc(
        _read_model_outputs(spark, data_dir, "score"), _GROUP_KEYS
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 101-point ROC curve for each model and split, for plotting."""
    return metrics.approx_roc_curve(
        _read_model_outputs(spark, data_dir, "score"), _GROUP_KEYS
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by test AUC and include their train AUC and test accuracy."""
    return metrics.build_leaderboard(
        _read_model_outputs(spark, data_dir, "score", "prediction"), "model_name"
    )


def _read_model_outputs(
    spark: SparkSession, data_dir: str, *output_cols: str
) -> DataFrame:
    """Read and deduplicate the model outputs, since the log may contain duplicate rows."""
    return (
        read_table(spark, data_dir, "model_scores")
        .select(*_GROUP_KEYS, "sample_id", "label", *output_cols)
        .distinct()
    )
