"""Refit and publish a model using the best hyperparameters from all logged searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plaudit.jobs import report
from plaudit.ml.settings import (
    NAIVE_BAYES,
    HYPERPARAMS_SCHEMA,
    SearchSpace,
    Hyperparams,
)
from plaudit.ml.trainer import Trainer
from plaudit.operators.corpus import filter_labelled_rows
from plaudit.operators.trials import get_best_finished_trial
from plaudit.sources.tables import create_local_df

_REFIT_SCHEMA = (
    f"run_id bigint, trial int, {HYPERPARAMS_SCHEMA}, "
    "n_test bigint, test_auc double, tn bigint, fp bigint, fn bigint, tp bigint"
)


def refit_best_logged(
    trial_log: DataFrame,
    prepared: DataFrame,
    output_dir: str,
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Refit with the best logged hyperparameters within ``space``, publish the model, and return its test metrics.

    The result is empty if the log has no matching trial or the training set is missing a class.
    """
    spark = prepared.sparkSession
    trial = get_best_finished_trial(trial_log, space.contains_row()).first()
    if trial is None:
        return create_local_df(spark, [], _REFIT_SCHEMA)
    is_bayes = trial.family == NAIVE_BAYES
    hyperparams = (
        Hyperparams.naive_bayes(trial.alpha)
        if is_bayes
        else Hyperparams.log_reg(trial.penalty, trial.c)
    )
    model = Trainer(filter_labelled_rows(prepared, "train")).fit(hyperparams)
    if not model.is_fitted:
        return create_local_df(spark, [], _REFIT_SCHEMA)
    test_metrics = (
        report.publish(model, prepared, output_dir)
        .filter(col("split") == "test")
        .drop("split")
        .first()
    )
    return create_local_df(spark, [(*trial, *test_metrics)], _REFIT_SCHEMA)
