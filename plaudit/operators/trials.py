"""Query the state of hyperparameter searches from their trial status log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, min_by, struct, when

from plaudit.operators.versions import get_latest_per_key

TRIAL_KEY = ("run_id", "trial")
HYPERPARAM_COLUMNS = ("family", "alpha", "penalty", "c")


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each trial's latest entry by ``logged_at``, breaking ties by the highest ``entry_id``."""
    return get_latest_per_key(entries, TRIAL_KEY, ["logged_at", "entry_id"])


def finished_auc() -> Column:
    """Return ``mean_auc`` if the entry's status is 'ok' and the value is in [0, 1], otherwise null."""
    return when(
        (col("status") == "ok") & col("mean_auc").between(0, 1), col("mean_auc")
    )


def get_best_trial_per_run(entries: DataFrame) -> DataFrame:
    """Return each run's total and finished trial counts and its best finished trial by AUC, the earliest on ties."""
    auc = finished_auc()
    trial_result = struct("trial", *HYPERPARAM_COLUMNS, (1 - auc).alias("loss"))
    runs = (
        get_latest_entries(entries)
        .groupBy("run_id")
        .agg(
            count(lit(1)).alias("n_trials"),
            count(auc).alias("n_finished"),
            min_by(trial_result, when(auc.isNotNull(), struct(-auc, "trial"))).alias(
                "winner"
            ),
        )
    )
    return runs.select("run_id", "n_trials", "n_finished", "winner.*")


def get_best_finished_trial(entries: DataFrame, is_eligible: Column) -> DataFrame:
    """Return the eligible finished trial with the highest AUC across all runs, the earliest on ties."""
    finished = get_latest_entries(entries).filter(
        finished_auc().isNotNull() & is_eligible
    )
    return (
        finished.orderBy(desc("mean_auc"), *TRIAL_KEY)
        .limit(1)
        .select(*TRIAL_KEY, *HYPERPARAM_COLUMNS)
    )
