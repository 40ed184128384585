"""Model validation and hyperparameter tuning queries. The test set is never used for model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs import compare, refit
from plaudit.ml.search import SearchSettings, grid_search, search, trial_table
from plaudit.ml.settings import PENALTIES, Hyperparams
from plaudit.ml.trainer import Validator
from plaudit.ml.training_set import TrainingSet
from plaudit.ml.vectorizers import HASHED
from plaudit.operators import trials
from plaudit.operators.splits import build_shuffle_holdouts
from plaudit.plans.lineage import new_scratch_path
from plaudit.queries.shared import read_training_rows
from plaudit.sources.tables import read_table

NAIVE_BAYES_GRID = tuple(Hyperparams.naive_bayes(step / 10) for step in range(11))
LOGISTIC_GRID = tuple(
    Hyperparams.log_reg(penalty, c) for penalty in PENALTIES for c in (0.1, 1.0, 10.0)
)
ADAPTIVE_SEARCH = SearchSettings(n_trials=24, sampler="parzen")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate naive Bayes on TF-IDF weights and return the AUC for each of five folds."""
    validator = Validator.k_fold(read_training_rows(spark, data_dir))
    return validator.split_aucs(Hyperparams.naive_bayes()).withColumnRenamed(
        "split_no", "fold"
    )


def cross_validate_hashed_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate logistic regression on hashed term counts and return the AUC for each of five folds."""
    validator = Validator.k_fold(read_training_rows(spark, data_dir), HASHED)
    return validator.split_aucs(Hyperparams.log_reg()).withColumnRenamed(
        "split_no", "fold"
    )


def cross_validate_hashed_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate naive Bayes on hashed term counts and return the AUC for each of five folds."""
    validator = Validator.k_fold(read_training_rows(spark, data_dir), HASHED)
    return validator.split_aucs(Hyperparams.naive_bayes()).withColumnRenamed(
        "split_no", "fold"
    )


def shuffle_split_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AUC of naive Bayes on each of 20 random 10% holdout sets."""
    train_df = read_training_rows(spark, data_dir)
    return Validator(
        TrainingSet(train_df, holdouts=build_shuffle_holdouts(train_df))
    ).split_aucs(Hyperparams.naive_bayes())


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Run a random search over both model families and return the trials, logging them to ``output_dir``/trials."""
    trials_dir = f"{output_dir or new_scratch_path(spark, 'search')}/trials"
    return trial_table(
        spark, search(read_training_rows(spark, data_dir), trials_dir, settings)
    )


def tune_adaptive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a longer search that samples hyperparameters based on earlier losses, and return the trials."""
    return tune_hyperparameters(spark, data_dir, output_dir, ADAPTIVE_SEARCH)


def tune_naive_bayes_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over smoothing values from 0 to 1 in steps of 0.1."""
    trial_results = grid_search(
        Validator.k_fold(read_training_rows(spark, data_dir)), NAIVE_BAYES_GRID
    )
    return trial_table(spark, trial_results, decimals=9).drop("family", "penalty", "c")


def tune_logistic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over both penalties and C values of 0.1, 1 and 10."""
    trial_results = grid_search(
        Validator.k_fold(read_training_rows(spark, data_dir)), LOGISTIC_GRID
    )
    return trial_table(spark, trial_results).drop("family", "alpha")


def compare_model_families(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare both model families by cross-validated AUC, then save the best model and report its test AUC."""
    return compare.run(
        spark,
        compare.CompareSettings(
            data_dir, output_dir or new_scratch_path(spark, "comparison")
        ),
    )


def best_trial_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters of each logged search run."""
    return trials.get_best_trial_per_run(read_table(spark, data_dir, "trial_log"))


def select_best_and_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the best trial across all logged runs, publish it to ``output_dir`` and return its test results."""
    return refit.refit_best_logged(
        read_table(spark, data_dir, "trial_log"),
        read_table(spark, data_dir, "prepared_reviews"),
        output_dir or new_scratch_path(spark, "best-logged"),
    )
