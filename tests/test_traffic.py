"""Check that training on a large vocabulary transfers little data, regardless of the number of iterations."""

from datetime import datetime

import pytest
from plaudit.ml.settings import LOG_REG
from plaudit.queries import tuning
from plaudit.sources.tables import read_table
from tests.support.tables import write_tables
from tests.support.traffic import measure_data_transfer, make_large_vocab_reviews


@pytest.fixture
def folder(spark, tmp_path):
    trial_rows = [(1, 1, 0, LOG_REG, None, "l1", 10.0, "ok", 0.9, datetime(2024, 4, 1))]
    return write_tables(
        tmp_path / "tables",
        prepared_reviews=make_large_vocab_reviews(500, 100),
        trial_log=trial_rows,
    )


@pytest.fixture
def megabytes(spark, tmp_path):
    def measure(query, data_dir):
        with measure_data_transfer(spark, tmp_path / "log") as transfer_mb:
            assert query(spark, data_dir).collect()
        return transfer_mb

    return measure


def test_grid_search_keeps_coefficients_on_executors(folder, megabytes):
    assert megabytes(tuning.tune_logistic_grid, folder)["to_application"] < 5


def test_model_comparison_does_not_shuffle_vocabulary_per_iteration(folder, megabytes):
    assert megabytes(tuning.compare_model_families, folder)["moved"] < 15


def test_best_model_refit_keeps_coefficients_on_executors(folder, megabytes):
    assert megabytes(tuning.select_best_and_evaluate, folder)["to_application"] < 5


def test_hashed_cross_validation_keeps_coefficients_on_executors(folder, megabytes):
    assert (
        megabytes(tuning.cross_validate_hashed_logistic, folder)["to_application"] < 5
    )
