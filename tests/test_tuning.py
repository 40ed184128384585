"""Test cross-validation and hyperparameter search against NumPy reference models."""

import random
from dataclasses import replace
from statistics import mean

import pytest

from plaudit.jobs import compare
from plaudit.ml.model import LinearModel
from plaudit.ml.settings import SearchSpace, Hyperparams
from plaudit.ml.trainer import Validator
from plaudit.plans.limits import MAX_DENSE_COEFFICIENTS
from plaudit.queries import corpus, tuning
from plaudit.queries.shared import read_training_rows
from tests.support import plain_models as plain
from tests.support.failures import inject_failure
from tests.support.plain_models import load_docs
from tests.support.tables import assert_same_rows, to_tuples, write_tables

NAIVE_BAYES_SPACE = SearchSpace(families=("naive_bayes",))


def expected_splits(train, hyperparams, holdouts, hashed=False):
    aucs = plain.compute_holdout_aucs(train, hyperparams, holdouts, hashed)
    return [
        (n, len(train) - len(holdout), len(holdout), aucs[n], mean(aucs))
        for n, holdout in enumerate(holdouts)
    ]


def assert_trials_match_reference(trials_df, folder):
    train = load_docs(folder, "train")
    rows = sorted(trials_df.collect())
    for row in rows:
        parameters = {"family": "log_reg", "alpha": None, **row.asDict()}
        hyperparams = Hyperparams(
            *(parameters[name] for name in ("family", "alpha", "penalty", "c"))
        )
        tolerance = 1e-9 if hyperparams.family == "naive_bayes" else 0.005
        assert row.mean_auc == pytest.approx(
            plain.mean_auc(train, hyperparams), abs=tolerance
        )
        assert row.loss == 1 - row.mean_auc
    assert [row.trial for row in rows] == list(range(len(rows)))
    assert [row for row in rows if row.is_best] == [min(rows, key=lambda row: row.loss)]


@pytest.mark.parametrize(
    ("query", "setting", "tolerance"),
    [
        (tuning.cross_validate_hashed_logistic, Hyperparams.log_reg(), 0.005),
        (tuning.cross_validate_hashed_naive_bayes, Hyperparams.naive_bayes(), 1e-9),
    ],
)
def test_cross_validation_on_hashed_counts(spark, odd_dir, query, setting, tolerance):
    train = load_docs(odd_dir, "train")
    assert_same_rows(
        query(spark, odd_dir),
        expected_splits(train, setting, plain.folds(train), hashed=True),
        tolerance,
    )


def test_shuffle_split_validate_uses_stratified_shuffle_split_holdouts(spark, any_dir):
    holdout_rows = to_tuples(
        corpus.stratified_shuffle_splits(spark, any_dir).filter("held_out")
    )
    holdouts = [
        {row[1] for row in holdout_rows if row[0] == split_no} for split_no in range(20)
    ]
    expected = expected_splits(
        load_docs(any_dir, "train"), Hyperparams.naive_bayes(), holdouts
    )
    assert_same_rows(tuning.shuffle_split_validate(spark, any_dir), expected)


def test_validation_with_vocabulary_too_large_for_mllib(spark, odd_dir, set_options):
    set_options({MAX_DENSE_COEFFICIENTS.key: 10})
    hyperparams = Hyperparams.log_reg("l2", 0.01)
    (result,) = Validator.k_fold(
        read_training_rows(spark, odd_dir), n_folds=2
    ).validate([hyperparams])
    assert result.mean_auc == pytest.approx(
        plain.mean_auc(load_docs(odd_dir, "train"), hyperparams, n_folds=2), abs=0.005
    )


def test_auc_is_null_for_folds_missing_a_class(spark, tmp_path):
    rows = [
        (n, "train", "good film" if n > 1 else "bad film", int(n > 1), 1, 1, [])
        for n in range(6)
    ]
    result_df = tuning.cross_validate(
        spark, write_tables(tmp_path, prepared_reviews=rows)
    )
    expected = [
        (0, 4, 2, 1.0),
        (1, 4, 2, 1.0),
        (2, 5, 1, None),
        (3, 5, 1, None),
        (4, 6, 0, None),
    ]
    assert_same_rows(result_df, [(*row, 1.0) for row in expected])


def test_tune_logistic_grid(spark, odd_dir):
    trials_df = tuning.tune_logistic_grid(spark, odd_dir)
    assert [row[1:3] for row in sorted(to_tuples(trials_df))] == [
        (p, c) for p in ("l1", "l2") for c in (0.1, 1, 10)
    ]
    assert_trials_match_reference(trials_df, odd_dir)


def test_tune_hyperparameters(spark, any_dir):
    trials_df = tuning.tune_hyperparameters(spark, any_dir)
    assert trials_df.count() == 2
    assert_trials_match_reference(trials_df, any_dir)


def test_tune_adaptive_reduces_mean_loss(spark, odd_dir):
    trials_df = tuning.tune_adaptive(spark, odd_dir)
    assert_trials_match_reference(trials_df, odd_dir)
    losses = [row.loss for row in sorted(trials_df.collect())]
    assert mean(losses[-8:]) < mean(losses[:8])


def test_search_space_is_sampled_uniformly():
    samples = [SearchSpace().draw(random.Random(seed)) for seed in range(4000)]
    alphas = [s.alpha for s in samples if s.alpha is not None]
    c_values = [s.c for s in samples if s.c is not None]
    assert len(alphas) / len(samples) == pytest.approx(0.5, abs=0.03)
    assert sum(s.penalty == "l1" for s in samples) / len(c_values) == pytest.approx(
        0.5, abs=0.04
    )
    assert (mean(alphas), mean(c_values)) == pytest.approx((0.5, 5), rel=0.05)


def test_validates_families_separately_and_evaluates_and_saves_only_best_model(
    spark, odd_dir, tmp_path
):
    train = load_docs(odd_dir, "train")
    test = load_docs(odd_dir, "test")
    aucs = {
        params: plain.mean_auc(train, params)
        for params in (Hyperparams.log_reg(), Hyperparams.naive_bayes())
    }
    best_params = max(aucs, key=aucs.get)
    test_auc = plain.fit(train, best_params).auc(test)
    expected = [
        (p.family, auc, p == best_params, test_auc if p == best_params else None)
        for p, auc in aucs.items()
    ]

    compare.run(
        spark,
        compare.CompareSettings(odd_dir, str(tmp_path), only_validate="naive_bayes"),
    )
    assert not (tmp_path / "model").exists()
    with inject_failure(Validator, "validate", after=1):
        assert_same_rows(
            tuning.compare_model_families(spark, odd_dir, str(tmp_path)),
            expected,
            tolerance=0.002,
        )
    assert LinearModel.load(spark, str(tmp_path / "model")).setting == best_params


@pytest.mark.parametrize(
    "parameters",
    [("svm",), ("naive_bayes", -1), ("log_reg", None, "l3", 1), ("log_reg", 1)],
)
def test_rejects_invalid_hyperparams(parameters):
    with pytest.raises(ValueError):
        Hyperparams(*parameters)
