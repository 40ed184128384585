"""Test features and classifiers against dense NumPy reference implementations."""

import numpy as np
import pytest

from plaudit.ml.descent import NotConverged
from plaudit.ml.model import DecisionRule, LinearModel, add_predictions
from plaudit.ml.settings import Hyperparams
from plaudit.ml.trainer import Trainer, Validator
from plaudit.ml.vectorizers import HASHED, TfidfVectorizer
from plaudit.plans.limits import MAX_DENSE_COEFFICIENTS, MAX_SOLVER_ITERATIONS
from plaudit.queries import features, models, scoring, tuning
from plaudit.queries.shared import read_training_rows
from plaudit.sources.tables import create_local_df
from tests.support import plain_models as plain
from tests.support.odd_tables import WORD_LISTS
from tests.support.plain_models import Doc, load_docs, score_with_latest_model
from tests.support.plain_text import SENTIMENT_TO_LABEL, ReferencePreprocessor
from tests.support.tables import assert_same_rows, read_rows, to_tuples, write_tables


def reference_test_margins(folder, params, hashed=False):
    test_docs = load_docs(folder, "test", labelled=False)
    return zip(
        test_docs,
        plain.fit(load_docs(folder, "train"), params, hashed)
        .margins(test_docs)
        .tolist(),
    )


def assert_minimises_the_objective(coefficients_df, folder, params):
    train_docs = load_docs(folder, "train")
    reference = plain.fit(train_docs, params)
    coefficients = dict(to_tuples(coefficients_df))
    assert coefficients.keys() == {*reference.features.columns, "(intercept)"}
    weights = np.array(
        [*(coefficients[term] for term in reference.features.columns), 0]
    )
    actual = plain.ReferenceModel(
        reference.features, weights, coefficients["(intercept)"]
    )
    assert actual.objective(train_docs, params) == pytest.approx(
        reference.objective(train_docs, params), rel=1e-5
    )
    if params.penalty == "l1":
        assert not weights[
            reference.features.matrix(train_docs).sum(0) < 1 / params.c
        ].any()


def test_hashing_tf(spark, any_dir):
    rows = read_rows(any_dir, "prepared_reviews")
    expected = [
        (row[0], bucket, n)
        for row in rows
        for bucket, n in plain.count_hashed_tokens(row[2]).items()
    ]
    assert_same_rows(features.hashing_tf(spark, any_dir), expected)


def test_naive_bayes_hashed(spark, any_dir):
    margins = reference_test_margins(any_dir, Hyperparams.naive_bayes(), hashed=True)
    assert_same_rows(
        models.naive_bayes_hashed(spark, any_dir),
        [(doc.review_id, m, int(m > 0)) for doc, m in margins],
    )


@pytest.mark.parametrize(
    ("query", "penalty"),
    [(models.logistic_regression, "l2"), (models.logistic_regression_l1, "l1")],
)
def test_logistic_regression_minimises_objective(spark, any_dir, query, penalty):
    assert_minimises_the_objective(
        query(spark, any_dir), any_dir, Hyperparams.log_reg(penalty)
    )


@pytest.mark.parametrize(
    "setting",
    [
        Hyperparams.log_reg("l2", 0.0001),
        Hyperparams.log_reg("l2", 10),
        Hyperparams.log_reg("l1", 10),
    ],
)
def test_logistic_regression_converges_at_search_space_bounds(spark, odd_dir, setting):
    assert_minimises_the_objective(
        Trainer(read_training_rows(spark, odd_dir)).fit(setting).coefficients(),
        odd_dir,
        setting,
    )


def test_grid_converges_when_vocabulary_exceeds_mllib_limit(
    spark, odd_dir, set_options
):
    set_options({MAX_DENSE_COEFFICIENTS.key: 10})
    train_docs = load_docs(odd_dir, "train")
    validator = Validator.k_fold(
        read_training_rows(spark, odd_dir), n_folds=2, refit=True
    )
    for params, result in zip(
        tuning.LOGISTIC_GRID, validator.validate(tuning.LOGISTIC_GRID)
    ):
        assert_minimises_the_objective(result.model.coefficients(), odd_dir, params)
        assert result.mean_auc == pytest.approx(
            plain.mean_auc(train_docs, params, n_folds=2), abs=0.005
        )


def test_fit_converges_when_weights_exceed_broadcast_limit(
    spark, odd_dir, set_options, large_data_plans
):
    set_options({MAX_DENSE_COEFFICIENTS.key: 10})
    model = Trainer(read_training_rows(spark, odd_dir)).fit(
        Hyperparams.log_reg("l2", 0.01)
    )
    assert_minimises_the_objective(model.coefficients(), odd_dir, model.setting)


@pytest.mark.parametrize("dense_coefficients", [10, MAX_DENSE_COEFFICIENTS.default])
def test_fit_raises_when_not_converged(spark, odd_dir, set_options, dense_coefficients):
    set_options(
        {MAX_DENSE_COEFFICIENTS.key: dense_coefficients, MAX_SOLVER_ITERATIONS.key: 1}
    )
    with pytest.raises(NotConverged):
        Trainer(read_training_rows(spark, odd_dir)).fit(Hyperparams.log_reg("l1", 10))


@pytest.mark.parametrize(
    ("decision", "expected"),
    [
        (DecisionRule.SCORE, [0, 1, 1, 1]),
        (DecisionRule.ROUNDED_MARGIN, [0, 0, 1, 1]),
        (DecisionRule.ROUNDED_SCORE, [0, 0, 0, 1]),
    ],
)
def test_decision_rules_near_threshold(spark, decision, expected):
    margins = [0.0, 1e-14, 1e-9, 1e-8]
    predictions_df = add_predictions(
        create_local_df(spark, zip(margins), "margin double"), decision
    )
    assert_same_rows(predictions_df.drop("score"), zip(margins, expected), tolerance=0)


def test_validator_tokenises_once_across_model_families(spark, odd_dir):
    n_tokenised = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_tokenised.add(len(batch))
            yield batch

    class CountingTfidf(TfidfVectorizer):
        def with_counts(self, docs):
            return super().with_counts(docs.mapInArrow(count_rows, docs.schema))

    validator = Validator.k_fold(
        read_training_rows(spark, odd_dir), CountingTfidf(), n_folds=2
    )
    for params in (Hyperparams.naive_bayes(), Hyperparams.log_reg()):
        validator.validate([params])
    assert n_tokenised.value == len(load_docs(odd_dir, "train"))


@pytest.mark.parametrize(
    ("query", "hashed"), [(models.fit_predict, False), (models.logistic_hashed, True)]
)
def test_logistic_scores(spark, any_dir, query, hashed):
    scored_rows = to_tuples(query(spark, any_dir))
    margins = reference_test_margins(any_dir, Hyperparams.log_reg(), hashed)
    expected = [
        (doc.review_id, doc.sentiment, float(plain.sigmoid(margin)))
        for doc, margin in margins
    ]
    assert_same_rows([row[:3] for row in scored_rows], expected, tolerance=2e-3)
    assert all(prediction == (score > 0.5) for *_, score, prediction in scored_rows)


def test_identical_texts_get_identical_scores(spark, odd_dir):
    texts = {
        doc.review_id: doc.review for doc in load_docs(odd_dir, "test", labelled=False)
    }
    scores = {
        (texts[review_id], score)
        for review_id, score, _ in to_tuples(models.naive_bayes_predict(spark, odd_dir))
    }
    assert len(scores) == len(set(texts.values())) < len(texts)


def test_fitted_top_features(spark, data_dir):
    reference = plain.fit(load_docs(data_dir, "train"), Hyperparams.log_reg())
    sorted_weights = sorted(reference.weights.tolist())
    expected = [("negative", rank + 1, sorted_weights[rank]) for rank in range(20)]
    expected += [
        ("positive", rank + 1, sorted_weights[-rank - 1]) for rank in range(20)
    ]
    top_features = to_tuples(models.fitted_top_features(spark, data_dir))
    assert_same_rows(
        [(polarity, rank, weight) for polarity, rank, _, weight in top_features],
        expected,
        tolerance=1e-3,
    )
    assert all(
        abs(weight - reference.weights[reference.features.columns[term]]) < 1e-3
        for *_, term, weight in top_features
    )


def test_save_load_round_trip_preserves_scores(spark, odd_dir):
    scores = to_tuples(models.save_load_model(spark, odd_dir))
    assert all(fitted == loaded for *_, fitted, loaded in scores)
    for params, tolerance in (
        (Hyperparams.naive_bayes(), 1e-9),
        (Hyperparams.log_reg(), 1e-3),
    ):
        expected = [
            (doc.review_id, float(plain.sigmoid(m)))
            for doc, m in reference_test_margins(odd_dir, params)
        ]
        assert_same_rows(
            [row[1:3] for row in scores if row[0] == params.family], expected, tolerance
        )


def test_save_overwrites_existing_model(spark, odd_dir, tmp_path):
    train_df = read_training_rows(spark, odd_dir)
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        LinearModel.load(spark, model_dir)
    Trainer(train_df).fit(Hyperparams.naive_bayes()).save(model_dir)
    new_model = Trainer(train_df, HASHED).fit(Hyperparams.naive_bayes(0.5))
    new_model.save(model_dir)
    LinearModel.load(spark, model_dir).save(model_dir)

    loaded_model = LinearModel.load(spark, model_dir)
    docs_df = create_local_df(
        spark, [(1, "good unheard"), (2, None)], "review_id bigint, review string"
    )
    assert loaded_model.setting == new_model.setting
    assert_same_rows(loaded_model.score(docs_df), to_tuples(new_model.score(docs_df)))


@pytest.mark.parametrize(
    "query",
    [
        models.naive_bayes,
        models.naive_bayes_predict,
        models.naive_bayes_hashed,
        models.logistic_regression_l1,
        models.fitted_top_features,
        models.save_load_model,
    ],
)
def test_single_class_training_data_returns_empty_result(spark, tmp_path, query):
    rows = [
        (1, "train", "good film", 1, 1, 1, []),
        (2, "test", "bad film", 0, 1, 1, []),
    ]
    assert query(spark, write_tables(tmp_path, prepared_reviews=rows)).isEmpty()


@pytest.mark.parametrize("query", [models.naive_bayes_predict, models.fit_predict])
def test_score_equals_class_prior_when_vocabulary_is_empty(spark, tmp_path, query):
    rows = [(n, "train", None, int(n > 0), 1, 1, []) for n in range(4)] + [
        (9, "test", "bad film", 0, 1, 1, [])
    ]
    scored_df = query(spark, write_tables(tmp_path, prepared_reviews=rows))
    assert_same_rows(
        scored_df.select("score", "prediction"), [(0.75, 1)], tolerance=1e-6
    )


def test_predict_unlabelled_reviews(spark, odd_dir):
    preprocessor = ReferencePreprocessor.load(odd_dir)
    reviews = (row for row in read_rows(odd_dir, "reviews") if row[1] is not None)
    docs = [
        Doc(row[0], "", preprocessor.prepare(row[1])[0], SENTIMENT_TO_LABEL.get(row[2]))
        for row in reviews
    ]
    unlabelled = [doc for doc in docs if doc.sentiment is None]
    margins = plain.fit(
        [doc for doc in docs if doc.sentiment is not None], Hyperparams.naive_bayes()
    ).margins(unlabelled)
    expected = [
        (doc.review_id, float(plain.sigmoid(m)), int(m > 1e-9))
        for doc, m in zip(unlabelled, margins)
    ]
    assert_same_rows(models.predict_unlabelled_reviews(spark, odd_dir), expected)


def test_rescoring_overwrites_only_predictions_of_same_model(spark, odd_dir, tmp_path):
    old_data_dir = write_tables(
        tmp_path / "older",
        **WORD_LISTS,
        reviews=[(1, "x", None, None, None)],
        model_terms=[(1, "good", 1.0, 1.0)],
    )
    output_dir = str(tmp_path / "output")
    expected = [
        (review_id, 9, *result)
        for review_id, result in score_with_latest_model(odd_dir).items()
    ]
    assert_same_rows(
        scoring.score_raw_reviews(spark, old_data_dir, output_dir), [(1, 1, 0.5, 0)]
    )
    for _ in range(2):
        assert_same_rows(
            scoring.score_raw_reviews(spark, odd_dir, output_dir), expected
        )
    assert spark.read.parquet(f"{output_dir}/predictions").count() == len(expected) + 1


def test_film_sentiment(spark, any_dir):
    results = score_with_latest_model(any_dir)
    rows_by_film = {}
    for review_id, text, sentiment, film_id, _ in read_rows(any_dir, "reviews"):
        if text is not None and film_id is not None:
            rows_by_film.setdefault(film_id, []).append(
                (*results[review_id], SENTIMENT_TO_LABEL.get(sentiment))
            )
    expected = []
    for film_id, rows in rows_by_film.items():
        scores, predictions, _ = zip(*rows)
        is_correct = [
            prediction == label for _, prediction, label in rows if label is not None
        ]
        accuracy = sum(is_correct) / len(is_correct) if is_correct else None
        expected.append(
            (
                film_id,
                len(rows),
                sum(scores) / len(rows),
                sum(predictions),
                len(is_correct),
                accuracy,
            )
        )
    assert_same_rows(scoring.film_sentiment(spark, any_dir), expected)
