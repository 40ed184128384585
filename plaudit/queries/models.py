"""Queries that fit classifiers on the prepared training set and score the test set."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from plaudit.functions.labels import class_label
from plaudit.ml.model import DecisionRule, LinearModel
from plaudit.ml.naive_bayes import NaiveBayes
from plaudit.ml.settings import Hyperparams
from plaudit.ml.trainer import Trainer
from plaudit.ml.training_set import TrainingSet
from plaudit.ml.vectorizers import HASHED, TFIDF, Vectorizer
from plaudit.operators.coefficients import select_top_features
from plaudit.operators.corpus import filter_labelled_rows
from plaudit.operators.preparation import ReviewPreprocessor
from plaudit.plans.lineage import checkpoint, new_scratch_path
from plaudit.plans.parallelism import run_concurrently, repartition_if_small
from plaudit.queries.shared import read_training_rows
from plaudit.sources.tables import read_table


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on TF-IDF weights and return its parameters."""
    return (
        NaiveBayes(TrainingSet(read_training_rows(spark, data_dir)))
        .parameters()
        .withColumnRenamed("feature", "term")
    )


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with naive Bayes on TF-IDF weights."""
    scored_df = _predict(
        spark, data_dir, Hyperparams.naive_bayes(), TFIDF, DecisionRule.ROUNDED_SCORE
    )
    return scored_df.select("review_id", "score", "prediction")


def naive_bayes_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with naive Bayes on hashed term counts."""
    scored_df = _predict(
        spark, data_dir, Hyperparams.naive_bayes(), HASHED, DecisionRule.ROUNDED_MARGIN
    )
    return scored_df.select("review_id", col("margin").alias("log_odds"), "prediction")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L2-regularised logistic regression on TF-IDF weights and return its coefficients."""
    return _fit(spark, data_dir, Hyperparams.log_reg("l2")).coefficients()


def logistic_regression_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L1-regularised logistic regression and return its coefficients, most of which are zero."""
    return _fit(spark, data_dir, Hyperparams.log_reg("l1")).coefficients()


def fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with logistic regression on TF-IDF weights."""
    return _predict(
        spark, data_dir, Hyperparams.log_reg(), TFIDF, DecisionRule.SCORE
    ).drop("margin")


def logistic_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with logistic regression on hashed term counts."""
    return _predict(
        spark, data_dir, Hyperparams.log_reg(), HASHED, DecisionRule.SCORE
    ).drop("margin")


def fitted_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression and return the 20 most predictive terms for each class."""
    return select_top_features(logistic_regression(spark, data_dir))


def save_load_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model family's test set scores before and after a save/load round trip."""
    models_dir = output_dir or new_scratch_path(spark, "models")
    trainer = Trainer(read_training_rows(spark, data_dir))
    test_df = _read_test_rows(spark, data_dir)

    def score_round_trip(params: Hyperparams) -> DataFrame:
        fitted_model = trainer.fit(params)
        fitted_model.save(f"{models_dir}/{params.family}")
        loaded_model = LinearModel.load(spark, f"{models_dir}/{params.family}")
        before_df = fitted_model.score(test_df).select(
            "review_id", col("score").alias("score_fitted")
        )
        after_df = loaded_model.score(test_df).select(
            "review_id", col("score").alias("score_loaded")
        )
        return before_df.join(after_df, "review_id").select(
            lit(params.family).alias("family"), "*"
        )

    param_sets = (Hyperparams.naive_bayes(), Hyperparams.log_reg())
    return DataFrame.unionByName(
        *run_concurrently(
            spark, [partial(score_round_trip, params) for params in param_sets]
        )
    )


def predict_unlabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on the labelled raw reviews and score the unlabelled ones."""
    raw_df = read_table(spark, data_dir, "reviews").dropna(subset="review")
    reviews_df = raw_df.select(
        "review_id", "review", class_label(col("sentiment")).alias("sentiment")
    )
    cleaned_df = checkpoint(
        ReviewPreprocessor.load(spark, data_dir)
        .clean(repartition_if_small(reviews_df))
        .drop("ne")
    )
    model = Trainer(filter_labelled_rows(cleaned_df)).fit(Hyperparams.naive_bayes())
    scored_df = model.score(
        cleaned_df.filter(isnull("sentiment")), DecisionRule.ROUNDED_SCORE
    )
    return scored_df.select("review_id", "score", "prediction")


def _read_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared_df = read_table(spark, data_dir, "prepared_reviews")
    return prepared_df.filter(col("split") == "test").select(
        "review_id", "sentiment", "review"
    )


def _fit(
    spark: SparkSession,
    data_dir: str,
    params: Hyperparams,
    vectorizer: Vectorizer = TFIDF,
) -> LinearModel:
    return Trainer(read_training_rows(spark, data_dir), vectorizer).fit(params)


def _predict(
    spark: SparkSession,
    data_dir: str,
    params: Hyperparams,
    vectorizer: Vectorizer,
    decision_rule: DecisionRule,
) -> DataFrame:
    return _fit(spark, data_dir, params, vectorizer).score(
        _read_test_rows(spark, data_dir), decision_rule
    )
