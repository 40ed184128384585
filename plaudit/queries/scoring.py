"""Queries that inspect the stored models and score reviews with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs import score
from plaudit.ml import scoring
from plaudit.ml.stored_models import score_with_all_models
from plaudit.operators import coefficients
from plaudit.plans.lineage import new_scratch_path
from plaudit.sources.tables import read_table


def feature_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms of each stored model by coefficient magnitude."""
    return coefficients.rank_coefficients(
        read_table(spark, data_dir, "model_terms").drop("idf"), ["model_id"]
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 negative and top 20 positive terms of each stored model."""
    return coefficients.select_top_features(
        read_table(spark, data_dir, "model_terms"), ["model_id"]
    )


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full prepared corpus with each stored model."""
    prepared_df = read_table(spark, data_dir, "prepared_reviews")
    return score_with_all_models(
        prepared_df, read_table(spark, data_dir, "model_terms")
    )


def score_raw_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The raw reviews as the newest stored model scores them, kept in ``output_dir``/predictions."""
    return score.run(
        spark,
        score.ScoreSettings(data_dir, output_dir or new_scratch_path(spark, "scoring")),
    )


def film_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted sentiment per film, including its agreement with the review labels."""
    return scoring.aggregate_film_sentiment(
        read_table(spark, data_dir, "reviews"),
        scoring.ReviewScorer.load(spark, data_dir),
    )
