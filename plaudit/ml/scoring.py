"""Score raw reviews and aggregate the results per film."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from plaudit.functions.labels import class_label
from plaudit.ml.model import DecisionRule, PersistFn, LinearModel
from plaudit.ml.stored_models import load_latest_model
from plaudit.operators.preparation import ReviewPreprocessor
from plaudit.plans.parallelism import run_concurrently, repartition_if_small
from plaudit.sources.tables import read_table


@dataclass(frozen=True)
class ReviewScorer:
    """A model paired with the preprocessing that was applied to its training data."""

    preparer: ReviewPreprocessor
    model: LinearModel
    decision: DecisionRule = DecisionRule.SCORE
    model_id: int | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, model_dir: str = ""
    ) -> ReviewScorer:
        """Load the word lists from ``data_dir``, and the model in ``model_dir`` or else the latest in ``data_dir``."""
        if model_dir:
            return cls(
                ReviewPreprocessor.load(spark, data_dir),
                LinearModel.load(spark, model_dir),
            )
        model_terms = read_table(spark, data_dir, "model_terms")
        preprocessor, (model_id, model) = run_concurrently(
            spark,
            [
                lambda: ReviewPreprocessor.load(spark, data_dir),
                lambda: load_latest_model(model_terms),
            ],
        )
        return cls(preprocessor, model, DecisionRule.ROUNDED_MARGIN, model_id)

    def score(self, reviews: DataFrame, keep: PersistFn | None = None) -> DataFrame:
        """Replace ``review`` with ``margin``, ``score`` and ``prediction``, dropping null reviews."""
        cleaned = self.preparer.clean(
            repartition_if_small(reviews.dropna(subset="review"))
        ).drop("ne")
        return self.model.score(cleaned, self.decision, keep)


def aggregate_film_sentiment(reviews: DataFrame, scorer: ReviewScorer) -> DataFrame:
    """Aggregate predicted sentiment per film, with the accuracy on its labelled reviews."""
    film_reviews = reviews.dropna(subset="film_id").select(
        "review_id", "film_id", "review", class_label(col("sentiment")).alias("label")
    )
    return (
        scorer.score(film_reviews)
        .groupBy("film_id")
        .agg(
            count(lit(1)).alias("n_reviews"),
            avg("score").alias("mean_score"),
            F.sum("prediction").alias("n_predicted_positive"),
            count("label").alias("n_labelled"),
            avg((col("prediction") == col("label")).cast("int")).alias("accuracy"),
        )
    )
