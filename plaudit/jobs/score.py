"""Scoring job: clean raw reviews, apply a trained model and write its predictions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plaudit.ml.scoring import ReviewScorer
from plaudit.sources.tables import (
    SCHEMAS,
    read_parquet_or_empty,
    table_path,
    write_partition,
    write_table,
)

_PREDICTIONS_SCHEMA = "review_id bigint, score double, prediction int, model_id bigint"


@dataclass(frozen=True)
class ScoreSettings:
    """``data_dir`` contains the word lists and, by default, the reviews and the model_terms table.

    Set ``model_dir`` to use a model saved by the training job instead, and ``input_path`` to score other reviews.
    """

    data_dir: str
    output_dir: str
    model_dir: str = ""
    input_path: str = ""


def run(spark: SparkSession, settings: ScoreSettings) -> DataFrame:
    """Overwrite the model's predictions and return them.

    The latest model in model_terms writes to its own partition of ``output_dir``/predictions; a model
    loaded from ``model_dir`` writes to the table ``output_dir``/saved_model_predictions.
    """
    scorer = ReviewScorer.load(spark, settings.data_dir, settings.model_dir)
    input_path = settings.input_path or table_path(settings.data_dir, "reviews")
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(input_path)
    scored = scorer.score(reviews.select("review_id", "review")).drop("margin")
    if settings.model_dir:
        return write_table(scored, f"{settings.output_dir}/saved_model_predictions")

    path = f"{settings.output_dir}/predictions"
    if scorer.model_id is not None:
        write_partition(scored, path, model_id=scorer.model_id)
    predictions = read_parquet_or_empty(spark, path, _PREDICTIONS_SCHEMA).filter(
        col("model_id") == scorer.model_id
    )
    return predictions.select("review_id", "model_id", "score", "prediction")
