"""Run one of the streaming jobs that incrementally update a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from plaudit.ml.scoring import ReviewScorer
from plaudit.operators.preparation import ReviewPreprocessor
from plaudit.sources.tables import table_path
from plaudit.streaming.base import StreamJob
from plaudit.streaming.models import (
    StreamingConfusionMatrix,
    IncrementalNaiveBayes,
    LatestTrialStates,
)
from plaudit.streaming.pages import PageStatus
from plaudit.streaming.reviews import DailySentiment, DeliveryPreprocessor

_JOBS: dict[str, Callable[[SparkSession, StreamSettings], StreamJob]] = {
    "page-status": lambda spark, settings: PageStatus(spark, settings.output_dir),
    "prepare-reviews": lambda spark, settings: DeliveryPreprocessor(
        spark, settings.output_dir, ReviewPreprocessor.load(spark, settings.data_dir)
    ),
    "daily-sentiment": lambda spark, settings: DailySentiment(
        spark,
        settings.output_dir,
        ReviewScorer.load(spark, settings.data_dir, settings.model_dir),
    ),
    "naive-bayes": lambda spark, settings: IncrementalNaiveBayes(
        spark, settings.output_dir
    ),
    "confusion-matrix": lambda spark, settings: StreamingConfusionMatrix(
        spark, settings.output_dir
    ),
    "trial-state": lambda spark, settings: LatestTrialStates(
        spark, settings.output_dir
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """The job streams its source table in ``data_dir``. With no ``interval``, it processes available data and stops.

    If ``model_dir`` is set, daily-sentiment uses the model saved there by the training job.
    """

    job: str = field(metadata={"choices": tuple(_JOBS)})
    data_dir: str
    output_dir: str
    interval: str = ""
    model_dir: str = ""


def run(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Run the stream until it terminates, then return its stored output. A restart resumes where it left off."""
    job = _JOBS[settings.job](spark, settings)
    job.start(
        table_path(settings.data_dir, job.source_table), settings.interval
    ).awaitTermination()
    return job.result()
