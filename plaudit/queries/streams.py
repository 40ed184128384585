"""Queries that run each streaming job over all available input. Reuse ``output_dir`` to resume a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs import stream, watch
from plaudit.plans.lineage import new_scratch_path
from plaudit.queries.shared import flatten_prepared
from plaudit.sources.tables import table_path


def page_watch_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each snapshot that does not contain the not-found marker."""
    job_dir = output_dir or new_scratch_path(spark, "page-watch")
    return watch.run(
        spark,
        watch.WatchSettings(table_path(data_dir, "page_snapshots"), job_dir, once=True),
    )


def page_status_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest status of each monitored page."""
    return _run_stream_job("page-status", spark, data_dir, output_dir)


def prepare_reviews_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cleaned records from the ingested files."""
    return flatten_prepared(
        _run_stream_job("prepare-reviews", spark, data_dir, output_dir), "file_id"
    )


def daily_sentiment_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate predicted sentiment per day using the latest stored model."""
    return _run_stream_job("daily-sentiment", spark, data_dir, output_dir)


def naive_bayes_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train naive Bayes incrementally on raw term counts and return its parameters."""
    return _run_stream_job("naive-bayes", spark, data_dir, output_dir)


def confusion_matrix_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the confusion matrix counts and accuracy per model and split."""
    return _run_stream_job("confusion-matrix", spark, data_dir, output_dir)


def trial_state_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest state of each trial."""
    return _run_stream_job("trial-state", spark, data_dir, output_dir)


def _run_stream_job(
    job_name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return stream.run(
        spark,
        stream.StreamSettings(
            job_name, data_dir, output_dir or new_scratch_path(spark, job_name)
        ),
    )
