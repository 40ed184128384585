"""Streaming job that alerts on each polled page snapshot that lacks the not-found message."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators.pages import NOT_FOUND_MARKER
from plaudit.streaming.pages import PageAlerts


@dataclass(frozen=True)
class WatchSettings:
    """Job settings. With ``once``, the job processes the available snapshots and then stops."""

    source_path: str
    output_dir: str
    marker: str = NOT_FOUND_MARKER
    interval: str = "5 minutes"
    once: bool = False


def run(spark: SparkSession, settings: WatchSettings) -> DataFrame:
    """Run the stream until it terminates, then return all alerts so far. A restart resumes where it left off."""
    alerts = PageAlerts(spark, settings.output_dir, settings.marker)
    alerts.start(
        settings.source_path, None if settings.once else settings.interval
    ).awaitTermination()
    return alerts.result()
