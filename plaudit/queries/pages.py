"""Queries on the snapshot history of monitored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import pages
from plaudit.sources.tables import read_table


def page_marker_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored snapshot contains the not-found marker."""
    return pages.flag_missing_pages(read_table(spark, data_dir, "page_snapshots"))


def page_availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each page was available or missing."""
    return pages.compute_availability_intervals(
        read_table(spark, data_dir, "page_snapshots")
    )
