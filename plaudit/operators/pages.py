"""Determine page availability from polled snapshots ``(snapshot_id, url, html, fetched_at)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit

from plaudit.plans.lineage import checkpoint
from plaudit.plans.ordering import (
    SLICE_COLUMN,
    OrderedGroups,
    assign_range_slices,
    cumulative_frame,
)

# Text that the monitored site returns for a missing page (Russian for "Error 404. No such page exists").
NOT_FOUND_MARKER = "ОШИБКА 404. ТАКОЙ СТРАНИЦЫ НЕ СУЩЕСТВУЕТ"


def flag_missing_pages(
    snapshots: DataFrame, marker: str = NOT_FOUND_MARKER
) -> DataFrame:
    """Return deduplicated snapshots with ``page_missing``, which is true if the raw HTML contains the marker."""
    return snapshots.select(
        "snapshot_id", "url", col("html").contains(marker).alias("page_missing")
    ).distinct()


def get_availability(snapshots: DataFrame, marker: str = NOT_FOUND_MARKER) -> DataFrame:
    """Return the successfully fetched snapshots, with an ``available`` flag in place of ``html``."""
    fetched = snapshots.filter(col("html").isNotNull())
    return fetched.select(
        "url",
        "snapshot_id",
        "fetched_at",
        (~col("html").contains(marker)).alias("available"),
    )


def compute_availability_intervals(
    snapshots: DataFrame, marker: str = NOT_FOUND_MARKER
) -> DataFrame:
    """Return one row per run of consecutive snapshots of a page with the same availability (gaps and islands).

    The history may be skewed towards one page, so runs are computed within range slices of the
    timeline and then merged across slice boundaries.
    """
    order_cols = ("fetched_at", "snapshot_id")
    available = col("available")
    slice_window = Window.partitionBy(SLICE_COLUMN, "url").orderBy(*order_cols)
    runs = (
        assign_range_slices(
            get_availability(snapshots, marker).distinct(), "url", *order_cols
        )
        .withColumn("changes", available != lag(available).over(slice_window))
        .withColumn("run_no", count_if("changes").over(cumulative_frame(slice_window)))
        .groupBy(SLICE_COLUMN, "url", "run_no", "available")
        .agg(
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
            count(lit(1)).alias("n"),
        )
    )
    is_interval_start = ~available.eqNullSafe(col("previous"))
    numbered_runs = (
        OrderedGroups(checkpoint(runs), ["url"], ["run_no"])
        .with_neighbours(available, col("run_no"))
        .with_running_sums({"spell_no": is_interval_start.cast("bigint")})
    )
    return numbered_runs.rows.groupBy("url", "spell_no", "available").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.sum("n").alias("n_snapshots"),
    )
