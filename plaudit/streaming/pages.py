"""Streaming jobs that monitor the availability of polled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from plaudit.functions.dates import utc_day
from plaudit.operators.pages import NOT_FOUND_MARKER, get_availability
from plaudit.plans.lineage import checkpoint_with_metrics
from plaudit.sources import files
from plaudit.sources.tables import read_parquet_or_empty
from plaudit.sources.upserts import UpsertTable
from plaudit.streaming.base import StreamJob

_ALERT_SCHEMA = "snapshot_id bigint, url string, fetched_at timestamp, fetched_on date, batch_id bigint"
_STATUS_SCHEMA = "url string, snapshot_id bigint, fetched_at timestamp, available boolean, last_available_at timestamp"


class PageAlerts(StreamJob):
    """Appends an alert for each successfully fetched snapshot that does not contain the not-found marker.

    Duplicate snapshots can arrive arbitrarily late, so a watermark cannot bound the deduplication
    state. Batches are deduplicated against the alert table instead. It is partitioned by fetch date
    and then by batch, so each batch lists and reads only the date partitions that it touches.
    """

    source_table = "page_snapshots"

    def __init__(
        self, spark: SparkSession, folder: str, marker: str = NOT_FOUND_MARKER
    ):
        super().__init__(spark, folder)
        self._marker = marker

    def result(self) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/alerts", _ALERT_SCHEMA
        ).drop("batch_id", "fetched_on")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        alerts_df = (
            get_availability(stream_df, self._marker)
            .filter("available")
            .select("snapshot_id", "url", "fetched_at")
        )
        return alerts_df.withColumn(
            "fetched_on", utc_day(col("fetched_at"))
        ).writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df, batch_metrics = checkpoint_with_metrics(
            batch_df.distinct(), days=collect_set("fetched_on")
        )
        table_dir = files.claim_output_dir(self.spark, f"{self.folder}/alerts")
        partition_paths = (
            f"{table_dir}/fetched_on={day}" for day in batch_metrics["days"]
        )
        if existing_paths := [
            path for path in partition_paths if files.exists(self.spark, path)
        ]:
            existing_df = (
                self.spark.read.schema(_ALERT_SCHEMA)
                .option("basePath", table_dir)
                .parquet(*existing_paths)
            )
            alerts_df = alerts_df.join(
                existing_df.filter(col("batch_id") < batch_id),
                "snapshot_id",
                "left_anti",
            )
        writer = (
            alerts_df.withColumn("batch_id", lit(batch_id))
            .hint("rebalance", "fetched_on")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_dir, "overwrite", ["fetched_on", "batch_id"]
        )


class PageStatus(StreamJob):
    """Maintains each page's latest snapshot and the time it was last available."""

    source_table = "page_snapshots"

    def __init__(
        self, spark: SparkSession, folder: str, marker: str = NOT_FOUND_MARKER
    ):
        super().__init__(spark, folder)
        self._marker = marker
        self._pages = UpsertTable(
            spark, f"{folder}/pages", _STATUS_SCHEMA, ["url"], _aggregate_latest_status
        )

    def result(self) -> DataFrame:
        return self._pages.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        available_at = when(col("available"), col("fetched_at"))
        states_df = get_availability(stream_df, self._marker).withColumn(
            "last_available_at", available_at
        )
        return states_df.writeStream.foreachBatch(self._pages.upsert)


def _aggregate_latest_status(states: DataFrame) -> DataFrame:
    pages_df = states.groupBy("url").agg(
        F.max(struct("fetched_at", "snapshot_id", "available")).alias("latest"),
        F.max("last_available_at").alias("last_available_at"),
    )
    return pages_df.select(
        "url",
        "latest.snapshot_id",
        "latest.fetched_at",
        "latest.available",
        "last_available_at",
    )
