"""Streaming jobs that preprocess and score incoming reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from plaudit.functions.dates import utc_day
from plaudit.ml.scoring import ReviewScorer
from plaudit.operators.preparation import ReviewPreprocessor
from plaudit.plans.lineage import checkpoint
from plaudit.plans.parallelism import rebalance_partitions
from plaudit.sources.deliveries import malformed, parse_records, filter_well_formed
from plaudit.sources.tables import read_parquet_or_empty, write_partition
from plaudit.sources.upserts import UpsertTable, make_sum_combiner
from plaudit.streaming.base import StreamJob

_PREPARED_SCHEMA = "file_id bigint, review string, sentiment int, number_of_sentences int, review_length int, ne array<string>"
_DAY_SCHEMA = (
    "posted_on date, n_reviews bigint, n_predicted_positive bigint, score_sum double"
)


class DeliveryPreprocessor(StreamJob):
    """Preprocesses records from delivered files into ``prepared`` and quarantines malformed ones.

    Each batch writes its own partition in both tables, and a replay overwrites that partition.
    """

    source_table = "review_files"

    def __init__(
        self, spark: SparkSession, folder: str, preprocessor: ReviewPreprocessor
    ):
        super().__init__(spark, folder)
        self._preparer = preprocessor

    def result(self) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/prepared", _PREPARED_SCHEMA
        ).drop("batch_id")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select("file_id", "csv_text").writeStream.foreachBatch(
            self._append
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = parse_records(batch_df)
        write_partition(
            malformed(records_df), f"{self.folder}/quarantine", batch_id=batch_id
        )
        prepared_df = self._preparer.prepare(
            rebalance_partitions(filter_well_formed(records_df))
        )
        write_partition(prepared_df, f"{self.folder}/prepared", batch_id=batch_id)


class DailySentiment(StreamJob):
    """Maintains predicted sentiment totals per UTC day. Late-arriving reviews are always counted."""

    source_table = "reviews"

    def __init__(self, spark: SparkSession, folder: str, scorer: ReviewScorer):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._days = UpsertTable(
            spark,
            f"{folder}/days",
            _DAY_SCHEMA,
            ["posted_on"],
            make_sum_combiner("posted_on"),
        )

    def result(self) -> DataFrame:
        return (
            self._days.read()
            .withColumn("mean_score", col("score_sum") / col("n_reviews"))
            .drop("score_sum")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        day = utc_day(col("posted_at"))
        dated_df = stream_df.dropna(subset="posted_at").select(
            "review_id", "review", day.alias("posted_on")
        )
        return dated_df.writeStream.foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        # Use a checkpoint because Spark cleans those up; a temporary table would last as long as the stream runs.
        increments_df = self._scorer.score(batch_df, keep=checkpoint).select(
            "posted_on",
            lit(1).alias("n_reviews"),
            col("prediction").alias("n_predicted_positive"),
            col("score").alias("score_sum"),
        )
        self._days.upsert(increments_df, batch_id)
