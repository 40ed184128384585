"""Streaming jobs that maintain a naive Bayes model, per-model confusion counts and search trial states."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from plaudit.functions.labels import CLASSES
from plaudit.functions.tokens import terms
from plaudit.operators import metrics, trials
from plaudit.operators.corpus import filter_labelled_rows
from plaudit.plans.lineage import checkpoint
from plaudit.plans.parallelism import repartition_if_small
from plaudit.sources.tables import SCHEMAS
from plaudit.sources.upserts import UpsertTable, make_sum_combiner
from plaudit.streaming.base import StreamJob

_COUNTS_SCHEMA = "term string, count_0 bigint, count_1 bigint"
_CONFUSION_SCHEMA = (
    "model_name string, split string, tn bigint, fp bigint, fn bigint, tp bigint"
)
# Sentinel term counted once per review, so class sizes are updated in the same upsert as the term counts.
_DOC_COUNT_TERM = "(review)"


class IncrementalNaiveBayes(StreamJob):
    """Maintains per-class term counts, from which a naive Bayes model can be derived at any time."""

    source_table = "prepared_reviews"

    def __init__(self, spark: SparkSession, folder: str, alpha: float = 1.0):
        super().__init__(spark, folder)
        self._alpha = alpha
        self._counts = UpsertTable(
            spark,
            f"{folder}/term_counts",
            _COUNTS_SCHEMA,
            ["term"],
            make_sum_combiner("term"),
        )

    def result(self) -> DataFrame:
        """Return ``term_count``, ``log_prob`` and the class ``log_prior`` for each non-empty class and term."""
        counts_df = self._counts.read()
        is_term = col("term") != _DOC_COUNT_TERM

        def sum_by_class(condition: Column) -> Column:
            return array(
                *(
                    zeroifnull(F.sum(when(condition, col(f"count_{label}"))))
                    for label in CLASSES
                )
            )

        n_terms, n_tokens, n_docs = counts_df.agg(
            count_if(is_term), sum_by_class(is_term), sum_by_class(~is_term)
        ).first()

        def build_class_params(label: int) -> Column:
            count = col(f"count_{label}")
            return struct(
                lit(label).alias("sentiment"),
                "term",
                count.alias("term_count"),
                log(
                    (count + self._alpha) / (n_tokens[label] + self._alpha * n_terms)
                ).alias("log_prob"),
                log(lit(n_docs[label] / max(sum(n_docs), 1))).alias("log_prior"),
            )

        params_df = counts_df.filter(is_term).select(
            inline(array(*map(build_class_params, CLASSES)))
        )
        return params_df.filter(
            col("sentiment").isin([label for label in CLASSES if n_docs[label]])
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            filter_labelled_rows(stream_df, "train")
            .select("sentiment", "review")
            .writeStream.foreachBatch(self._add)
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        review_terms = array_append(terms(coalesce("review", lit(""))), _DOC_COUNT_TERM)
        indicators = (
            (col("sentiment") == label).cast("int").alias(f"count_{label}")
            for label in CLASSES
        )
        self._counts.upsert(
            repartition_if_small(batch_df).select(
                explode(review_terms).alias("term"), *indicators
            ),
            batch_id,
        )


class StreamingConfusionMatrix(StreamJob):
    """Maintains confusion counts per model and split, deduplicating redelivered samples.

    Samples have no event time to watermark on, so the state store holds one key per sample. Use
    the RocksDB state store, which ``plaudit.session`` configures, rather than the executor heap.
    """

    source_table = "model_scores"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["model_name", "split"]
        self._counts = UpsertTable(
            spark, f"{folder}/counts", _CONFUSION_SCHEMA, keys, make_sum_combiner(*keys)
        )

    def result(self) -> DataFrame:
        return self._counts.read().withColumn("accuracy", metrics.accuracy())

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Deduplicate each Arrow batch before the shuffle, which streaming dropDuplicates does not do."""
            for batch in batches:
                yield from pa.table(batch).group_by(batch.column_names).aggregate(
                    []
                ).to_batches()

        valid_df = stream_df.drop("score").filter(metrics.is_in_confusion_matrix())
        deduped_df = valid_df.mapInArrow(
            deduplicate_batches, valid_df.schema
        ).dropDuplicates(["model_name", "sample_id"])
        return deduped_df.writeStream.foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch even on a replay, because the deduplication state must still be updated.
        counts_df = checkpoint(metrics.confusion_counts(batch_df, self._counts.keys))
        self._counts.upsert(counts_df, batch_id)


class LatestTrialStates(StreamJob):
    """Maintains the latest log entry for each trial."""

    source_table = "trial_log"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = SCHEMAS[self.source_table]
        self._states = UpsertTable(
            spark,
            f"{folder}/trials",
            schema,
            trials.TRIAL_KEY,
            trials.get_latest_entries,
        )

    def result(self) -> DataFrame:
        states_df = self._states.read().withColumn("loss", 1 - trials.finished_auc())
        return states_df.select(
            *trials.TRIAL_KEY,
            "entry_id",
            "status",
            *trials.HYPERPARAM_COLUMNS,
            "loss",
            "logged_at",
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._states.upsert)
