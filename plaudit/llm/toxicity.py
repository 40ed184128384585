"""Score documents for toxicity with a subsequence-kernel SVM trained on labelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, octet_length, xxhash64

from plaudit.llm.batches import (
    Columns,
    map_batches,
    repartition_small_input,
    prepare_session,
    release_memory,
    text_chunks,
)
from plaudit.llm.insult_model import InsultModel, SvmSettings
from plaudit.llm.tables import doc_id, sanitized_text
from plaudit.plans.lineage import store
from plaudit.sources.tables import create_local_df

_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class SampleBounds:
    """Per-class limits on the training sample, in texts and bytes. They do not limit scoring."""

    toxic_texts: int = 1_500
    toxic_bytes: int = 4 << 20
    clean_texts: int = 6_000
    clean_bytes: int = 10 << 20


def train(
    documents: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    svm: SvmSettings = SvmSettings(),
) -> InsultModel:
    """Train the classifier on the ``training_sample`` of documents, which may be single sentences.

    Training runs on an executor, and only the model is collected to the driver. If the sample has fewer
    than two classes, the model gives every text the same score.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        texts, is_toxic = pa.concat_batches(list(batches)).columns
        yield {
            "model": [
                pickle.dumps(
                    InsultModel.fit(texts, is_toxic.to_numpy(zero_copy_only=False), svm)
                )
            ]
        }

    sample = (
        training_sample(documents, labels, bounds)
        .repartition(1)
        .sortWithinPartitions("draw")
        .drop("draw")
    )
    if model_rows := map_batches(sample, fit_partition, "model binary").collect():
        return pickle.loads(model_rows[0].model)
    return InsultModel.fit(pa.array([], pa.string()), np.zeros(0, bool), svm)


def training_sample(
    documents: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
) -> DataFrame:
    """Return ``draw``, ``text`` and ``toxic`` for a bounded sample of the documents in ``labels`` (doc_id, toxic).

    The sampling key ``draw`` is a hash of the text, so it is independent of ids and partitioning. Identical
    texts are deduplicated and take their majority label, with ties labelled toxic. Null ids and labels
    other than 0 and 1 are ignored.
    """
    texts = documents.select(doc_id(), sanitized_text()).withColumn(
        "draw", xxhash64("text")
    )
    labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    labelled = texts.select(
        "doc_id", "draw", octet_length("text").alias("n_bytes")
    ).join(labels, "doc_id")
    labelled = store(
        labelled.groupBy("draw", "n_bytes").agg((avg("toxic") >= 0.5).alias("toxic")),
        "labelled",
    )

    sampled = [
        *_sample_class(labelled, True, bounds.toxic_texts, bounds.toxic_bytes),
        *_sample_class(labelled, False, bounds.clean_texts, bounds.clean_bytes),
    ]
    sampled = broadcast(
        create_local_df(documents.sparkSession, sampled, "draw bigint, toxic boolean")
    )
    return texts.drop("doc_id").join(sampled, "draw").distinct()


def score_documents(
    documents: DataFrame, model: InsultModel, threshold: float = 0.7
) -> DataFrame:
    """Return doc_id, score (0 to 1), predicted and worst_word for every row, including duplicates and null ids.

    The score depends only on the text. Null texts and texts without words score 0. A score at or above
    ``threshold`` is predicted as 1. Other columns are dropped.
    """
    scored = repartition_small_input(documents.select(doc_id(), "text")).select(
        "doc_id", _score_column(documents.sparkSession, model)
    )
    predicted = (col("judged.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "judged.score", predicted, "judged.worst_word")


def drop_toxic(
    documents: DataFrame, model: InsultModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return repartition_small_input(documents).filter(
        _score_column(documents.sparkSession, model)["score"] < threshold
    )


def _sample_class(
    labelled: DataFrame, toxic: bool, max_texts: int, max_bytes: int
) -> Iterator[tuple[int, bool]]:
    for row in labelled.filter(col("toxic") == toxic).orderBy("draw").take(max_texts):
        if row.n_bytes <= max_bytes:
            max_bytes -= row.n_bytes
            yield row.draw, toxic


def _score_column(spark: SparkSession, model: InsultModel) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        scores = [
            pa.StructArray.from_arrays(
                model.score(chunk["text"]), ["score", "worst_word"]
            )
            for chunk in chunks
        ]
        release_memory()
        return pa.concat_arrays(scores)

    prepare_session(spark)
    return arrow_udf(score_texts, "score double, worst_word string")(
        sanitized_text()
    ).alias("judged")
