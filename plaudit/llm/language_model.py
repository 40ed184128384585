"""Train a causal self-attention language model on a corpus, and score every document with it.

The model is class-based: a subword's probability is the probability of its class, which the network predicts
from the preceding subwords, times its probability within that class. Classes and within-class probabilities
are estimated from counts over all training texts.

Training covers every training token. Texts are hash-partitioned into shards of bounded size. In each round,
every task runs Adam on one shard from the current weights, and the results are averaged (local SGD).
The first round uses a single shard to give later rounds a common warm start; each later round uses more shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from plaudit.llm import unigram
from plaudit.llm.attention import Network, NetworkShape, init_weight_vector
from plaudit.llm.batches import Columns, map_batches, map_groups, map_texts, text_chunks
from plaudit.llm.subwords import Vocabulary
from plaudit.llm.tables import doc_id, sanitized_text
from plaudit.llm.words import (
    from_binary,
    lengths_to_offsets,
    places,
    segment_sums,
    to_binary,
)
from plaudit.plans.lineage import store

_CHUNK_BYTES = 8 << 20
_CLUSTERING_STEPS = 20
_SCORING_BATCH_WINDOWS = 512


@dataclass(frozen=True)
class ModelSettings:
    """Model and training settings.

    A corpus smaller than ``shard_tokens`` may be trained for several epochs, up to ``max_epochs``.
    ``common_word_bytes`` limits the size of the word counts sent to every task and does not affect results.
    """

    shape: NetworkShape = NetworkShape()
    learning_rate: float = 0.03
    batch_windows: int = 384
    shard_tokens: int = 3_000_000
    wave_growth: int = 12
    max_epochs: int = 40
    common_word_bytes: int = 6 << 20


def score_documents(
    documents: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score all rows. ASCII letters are lowercased.

    Returns doc_id, held_out, the word unigram baseline (n_tokens, n_known, train_tokens, base_score),
    score (the model's log10 probability of the text plus its end-of-text token), n_subwords and perplexity.

    A null or empty text is scored as just the end-of-text token. Every row is counted and scored, including
    duplicates. A null ``held_out`` is treated as true. If there are no training rows, the model stays untrained.
    Other columns are dropped.
    """
    texts = documents.select(
        doc_id(), coalesce(held_out, lit(True)).alias("held_out"), sanitized_text()
    )
    word_counts = unigram.WordCounts.of(
        texts.filter("NOT held_out"), settings.common_word_bytes
    )
    encode = partial(_encode, vocabulary=vocabulary, common=word_counts.common)
    schema = f"doc_id bigint, held_out boolean, ids binary, {unigram.WORD_STATS_SCHEMA}"
    encoded = map_texts(texts, encode, schema, _CHUNK_BYTES)
    encoded = store(
        encoded.withColumn("row", monotonically_increasing_id()), "subword-ids"
    )

    model = LanguageModel.fit(encoded.filter("NOT held_out"), vocabulary.size, settings)
    scored = encoded.select("row", "doc_id", "held_out").join(
        word_counts.score(encoded, "row"), "row"
    )
    scored = scored.join(model.score(encoded), "row").drop("row")
    return scored.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_subwords"))
    )


@dataclass(frozen=True)
class LanguageModel:
    """The network weights, plus each token id's embedding index, class and within-class log probability.

    The last two ids are the end-of-text token, which also precedes each text, and the padding token.
    """

    shape: NetworkShape
    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share_of: np.ndarray
    vector: np.ndarray

    @classmethod
    def fit(
        cls, texts: DataFrame, vocab_size: int, settings: ModelSettings
    ) -> LanguageModel:
        """Train on the ``ids`` column: each text's subword ids, below ``vocab_size`` and packed as ``token_id_dtype``."""
        shape = settings.shape
        all_ids = np.arange(vocab_size + 1)
        counts = _count_bigrams(texts, np.zeros_like(all_ids), all_ids)[0]
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        half_size = shape.n_embeddings // 2
        token_to_embedding = np.where(
            ranks < half_size, ranks, half_size + ranks % half_size
        )
        token_to_class = _cluster_tokens(
            _count_bigrams(texts, token_to_embedding, token_to_embedding),
            shape.n_classes,
        )[token_to_embedding]

        smoothed_counts = counts + 0.01
        class_counts = np.bincount(token_to_class, smoothed_counts, shape.n_classes)
        model = cls(
            shape,
            np.append(token_to_embedding, 0).astype(
                np.min_scalar_type(shape.n_embeddings)
            ),
            np.append(token_to_class, -1).astype(np.int16),
            np.append(np.log(smoothed_counts / class_counts[token_to_class]), 0).astype(
                np.float32
            ),
            init_weight_vector(shape, (class_counts + 0.01) / class_counts.sum()),
        )
        return model._trained(texts, int(counts.sum()), settings)

    def score(self, texts: DataFrame) -> DataFrame:
        """Return ``row``, ``score`` (log10 probability) and ``n_subwords`` for a DataFrame with ``row`` and ``ids``."""

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            ids, offsets = from_binary(chunk["text"], self._id_type)
            scores = self.log_probabilities(ids, offsets) / math.log(10)
            return {
                "row": chunk["row"],
                "score": scores,
                "n_subwords": np.diff(offsets) + 1,
            }

        texts = texts.select("row", col("ids").alias("text"))
        return map_texts(
            texts, score_chunk, "row bigint, score double, n_subwords bigint"
        )

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text, including its end-of-text token."""
        windows, n_windows = self._windows(ids, offsets)
        network = Network(self.shape, self.vector)
        window_log_probs = []
        for batch in np.split(
            windows, range(_SCORING_BATCH_WINDOWS, len(windows), _SCORING_BATCH_WINDOWS)
        ):
            class_log_probs = network.log_probabilities(
                *self._inputs_and_targets(batch)
            )
            window_log_probs.append(
                (
                    class_log_probs
                    + self.log_share_of.take(batch[:, -self.shape.stride :])
                ).sum(axis=1)
            )
        return segment_sums(
            np.concatenate(window_log_probs), lengths_to_offsets(n_windows)
        )

    @property
    def _id_type(self) -> np.dtype:
        return token_id_dtype(len(self.class_of) - 2)

    def _trained(
        self, texts: DataFrame, n_tokens: int, settings: ModelSettings
    ) -> LanguageModel:
        n_shards = math.ceil(n_tokens / settings.shard_tokens)
        n_epochs = min(
            settings.max_epochs, max(1, settings.shard_tokens // max(1, n_tokens))
        )
        texts = texts.select("ids", xxhash64("doc_id", "ids").alias("order"))
        texts = texts.withColumn("shard", pmod("order", lit(n_shards)))
        model, start_shard, round_size = self, 0, 1
        while start_shard < n_shards:
            train = partial(
                model._train_shard,
                settings=settings,
                n_epochs=n_epochs,
                is_first=not start_shard,
            )
            shards = texts.filter(
                col("shard").between(start_shard, start_shard + round_size - 1)
            )
            shard_weights = map_groups(
                shards, ["shard"], train, "place int, value float, n_windows bigint"
            )
            weighted_mean = F.sum(col("value") * col("n_windows")) / F.sum("n_windows")
            averaged = (
                shard_weights.groupBy("place")
                .agg(weighted_mean.alias("mean"))
                .toArrow()
            )
            weights = model.vector.copy()
            weights[averaged["place"].to_numpy()] = averaged["mean"].to_numpy()
            model = replace(model, vector=weights)
            start_shard = start_shard + round_size
            round_size = round_size * settings.wave_growth
        return model

    def _train_shard(
        self, shard: pa.Table, settings: ModelSettings, n_epochs: int, is_first: bool
    ) -> Columns:
        windows, _ = self._windows(
            *from_binary(shard.sort_by("order")["ids"], self._id_type)
        )
        rng = np.random.default_rng(0)
        n_batches = math.ceil(len(windows) / settings.batch_windows)
        epochs = (
            np.array_split(rng.permutation(len(windows)), n_batches)
            for _ in range(n_epochs)
        )
        network = Network(self.shape, self.vector)
        # Halve the learning rate for shards that will be averaged, so their weights stay in the same loss basin.
        learning_rate = (
            settings.learning_rate if is_first else settings.learning_rate / 2
        )
        network.train(
            *self._inputs_and_targets(windows),
            [batch for epoch in epochs for batch in epoch],
            learning_rate,
        )
        n_weights = len(self.vector)
        return {
            "place": np.arange(n_weights),
            "value": network.vector,
            "n_windows": np.full(n_weights, len(windows)),
        }

    def _windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping token windows and the number of windows per text.

        The last ``stride`` ids of the windows cover each text and its end-of-text token exactly once.
        """
        stride = self.shape.stride
        eos_id = len(self.class_of) - 2
        prefix = np.full(self.shape.context + 1, eos_id, ids.dtype)
        suffix = np.array([eos_id, *[eos_id + 1] * stride], ids.dtype)
        stream = np.concatenate(
            [
                part
                for start, end in pairwise(offsets.tolist())
                for part in (prefix, ids[start:end], suffix)
            ]
        )
        n_windows = np.diff(offsets) // stride + 1
        text_starts = offsets[:-1] + np.arange(len(n_windows)) * (
            len(prefix) + len(suffix)
        )
        window_starts = np.repeat(text_starts, n_windows) + places(n_windows) * stride
        return (
            sliding_window_view(stream, self.shape.window + 1)[window_starts],
            n_windows,
        )

    def _inputs_and_targets(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.embedding_of.take(windows[:, :-1]), self.class_of.take(
            windows[:, -self.shape.stride :]
        )


def token_id_dtype(vocab_size: int) -> np.dtype:
    """Return the smallest dtype that holds the vocabulary's ids plus the end-of-text and padding ids."""
    return np.min_scalar_type(vocab_size + 1)


def _encode(chunk: pa.RecordBatch, vocabulary: Vocabulary, common: pa.Table) -> Columns:
    words = unigram.lower_case_words(chunk["text"])
    ids, offsets = vocabulary.encode(words)
    ids = to_binary(ids.astype(token_id_dtype(vocabulary.size)), offsets)
    return {
        "doc_id": chunk["doc_id"],
        "held_out": chunk["held_out"],
        "ids": ids,
        **unigram.compute_word_stats(words, common),
    }


def _count_bigrams(
    texts: DataFrame, token_to_row: np.ndarray, token_to_column: np.ndarray
) -> np.ndarray:
    """Return a bigram count matrix, mapping the previous token to a row and the next token to a column.

    The last id is the end-of-text token that separates texts.
    """
    eos_id = len(token_to_row) - 1
    n_rows = token_to_row.max() + 1
    n_columns = token_to_column.max() + 1
    row_offsets, token_to_column = (token_to_row * n_columns).astype(
        np.int32
    ), token_to_column.astype(np.int32)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_rows * n_columns, np.int64)
        for chunk in text_chunks(batches, 1 << 20):
            ids, offsets = from_binary(chunk["text"], token_id_dtype(eos_id))
            stream = np.insert(ids, offsets, eos_id)
            np.add.at(
                counts,
                row_offsets.take(stream[:-1]) + token_to_column.take(stream[1:]),
                1,
            )
        nonzero_cells = np.flatnonzero(counts)
        yield {"cell": nonzero_cells, "n": counts[nonzero_cells]}

    cell_counts = map_batches(
        texts.select(col("ids").alias("text")), count_partition, "cell int, n bigint"
    )
    cell_counts = cell_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        cell_counts["cell"].to_numpy(), cell_counts["n"].to_numpy(), n_rows * n_columns
    ).reshape(n_rows, -1)


def _cluster_tokens(bigram_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster tokens (columns) by their preceding tokens (rows), using k-means with Kullback-Leibler divergence.

    A token's class then captures most of what its context predicts about it. An empty class is reseeded with
    the first column, and so the most frequent token, that is not already the first member of a class.
    """
    bigram_counts, classes = bigram_counts.astype(np.float32), np.arange(
        bigram_counts.shape[1]
    )
    for _ in range(_CLUSTERING_STEPS):
        centroids = bigram_counts @ (
            classes[:, None] == np.arange(n_classes)
        ) + np.float32(0.1)
        classes = (bigram_counts.T @ np.log(centroids / centroids.sum(axis=0))).argmax(
            axis=1
        )
        used_classes, first_members = np.unique(classes, return_index=True)
        empty_classes = np.setdiff1d(np.arange(n_classes), used_classes)
        classes[
            np.setdiff1d(np.arange(len(classes)), first_members)[: len(empty_classes)]
        ] = empty_classes
    return classes
