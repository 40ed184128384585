"""A word unigram model of the full training corpus, used as a baseline for language model scores.

A text's tokens are its words plus one end-of-text token. Counts of the most frequent words are sent to
every task, and only the remaining rare words are joined to their counts, which avoids skew from hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    log10,
    when,
)

from plaudit.llm.batches import Columns, map_texts
from plaudit.llm.tables import collect_most_frequent, store_with_totals
from plaudit.llm.words import Words, lengths_to_offsets

WORD_STATS_SCHEMA = "n_words bigint, log_counts double, rare_words array<string>"

_END_TOKEN = ""
_SMOOTHING = 0.5
_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class WordCounts:
    counts: DataFrame
    common: pa.Table
    n_tokens: int
    n_distinct: int
    n_ends: int

    @classmethod
    def of(cls, texts: DataFrame, common_bytes: int) -> WordCounts:
        """Count the ASCII-lowercased words in ``text`` and collect the most frequent, up to ``common_bytes``."""
        counts = map_texts(
            texts.select("text"), _count_words, "word string, n bigint", _CHUNK_BYTES
        )
        counts, totals = store_with_totals(
            counts.groupBy("word").agg(F.sum("n").alias("n")),
            "word-counts",
            n_tokens=F.sum("n"),
            n_distinct=count("*"),
            n_ends=F.sum(when(col("word") == _END_TOKEN, col("n"))),
        )
        return cls(
            counts,
            collect_most_frequent(counts, "word", common_bytes),
            **{name: n or 0 for name, n in totals.items()},
        )

    def score(self, word_stats: DataFrame, key: str) -> DataFrame:
        """Compute n_tokens, n_known, train_tokens and base_score (log10) from ``compute_word_stats`` rows with a unique ``key``."""
        rare_occurrences = word_stats.select(
            key, explode("rare_words").alias("word")
        ).join(self.counts, "word", "left")
        rare_stats = rare_occurrences.groupBy(key).agg(
            count_if(isnull("n")).alias("n_unknown"),
            F.sum(log10(coalesce("n", lit(0)) + _SMOOTHING)).alias("rare_log_counts"),
        )
        n_tokens = col("n_words") + 1
        log_counts = (
            col("log_counts")
            + col("rare_log_counts")
            + math.log10(self.n_ends + _SMOOTHING)
        )
        log_total = math.log10(self.n_tokens + _SMOOTHING * (self.n_distinct + 1))
        word_stats = (
            word_stats.select(key, "n_words", "log_counts")
            .join(rare_stats, key, "left")
            .fillna(0)
        )
        return word_stats.select(
            key,
            n_tokens.alias("n_tokens"),
            (col("n_words") - col("n_unknown") + int(self.n_ends > 0)).alias("n_known"),
            lit(self.n_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - n_tokens * log_total).alias("base_score"),
        )


def lower_case_words(texts: pa.StringArray) -> Words:
    return Words.of(pc.ascii_lower(texts))


def compute_word_stats(words: Words, common: pa.Table) -> Columns:
    """Return the ``WORD_STATS_SCHEMA`` columns: word count, summed log counts of common words, and the rare words."""
    counts = (
        common["n"]
        .take(pc.index_in(words.distinct, value_set=common["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = counts == 0
    rare_words = words.distinct.take(words.codes[is_rare.take(words.codes)])
    return {
        "n_words": words.counts,
        "log_counts": words.total(np.where(is_rare, 0, np.log10(counts + _SMOOTHING))),
        "rare_words": pa.ListArray.from_arrays(
            lengths_to_offsets(words.total(is_rare)).astype(np.int32), rare_words
        ),
    }


def _count_words(chunk: pa.RecordBatch) -> Columns:
    words = lower_case_words(chunk["text"])
    return {
        "word": pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])]),
        "n": np.append(np.bincount(words.codes), len(chunk)),
    }
