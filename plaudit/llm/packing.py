"""Pack documents into training sequences, splitting only those longer than one sequence.

Uses best-fit decreasing bin packing with a segment tree over remaining capacities (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from plaudit.llm.batches import Columns, map_groups, map_texts
from plaudit.llm.subwords import Vocabulary
from plaudit.llm.tables import doc_id, store_with_totals, sanitized_text
from plaudit.llm.words import Words, lengths_to_offsets, owners, places, to_binary

_CHUNK_BYTES = 4 << 20
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "piece_key bigint, sequence_id bigint, offset bigint"


def split_into_pieces(
    docs_df: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (0-based), start (token offset within the document), length and ids (little-endian
    uint32). A null or empty text yields only ``end_id``. Every input row produces its own pieces, including
    duplicate rows and rows with a null doc_id. Other columns are dropped.
    """
    split_fn = partial(
        _split_chunk, vocabulary=vocabulary, capacity=capacity, end_id=end_id
    )
    return map_texts(
        docs_df.select(doc_id(), sanitized_text()),
        split_fn,
        _PIECES_SCHEMA,
        _CHUNK_BYTES,
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, shard_pieces: int = 50_000
) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on a DataFrame with doc_id, piece and length columns.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, and each shard is packed by one
    task that reads lengths but no token ids. Every shard has the same length distribution as the corpus, so
    sharding costs about one partially filled sequence per shard. Ties on length are broken by doc_id and piece.
    """
    keyed_df = pieces_df.select(
        monotonically_increasing_id().alias("piece_key"), struct("*").alias("row")
    )
    invalid_count = count_if(
        ~coalesce(col("row.length").between(1, capacity), lit(False))
    )
    stored_df, totals = store_with_totals(
        keyed_df, "pieces", n_pieces=count("*"), n_misfits=invalid_count
    )
    if totals["n_misfits"]:
        raise ValueError(
            f"{totals['n_misfits']} pieces don't have a length between 1 and {capacity}."
        )

    n_shards = max(1, math.ceil(totals["n_pieces"] / shard_pieces))
    lengths_df = stored_df.select("piece_key", "row.doc_id", "row.piece", "row.length")
    sharded_df = lengths_df.withColumn(
        "shard", pmod(xxhash64("doc_id", "piece", "length"), lit(n_shards))
    )
    placements_df = map_groups(
        sharded_df,
        ["shard"],
        partial(_pack_shard, capacity=capacity),
        _PLACEMENT_SCHEMA,
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        stored_df.join(placements_df.hint("merge"), "piece_key")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ids and the doc_ids and offsets needed for an attention mask."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    boundary_cols = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return sequences_df.select(
        "sequence_id", "length", ids.alias("ids"), *boundary_cols
    )


class OpenBins:
    """Open bins indexed by remaining capacity. Each segment tree node stores the maximum available in its subtree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._offer(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._first_leaf
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._offer(remaining, 0)
        return bin_id, remaining

    def _offer(self, remaining: int, value: int) -> None:
        node = self._first_leaf + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length in order to the best-fit bin, opening a new one if needed. Return bin ids and offsets."""
    open_bins, n_bins = OpenBins(capacity), 0
    bin_ids, offsets = [], []
    for length in lengths:
        bin_id, remaining = open_bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bin_ids, offsets


def _split_chunk(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, capacity: int, end_id: int
) -> Columns:
    ids, offsets = vocabulary.encode(Words.of(chunk["text"]))
    ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // capacity)
    doc_idx = owners(n_pieces)
    piece_idx = places(n_pieces)
    lengths = np.minimum(capacity, n_tokens[doc_idx] - piece_idx * capacity)
    return {
        "doc_id": chunk["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": piece_idx * capacity,
        "length": lengths,
        "ids": to_binary(ids, lengths_to_offsets(lengths)),
    }


def _pack_shard(shard: pa.Table, capacity: int) -> Columns:
    shard = shard.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    bin_ids, offsets = best_fit(shard["length"].to_pylist(), capacity)
    sequence_ids = (shard["shard"].to_numpy() << 32) + bin_ids
    return {
        "piece_key": shard["piece_key"],
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
