"""Remove long duplicate substrings from a corpus using a distributed merge sort of suffixes.

Sorting all suffixes would shuffle each byte ``min_bytes`` times. Instead, each window of ``min_bytes``
selects one content-defined anchor (a minimiser), so identical windows select the same position. Only
anchored suffixes are sorted, each with enough context on either side to cover its windows. This is
lossless: a window is duplicated if and only if two such suffixes match on at least ``min_bytes`` in total
before and after their anchors. Hashes only select anchors; duplicates are detected by comparing bytes.

1. Each task sorts its suffixes into runs and range-partitions them into front-coded blocks.
2. Each range merges its blocks with a loser tree and finds duplicates from longest common prefixes (LCPs).
3. The duplicate spans are joined back to their documents and removed from the text.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect, bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from plaudit.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    repartition_small_input,
    text_chunks,
)
from plaudit.llm.suffix_runs import (
    ORIGIN_DTYPE,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from plaudit.llm.tables import (
    KEY,
    KEY_SCHEMA,
    join_on_row_key,
    collect_most_frequent,
    doc_id,
    row_key,
    store_with_totals,
)
from plaudit.llm.words import from_binary, owners

_SPAN_DTYPE = np.dtype(
    [("row_id", "<i8"), ("row_version", "<i4"), ("start", "<i4"), ("end", "<i4")]
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_MAX_ANCHOR_BYTES = 32
_WINDOWS_PER_BATCH = 1 << 16
_SAMPLE_STEP = 509
_COMMON_SAMPLES = 3
_COMMON_BYTES = 16 << 20
_SAMPLES_PER_RANGE = 64
_MAX_RANGES = 4096


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, run_suffixes: int = 100_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs elsewhere, in the same or another document.

    Returns doc_id, n_bytes, spans (the maximal removed UTF-8 byte ranges, end-exclusive) and kept (the
    remaining bytes). All occurrences are removed, including overlapping ones, so no copy of a duplicate
    row's text is retained. Every input row produces an output row, even if its id is null. Null text is
    treated as empty. Other columns are dropped.

    ``run_suffixes`` is the approximate number of suffixes that a task sorts or merges at once.
    """
    if not 0 < min_bytes < 1 << 16:
        raise ValueError("min_bytes must lie between 1 and 65,535.")
    texts = documents.select(
        doc_id(), *row_key(), coalesce("text", lit("")).cast("binary").alias("text")
    )
    eligible_texts = texts.filter(length("text") >= min_bytes).drop("doc_id")
    plan = _SortPlan.of(eligible_texts, min_bytes, run_suffixes)

    block_schema = "bucket int, run binary, spans binary"
    blocks = map_batches(
        repartition_small_input(eligible_texts),
        partial(_sort_into_blocks, plan=plan),
        block_schema,
    )
    blocks = blocks.repartitionById(plan.n_buckets, "bucket")
    spans = map_groups(
        blocks,
        ["bucket"],
        partial(_merge_blocks, plan=plan),
        f"{KEY_SCHEMA}, start int, end int",
    )
    texts_with_spans = join_on_row_key(
        repartition_small_input(texts), _maximal_spans(spans), "left"
    )
    texts_with_spans = texts_with_spans.select(
        "doc_id", "text", coalesce("spans", array()).alias("spans")
    )
    return map_texts(
        texts_with_spans,
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {_SPANS_SCHEMA}, kept binary",
    )


@dataclass(frozen=True)
class _SortPlan:
    """Sort parameters shared by all tasks. They are derived from a sample and affect only load balancing.

    Windows avoid ``common_hashes`` as anchors where possible. This prevents skew from boilerplate sending
    all its different contexts to one range; windows entirely inside boilerplate are identical and are
    deduplicated within each run. The number of splitters sent to tasks is capped, so when more buckets
    are needed, each range is hash-partitioned into ``n_lanes`` buckets.
    """

    min_bytes: int
    anchor_bytes: int
    run_suffixes: int
    common_hashes: np.ndarray
    splitters: list[bytes]
    n_lanes: int

    @classmethod
    def of(cls, texts: DataFrame, min_bytes: int, run_suffixes: int) -> _SortPlan:
        anchor_bytes = min(_MAX_ANCHOR_BYTES, 1 << (min_bytes // 4).bit_length())
        first = pmod(F.hash(*KEY), lit(_SAMPLE_STEP)) + 1
        last = length("text") - anchor_bytes + 1
        starts = explode(when(first <= last, sequence(first, last, lit(_SAMPLE_STEP))))
        samples = texts.select("text", starts.alias("start"))
        counts = samples.groupBy(
            substring("text", col("start"), lit(anchor_bytes)).alias("anchor")
        )
        counts, totals = store_with_totals(
            counts.agg(count("*").alias("n")), "anchors", n_distinct=count("*")
        )

        n_suffixes = (
            totals["n_distinct"] * _SAMPLE_STEP * 2 / (min_bytes - anchor_bytes + 2)
        )
        n_buckets = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_suffixes / run_suffixes),
        )
        n_ranges = min(n_buckets, _MAX_RANGES)
        downsample_factor = max(
            1, totals["n_distinct"] // (n_ranges * _SAMPLES_PER_RANGE)
        )
        sampled_anchors = sorted(
            counts.filter(xxhash64("anchor") % downsample_factor == 0)
            .toArrow()["anchor"]
            .to_pylist()
        )
        splitters = [
            sampled_anchors[len(sampled_anchors) * i // n_ranges]
            for i in range(1, n_ranges)
            if sampled_anchors
        ]

        common_anchors = collect_most_frequent(
            counts.filter(col("n") >= _COMMON_SAMPLES), "anchor", _COMMON_BYTES
        )
        hashes = _anchor_hashes(
            from_binary(common_anchors["anchor"], np.uint8)[0], anchor_bytes
        )[::anchor_bytes]
        return cls(
            min_bytes,
            anchor_bytes,
            run_suffixes,
            hashes,
            splitters,
            math.ceil(n_buckets / n_ranges),
        )

    @property
    def n_buckets(self) -> int:
        return (len(self.splitters) + 1) * self.n_lanes

    def anchors(self, content: np.ndarray) -> np.ndarray:
        """Return the leftmost minimum-hash position in each window of ``content``, preferring uncommon hashes."""
        hashes = _anchor_hashes(content, self.anchor_bytes)
        ranks = (hashes >> 1) | (
            self._is_common[hashes >> self._table_shift].astype(np.uint32) << 31
        )
        minima = (ranks.astype(np.uint64) << np.uint64(32)) | np.arange(
            len(ranks), dtype=np.uint64
        )
        width = 1
        n_positions = self.min_bytes - self.anchor_bytes + 1
        while width < n_positions:
            step = min(width, n_positions - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.uint32)

    def buckets(self, suffixes: Sequence[bytes]) -> np.ndarray:
        """Return the bucket id of each sorted suffix, which depends only on its anchor bytes."""
        boundaries = [bisect_left(suffixes, splitter) for splitter in self.splitters]
        sub_buckets = [
            zlib.crc32(suffix[: self.anchor_bytes]) % self.n_lanes
            for suffix in suffixes
        ]
        return (
            owners(np.diff([0, *boundaries, len(suffixes)])) * np.int64(self.n_lanes)
            + sub_buckets
        )

    @property
    def _table_shift(self) -> int:
        return 26 - len(self.common_hashes).bit_length()

    @cached_property
    def _is_common(self) -> np.ndarray:
        table = np.zeros(1 << (32 - self._table_shift), bool)
        table[self.common_hashes >> self._table_shift] = True
        return table


def _anchor_hashes(content: np.ndarray, anchor_bytes: int) -> np.ndarray:
    hashes, width = content.astype(np.uint32), 1
    while width < anchor_bytes:
        hashes = hashes[:-width] * np.uint32(0x2C1B3C6D + 8 * width) + hashes[width:]
        width = 2 * width
    return (hashes ^ (hashes >> 15)) * np.uint32(0x9E3779B1)


def _anchored_suffixes(
    chunk: pa.RecordBatch, plan: _SortPlan
) -> Iterator[tuple[list, np.ndarray]]:
    """Yield the (suffix, left context) pairs and their origins for each batch of windows."""
    content, offsets = from_binary(chunk["text"], np.uint8)
    row_by_byte = owners(np.diff(offsets))
    overlap = plan.min_bytes - 1
    for base in range(0, len(content) - overlap, _WINDOWS_PER_BATCH):
        batch_slice = slice(base, base + _WINDOWS_PER_BATCH + overlap)
        anchors = plan.anchors(content[batch_slice])
        row_indices = row_by_byte[batch_slice]
        windows = np.flatnonzero(row_indices[: len(anchors)] == row_indices[overlap:])
        anchors = anchors[windows].astype(np.int32)
        changes = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
        starts = windows[changes[:-1]]
        anchors = anchors[changes[:-1]]
        ends = windows[changes[1:] - 1] + overlap + 1

        origins = np.empty(len(anchors), ORIGIN_DTYPE)
        for name in KEY:
            origins[name] = chunk[name].to_numpy()[row_indices[anchors]]
        origins["position"] = base + anchors - offsets[row_indices[anchors]]
        origins["before"], origins["after"] = anchors - starts, ends - anchors
        data, bounds = content[batch_slice].tobytes(), zip(
            starts.tolist(), anchors.tolist(), ends.tolist()
        )
        yield [
            (data[anchor:end], data[start:anchor]) for start, anchor, end in bounds
        ], origins


class _RunBuffer:
    """Buffer for one sorted run. Identical (suffix, left context) pairs are known duplicates and are shuffled once."""

    def __init__(self) -> None:
        self._numbers: dict[tuple[bytes, bytes], int] = {}
        self._first_equal: list[int] = []
        self._origins: list[np.ndarray] = []

    def __len__(self) -> int:
        return len(self._first_equal)

    def add(self, contexts: list[tuple[bytes, bytes]], origins: np.ndarray) -> None:
        self._first_equal += map(
            self._numbers.setdefault,
            contexts,
            range(len(self), len(self) + len(contexts)),
        )
        self._origins.append(origins)

    def blocks(self, plan: _SortPlan) -> Columns:
        """Return one block per bucket, with the spans of known duplicates distributed evenly across the blocks."""
        origins, first_occurrence = np.concatenate(self._origins), np.array(
            self._first_equal
        )
        duplicates = origins[np.bincount(first_occurrence)[first_occurrence] > 1]
        contexts, origins = list(self._numbers), origins[list(self._numbers.values())]

        suffixes = [suffix for suffix, _ in contexts]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        bucket_ids = plan.buckets([suffixes[i] for i in order])
        buckets, sizes = np.unique(bucket_ids, return_counts=True)
        parts = np.split(
            np.array(order)[np.argsort(bucket_ids, kind="stable")],
            np.cumsum(sizes)[:-1],
        )
        spans = np.array_split(
            _merge_adjacent_spans(
                _build_spans(duplicates, duplicates["before"], duplicates["after"])
            ),
            len(parts),
        )
        return {
            "bucket": buckets,
            "run": [
                encode_run([contexts[i] for i in part.tolist()], origins[part])
                for part in parts
            ],
            "spans": [part.tobytes() for part in spans],
        }


def _sort_into_blocks(
    batches: Iterator[pa.RecordBatch], plan: _SortPlan
) -> Iterator[Columns]:
    run = _RunBuffer()
    for chunk in text_chunks(batches, 1 << 20):
        for contexts, origins in _anchored_suffixes(chunk, plan):
            run.add(contexts, origins)
            if len(run) >= plan.run_suffixes:
                yield run.blocks(plan)
                run = _RunBuffer()
    if run:
        yield run.blocks(plan)


def _merge_blocks(blocks: pa.Table, plan: _SortPlan) -> Columns:
    origins, runs, n_suffixes = [], [], 0
    for encoded_run in blocks["run"].to_pylist():
        run_origins, entries = decode_run(encoded_run, n_suffixes)
        origins.append(run_origins)
        runs.append(entries)
        n_suffixes += len(run_origins)

    before, after = [0] * n_suffixes, [0] * n_suffixes
    group, lcps = [], []
    for lcp, _, payload in merge_runs(runs):
        if lcp < plan.anchor_bytes:
            if len(group) > 1:
                _measure_repeats(group, lcps, plan.min_bytes, before, after)
            group, lcps = [], []
        group.append(payload)
        lcps.append(lcp)
    _measure_repeats(group, lcps, plan.min_bytes, before, after)

    spans = _build_spans(np.concatenate(origins), np.array(before), np.array(after))
    spans = np.concatenate(
        [
            spans[spans["start"] < spans["end"]],
            from_binary(blocks["spans"], _SPAN_DTYPE)[0],
        ]
    )
    return {name: spans[name].copy() for name in _SPAN_DTYPE.names}


def _measure_repeats(
    group: list[tuple[bytes, int]],
    lcps: list[int],
    min_bytes: int,
    before: list[int],
    after: list[int],
) -> None:
    """Update ``before`` and ``after`` in place with the duplicate match lengths on each side of each anchor.

    Intervals of adjacent sorted suffixes are merged in descending LCP order, and each interval is kept
    sorted by reversed left context. A suffix's best match at that LCP is then adjacent to it, so it is
    enough to insert the smaller interval into the larger one and check both neighbours.
    """
    intervals = [[(left_context[::-1], suffix_id)] for left_context, suffix_id in group]
    other_end = list(range(len(group)))
    for boundary in sorted(range(1, len(group)), key=lcps.__getitem__, reverse=True):
        first = other_end[boundary - 1]
        last = other_end[boundary]
        right_len = lcps[boundary]
        smaller, larger = sorted((intervals[first], intervals[boundary]), key=len)
        for member in smaller:
            insert_pos = bisect(larger, member)
            for neighbour in larger[max(0, insert_pos - 1) : insert_pos + 1]:
                left_len = common_prefix(member[0], neighbour[0])
                if left_len + right_len >= min_bytes:
                    for suffix_id in (member[1], neighbour[1]):
                        before[suffix_id], after[suffix_id] = max(
                            before[suffix_id], left_len
                        ), max(after[suffix_id], right_len)
            larger.insert(insert_pos, member)
        intervals[first], other_end[first], other_end[last] = larger, last, first


def _build_spans(
    origins: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(origins), _SPAN_DTYPE)
    spans[KEY] = origins[KEY]
    spans["start"], spans["end"] = (
        origins["position"] - before,
        origins["position"] + after,
    )
    return spans


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each span into the previous one if it extends it, as consecutive spans of a long duplicate do."""
    prev, curr = spans[:-1], spans[1:]
    overlaps = (
        (prev["start"] <= curr["start"])
        & (curr["start"] <= prev["end"])
        & (prev["end"] <= curr["end"])
    )
    is_first = np.ones(len(spans), bool)
    is_first[1:] = (prev[KEY] != curr[KEY]) | ~overlaps
    merged = spans[is_first]
    merged["end"] = spans["end"][np.roll(is_first, -1)]
    return merged


def _maximal_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    with_group_start = spans.withColumn("opening", group_start).withColumn(
        "start", F.max("opening").over(window)
    )
    merged = with_group_start.groupBy(*KEY, "start").agg(F.max("end").alias("end"))
    return merged.groupBy(KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    deduplicated = []
    for text, spans in zip(texts, chunk["spans"].to_pylist()):
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        deduplicated.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": list(map(len, texts)),
        "spans": chunk["spans"],
        "kept": deduplicated,
    }
