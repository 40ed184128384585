"""Check the run merge against a full sort, and the removed spans against brute-force window counts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from plaudit.llm import queries, suffix_dedup, suffix_runs
from plaudit.llm.suffix_runs import ORIGIN_DTYPE, decode_run, encode_run, merge_runs
from plaudit.llm.tables import row_key
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import assert_same_rows, read_rows, to_tuples


def reference_remove_duplicate_spans(rows, min_bytes):
    texts = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def round_trip_suffix_run(suffixes):
    origins = np.zeros(len(suffixes), ORIGIN_DTYPE)
    origins["after"] = origins["before"] = [len(suffix) for suffix in sorted(suffixes)]
    return decode_run(
        encode_run([(suffix, suffix.upper()) for suffix in sorted(suffixes)], origins),
        0,
    )[1]


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_front_coded_runs_merge_in_sorted_order_with_lcp_lengths(runs):
    sorted_suffixes = sorted(suffix for run in runs for suffix in run)
    expected = [
        (len(os.path.commonprefix(pair)), pair[1], pair[1].upper())
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    merged = merge_runs([round_trip_suffix_run(run) for run in runs])
    assert [(lcp, suffix, payload[0]) for lcp, suffix, payload in merged] == expected


def test_merge_compares_long_common_prefix_once_per_run(monkeypatch):
    rng = random.Random(1)
    compared_lengths = []
    original_common_prefix = suffix_runs.common_prefix
    runs = [
        round_trip_suffix_run([b"p" * 500 + rng.randbytes(4) for _ in range(100)])
        for _ in range(8)
    ]

    def common_prefix_spy(left, right, known_lcp):
        compared_lengths.append(
            original_common_prefix(left, right, known_lcp) - known_lcp
        )
        return known_lcp + compared_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(runs))) == 800
    assert (
        sum(length >= 500 for length in compared_lengths) == 7
        and sum(compared_lengths) < 7 * 500 + 800
    )


def test_edge_case_rows_and_duplicate_patterns_match_reference(spark):
    passage = generate_text("passage", 100)
    original = generate_text("original", 400)
    rows = [
        *make_edge_case_rows(),
        (1, f"A{passage[:199]}B"),
        (2, f"C{passage[:199]}D"),
    ]
    rows += [
        (3, f"E{passage[300:500]}F"),
        (4, f"G{passage[300:500]}H"),
        (5, "é" * 100),
        (6, "ab" * 101),
    ]
    rows += [
        (7, generate_text(7, 60) * 2),
        (8, generate_text(8, 60)[:150]),
        (9, generate_text(8, 60)[150:300]),
        (10, generate_text(8, 60)[:300]),
    ]
    rows += [(seed, replace_random_words(original, seed, 8)) for seed in range(20, 50)]
    actual = to_tuples(
        suffix_dedup.remove_repeats(documents(spark, rows), run_suffixes=300)
    )
    assert_same_rows(actual, reference_remove_duplicate_spans(rows, 200))
    assert {row[0] for row in actual if row[2] and 0 < (row[0] or 0) < 20} == {
        3,
        4,
        6,
        7,
    }


@pytest.mark.parametrize("min_bytes", [1, 13, 17])
def test_binary_alphabet_with_more_buckets_than_ranges(spark, monkeypatch, min_bytes):
    monkeypatch.setattr(suffix_dedup, "_MAX_RANGES", 2)
    rng = random.Random(min_bytes)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(150)
    ]
    actual = suffix_dedup.remove_repeats(
        documents(spark, rows), min_bytes, run_suffixes=100
    )
    assert_same_rows(actual, reference_remove_duplicate_spans(rows, min_bytes))


def test_line_shared_by_all_documents_is_not_used_as_anchor(spark):
    line = "\nThis made-up notice stands in the middle of every single page.\n"
    rows = [
        (seed, generate_text(seed, 20) + line + generate_text(-seed, 20))
        for seed in range(1, 8_000)
    ]
    texts_df = documents(spark, rows).select(*row_key(), col("text").cast("binary"))
    plan = suffix_dedup._SortPlan.of(texts_df, 200, 1_000)
    anchor_counts = Counter(
        text[offset : offset + plan.anchor_bytes]
        for _, text in rows
        for offset in set(plan.anchors(np.frombuffer(text.encode(), np.uint8)).tolist())
    )
    assert max(anchor_counts.values()) < len(rows) / 8


def test_sample_corpus_matches_reference(spark, data_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_remove_duplicate_spans(
            read_rows(data_dir, "documents"), 200
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, data_dir), expected)


def test_empty_input(spark):
    assert suffix_dedup.remove_repeats(documents(spark, [])).isEmpty()
