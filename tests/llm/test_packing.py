"""Check that packing preserves every token and is about as compact as a reference best-fit decreasing."""

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plaudit.llm import packing, queries, subwords
from plaudit.llm.subwords import Vocabulary
from plaudit.llm.words import Words
from plaudit.sources.tables import create_local_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.tables import assert_same_rows, read_rows, to_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PACKING_VOCABULARY)
    )


def reference_token_chunks(tokenizer, rows, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in lengths:
        tightest_fit = min(
            (space for space in free_space if space >= length), default=None
        )
        if tightest_fit is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(tightest_fit)] -= length
    return sorted(capacity - space for space in free_space)


def validate_and_get_bin_fills(placements, capacity):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert max(fills.values(), default=0) <= capacity
    return sorted(fills.values())


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_segment_tree_best_fit_matches_reference(case):
    capacity, lengths = case
    placements = zip(*packing.best_fit(lengths, capacity), lengths)
    assert validate_and_get_bin_fills(placements, capacity) == reference_best_fit(
        lengths, capacity
    )


FRAGMENTS = [
    *"aB1.'< \n\x1c\x85\xa0\u0301\u0338\u2028İΣ😀",
    "'s",
    "<|endoftext|>",
    "the",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=10,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, tokenizer, texts):
    ids, offsets = vocabulary.encode(Words.of(pa.array(texts)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_overflow_does_not_change_token_ids(
    vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(subwords, "_CACHE_BYTES", 2_000)
    for text in (generate_text(seed, 80) for seed in range(6)):
        assert (
            vocabulary.encode(Words.of(pa.array([text])))[0].tolist()
            == tokenizer.encode(text).ids
        )


def test_edge_case_rows_round_trip_through_packing(spark, vocabulary, tokenizer):
    rows = [
        *make_edge_case_rows(5_000),
        (1, "a " * 63),
        (2, "a " * 64),
        *((n, generate_text(n, n % 40)) for n in range(3, 300)),
    ]
    expected = list(reference_token_chunks(tokenizer, rows, 64))

    packed_df = packing.pack_pieces(
        packing.split_into_pieces(documents(spark, rows), vocabulary, 64),
        64,
        shard_pieces=200,
    )

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    unpacked = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    ]
    assert_same_rows(unpacked, expected)
    fills = validate_and_get_bin_fills(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 64
    )
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert len(fills) <= 1.02 * len(
        reference_best_fit(sorted((chunk[3] for chunk in expected), reverse=True), 64)
    )


def test_sample_corpus_sequence_count_is_near_optimal(spark, data_dir, tokenizer):
    chunks = list(
        reference_token_chunks(tokenizer, read_rows(data_dir, "documents"), 2048)
    )
    packed_rows = to_tuples(queries.best_fit_packing(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    fills = validate_and_get_bin_fills(
        [(row[5], row[6], row[3]) for row in packed_rows], 2048
    )
    assert len(fills) <= math.ceil(sum(fills) / 2048) + 1


def test_breaks_ties_by_doc_id_and_overwrites_conflicting_columns(spark):
    schema = "doc_id int, piece int, length int, offset string, piece_key string"
    chunks_df = create_local_df(
        spark, [(doc_id, 0, 2, "old", "mine") for doc_id in (3, 1, 2)], schema
    )
    expected = [
        (1, 0, 2, 0, "mine", 0),
        (2, 0, 2, 2, "mine", 0),
        (3, 0, 2, 0, "mine", 1),
    ]
    assert_same_rows(packing.pack_pieces(chunks_df, 4), expected)
    with pytest.raises(ValueError, match="between 1 and 1"):
        packing.pack_pieces(chunks_df, 1)


def test_empty_input(spark, vocabulary):
    assert packing.pack_pieces(
        packing.split_into_pieces(documents(spark, []), vocabulary)
    ).isEmpty()
