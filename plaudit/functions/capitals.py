"""Word capitalisation and context features for name detection.

Only a few words in a text can be part of a name. Array lambdas would scan every word several times to find them, so
each task instead annotates a batch of texts with vectorized operations and emits only the candidates or word counts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lower, make_valid_utf8

# Pickle this module's functions by value so that executors don't need to import Plaudit.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_IN_WORD, _NOT_UPPER, _LOWER, _APOSTROPHE, _MAY_END_SENTENCE, _WITHIN_NAME = (
    1 << bit for bit in range(6)
)
_MARKS = {_APOSTROPHE: "'’", _MAY_END_SENTENCE: '.!?…:"“\n', _WITHIN_NAME: " -"}
_BYTES_AT_ONCE = 2 << 20

_FLAGS = ("is_capitalised", "is_inside", "is_attached", "is_continued")
_COUNTS = (
    "n_looked_up",
    "n_inside",
    "n_names",
    "n_names_with_period",
    "n_names_continued",
    "n_others_continued",
    "n_between_names",
)


def count_word_usage(df: DataFrame, column: str) -> DataFrame:
    """Count each lower-cased ``word``'s mid-sentence uses by context, and its occurrences in ``name_candidates``."""
    schema = ", ".join(["word string", *(f"{name} bigint" for name in _COUNTS)])
    partial_counts = df.select(make_valid_utf8(column)).mapInArrow(
        _count_usage_batches, schema
    )
    return partial_counts.groupBy(lower("word").alias("word")).agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )


def name_candidates(text: Column) -> Column:
    """Extract capitalised words and any word that links two of them, as a struct of parallel arrays.

    Each ``word`` has a ``token_no`` (its index among all words) and the flags ``is_capitalised``, ``is_inside``
    (mid-sentence), ``is_attached`` (to the previous candidate) and ``is_continued`` (by a capitalised word).
    """
    flag_fields = ", ".join(f"{flag} array<boolean>" for flag in _FLAGS)
    return arrow_udf(
        _candidates, f"word array<string>, token_no array<int>, {flag_fields}"
    )(make_valid_utf8(text))


def _count_usage_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (texts for batch in batches for texts in _chunk_texts(batch[0])):
        words = _annotate_words(texts)
        encoded, is_continued = words.word.dictionary_encode(), words.is_continued
        is_name = words.is_inside & words.is_capitalised
        is_other = words.is_inside & ~words.is_capitalised
        masks = [
            words.is_candidate,
            words.is_inside,
            is_name,
            is_name & words.has_period,
            is_name & is_continued,
        ]
        masks += [is_other & is_continued, is_other & words.is_candidate]
        word_ids = encoded.indices.to_numpy()
        counts = [
            np.bincount(word_ids[mask], minlength=len(encoded.dictionary))
            for mask in masks
        ]
        yield pa.record_batch([encoded.dictionary, *counts], ["word", *_COUNTS])


def _candidates(batch: pa.Array) -> pa.Array:
    def extract_candidates(texts: pa.Array) -> pa.Array:
        words = _annotate_words(texts)
        field_names = ("word", "token_no", *_FLAGS)
        candidate_indices = np.flatnonzero(words.is_candidate)
        offsets = pa.array(np.searchsorted(candidate_indices, words.firsts), pa.int32())
        fields = (getattr(words, name).take(candidate_indices) for name in field_names)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, field, mask=texts.is_null())
            for field in fields
        ]
        return pa.StructArray.from_arrays(list_arrays, field_names)

    return pa.concat_arrays(
        [extract_candidates(texts) for texts in _chunk_texts(batch)]
    )


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, sized to limit a task's memory usage."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _BYTES_AT_ONCE
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]


def _annotate_words(texts: pa.Array) -> SimpleNamespace:
    """Return per-word feature arrays, plus ``firsts``, the offsets that delimit each text's words."""
    lines = texts.fill_null("").to_pylist()
    joined = "\n".join(["", *lines, "\n"])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    utf8 = np.frombuffer(joined.encode(), np.uint8)
    flags = _character_flags(code_points)
    in_word = flags & _IN_WORD != 0
    # An apostrophe is part of the word in O'Brien, but not in Dora's.
    quotes = np.flatnonzero(flags & _APOSTROPHE != 0)
    in_word[quotes] = (
        in_word[quotes - 1]
        & (flags[quotes + 1] & _NOT_UPPER == 0)
        & (flags[quotes + 2] & _LOWER != 0)
    )

    # The spans between these boundaries alternate between separators and words, with a separator at each end.
    bounds = np.flatnonzero(np.diff(in_word, prepend=True))
    starts = bounds[1::2]
    ends = bounds[2::2]
    span_flags = np.bitwise_or.reduceat(flags, bounds)
    byte_bounds = (
        bounds if joined.isascii() else np.flatnonzero(utf8 & 0xC0 != 0x80)[bounds]
    )
    spans = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(byte_bounds.astype(np.int32)), pa.py_buffer(utf8)
    )
    text_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(line) + 1 for line in lines)])
    )
    token_no = np.arange(len(starts)) - np.repeat(
        text_offsets[:-1], np.diff(text_offsets)
    )

    def lag(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & (token_no > 0)

    def lead(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask & (token_no > 0), -1)

    # An all-caps word such as HBO counts as capitalised, unless an adjacent word is also all caps (likely emphasis).
    is_upper_case = (span_flags[1::2] & _NOT_UPPER == 0) & (ends - starts > 1)
    is_acronym = is_upper_case & ~lag(is_upper_case) & ~lead(is_upper_case)
    is_capitalised = (flags[starts] & _NOT_UPPER == 0) & (
        span_flags[1::2] & _LOWER != 0
    ) | is_acronym
    is_adjacent = (starts - bounds[:-1:2] == 1) & (
        span_flags[:-1:2] & _WITHIN_NAME != 0
    )
    is_continued = lead(is_adjacent & is_capitalised)
    is_candidate = is_capitalised | lag(is_capitalised) & is_adjacent & is_continued
    return SimpleNamespace(
        firsts=text_offsets,
        word=spans.take(np.arange(1, len(spans), 2)),
        token_no=token_no.astype(np.int32),
        is_candidate=is_candidate,
        is_capitalised=is_capitalised,
        is_inside=span_flags[:-1:2] & _MAY_END_SENTENCE == 0,
        is_attached=is_adjacent & lag(is_candidate),
        is_continued=is_continued,
        has_period=code_points[ends] == ord("."),
    )


def _character_flags(code_points: np.ndarray) -> np.ndarray:
    """Return a bitmask of character-class flags for each code point."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in (*range(128), *np.unique(code_points[code_points >= 128])):
        category = unicodedata.category(chr(code))
        letter_bits = (
            _IN_WORD * (category[0] in "LM")
            + _NOT_UPPER * (category != "Lu")
            + _LOWER * (category == "Ll")
        )
        table[code] = letter_bits + sum(
            bit for bit, chars in _MARKS.items() if chr(code) in chars
        )
    return table.take(code_points)
