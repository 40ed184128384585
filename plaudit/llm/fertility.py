"""Filter out documents whose tokenisation metrics are outliers for their language and script.

Symbol-heavy text, all-caps text and mojibake split into short tokens or raw bytes, and repetition shows up as
low token entropy. Typical values vary widely between languages, so each gets its own bands (accepted ranges).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    least,
    lit,
    percentile,
    struct,
    when,
)

from plaudit.llm.batches import Columns, map_texts
from plaudit.llm.subwords import Vocabulary
from plaudit.llm.tables import doc_id, sanitized_text
from plaudit.llm.words import Words, from_binary, owners, segment_sums
from plaudit.plans.lineage import store
from plaudit.plans.lookup import LookupTable

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "fallback_share", "entropy")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MIN_WORDS = 50
_MAX_REPEAT_PERCENT = 50
# Entropy is normalised by the maximum entropy of this many distinct tokens, or of the token count if smaller.
_VARIED_TOKENS = 256
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class OutlierTolerances:
    """How far a document may deviate from others with the same language and script.

    A band extends ``fence`` interquartile ranges beyond the quartiles (Tukey's far-out fences). The other
    fields set a minimum margin on either side of the median, even for a uniform corpus: a fraction of the
    median, or an absolute amount for ``fallback_share``.
    """

    fence: float = 3.0
    chars_per_token: float = 0.1
    entropy: float = 0.12
    fallback_share: float = 0.05

    def band(self, metric: str, quartiles: Column) -> Column:
        q1 = quartiles[0]
        median = quartiles[1]
        q3 = quartiles[2]
        iqr_margin = self.fence * (q3 - q1)
        min_margin = (
            self.fallback_share
            if metric == "fallback_share"
            else median * getattr(self, metric)
        )
        low = least(q1 - iqr_margin, median - min_margin)
        high = greatest(q3 + iqr_margin, median + min_margin)
        return struct(low.alias("low"), high.alias("high"))


def evaluate_documents(
    documents: DataFrame,
    vocabularies: Sequence[Vocabulary],
    tolerances: OutlierTolerances = OutlierTolerances(),
) -> DataFrame:
    """Compute each document's metrics and check them against bands fitted on the same corpus.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text
    has zero counts and null metrics, and is rejected. Rows without ``lang`` are grouped by script alone.
    """
    metrics_df = store(measure(documents, vocabularies), "fertility")
    return apply_bands(metrics_df, fit_bands(metrics_df, vocabularies, tolerances))


def measure(documents: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return doc_id, the ``COUNTS``, base_failed, lang, script, and ``<vocabulary>_<metric>`` for the ``MEASURES``.

    The counts cover words, their code points, the characters ``#*$%&|<>``, non-blank lines that duplicate
    an earlier line, and words in a trigram that occurs more than once in the text. A text fails the
    base rules if it has fewer than 50 words, or if more than half of them are in repeated trigrams.
    """
    names = [
        f"{vocabulary.name}_{name}" for vocabulary in vocabularies for name in MEASURES
    ]
    fields = [
        *(f"{name} bigint" for name in COUNTS),
        *(f"`{name}` double" for name in names),
    ]
    lang = col("lang") if "lang" in documents.columns else lit(None)
    texts = documents.select(
        doc_id(), lang.cast("string").alias("lang"), sanitized_text()
    )
    schema = f"doc_id bigint, lang string, script string, {', '.join(fields)}"
    metrics_df = map_texts(
        texts,
        partial(_compute_measures, vocabularies=tuple(vocabularies)),
        schema,
        _CHUNK_BYTES,
    )

    n_words = col("n_words")
    failed = (n_words < _MIN_WORDS) | (
        100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    )
    return metrics_df.select(
        "doc_id",
        *COUNTS,
        failed.alias("base_failed"),
        "lang",
        "script",
        *map(_quoted_column, names),
    )


def fit_bands(
    metrics_df: DataFrame,
    vocabularies: Sequence[Vocabulary],
    tolerances: OutlierTolerances = OutlierTolerances(),
) -> DataFrame:
    """Fit ``bands`` for each ``cohort`` (language and script) on the documents that pass the base rules.

    Values are rounded to three decimal places before computing quartiles, so tasks shuffle only small
    histograms, however many documents a language has.
    """
    bands = [
        tolerances.band(
            metric, percentile(F.round(_quoted_column(name), 3), [0.25, 0.5, 0.75])
        ).alias(name)
        for vocabulary in vocabularies
        for metric in MEASURES
        for name in [f"{vocabulary.name}_{metric}"]
    ]
    valid_df = metrics_df.filter(~col("base_failed") & col("script").isNotNull())
    return valid_df.groupBy(_cohort()).agg(struct(*bands).alias("bands"))


def apply_bands(metrics_df: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the ``kept`` flag and ``outside``, which lists the out-of-range metrics. Bounds are inclusive.

    Text with no detected script is rejected. In a cohort without bands, only the base rules apply.
    """
    names = bands.schema["bands"].dataType.names
    joined = LookupTable.store(bands, "cohort").join(
        metrics_df.select("*", _cohort()), "left"
    )
    band = col("bands")
    violations = (
        when(~_quoted_column(name).between(band[name]["low"], band[name]["high"]), name)
        for name in names
    )
    out_of_range = concat_ws(",", *violations)
    is_valid = ~col("base_failed") & col("script").isNotNull() & (out_of_range == "")
    status_columns = (
        "base_failed",
        is_valid.alias("kept"),
        out_of_range.alias("outside"),
    )
    return joined.select(
        "doc_id",
        *COUNTS,
        *status_columns,
        "lang",
        "script",
        *map(_quoted_column, names),
    )


def _quoted_column(name: str) -> Column:
    return col(f"`{name}`")


def _cohort() -> Column:
    return concat_ws("/", "lang", "script").alias("cohort")


def _compute_measures(
    chunk: pa.RecordBatch, vocabularies: Sequence[Vocabulary]
) -> Columns:
    words = Words.of(chunk["text"])
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    text_bytes, byte_offsets = from_binary(chunk["text"].cast(pa.binary()), np.uint8)
    columns = {
        "doc_id": chunk["doc_id"],
        "lang": chunk["lang"],
        "script": _dominant_scripts(words, word_lengths),
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[text_bytes]), byte_offsets)
        ),
        "n_dup_lines": _count_repeated_lines(chunk["text"]),
        "n_repeat_words": _count_repeated_words(words),
    }
    for vocabulary in vocabularies:
        token_ids, token_offsets = vocabulary.encode(words)
        n_tokens = np.diff(token_offsets)
        values = (
            columns["word_chars"] / n_tokens.clip(1),
            segment_sums(vocabulary.is_fallback[token_ids], token_offsets)
            / n_tokens.clip(1),
            _entropies(token_ids, n_tokens) / np.log2(n_tokens.clip(2, _VARIED_TOKENS)),
        )
        for name, value in zip(MEASURES, values):
            columns[f"{vocabulary.name}_{name}"] = pa.array(value, mask=n_tokens == 0)
    return columns


def _entropies(token_ids: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy, in bits, of each text's token distribution."""
    order = np.argsort(
        token_ids.astype(np.min_scalar_type(token_ids.max(initial=0))), kind="stable"
    )
    token_ids = token_ids[order]
    text_idx = owners(n_tokens)[order]
    run_starts = np.flatnonzero(
        np.diff(token_ids, prepend=-1) | np.diff(text_idx, prepend=-1)
    )
    probs = np.diff(run_starts, append=len(token_ids)) / n_tokens[text_idx[run_starts]]
    return np.bincount(text_idx[run_starts], -probs * np.log2(probs), len(n_tokens))


def _dominant_scripts(words: Words, word_lengths: np.ndarray) -> pa.StringArray:
    """Return the script with the most characters in each text, classifying each word by its first character."""
    first_chars = pc.utf8_slice_codeunits(words.distinct, 0, 1).dictionary_encode()
    names = [_script(char) for char in first_chars.dictionary.to_pylist()]
    scripts = [None, *sorted(set(names) - {None})]
    word_script_ids = np.array([scripts.index(name) for name in names], np.int64)[
        first_chars.indices.to_numpy()
    ]
    char_counts = [
        words.total(word_lengths * (word_script_ids == script_id))
        for script_id in range(1, len(scripts))
    ]
    return pa.array(scripts, pa.string()).take(
        np.argmax([np.zeros_like(words.counts), *char_counts], axis=0)
    )


def _script(character: str) -> str | None:
    return (
        unicodedata.name(character, "other").split()[0].lower()
        if character.isalpha()
        else None
    )


def _count_repeated_lines(texts: pa.StringArray) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    text_idx = pc.list_parent_indices(lines_per_text).to_numpy()
    line_ids = lines.indices.to_numpy()
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    is_duplicate = (
        pd.Index(text_idx * len(lines.dictionary) + line_ids).duplicated()
        & is_non_blank[line_ids]
    )
    return np.bincount(text_idx[is_duplicate], minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx = owners(words.counts).astype(np.int64)
    codes = words.codes
    radix = len(words.distinct)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    bigram_ids, _ = pd.factorize(
        (text_idx[starts] * radix + codes[starts]) * radix + codes[starts + 1]
    )
    repeated_starts = starts[
        pd.Index(bigram_ids * radix + codes[starts + 2]).duplicated(keep=False)
    ]
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    return segment_sums(in_repeated_trigram, words.offsets)
