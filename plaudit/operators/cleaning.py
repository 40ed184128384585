"""Lookup-based text cleaning: transliteration, contraction expansion and stop word removal."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat,
    left,
    lit,
    lower,
    replace,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from plaudit.functions import text
from plaudit.functions.markup import strip_html
from plaudit.functions.tokens import lowercase_tokens
from plaudit.plans.lookup import ArrayLookup
from plaudit.plans.parallelism import run_concurrently

NEGATIONS = ("no", "not")

# Word lists up to this size are inlined into the expression as literals.
_MAX_INLINE_STOP_WORDS = 1000
_NON_ASCII_PATTERN = r"[^\x00-\x7F]"
_WORD_PATTERN = r"[A-Za-z]++(?:['’][A-Za-z]++)*+"


class Normalizer:
    """Normalises text at the character level using a ``(written, plain, kind)`` replacement table."""

    def __init__(self, replacements: DataFrame):
        def build_lookup(kind: str, pattern: str) -> ArrayLookup:
            is_matchable = (col("kind") == kind) & col("written").rlike(
                rf"\A{pattern}\z"
            )
            return ArrayLookup(
                replacements.filter(is_matchable).select("written", "plain")
            )

        self._characters, self._contractions = run_concurrently(
            replacements.sparkSession,
            [
                partial(build_lookup, "character", _NON_ASCII_PATTERN),
                partial(build_lookup, "contraction", _WORD_PATTERN),
            ],
        )

    def normalize(self, df: DataFrame, column: str) -> DataFrame:
        """Apply all character-level cleaning steps to ``column``.

        Order matters: URLs are removed before collapsing repeats shortens 'www', and apostrophes are
        normalised and contractions expanded before tokenisation can split off a negation.
        """
        for step in (
            strip_html,
            text.remove_urls,
            text.collapse_repeats,
            text.strip_whitespace,
        ):
            df = df.withColumn(column, step(col(column)))
        df = self.expand_contractions(self.fold_accents(df, column), column)
        return df.withColumn(column, text.remove_digits(col(column)))

    def fold_accents(self, df: DataFrame, column: str) -> DataFrame:
        """Transliterate non-ASCII characters, dropping any that have no replacement."""
        df = df.withColumn(
            column, text.find_all(col(column), rf"[\x00-\x7F]+|{_NON_ASCII_PATTERN}")
        )
        df = self._characters.look_up(df, col(column), "_spellings")
        folded = zip_with(
            column,
            "_spellings",
            lambda segment, replacement: when(
                F.ascii(segment) < 128, segment
            ).otherwise(replacement),
        )
        return df.withColumn(column, array_join(folded, "")).drop("_spellings")

    def expand_contractions(self, df: DataFrame, column: str) -> DataFrame:
        """Expand known contractions, preserving case: "Don't" becomes 'Do not'."""
        df = df.withColumn(
            column,
            text.find_all(
                col(column), f"{self._stretch_without_contractions()}|{_WORD_PATTERN}"
            ),
        )
        keys = transform(
            column, lambda segment: lower(replace(segment, lit("’"), lit("'")))
        )
        df = self._contractions.look_up(df, keys, "_long_forms")
        expanded = zip_with(column, "_long_forms", _match_case)
        return df.withColumn(column, array_join(expanded, "")).drop("_long_forms")

    def _stretch_without_contractions(self) -> str:
        """Build a regex that consumes as much contraction-free text as it safely can, to minimise lookups."""
        contractions = self._contractions.inlined
        if contractions is None or len(contractions) > _MAX_INLINE_STOP_WORDS:
            return "[^A-Za-z]+"
        no_apostrophe_pattern = (
            "|".join(sorted(word for word in contractions if "'" not in word)) or "(?!)"
        )
        return f"(?:[^A-Za-z]+|(?!(?i:{no_apostrophe_pattern}))[A-Za-z]++(?!['’]))++"


class StopWords:
    """A ``(word)`` table of lowercase stop words, excluding the sentiment-bearing words in ``keep``."""

    def __init__(self, stop_words: DataFrame, keep: Collection[str] = NEGATIONS):
        self.words = stop_words.filter(~col("word").isin(*keep)).select("word")
        self.listed = ArrayLookup(self.words.withColumn("listed", lit(True)))

    def remove(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Remove stop words from the array column ``tokens_col``, ignoring case."""
        inlined_words = self.listed.inlined
        if inlined_words is not None and len(inlined_words) <= _MAX_INLINE_STOP_WORDS:
            return df.withColumn(
                tokens_col,
                F.filter(tokens_col, lambda token: ~lower(token).isin(*inlined_words)),
            )
        df = self.listed.look_up(df, lowercase_tokens(col(tokens_col)), "_listed")
        masked_tokens = zip_with(
            tokens_col,
            "_listed",
            lambda token, is_stop_word: when(is_stop_word.isNull(), token),
        )
        return df.withColumn(tokens_col, array_compact(masked_tokens)).drop("_listed")


def _match_case(word: Column, long_form: Column) -> Column:
    capitalised = concat(upper(left(long_form, lit(1))), substr(long_form, lit(2)))
    return (
        when(long_form.isNull() | ~word.rlike(rf"\A{_WORD_PATTERN}\z"), word)
        .when(~word.rlike("[a-z]"), upper(long_form))
        .when(word.rlike(r"\A[A-Z]"), capitalised)
        .otherwise(long_form)
    )
