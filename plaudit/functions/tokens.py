"""Tokenizers and operations on token arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    get,
    length,
    lit,
    lower,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from plaudit.functions.arrays import bind_once, positions
from plaudit.functions.text import WORD_CHARACTER, find_all

_ASCII_WHITE_SPACE = " \t\n\v\f\r"


def tokenize_alpha(text: Column) -> Column:
    """Extract maximal runs of ASCII letters, preserving case."""
    return find_all(text, r"\p{Alpha}+")


def tokenize_whitespace(text: Column) -> Column:
    """Lower-case the text and split on every ASCII whitespace character, matching MLlib's Tokenizer.

    Empty tokens are kept, except trailing ones. Empty or null text yields a single empty token.
    """
    trimmed = rtrim(lower(text), lit(_ASCII_WHITE_SPACE))
    return (
        when(text.isNull() | (text == ""), array(lit("")))
        .when(text.rlike(r"\S"), split(trimmed, r"\s"))
        .otherwise(array().cast("array<string>"))
    )


def terms(text: Column) -> Column:
    """Extract lower-cased runs of two or more Unicode letters, numbers or underscores."""
    # Java's regex engine matches 'XX+' three times as fast as 'X{2,}'.
    return find_all(lower(text), f"{WORD_CHARACTER}{WORD_CHARACTER}+")


def lowercase_tokens(tokens: Column) -> Column:
    """Convert each token to lower case."""
    return transform(tokens, lambda token: lower(token))


def drop_short_and_join(tokens: Column) -> Column:
    """Drop tokens shorter than two characters and join the rest with single spaces."""
    return array_join(F.filter(tokens, lambda token: length(token) > 1), " ")


def token_counts(tokens: Column) -> Column:
    """Return one ``(token, n)`` struct per distinct token, sorted by token.

    Counting within each row avoids shuffling every token in the corpus.
    """

    def run_length_encode(ordered: Column) -> Column:
        def to_runs(starts: Column) -> Column:
            def build_run(start: Column, run_index: Column) -> Column:
                end = coalesce(get(starts, run_index + 1), array_size(ordered))
                return struct(ordered[start].alias("token"), (end - start).alias("n"))

            return transform(starts, build_run)

        return bind_once(
            F.filter(
                positions(ordered),
                lambda i: ~ordered[i].eqNullSafe(get(ordered, i - 1)),
            ),
            to_runs,
        )

    return bind_once(sort_array(tokens), run_length_encode)
