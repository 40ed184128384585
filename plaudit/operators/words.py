"""Operations on a corpus's distinct words, which are far fewer than its tokens."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    split,
    when,
    zip_with,
)

from plaudit.plans.lineage import checkpoint
from plaudit.plans.lookup import ROW_KEY, ArrayLookup, checkpoint_with_row_key

MIN_LEXICON_FREQ = 20


def word_counts(rows: DataFrame, tokens: Column) -> DataFrame:
    """Return each distinct lowercased token as ``word``, with its corpus frequency as ``freq``."""
    exploded_df = rows.select(explode(tokens).alias("token"))
    return exploded_df.groupBy(lower("token").alias("word")).agg(
        count(lit(1)).alias("freq")
    )


def build_corpus_lexicon(
    rows: DataFrame, tokens: Column, min_freq: int = MIN_LEXICON_FREQ
) -> DataFrame:
    """Build a spelling dictionary ``(word, freq)`` from words too frequent to be typos."""
    return word_counts(rows, tokens).filter(col("freq") >= min_freq)


def add_rewrites(
    rows: DataFrame, tokens: str, rewrite: Callable[[DataFrame], DataFrame], result: str
) -> DataFrame:
    """Add a ``rewrites`` array with the replacement for each lowercased token, or null if it has none.

    ``rewrite`` adds the column ``result`` to the table of distinct words, so each word is processed
    only once. Tokens must not contain spaces.
    """
    # Joining the tokens into one string more than halves their size in the checkpoint and in any shuffle.
    rows = checkpoint_with_row_key(rows.withColumn(tokens, array_join(tokens, " ")))
    original_tokens = _split_tokens(col(tokens))
    lowercase_tokens = _split_tokens(lower(tokens))

    rewritten_df = checkpoint(
        rewrite(word_counts(rows, original_tokens)).select("word", "freq", result)
    )
    changed_df = rewritten_df.filter(col(result) != col("word")).select("word", result)
    rewrite_lookup = ArrayLookup(changed_df, uses=rewritten_df.select("word", "freq"))
    return (
        rewrite_lookup.look_up(rows, lowercase_tokens, "rewrites")
        .withColumn(tokens, original_tokens)
        .drop(ROW_KEY)
    )


def apply_rewrites(tokens: Column, rewrites: Column) -> Column:
    """Replace each token with its rewrite, keeping the original where the rewrite is null."""
    return zip_with(
        tokens, rewrites, lambda token, replacement: coalesce(replacement, token)
    )


def _split_tokens(joined_tokens: Column) -> Column:
    return when(joined_tokens == "", array()).otherwise(split(joined_tokens, " "))
