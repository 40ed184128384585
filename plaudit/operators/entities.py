"""Extract named entities from review tokens and remove them, so that models don't learn from names."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_if,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from plaudit.functions.arrays import bind_once, positions, array_remove_all
from plaudit.functions.tokens import token_counts
from plaudit.plans.lookup import ArrayLookup
from plaudit.plans.parallelism import run_concurrently


class EntityExtractor(Protocol):
    def find(self, df: DataFrame) -> DataFrame:
        """Add ``mentions``, an array of ``(token_no, n_tokens, entity)`` found in ``tokens`` or ``review``."""


class Gazetteer:
    """Finds the names in an ``(entity)`` table using case-sensitive, leftmost-longest matching."""

    def __init__(self, entities: DataFrame):
        matchable_df = entities.select("entity").filter(
            col("entity").rlike(r"\A[A-Za-z ]+\z")
        )
        words = split("entity", " ")
        lengths_desc = sort_array(collect_set(array_size(words)), asc=False)
        lengths_df = matchable_df.groupBy(words[0].alias("first_word")).agg(
            lengths_desc
        )
        known_entities_df = matchable_df.distinct().withColumn("listed", lit(True))
        self._lengths_by_first_word, self._listed = run_concurrently(
            entities.sparkSession,
            [partial(ArrayLookup, lengths_df), partial(ArrayLookup, known_entities_df)],
        )

    def find(self, df: DataFrame) -> DataFrame:
        tokens = col("tokens")

        def build_candidates(lengths: Column, start: Column) -> Column:
            valid_lengths = F.filter(lengths, lambda n: start + n <= array_size(tokens))
            return transform(valid_lengths, lambda n: build_mention(tokens, start, n))

        df = self._lengths_by_first_word.look_up(df, tokens, "_lengths")
        df = df.withColumn(
            "_phrases", flatten(array_compact(transform("_lengths", build_candidates)))
        )
        df = self._listed.look_up(df, col("_phrases.entity"), "_listed")
        matches = array_compact(
            zip_with(
                "_phrases", "_listed", lambda phrase, is_known: when(is_known, phrase)
            )
        )
        return df.withColumn("mentions", _remove_overlaps(matches)).drop(
            "_lengths", "_phrases", "_listed"
        )


class CapitalizedRunExtractor:
    """Finds runs of two or more capitalised tokens. Single tokens are skipped, as they may just start a sentence."""

    def find(self, df: DataFrame) -> DataFrame:
        is_capitalised = transform(
            "tokens", lambda token: F.ascii(token).between(ord("A"), ord("Z"))
        )
        runs = extract_flagged_runs(col("tokens"), is_capitalised)
        return df.withColumn(
            "mentions", F.filter(runs, lambda run: run["n_tokens"] > 1)
        )


def build_mention(tokens: Column, start: Column, n_tokens: Column) -> Column:
    entity = array_join(F.slice(tokens, start + 1, n_tokens), " ")
    return struct(
        start.alias("token_no"), n_tokens.alias("n_tokens"), entity.alias("entity")
    )


def extract_flagged_runs(
    tokens: Column,
    flags: Column,
    is_attached: Callable[[Column], Column] = lambda position: lit(True),
) -> Column:
    """Return a mention for each maximal run of flagged tokens in which each token is attached to the previous one."""

    def build_runs(mask: Column) -> Column:
        def continues_run(i: Column) -> Column:
            return (get(mask, i - 1) & get(mask, i) & is_attached(i)).eqNullSafe(True)

        starts = F.filter(positions(mask), lambda i: mask[i] & ~continues_run(i))
        ends = F.filter(positions(mask), lambda i: mask[i] & ~continues_run(i + 1))
        return zip_with(
            starts,
            ends,
            lambda start, end: build_mention(tokens, start, end - start + 1),
        )

    return bind_once(flags, build_runs)


def explode_mentions(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per mention with ``keep_cols``, ``token_no`` and ``entity``."""
    # A non-outer explode would make Spark evaluate the whole extraction a second time to filter out empty arrays.
    exploded_df = df.select(*keep_cols, inline_outer("mentions"))
    return exploded_df.filter(col("entity").isNotNull()).drop("n_tokens")


def remove_entities(tokens: Column, entities: Column) -> Column:
    """Remove every token that equals a word in any of the row's entities, regardless of position."""
    return array_remove_all(
        tokens, flatten(transform(entities, lambda entity: split(entity, "[ '’]")))
    )


def aggregate_entity_sentiment(prepared_df: DataFrame) -> DataFrame:
    """Compute mention counts, review counts and the sentiment breakdown for each entity in ``ne``."""
    per_review_df = prepared_df.select(
        "sentiment", inline(token_counts(array_compact("ne")))
    )
    totals_df = per_review_df.groupBy(col("token").alias("entity")).agg(
        F.sum("n").alias("n_mentions"),
        count(lit(1)).alias("n_reviews"),
        count_if(col("sentiment") == 1).alias("n_positive"),
        count_if(col("sentiment") == 0).alias("n_negative"),
    )
    return totals_df.withColumn(
        "positive_share",
        try_divide("n_positive", col("n_positive") + col("n_negative")),
    )


def _remove_overlaps(candidates: Column) -> Column:
    """Greedily select non-overlapping candidates, keeping each that starts after the last selected one ends."""

    def accumulate(acc: Column, candidate: Column) -> Column:
        is_selected = candidate["token_no"] >= acc["free_from"]
        next_free_pos = when(
            is_selected, candidate["token_no"] + candidate["n_tokens"]
        ).otherwise(acc["free_from"])
        # Each step copies the accumulator, which is far cheaper for a string than for an array.
        flags = concat(acc["verdicts"], when(is_selected, "y").otherwise("n"))
        return struct(next_free_pos.alias("free_from"), flags.alias("verdicts"))

    def select_non_overlapping(matches: Column) -> Column:
        final_state = aggregate(
            matches,
            struct(lit(0).alias("free_from"), lit("").alias("verdicts")),
            accumulate,
        )
        flags = split(final_state["verdicts"], "")
        return array_compact(
            zip_with(matches, flags, lambda match, flag: when(flag == "y", match))
        )

    return bind_once(candidates, select_non_overlapping)
