"""Correct spelling with a similarity join between corpus words and a dictionary.

An edit is a deletion, insertion, substitution or transposition of adjacent letters. Words within edit
distance 2 share a delete variant (``remainder``) with at most two letters deleted from each, so an
equi-join on the variants finds every pair. The deletion positions give the exact distance, as in
Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries" (2007).

The search distance increases one edit at a time. Words that would have thousands of matches at
distance 2 nearly always have one at distance 1, so they are not expanded for the larger join.
"""

from __future__ import annotations

from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bitwise_not,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    length,
    lit,
    overlay,
    pandas_udf,
    sequence,
    struct,
    transform,
    when,
)

from plaudit.operators.words import apply_rewrites, add_rewrites
from plaudit.plans.parallelism import repartition_if_small

MAX_EDIT_DISTANCE = 2

# The number of delete variants is quadratic in word length, so longer words are joined on segments instead.
_LONG_WORD_LENGTH = 24
# Two edits affect at most four segments, so at least one of the five still matches exactly.
_N_SEGMENTS = 5


class SpellCorrector:
    """Corrects words to their nearest match in a lexicon ``(word, freq)``, preferring more frequent words.

    When an instance is reused, e.g. across streaming micro-batches, it caches the lexicon's delete variants for the join.
    """

    def __init__(self, lexicon: DataFrame):
        valid_words = lexicon.filter(col("word").rlike(r"\A[a-z]*\z"))
        self._known = valid_words.select(
            col("word").alias("correction"), bitwise_not("freq").alias("rarity")
        )
        self._longest = valid_words.agg(F.max(length("word"))).first()[0] or 0
        known_words = repartition_if_small(self._known, "correction")
        is_short = length("correction") <= _LONG_WORD_LENGTH + MAX_EDIT_DISTANCE
        self._offered = {
            n: _generate_delete_variants(
                known_words, "correction", is_short, n, "offered"
            )
            for n in (1, MAX_EDIT_DISTANCE)
        }
        self._n_uses = 0

    def nearest(self, words: DataFrame) -> DataFrame:
        """Add ``correction`` and ``distance`` to a DataFrame of distinct lower-case ``word`` values.

        A known word maps to itself at distance 0. Candidates are ranked by lowest edit distance, then
        highest frequency, then alphabetically. Both columns are null if no word is within two edits.
        """

        def select_best(candidates: DataFrame) -> DataFrame:
            return candidates.groupBy(*words.columns).agg(
                F.min("candidate").alias("candidate")
            )

        self._n_uses += 1
        if self._n_uses == 2:
            self._offered = {
                n: _partition_and_persist(variants)
                for n, variants in self._offered.items()
            }
        exact_matches = self._known.select(
            col("correction").alias("word"), _build_candidate(lit(0)).alias("candidate")
        )
        within_one_edit = select_best(
            self._candidates_by_remainder(
                repartition_if_small(words, "word").join(exact_matches, "word", "left"),
                1,
            )
        )
        candidates = self._candidates_by_remainder(within_one_edit, MAX_EDIT_DISTANCE)
        if self._longest + MAX_EDIT_DISTANCE > _LONG_WORD_LENGTH:
            candidates = candidates.unionByName(self._candidates_by_segment(words))
        return select_best(candidates).select(
            *words.columns, "candidate.correction", "candidate.distance"
        )

    def correct(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Correct the unknown words in the array column ``tokens_col`` and add ``n_corrected``."""
        df = add_rewrites(df, tokens_col, self.nearest, "correction")
        corrected = apply_rewrites(col(tokens_col), col("rewrites"))
        n_corrected = array_size(array_compact("rewrites"))
        return df.withColumns({tokens_col: corrected, "n_corrected": n_corrected}).drop(
            "rewrites"
        )

    def _candidates_by_remainder(
        self, words: DataFrame, max_distance: int
    ) -> DataFrame:
        """Add a row per match within ``max_distance`` for words without a ``candidate``, keeping every input word."""
        needs_search = isnull("candidate") & (
            length("word") <= min(self._longest + max_distance, _LONG_WORD_LENGTH)
        )
        query_variants = _generate_delete_variants(
            words, "word", needs_search, max_distance, "asked"
        )

        # Force a sort-merge join: the planner underestimates the size of exploded rows and would broadcast them.
        pairs = query_variants.join(
            self._offered[max_distance].hint("merge"), "remainder", "left"
        )
        distance = _edit_distance_from_deletions(col("asked"), col("offered"))
        is_match = col("correction").isNotNull() & (distance <= max_distance)
        is_original_word = col("asked.n_deleted") == 0
        candidate = coalesce("candidate", when(is_match, _build_candidate(distance)))
        return (
            pairs.filter(is_match | is_original_word)
            .withColumn("candidate", candidate)
            .select(*words.columns)
        )

    def _candidates_by_segment(self, words: DataFrame) -> DataFrame:
        def explode_segments(df: DataFrame, word_col: str, shift: Column) -> DataFrame:
            width = floor(col("length") / _N_SEGMENTS).cast("int")
            start = col("segment_no") * width + shift + 1
            exploded = df.withColumn(
                "segment_no", explode(lit(list(range(_N_SEGMENTS))))
            )
            return exploded.filter(start > 0).withColumn(
                "segment", col(word_col).substr(start, width)
            )

        offsets = lit(list(range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)))
        query_segments = (
            words.filter(length("word") > _LONG_WORD_LENGTH)
            .withColumn(
                "length",
                explode(transform(offsets, lambda offset: length("word") + offset)),
            )
            .withColumn("shift", explode(offsets))
            .transform(explode_segments, "word", col("shift"))
        )
        lexicon_segments = (
            self._known.withColumn("length", length("correction"))
            .filter(col("length") > _LONG_WORD_LENGTH - MAX_EDIT_DISTANCE)
            .transform(explode_segments, "correction", lit(0))
        )
        pairs = query_segments.join(
            lexicon_segments.hint("merge"), ["length", "segment_no", "segment"]
        )
        return (
            pairs.select(*words.columns, "correction", "rarity")
            .distinct()
            .select(
                *words.columns,
                _build_candidate(_bounded_edit_distance("word", "correction")).alias(
                    "candidate"
                ),
            )
            .filter(col("candidate.distance") <= MAX_EDIT_DISTANCE)
        )


def _partition_and_persist(variants: DataFrame) -> DataFrame:
    return variants.repartition("remainder").sortWithinPartitions("remainder").persist()


def _build_candidate(distance: Column) -> Column:
    """Build a candidate struct whose field order sorts the best correction first."""
    return struct(distance.alias("distance"), "rarity", "correction")


def _generate_delete_variants(
    df: DataFrame,
    word_col: str,
    should_expand: Column,
    max_deletions: int,
    deletions_col: str,
) -> DataFrame:
    """Return one row per way to delete up to ``max_deletions`` (1 or 2) letters, with the variant in ``remainder``.

    The ``deletions_col`` struct records each deletion's ``letter`` and ``gap``, the number of remaining
    letters before it. A single deletion is stored as both ``first`` and ``second``.
    """
    word = col(word_col)
    first_pos = col("_first")
    second_pos = col("_second")
    max_pos = when(should_expand, length(word)).otherwise(0)
    df = df.withColumn("_second", explode(sequence(lit(0), max_pos)))
    first_positions = sequence(least(second_pos, lit(1)), second_pos)
    df = df.withColumn(
        "_first", second_pos if max_deletions == 1 else explode(first_positions)
    )

    def delete_at(text: Column, pos: Column) -> Column:
        return overlay(text, lit(""), pos, 1)

    def build_deletion(pos: Column, n_deleted_so_far: Column | int) -> Column:
        letter = F.ascii(word.substr(pos, lit(1)))
        return struct((pos - n_deleted_so_far).alias("gap"), letter.alias("letter"))

    n_deleted = when(second_pos == 0, 0).when(first_pos == second_pos, 1).otherwise(2)
    variant = (
        when(second_pos == 0, word)
        .when(first_pos == second_pos, delete_at(word, second_pos))
        .otherwise(delete_at(delete_at(word, second_pos), first_pos))
    )
    deletions = struct(
        n_deleted.alias("n_deleted"),
        build_deletion(first_pos, 1).alias("first"),
        build_deletion(second_pos, n_deleted).alias("second"),
    )
    return df.withColumns({"remainder": variant, deletions_col: deletions}).drop(
        "_first", "_second"
    )


def _edit_distance_from_deletions(left: Column, right: Column) -> Column:
    """Compute the edit distance between two words that share a delete variant.

    Each deletion costs one edit, but a pair of deletions, one from each word, counts as a single edit if
    they have the same gap (a substitution) or the same letter in adjacent gaps (a transposition).
    """

    def is_one_edit(field: str) -> Column:
        gap_diff = F.abs(left[field]["gap"] - right[field]["gap"])
        return (
            (gap_diff == 0)
            | (gap_diff == 1) & (left[field]["letter"] == right[field]["letter"])
        ).cast("int")

    n_paired = least(
        left["n_deleted"],
        right["n_deleted"],
        is_one_edit("first") + is_one_edit("second"),
    )
    return left["n_deleted"] + right["n_deleted"] - n_paired


def _bounded_edit_distance(left_col: str, right_col: str) -> Column:
    """Compute the edit distance between two long words, or some value above ``MAX_EDIT_DISTANCE`` if it exceeds that limit.

    The helpers are nested so that they are pickled by value and executors don't need to import Plaudit.
    """

    def edit_distance(left: str, right: str, max_distance: int) -> int:
        if left == right:
            return 0
        if max_distance <= 0:
            return 1
        prefix_len = len(commonprefix([left, right]))
        left, right = left[prefix_len:], right[prefix_len:]
        edit_ops = [(1, 0, 1), (0, 1, 1), (1, 1, 1)]
        for n_left, n_right in ((2, 2), (2, 3), (3, 2)):
            if (
                left[:1] == right[n_right - 1 : n_right]
                and right[:1] == left[n_left - 1 : n_left]
            ):
                edit_ops.append((n_left, n_right, n_left + n_right - 3))
        return min(
            cost + edit_distance(left[n_left:], right[n_right:], max_distance - cost)
            for n_left, n_right, cost in edit_ops
        )

    def compute_distances(left_words: pd.Series, right_words: pd.Series) -> pd.Series:
        return left_words.combine(
            right_words,
            lambda left, right: edit_distance(left, right, MAX_EDIT_DISTANCE),
        )

    return pandas_udf(compute_distances, "int")(left_col, right_col)
