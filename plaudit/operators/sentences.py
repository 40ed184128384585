"""Count sentences with an unsupervised sentence boundary model fitted on the corpus.

The approach follows Kiss and Strunk, "Unsupervised Multilingual Sentence Boundary Detection"
(2006): an abbreviation is a short word that is nearly always followed by a period. That period, like
an ellipsis, ends a sentence only if the next word is capitalised but usually appears in lower case.
Apart from a small minimum count, all frequency thresholds are ratios, so they apply at any corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    when,
)

from plaudit.functions.markup import strip_html
from plaudit.functions.text import (
    CLOSING_MARK,
    SPACE,
    find_all,
    remove_urls,
    sentence_count,
)
from plaudit.plans.lineage import checkpoint
from plaudit.plans.lookup import LookupTable
from plaudit.plans.parallelism import repartition_if_small

# Matches a word, or an acronym such as 'e.g' without its final period. A match never starts inside an acronym.
_WORD_PATTERN = (
    r"(?<![\p{L}\p{N}'’])(?!(?<=\p{L}\.)\p{L}(?!\p{L}))\p{L}++(?:\.\p{L}(?!\p{L}))*+"
)
_ELLIPSIS = ".."
# Ignore the period inside a name such as 'notes.txt', since it is not evidence of an abbreviation.
_WORD_WITH_PERIOD_PATTERN = rf"{_WORD_PATTERN}(?:\.(?![.\p{{Ll}}\p{{N}}]))?"
_AMBIGUOUS_BOUNDARY_PATTERN = (
    rf"({_WORD_PATTERN}|\.\.)\.{CLOSING_MARK}*+{SPACE}++(?!\z)(?=(\p{{L}}*+))"
)

# Abbreviation thresholds: maximum length (acronyms are exempt), minimum count, and share of occurrences with a period.
_MAX_ABBREVIATION_LETTERS = 6
_MIN_OCCURRENCES = 3
_PERIOD_RATIO_THRESHOLD = 0.8


@dataclass(frozen=True)
class SentenceModel:
    """Sentence boundary model. ``abbreviations`` and ``lower_case_words`` are keyed by lower-cased word."""

    abbreviations: LookupTable
    lower_case_words: LookupTable

    @classmethod
    def fit(cls, reviews: DataFrame) -> SentenceModel:
        """Fit on the ``review`` column, ignoring HTML markup and URLs."""
        token = col("token")
        text_without_urls = remove_urls(col("review"))
        texts = repartition_if_small(reviews).select(
            strip_html(col("review")).alias("review")
        )
        tokens = texts.select(
            explode(find_all(text_without_urls, _WORD_WITH_PERIOD_PATTERN)).alias(
                "token"
            )
        )
        counts = tokens.groupBy(lower(rtrim(token, lit("."))).alias("word")).agg(
            F.count(lit(1)).alias("n"),
            count_if(token.endswith(".")).alias("n_with_period"),
            count_if(token == lower(token)).alias("n_lower_case"),
        )
        return cls.from_counts(checkpoint(counts))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> SentenceModel:
        """Build the model from the per-``word`` counts ``n``, ``n_with_period`` and ``n_lower_case``."""
        is_short_or_acronym = (length("word") <= _MAX_ABBREVIATION_LETTERS) | col(
            "word"
        ).contains(".")
        usually_has_period = (col("n") >= _MIN_OCCURRENCES) & (
            col("n_with_period") / col("n") > _PERIOD_RATIO_THRESHOLD
        )

        def build_lookup(key_col: str, flag_col: str, condition: Column) -> LookupTable:
            words = counts.filter(condition).select(
                col("word").alias(key_col), lit(True).alias(flag_col)
            )
            return LookupTable.store(words, key_col)

        return cls(
            build_lookup(
                "word", "is_abbreviation", is_short_or_acronym & usually_has_period
            ),
            build_lookup(
                "next_word",
                "is_usually_lower_case",
                col("n_lower_case") * 2 >= col("n"),
            ),
        )

    def count(self, reviews: DataFrame) -> DataFrame:
        """Return ``number_of_sentences`` per ``review_id``: the rule-based count minus the false boundaries."""
        text = col("review")
        boundary_words = (
            regexp_extract_all(text, lit(_AMBIGUOUS_BOUNDARY_PATTERN), group)
            for group in (1, 2)
        )
        boundaries = (
            repartition_if_small(reviews, "review_id")
            .withColumn("plain_count", sentence_count(text))
            .select(
                "review_id",
                "plain_count",
                inline_outer(arrays_zip(*boundary_words)).alias("word", "following"),
            )
            .withColumn("word", lower("word"))
        )
        is_ambiguous = isnotnull("is_abbreviation") | (col("word") == _ELLIPSIS)
        next_word = when(
            is_ambiguous & col("following").rlike(r"\A\p{Lu}"), lower("following")
        )
        boundaries = self.abbreviations.join(boundaries, "left").withColumn(
            "next_word", next_word
        )
        n_false_boundaries = count_if(is_ambiguous & isnull("is_usually_lower_case"))
        return (
            self.lower_case_words.join(boundaries, "left")
            .groupBy("review_id")
            .agg(
                (F.max("plain_count") - n_false_boundaries)
                .cast("int")
                .alias("number_of_sentences")
            )
        )
