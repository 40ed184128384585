"""Tag names with a self-supervised model trained on the corpus, so that no gazetteer is needed.

Mid-sentence capitalisation usually indicates a name, which provides weak labels for any corpus. A naive
Bayes model trained on these labels classifies each capitalised word using three features: the word itself,
whether it may be sentence-initial, and whether the next word is capitalised. This keeps ordinary words
capitalised for emphasis from being tagged. The same counts identify particles such as 'van', which usually
occur between two capitalised words, and titles such as 'Dr', which are usually followed by a period.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    struct,
    transform,
    when,
    zeroifnull,
)

from plaudit.functions.arrays import bind_once
from plaudit.functions.capitals import count_word_usage, name_candidates
from plaudit.functions.tokens import lowercase_tokens
from plaudit.operators.cleaning import NEGATIONS, StopWords
from plaudit.operators.entities import extract_flagged_runs
from plaudit.plans.lineage import checkpoint_with_metrics
from plaudit.plans.lookup import ArrayLookup

# Minimum count and share of a word's occurrences required to classify it as a particle or a title.
_MIN_OCCURRENCES = 3
_PARTICLE_RATIO_THRESHOLD = 0.5
_TITLE_RATIO_THRESHOLD = 0.9
# Lower bound on the rate of mid-sentence capitalisation of ordinary words, even if the corpus has no examples.
_MIN_EMPHASIS_RATIO = 0.02


@dataclass(frozen=True)
class NameTagger:
    """Naive Bayes name tagger. ``words`` maps a lower-cased word to ``(log_odds, is_particle, is_excluded)``."""

    words: ArrayLookup
    unseen_log_odds: float
    evidence_if_inside: float
    evidence_if_continued: float
    evidence_otherwise: float

    @classmethod
    def fit(cls, reviews: DataFrame, stop_words: StopWords) -> NameTagger:
        """Fit on the ``review`` column, which must have its original case and punctuation but no markup."""
        n, n_names = col("n_inside"), col("n_names")
        counts, ratios = checkpoint_with_metrics(
            count_word_usage(reviews, "review"),
            names_among_rare=_smoothed_ratio(when(n == 1, n_names), when(n == 1, n)),
            emphasised=_smoothed_ratio(
                when(2 * n_names < n, n_names), when(2 * n_names < n, n)
            ),
            names_continued=_smoothed_ratio(col("n_names_continued"), n_names),
            others_continued=_smoothed_ratio(col("n_others_continued"), n - n_names),
        )

        def meets_threshold(count_col: str, min_ratio: float) -> Column:
            return col(count_col) >= greatest(n * min_ratio, lit(_MIN_OCCURRENCES))

        # Words seen only once provide the prior for unseen words, which also smooths the counts of all others.
        prior = ratios["names_among_rare"]
        word_params = struct(
            log((n_names + prior) / (n - n_names + 1 - prior)).alias("log_odds"),
            meets_threshold("n_between_names", _PARTICLE_RATIO_THRESHOLD).alias(
                "is_particle"
            ),
            (
                isnotnull("is_stop_word")
                | meets_threshold("n_names_with_period", _TITLE_RATIO_THRESHOLD)
            ).alias("is_excluded"),
        )
        vocabulary = counts.filter(n > 0).join(
            stop_words.words.withColumn("is_stop_word", lit(True)), "word", "full"
        )
        p_name_continued = ratios["names_continued"]
        p_other_continued = ratios["others_continued"]
        return cls(
            ArrayLookup(
                vocabulary.select("word", word_params),
                uses=counts.select("word", "n_looked_up"),
            ),
            unseen_log_odds=math.log(prior / (1 - prior)),
            evidence_if_inside=-math.log(
                max(ratios["emphasised"], _MIN_EMPHASIS_RATIO)
            ),
            evidence_if_continued=math.log(p_name_continued / p_other_continued),
            evidence_otherwise=math.log(
                (1 - p_name_continued) / (1 - p_other_continued)
            ),
        )

    def find(self, df: DataFrame) -> DataFrame:
        """Add the name ``mentions`` found in ``review``; ``token_no`` indexes all words, not just the candidates."""
        candidates = col("_candidates")
        words = candidates["word"]
        is_attached = candidates["is_attached"]

        def is_name(word_params: Column, i: Column) -> Column:
            is_continued = candidates["is_continued"][i]
            evidence = when(is_continued, self.evidence_if_continued).otherwise(
                self.evidence_otherwise
            )
            evidence += when(
                candidates["is_inside"][i], self.evidence_if_inside
            ).otherwise(0.0)
            is_likely = (
                coalesce(word_params["log_odds"], lit(self.unseen_log_odds)) + evidence
                > 0
            )
            is_excluded = word_params["is_excluded"].eqNullSafe(True) | lower(
                words[i]
            ).isin(*NEGATIONS)
            return candidates["is_capitalised"][i] & is_likely & ~is_excluded

        def include_particles(name_flags: Column) -> Column:
            def is_part_of_name(word_params: Column, i: Column) -> Column:
                is_linking_particle = (
                    word_params["is_particle"]
                    & get(name_flags, i - 1)
                    & get(name_flags, i + 1)
                )
                return name_flags[i] | (
                    is_linking_particle & is_attached[i] & get(is_attached, i + 1)
                ).eqNullSafe(True)

            return transform("_learned", is_part_of_name)

        def remap_token_no(mention: Column) -> Column:
            return mention.withField(
                "token_no", candidates["token_no"][mention["token_no"]]
            )

        df = df.withColumn("_candidates", name_candidates(col("review")))
        df = self.words.look_up(df, lowercase_tokens(words), "_learned")
        flags = bind_once(transform("_learned", is_name), include_particles)
        mentions = transform(
            extract_flagged_runs(words, flags, lambda i: get(is_attached, i)),
            remap_token_no,
        )
        return df.withColumn("mentions", mentions).drop("_candidates", "_learned")


def _smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of the two sums, with Laplace smoothing so that it is never 0 or 1."""
    return (zeroifnull(F.sum(numerator)) + 1) / (zeroifnull(F.sum(denominator)) + 2)
