"""Labelled training data, its holdout splits, and the statistics shared by all models fitted on it.

Every statistic is an array with one element per split, so all cross-validation folds, including their
vocabularies, are fitted in the same number of passes as a single model. The text is tokenised only once:
every pass reads the materialised per-row feature counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    zip_with,
)

from plaudit.functions.arrays import constant
from plaudit.functions.labels import CLASSES
from plaudit.ml.vectorizers import TFIDF, Vectorizer, explode_counts
from plaudit.plans.lineage import checkpoint, store
from plaudit.plans.lookup import LookupTable
from plaudit.plans.ordering import add_row_index
from plaudit.plans.parallelism import run_concurrently, repartition_if_small


class SplitSize(NamedTuple):
    n_negative: int
    n_positive: int
    n_held_out: int

    @property
    def n_fitted(self) -> int:
        return self.n_negative + self.n_positive

    @property
    def has_both_classes(self) -> bool:
        return self.n_negative > 0 and self.n_positive > 0

    @property
    def log_odds(self) -> float | None:
        return (
            math.log(self.n_positive / self.n_negative)
            if self.has_both_classes
            else None
        )


class FittedModels(NamedTuple):
    """Linear models for each split and hyperparameter setting, indexed by ``[split][setting]``.

    ``terms`` has the columns ``feature``, ``idf[split]`` and ``weight[split][setting]``. A split that is
    missing a class has no model, and its intercepts are None. Estimators that already have the held-out
    rows available return their ``split_no``, ``setting_no``, ``label`` and ``margin`` in ``held_out``.
    """

    terms: LookupTable
    intercepts: Sequence[Sequence[float | None]]
    unseen_weights: Sequence[Sequence[float]]
    held_out: DataFrame | None = None


class TrainingSet:
    """Rows ``(review_id, review, sentiment)`` with sentiment 0 or 1, and their vocabulary.

    Each of ``holdouts`` is the condition on which one split keeps a row out of its fit. Without any
    there is one split, which fits all rows.
    """

    def __init__(
        self,
        labelled: DataFrame,
        vectorizer: Vectorizer = TFIDF,
        holdouts: Sequence[Column] = (),
    ):
        holdouts = list(holdouts) or [lit(False)]
        df = labelled.select(
            "review_id", "sentiment", "review", array(*holdouts).alias("held_out")
        )
        self.spark = labelled.sparkSession
        self.vectorizer = vectorizer
        self.splits = range(len(holdouts))
        self.docs = store(
            vectorizer.with_counts(repartition_if_small(df, "review_id")),
            "feature-counts",
        )
        self.sizes, doc_freqs = run_concurrently(
            self.spark, [self._count_rows, self._count_features]
        )
        self.vocabulary = self._with_idf(doc_freqs)

    def indexed_vocabulary(self) -> DataFrame:
        """Return the first split's vocabulary: ``feature``, ``index`` (in sorted order), ``doc_freq`` and ``idf``."""
        first_split_cols = (
            col(column)[0].alias(column) for column in ("doc_freq", "idf")
        )
        vocab_df = self.vocabulary.rows.select("feature", *first_split_cols).filter(
            col("doc_freq") > 0
        )
        indexed_df = add_row_index(checkpoint(vocab_df.orderBy("feature")), "index")
        return indexed_df.select("feature", "index", "doc_freq", "idf")

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Vectorise any reviews into ``(review_id, feature, weight)`` rows using the first split's vocabulary."""
        counts = self.vectorizer.count(
            repartition_if_small(docs.select("review_id", "review"), "review_id")
        )
        value = col("n") * coalesce(col("idf")[0], lit(self.vectorizer.unseen_idf))
        vectors = (
            self.vocabulary.join(counts, "left")
            .filter(value > 0)
            .groupBy("review_id")
            .agg(
                collect_list(struct("feature", value.alias("value"))).alias("entries"),
                self.vectorizer.scale(value).alias("scale"),
            )
        )
        entries = vectors.select("review_id", "scale", inline("entries"))
        return entries.select(
            "review_id", "feature", (col("value") * col("scale")).alias("weight")
        )

    def features_joined_to(self, lookup: LookupTable, docs: DataFrame) -> DataFrame:
        """Explode the feature counts of ``docs``, a subset of this training set, and left-join ``lookup``."""
        key_counts = self.vocabulary.rows.select("feature", "n_docs")
        return lookup.join(explode_counts(docs), "left", key_counts)

    def _count_rows(self) -> list[SplitSize]:
        counts = (
            self.docs.select("sentiment", posexplode("held_out"))
            .groupBy("pos", "col", "sentiment")
            .count()
        )
        n_rows = {
            (split, held_out, label): n
            for split, held_out, label, n in counts.collect()
        }
        return [
            SplitSize(
                *(n_rows.get((split, False, label), 0) for label in CLASSES),
                sum(n_rows.get((split, True, label), 0) for label in CLASSES),
            )
            for split in self.splits
        ]

    def _count_features(self) -> LookupTable:
        doc_freq = array(*(count_if(~col("held_out")[split]) for split in self.splits))
        counts = explode_counts(self.docs).dropna(subset="feature")
        features = counts.groupBy("feature").agg(
            count(lit(1)).alias("n_docs"), doc_freq.alias("doc_freq")
        )
        return LookupTable.store(features, "feature")

    def _with_idf(self, doc_freqs: LookupTable) -> LookupTable:
        train_sizes = constant([size.n_fitted for size in self.sizes], "array<bigint>")
        idf = zip_with(
            "doc_freq",
            train_sizes,
            lambda doc_freq, n_docs: self.vectorizer.idf(doc_freq, n_docs),
        )
        return doc_freqs.derive(
            doc_freqs.rows.withColumn("idf", idf), len(self.splits) + 2
        )
