"""Multinomial naive Bayes with additive smoothing and an unsmoothed class prior."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    log,
    struct,
    transform,
    when,
    zip_with,
)

from plaudit.functions.arrays import constant
from plaudit.functions.labels import CLASSES
from plaudit.ml.settings import Hyperparams
from plaudit.ml.training_set import FittedModels, TrainingSet
from plaudit.ml.vectorizers import explode_counts
from plaudit.plans.lookup import LookupTable

# Without smoothing, a single term never seen in a class would give that class zero probability.
MIN_ALPHA = 1e-10


class NaiveBayes:
    """Naive Bayes estimator that aggregates feature values per class once and reuses them for every smoothing value."""

    def __init__(self, training: TrainingSet):
        self._training = training
        self._masses = self._sum_by_class()

    def fit(self, settings: Sequence[Hyperparams]) -> FittedModels:
        """Fit one model per split and setting. Each weight is log(P(feature | class 1) / P(feature | class 0))."""
        splits = self._training.splits
        alphas = [max(setting.alpha, MIN_ALPHA) for setting in settings]
        unseen_weights = [
            [
                math.log(self._total(split, 0, alpha) / self._total(split, 1, alpha))
                for alpha in alphas
            ]
            for split in splits
        ]
        intercepts = [[size.log_odds] * len(alphas) for size in self._training.sizes]

        def compute_weights(unseen: Column, split: Column) -> Column:
            negative = col("mass_0")[split]
            positive = col("mass_1")[split]
            smoothing = constant(alphas, "array<double>")
            return zip_with(
                smoothing,
                unseen,
                lambda a, base: log((positive + a) / (negative + a)) + base,
            )

        weight = transform(
            constant(unseen_weights, "array<array<double>>"), compute_weights
        )
        terms = self._masses.rows.select("feature", "idf", weight.alias("weight"))
        return FittedModels(
            self._masses.derive(terms, len(splits) * len(alphas)),
            intercepts,
            unseen_weights,
        )

    def parameters(self, alpha: float = 1.0) -> DataFrame:
        """Return the first split's ``log_prob`` per ``sentiment`` and ``feature``, with the class's ``log_prior``."""
        size, alpha = self._training.sizes[0], max(alpha, MIN_ALPHA)
        class_structs = (
            struct(
                lit(label).alias("sentiment"),
                "feature",
                log(
                    (col(f"mass_{label}")[0] + alpha) / self._total(0, label, alpha)
                ).alias("log_prob"),
                log(lit(size[label] / max(size.n_fitted, 1))).alias("log_prior"),
            )
            for label in CLASSES
        )
        return self._masses.rows.filter(lit(size.has_both_classes)).select(
            inline(array(*class_structs))
        )

    def _total(self, split: int, label: int, alpha: float) -> float:
        """Return a class's smoothed sum of feature values over the whole feature space."""
        totals = self._masses.totals
        n_features = self._training.vectorizer.n_features(totals["n_seen"][split])
        return (totals[f"mass_{label}"][split] or 0.0) + alpha * max(n_features, 1)

    def _sum_by_class(self) -> LookupTable:
        """Build a lookup table with each feature's per-split ``idf`` and class sums ``mass_0`` and ``mass_1``."""
        training = self._training

        def sum_scaled_counts(label: int) -> Column:
            n = when(col("sentiment") == label, col("n")).otherwise(0)
            return array(*(F.sum(n * col("scale")[split]) for split in training.splits))

        # The idf is the same for all of a feature's values, so apply it after aggregating.
        mass_cols = [f"mass_{label}" for label in CLASSES]
        sums = (
            explode_counts(self._scaled_docs())
            .groupBy("feature")
            .agg(
                *(
                    sum_scaled_counts(label).alias(name)
                    for label, name in zip(CLASSES, mass_cols)
                )
            )
        )
        masses = sums.join(training.vocabulary.rows.hint("merge"), "feature").select(
            "feature",
            "idf",
            *(
                zip_with(name, "idf", lambda total, idf: total * idf).alias(name)
                for name in mass_cols
            ),
        )
        totals = {
            name: array(*(F.sum(col(name)[split]) for split in training.splits))
            for name in mass_cols
        }
        n_seen = array(*(count_if(col("idf")[split] > 0) for split in training.splits))
        return LookupTable.store(masses, "feature", n_seen=n_seen, **totals)

    def _scaled_docs(self) -> DataFrame:
        """Return the documents with a per-split ``scale``: the inverse of the row's norm, or 0 if it is held out."""
        training = self._training
        scales = array(
            *(
                training.vectorizer.scale(col("n") * col("idf")[split])
                for split in training.splits
            )
        )
        if training.vectorizer.normalises:
            features = training.features_joined_to(training.vocabulary, training.docs)
            docs = training.docs.join(
                features.groupBy("review_id").agg(scales.alias("scale")), "review_id"
            )
        else:
            docs = training.docs.withColumn("scale", scales)
        masked_scale = zip_with(
            "scale",
            "held_out",
            lambda scale, held_out: when(held_out, 0.0).otherwise(scale),
        )
        return docs.select("sentiment", "counts", masked_scale.alias("scale"))
