"""Fit classifiers on a training set, or evaluate them on each split's held-out rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, posexplode_outer

from plaudit.functions.arrays import constant
from plaudit.ml.logistic import Logistic
from plaudit.ml.model import MARGIN_DECIMALS, LinearModel, weighted_sum
from plaudit.ml.naive_bayes import NaiveBayes
from plaudit.ml.settings import NAIVE_BAYES, Hyperparams
from plaudit.ml.training_set import FittedModels, TrainingSet
from plaudit.ml.vectorizers import TFIDF, Vectorizer
from plaudit.operators.metrics import roc_auc
from plaudit.operators.splits import build_kfold_holdouts
from plaudit.sources.tables import create_local_df


class Estimator(Protocol):
    def fit(self, settings: Sequence[Hyperparams]) -> FittedModels: ...


class _EstimatorCache:
    """Lazily creates and caches one estimator per model family for a training set."""

    def __init__(self, training_set: TrainingSet):
        self.training = training_set
        self._by_family: dict[str, Estimator] = {}

    def _fit_family(self, settings: Sequence[Hyperparams]) -> FittedModels:
        (family,) = {setting.family for setting in settings}
        if family not in self._by_family:
            self._by_family[family] = (
                NaiveBayes if family == NAIVE_BAYES else Logistic
            )(self.training)
        return self._by_family[family].fit(settings)

    def _last_model(
        self, models: FittedModels, setting_idx: int, setting: Hyperparams
    ) -> LinearModel:
        split = self.training.splits[-1]
        idf = col("idf")[split].alias("idf")
        weight = col("weight")[split][setting_idx].alias("weight")
        # A vocabulary row has a document frequency and an idf per split; only the feature and two values remain here.
        terms = self.training.vocabulary.narrow(
            models.terms.rows.select("feature", idf, weight), 2 * (split + 1)
        )
        intercept = models.intercepts[split][setting_idx]
        unseen_weight = models.unseen_weights[split][setting_idx]
        return LinearModel(
            terms, intercept, self.training.vectorizer, unseen_weight, setting
        )


class Trainer(_EstimatorCache):
    """Fits models on all of some rows ``(review_id, review, sentiment)`` with sentiment 0 or 1."""

    def __init__(self, labelled: DataFrame, vectorizer: Vectorizer = TFIDF):
        super().__init__(TrainingSet(labelled, vectorizer))

    def fit(self, setting: Hyperparams) -> LinearModel:
        return self._last_model(self._fit_family([setting]), 0, setting)


class ValidationResult(NamedTuple):
    """A hyperparameter setting's AUC per split (None if a class is missing) and its model for the last split."""

    aucs: Sequence[float | None]
    model: LinearModel

    @property
    def mean_auc(self) -> float | None:
        valid_aucs = [auc for auc in self.aucs if auc is not None]
        return sum(valid_aucs) / len(valid_aucs) if valid_aucs else None


class Validator(_EstimatorCache):
    """Evaluates hyperparameter settings by AUC on held-out rows, which never leak into the fit."""

    @classmethod
    def k_fold(
        cls,
        labelled: DataFrame,
        vectorizer: Vectorizer = TFIDF,
        n_folds: int = 5,
        refit: bool = False,
    ) -> Validator:
        """Create a k-fold validator. ``refit`` appends a split with no holdout to fit the full model in the same passes."""
        holdouts = build_kfold_holdouts(labelled, n_folds)
        return cls(
            TrainingSet(
                labelled, vectorizer, [*holdouts, lit(False)] if refit else holdouts
            )
        )

    def validate(self, settings: Sequence[Hyperparams]) -> list[ValidationResult]:
        """Evaluate settings from a single model family, sharing passes over the data between them."""
        models = self._fit_family(settings)
        auc_df = roc_auc(
            self._held_out_scores(models, len(settings)), ["setting_no", "split_no"]
        )
        auc_by_key = {
            (row.setting_no, row.split_no): row.auc for row in auc_df.collect()
        }
        return [
            ValidationResult(
                [auc_by_key.get((i, split)) for split in self.training.splits],
                self._last_model(models, i, setting),
            )
            for i, setting in enumerate(settings)
        ]

    def split_aucs(self, setting: Hyperparams) -> DataFrame:
        """Return ``n_train``, ``n_held_out`` and ``auc`` per ``split_no``, plus the ``mean_auc`` of non-null AUCs."""
        (result,) = self.validate([setting])
        rows = [
            (split, size.n_fitted, size.n_held_out, result.aucs[split], result.mean_auc)
            for split, size in enumerate(self.training.sizes)
        ]
        schema = "split_no int, n_train bigint, n_held_out bigint, auc double, mean_auc double"
        return create_local_df(self.training.spark, rows, schema)

    def _held_out_scores(self, models: FittedModels, n_settings: int) -> DataFrame:
        if models.held_out is not None:
            return models.held_out.withColumn(
                "score", F.round("margin", MARGIN_DECIMALS)
            )
        training_set = self.training
        split = col("split_no")
        held_out_df = (
            training_set.docs.select(
                "*", posexplode("held_out").alias("split_no", "is_held_out")
            )
            .filter("is_held_out")
            .select("review_id", "split_no", col("sentiment").alias("label"), "counts")
        )
        value = col("n") * col("idf")[split]
        weights = col("weight")[split]
        dot_products = array(
            *(
                weighted_sum(training_set.vectorizer, value, weights[i])
                for i in range(n_settings)
            )
        )
        intercept = constant(models.intercepts, "array<array<double>>")[split][
            col("setting_no")
        ]
        return (
            training_set.features_joined_to(models.terms, held_out_df)
            .groupBy("review_id", "split_no", "label")
            .agg(dot_products.alias("evidence"))
            .select(
                "review_id",
                "split_no",
                "label",
                posexplode_outer("evidence").alias("setting_no", "evidence"),
            )
            .withColumn("score", F.round(col("evidence") + intercept, MARGIN_DECIMALS))
        )
