"""Scoring, saving and loading for fitted linear classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from enum import Enum
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, lit

from plaudit.ml.settings import Hyperparams
from plaudit.ml.vectorizers import TFIDF, VECTORIZERS, Vectorizer, explode_counts
from plaudit.operators.coefficients import INTERCEPT
from plaudit.plans.lineage import checkpoint, store
from plaudit.plans.lookup import LookupTable
from plaudit.plans.parallelism import repartition_if_small
from plaudit.sources import files
from plaudit.sources.tables import create_local_df, write_table

# Round margins to this many decimals before comparing, so floating-point summation order can't break a tie.
MARGIN_DECIMALS = 9

# Materialises a DataFrame and returns one that reads from the result.
PersistFn = Callable[[DataFrame], DataFrame]


class DecisionRule(Enum):
    """Condition for predicting class 1. The rules differ only on near ties, which rounding assigns to class 0."""

    SCORE = "score > 0.5"
    ROUNDED_SCORE = f"round(score, {MARGIN_DECIMALS}) > 0.5"
    ROUNDED_MARGIN = f"round(margin, {MARGIN_DECIMALS}) > 0"


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier whose log-odds of class 1 are ``intercept`` plus the weighted sum of the feature values.

    ``terms`` has ``feature``, ``idf`` and ``weight``. If the training data was missing a class, the model has
    no intercept or coefficients, and scoring returns no rows.
    """

    terms: LookupTable
    intercept: float | None
    vectorizer: Vectorizer = TFIDF
    unseen_weight: float = 0.0
    setting: Hyperparams | None = None

    @property
    def is_fitted(self) -> bool:
        return self.intercept is not None

    def score(
        self,
        docs: DataFrame,
        decision: DecisionRule = DecisionRule.SCORE,
        keep: PersistFn | None = None,
    ) -> DataFrame:
        """Replace ``review`` with ``margin``, ``score`` and ``prediction``. ``review_id`` must be unique.

        Only one partial sum per review is shuffled, along with the pass-through columns. A model too large to
        broadcast scans the counts repeatedly, so they are persisted with ``keep`` or else written to a temporary table.
        """
        docs = repartition_if_small(docs, "review_id").filter(lit(self.is_fitted))
        value = col("n") * coalesce("idf", lit(self.vectorizer.unseen_idf))
        dot_product = weighted_sum(
            self.vectorizer, value, coalesce("weight", lit(self.unseen_weight))
        )
        counts_df = self.vectorizer.with_counts(docs)
        if not self.terms.is_broadcast:
            counts_df = keep(counts_df) if keep else store(counts_df, "scored-counts")
        features = self.terms.join(explode_counts(counts_df), "left")
        margin = (dot_product + lit(self.intercept).cast("double")).alias("margin")
        return add_predictions(
            features.groupBy(*docs.drop("review").columns).agg(margin), decision
        )

    def coefficients(self) -> DataFrame:
        """Return the ``weight`` of each ``feature``, plus an '(intercept)' row."""
        weights = self.terms.rows.select(col("feature").cast("string"), "weight")
        intercept = create_local_df(
            weights.sparkSession,
            [(INTERCEPT, self.intercept)],
            "feature string, weight double",
        )
        return weights.unionByName(intercept).filter(lit(self.is_fitted))

    def save(self, folder: str, **metrics: Any) -> None:
        """Save the model to ``folder``, overwriting any existing one. It can't be loaded until the write completes."""
        spark = self.terms.rows.sparkSession
        terms_path = files.claim_output_dir(spark, f"{folder}/terms")
        # Checkpoint before overwriting: a model loaded from this folder still reads its terms from it.
        terms = (
            checkpoint(self.terms.rows)
            if files.exists(spark, terms_path)
            else self.terms.rows
        )
        files.write_json(spark, f"{folder}/model.json", {})
        write_table(terms, terms_path)
        metadata = {
            "setting": self.setting and asdict(self.setting),
            "vectorizer": self.vectorizer.name,
            "intercept": self.intercept,
            "unseen_weight": self.unseen_weight,
            "n_terms": self.terms.n_rows,
            "n_bytes": self.terms.n_bytes,
            "metrics": metrics,
        }
        files.write_json(spark, f"{folder}/model.json", metadata)

    @staticmethod
    def withdraw(spark: SparkSession, folder: str) -> None:
        """Invalidate the model saved in ``folder``, if any, so that it can no longer be loaded."""
        if files.exists(spark, f"{folder}/model.json"):
            files.write_json(spark, f"{folder}/model.json", {})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        metadata = files.read_json(spark, f"{folder}/model.json")
        if not metadata:
            raise FileNotFoundError(f"{folder} holds no completely saved model.")
        vectorizer = VECTORIZERS[metadata["vectorizer"]]
        schema = f"feature {vectorizer.feature_type}, idf double, weight double"
        terms_df = spark.read.schema(schema).parquet(f"{folder}/terms")
        terms = LookupTable(
            terms_df, "feature", metadata["n_terms"], metadata["n_bytes"]
        )
        setting = metadata["setting"] and Hyperparams(**metadata["setting"])
        return cls(
            terms, metadata["intercept"], vectorizer, metadata["unseen_weight"], setting
        )


def weighted_sum(vectorizer: Vectorizer, value: Column, weight: Column) -> Column:
    """Return the aggregate expression for a review's margin, excluding the intercept, from its count * idf values."""
    return coalesce(F.sum(value * weight), lit(0.0)) * vectorizer.scale(value)


def add_predictions(margins: DataFrame, decision: DecisionRule) -> DataFrame:
    """Add ``score`` (the probability of class 1) and ``prediction`` columns, derived from ``margin``."""
    scored = margins.withColumn("score", 1 / (1 + exp(-col("margin"))))
    return scored.withColumn("prediction", expr(decision.value).cast("int"))
