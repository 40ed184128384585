"""TF-IDF models stored in a single table with schema ``(model_id, feature, idf, weight)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, inline, lit, when

from plaudit.functions.tokens import terms, token_counts
from plaudit.ml.model import DecisionRule, LinearModel, weighted_sum, add_predictions
from plaudit.ml.vectorizers import TFIDF
from plaudit.operators.coefficients import INTERCEPT
from plaudit.plans.lookup import LookupTable
from plaudit.plans.parallelism import repartition_if_small


def load_latest_model(model_terms: DataFrame) -> tuple[int | None, LinearModel]:
    """Return the highest ``model_id`` and its model, or None and an unfitted model if the table is empty."""
    model_id = model_terms.agg(F.max("model_id")).first()[0]
    terms_df = model_terms.filter(col("model_id") == model_id).select(
        "feature", "idf", "weight"
    )
    intercept = F.max(when(col("feature") == INTERCEPT, col("weight")))
    lookup = LookupTable.store(
        terms_df, "feature", intercept=coalesce(intercept, lit(0.0))
    )
    return model_id, LinearModel(
        lookup, None if model_id is None else lookup.totals["intercept"]
    )


def score_with_all_models(docs: DataFrame, model_terms: DataFrame) -> DataFrame:
    """Compute ``margin``, ``score`` and ``prediction`` per ``model_id`` and ``review_id`` in one pass.

    The intercept is appended to every review as an extra term, so the join on ``feature`` matches
    every model, even those whose vocabulary contains none of the review's words.
    """
    is_intercept = col("feature") == INTERCEPT
    intercepts = model_terms.groupBy("model_id").agg(
        lit(INTERCEPT).alias("feature"),
        lit(0.0).alias("idf"),
        F.sum(when(is_intercept, col("weight")).otherwise(0.0)).alias("weight"),
    )
    models = LookupTable.store(
        model_terms.filter(~is_intercept).unionByName(intercepts), "feature"
    )

    tokens = array_append(terms(coalesce("review", lit(""))), INTERCEPT)
    counts = repartition_if_small(docs, "review_id").select(
        "review_id", inline(token_counts(tokens)).alias("feature", "n")
    )
    dot_product = weighted_sum(TFIDF, col("n") * col("idf"), col("weight"))
    margin = dot_product + F.sum(when(is_intercept, col("weight")))
    margins = (
        models.join(counts).groupBy("model_id", "review_id").agg(margin.alias("margin"))
    )
    return add_predictions(margins, DecisionRule.ROUNDED_MARGIN)
