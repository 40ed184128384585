"""Explain linear models by ranking their ``(feature, weight)`` coefficients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from plaudit.plans.ordering import OrderedGroups

INTERCEPT = "(intercept)"


def rank_coefficients(coefficients: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Add ``abs_weight``, ``polarity`` and ``term_rank``, which ranks all terms within each model.

    Terms are ordered by descending absolute weight. Ties put negative weights first, then sort alphabetically.
    """
    ordered = OrderedGroups.of(
        _add_weight_polarity(coefficients),
        model_cols,
        [desc("abs_weight"), "polarity", "feature"],
    )
    return ordered.with_running_sums({"term_rank": lit(1)}).rows.drop("term_rank_total")


def select_top_features(
    coefficients: DataFrame, model_cols: Sequence[str] = (), n_terms: int = 20
) -> DataFrame:
    """Return the top ``n_terms`` terms by absolute weight per model and polarity, numbered by ``term_rank``."""
    rank_window = Window.partitionBy(*model_cols, "polarity").orderBy(
        desc("abs_weight"), "feature"
    )
    ranked_df = _add_weight_polarity(coefficients).withColumn(
        "term_rank", row_number().over(rank_window)
    )
    return ranked_df.filter(col("term_rank") <= n_terms).select(
        *model_cols, "polarity", "term_rank", "feature", "weight"
    )


def _add_weight_polarity(coefficients: DataFrame) -> DataFrame:
    polarity = when(col("weight") > 0, "positive").otherwise("negative")
    terms_df = coefficients.filter(col("feature") != INTERCEPT)
    return terms_df.withColumns({"abs_weight": F.abs("weight"), "polarity": polarity})
