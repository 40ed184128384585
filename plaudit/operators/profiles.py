"""Profile a preprocessed corpus before model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    zeroifnull,
)

from plaudit.functions.tokens import terms
from plaudit.plans.parallelism import repartition_if_small

TEXT_STAT_COLUMNS = ("review_length", "number_of_sentences")
PERCENTILES = (5, 25, 50, 75, 95, 99)


def profile_classes(reviews: DataFrame) -> DataFrame:
    """Return the row count, share of the split, empty review count and mean text statistics per split and class."""
    class_stats = reviews.groupBy("split", "sentiment").agg(
        count(lit(1)).alias("n_rows"),
        count_if(isnull("review") | (col("review") == "")).alias("n_empty"),
        avg("number_of_sentences").alias("mean_sentences"),
        avg("review_length").alias("mean_length"),
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split"))
    return class_stats.select(
        "split",
        "sentiment",
        "n_rows",
        share.alias("share"),
        "n_empty",
        "mean_sentences",
        "mean_length",
    )


def estimate_length_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of each text statistic per class, with a relative rank error of at most 1/``accuracy``."""
    unpivoted = reviews.unpivot(
        "sentiment", list(TEXT_STAT_COLUMNS), "measure", "value"
    ).dropna(subset="value")
    quantiles = unpivoted.groupBy("sentiment", "measure").agg(
        count(lit(1)).alias("n_values"),
        percentile_approx("value", [pct / 100 for pct in percentiles], accuracy).alias(
            "estimate"
        ),
    )
    estimates = inline(arrays_zip(lit(list(percentiles)).alias("pct"), "estimate"))
    exploded = quantiles.select("sentiment", "measure", "n_values", estimates)
    return exploded.select("sentiment", "measure", "pct", "n_values", "estimate")


def estimate_vocabulary_sizes(reviews: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count term occurrences and estimate distinct terms with HyperLogLog for the 'train', 'test' and 'all' subsets.

    Per-split sketches are built in one pass and then merged. The default relative error is about 0.8%.
    """
    split = when(col("split").isin("train", "test"), col("split")).alias("split")
    sketches = (
        repartition_if_small(reviews, "review_id")
        .select(split, explode(terms(col("review"))).alias("term"))
        .groupBy("split")
        .agg(
            count(lit(1)).alias("n"),
            hll_sketch_agg("term", sketch_bits).alias("sketch"),
        )
    )
    subsets = {
        "train": col("split") == "train",
        "test": col("split") == "test",
        "all": lit(True),
    }
    sizes = [
        struct(
            lit(name).alias("subset"),
            zeroifnull(F.sum(when(in_subset, col("n")))).alias("n_occurrences"),
            hll_sketch_estimate(hll_union_agg(when(in_subset, col("sketch")))).alias(
                "n_terms"
            ),
        )
        for name, in_subset in subsets.items()
    ]
    return sketches.agg(array(*sizes).alias("sizes")).select(inline("sizes"))


def find_frequent_terms(reviews: DataFrame, n_terms: int = 20) -> DataFrame:
    """Return the ``n_terms`` most frequent terms per class.

    Counts are partially aggregated before the shuffle and each task emits only its top terms, so
    the ``estimate`` values are exact and still need only one pass.
    """
    counts = (
        repartition_if_small(reviews, "review_id")
        .select("sentiment", explode(terms(col("review"))).alias("term"))
        .groupBy("sentiment", "term")
        .agg(count(lit(1)).alias("estimate"))
    )
    rank = row_number().over(
        Window.partitionBy("sentiment").orderBy(desc("estimate"), "term")
    )
    return counts.select(
        "sentiment", rank.alias("term_rank"), "term", "estimate"
    ).filter(col("term_rank") <= n_terms)
