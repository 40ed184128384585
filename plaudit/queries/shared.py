"""Input readers and output formatting shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from plaudit.operators.corpus import filter_labelled_rows
from plaudit.plans.parallelism import repartition_if_small
from plaudit.sources.tables import read_table


def read_raw_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``review_id`` and ``review`` from the raw corpus, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, "reviews").select("review_id", "review"),
        "review_id",
    )


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled rows of the prepared training set."""
    return filter_labelled_rows(
        read_table(spark, data_dir, "prepared_reviews"), "train"
    )


def flatten_prepared(prepared_df: DataFrame, *key_cols: str) -> DataFrame:
    """Select the prepared columns in standard order, joining the named entities with '|'."""
    entities_col = array_join("ne", "|").alias("ne")
    return prepared_df.select(
        *key_cols,
        "review",
        "sentiment",
        "number_of_sentences",
        "review_length",
        entities_col,
    )
