"""Feature extraction queries over the prepared reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from plaudit.functions import tokens
from plaudit.ml.training_set import TrainingSet
from plaudit.ml.vectorizers import HASHED
from plaudit.operators import profiles
from plaudit.plans.parallelism import repartition_if_small
from plaudit.queries.shared import read_training_rows
from plaudit.sources.tables import read_table


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prepared review's tokens as used by the feature-hashing models, joined with '|'."""
    tokenized_df = _read_prepared_texts(spark, data_dir).withColumn(
        "cut", tokens.tokenize_whitespace(col("review"))
    )
    return tokenized_df.select(
        "review_id",
        array_join("cut", "|").alias("tokens"),
        array_size("cut").alias("n_tokens"),
    )


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prepared review's token counts per hash bucket."""
    counts_df = HASHED.count(_read_prepared_texts(spark, data_dir))
    return counts_df.dropna(subset="feature").withColumnRenamed("feature", "bucket")


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training vocabulary with each term's index, document frequency and IDF."""
    vocabulary_df = TrainingSet(
        read_training_rows(spark, data_dir)
    ).indexed_vocabulary()
    return vocabulary_df.withColumnsRenamed({"feature": "term", "index": "term_index"})


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for all prepared reviews using the training vocabulary."""
    weights_df = TrainingSet(read_training_rows(spark, data_dir)).weigh(
        _read_prepared_texts(spark, data_dir)
    )
    return weights_df.withColumnRenamed("feature", "term")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms, to help choose between a vocabulary and feature hashing."""
    return profiles.estimate_vocabulary_sizes(
        read_table(spark, data_dir, "prepared_reviews")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent terms in each class of the training set."""
    return profiles.find_frequent_terms(read_training_rows(spark, data_dir))


def _read_prepared_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "prepared_reviews").select("review_id", "review"),
        "review_id",
    )
