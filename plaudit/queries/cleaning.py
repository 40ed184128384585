"""Queries that apply each character-level cleaning step to the raw reviews in isolation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from plaudit.functions import markup, text
from plaudit.operators.cleaning import Normalizer
from plaudit.operators.sentences import SentenceModel
from plaudit.queries.shared import read_raw_texts
from plaudit.sources.tables import read_table


def sentence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentence count and length of each raw review."""
    return read_raw_texts(spark, data_dir).select(
        "review_id",
        text.sentence_count(col("review")).alias("number_of_sentences"),
        text.text_length(col("review")).alias("review_length"),
    )


def sentence_count_statistical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentences in each raw review using a model that learns abbreviations from the corpus."""
    reviews_df = read_raw_texts(spark, data_dir)
    return SentenceModel.fit(reviews_df).count(reviews_df)


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML markup from each review."""
    return _apply_cleaning_step(markup.strip_html, spark, data_dir)


def remove_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs from each review."""
    return _apply_cleaning_step(text.remove_urls, spark, data_dir)


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated characters in elongated words in each review."""
    return _apply_cleaning_step(text.collapse_repeats, spark, data_dir)


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each review."""
    return _apply_cleaning_step(text.strip_whitespace, spark, data_dir)


def remove_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove digits from each review."""
    return _apply_cleaning_step(text.remove_digits, spark, data_dir)


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate each review to ASCII."""
    return _apply_normalizer_step(Normalizer.fold_accents, spark, data_dir)


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the contractions in each review."""
    return _apply_normalizer_step(Normalizer.expand_contractions, spark, data_dir)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all character-level cleaning steps to each review."""
    return _apply_normalizer_step(Normalizer.normalize, spark, data_dir)


def _apply_cleaning_step(
    step: Callable[[Column], Column], spark: SparkSession, data_dir: str
) -> DataFrame:
    return read_raw_texts(spark, data_dir).select(
        "review_id", step(col("review")).alias("cleaned")
    )


def _apply_normalizer_step(
    step: Callable[[Normalizer, DataFrame, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    normalizer = Normalizer(read_table(spark, data_dir, "replacements"))
    return step(
        normalizer, read_raw_texts(spark, data_dir), "review"
    ).withColumnRenamed("review", "cleaned")
