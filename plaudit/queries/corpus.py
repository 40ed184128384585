"""Queries that load, profile and split a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    percentile_approx,
    posexplode,
)

from plaudit.functions import labels
from plaudit.operators import corpus, profiles, splits
from plaudit.plans.lineage import new_scratch_path
from plaudit.queries.shared import read_training_rows
from plaudit.sources import csv_sets, deliveries
from plaudit.sources.tables import read_table, write_table


def read_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the delivered files' well-formed records and write malformed ones to ``output_dir``/quarantine."""
    records_df = deliveries.parse_records(
        read_table(spark, data_dir, "review_files").select("file_id", "csv_text")
    )
    write_table(
        deliveries.malformed(records_df),
        f"{output_dir or new_scratch_path(spark, 'deliveries')}/quarantine",
    )
    return deliveries.filter_well_formed(records_df)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column, row, malformed record and class counts for each delivered file."""
    return deliveries.profile_files(read_table(spark, data_dir, "review_files"))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, content-based IDs to the well-formed delivered records."""
    records_df = deliveries.parse_records(read_table(spark, data_dir, "review_files"))
    return corpus.assign_row_ids(deliveries.filter_well_formed(records_df))


def merge_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the deliveries in two batches, earlier half first, and return the stored corpus."""
    files_df = read_table(spark, data_dir, "review_files")
    stored_corpus = corpus.DeliveredCorpus(
        spark, output_dir or new_scratch_path(spark, "corpus")
    )
    is_first_batch = (
        col("file_id") <= files_df.agg(percentile_approx("file_id", 0.5)).first()[0]
    )
    stored_corpus.merge(files_df.filter(is_first_batch))
    stored_corpus.merge(files_df.filter(~is_first_batch))
    return stored_corpus.read()


def prepared_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prepared datasets to CSV and read them back."""
    csv_dir = output_dir or new_scratch_path(spark, "prepared-sets")
    csv_sets.write_prepared_sets(
        read_table(spark, data_dir, "prepared_reviews"), csv_dir
    )
    prepared_df = csv_sets.read_prepared_sets(spark, csv_dir)
    entity_cols = array_size("ne").alias("n_entities"), array_join("ne", "|").alias(
        "ne"
    )
    return prepared_df.select(*prepared_df.drop("ne").columns, *entity_cols)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review's text with its sentiment encoded as a numeric label."""
    label = labels.encode_label(col("sentiment")).alias("label")
    return read_table(spark, data_dir, "reviews").select("review_id", "review", label)


def filter_class(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """Return the raw reviews with the given class label (positive by default)."""
    return corpus.filter_class(read_table(spark, data_dir, "reviews"), label).select(
        "review_id", "review"
    )


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance and mean text statistics of the prepared datasets."""
    return profiles.profile_classes(
        corpus.filter_labelled_rows(read_table(spark, data_dir, "prepared_reviews"))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of review length and sentence count for each class."""
    return profiles.estimate_length_quantiles(
        corpus.filter_labelled_rows(read_table(spark, data_dir, "prepared_reviews"))
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw review to train or test using an approximately 80/20 random split."""
    return splits.random_split(
        read_table(spark, data_dir, "reviews").select("review_id")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled review to train or test using an exact 80/20 split within each class."""
    label = labels.class_label(col("sentiment")).alias("label")
    labelled_df = (
        read_table(spark, data_dir, "reviews")
        .select("review_id", label)
        .dropna(subset="label")
    )
    return splits.stratified_split(labelled_df, label="label")


def stratified_shuffle_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each training row is held out in each of 20 stratified shuffle splits with a 10% holdout."""
    train_df = read_training_rows(spark, data_dir)
    holdout_flags = posexplode(array(*splits.build_shuffle_holdouts(train_df))).alias(
        "split_no", "held_out"
    )
    return train_df.select("review_id", "sentiment", holdout_flags).select(
        "split_no", "review_id", "sentiment", "held_out"
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of five stratified folds."""
    train_df = read_training_rows(spark, data_dir)
    return train_df.select(
        "review_id", "sentiment", splits.assign_fold(train_df).alias("fold")
    )
