"""Schemas and I/O for Plaudit's Parquet tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit.sources import files

SCHEMAS = {
    "reviews": "review_id bigint, review string, sentiment string, film_id bigint, posted_at timestamp",
    "review_files": "file_id bigint, file_name string, csv_text string, exported_at timestamp",
    "prepared_reviews": (
        "review_id bigint, split string, review string, sentiment int, "
        "number_of_sentences int, review_length int, ne array<string>"
    ),
    "model_scores": "sample_id bigint, model_name string, split string, label int, score double, prediction int",
    "model_terms": "model_id bigint, feature string, idf double, weight double",
    "trial_log": (
        "entry_id bigint, run_id bigint, trial int, family string, alpha double, penalty string, "
        "c double, status string, mean_auc double, logged_at timestamp"
    ),
    "page_snapshots": "snapshot_id bigint, url string, html string, fetched_at timestamp",
    "lexicon": "word string, freq bigint",
    "noun_lemmas": "lemma string, irregular_forms array<string>",
    "gazetteer": "entity string",
    "stop_words": "word string",
    "replacements": "written string, plain string, kind string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS`` from a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_local_df(spark, [], schema)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous run's output, and read it back."""
    df.write.parquet(files.claim_output_dir(df.sparkSession, path), mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partition(
    df: DataFrame, path: str, *subpartition_cols: str, **partition_spec: int
) -> None:
    """Write one partition of a Parquet table idempotently, overwriting it if it exists.

    Spark's append mode can produce duplicates, because it also commits files left behind by a killed job.
    """
    subdir = "/".join(f"{column}={value}" for column, value in partition_spec.items())
    df.write.parquet(
        f"{files.claim_output_dir(df.sparkSession, path)}/{subdir}",
        "overwrite",
        list(subpartition_cols) or None,
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
