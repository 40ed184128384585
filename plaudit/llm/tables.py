"""Schemas and helpers for the corpus tables and for intermediate tables in shared storage."""

from __future__ import annotations

from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    struct,
)

from plaudit.plans.lineage import store
from plaudit.plans.lookup import LookupTable
from plaudit.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Join key for matching results back to their documents. Neither column is ever null.
KEY = ["row_id", "row_version"]
KEY_SCHEMA = "row_id bigint, row_version int"

_MAX_ID = 2**63 - 1
_MAX_COMMON_KEY_LENGTH = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def row_key() -> list[Column]:
    """Return the ``KEY`` columns, which distinguish texts with duplicate or null ids and sort null ids last."""
    version = F.hash("text", isnull("doc_id"))
    return [
        coalesce(doc_id(), lit(_MAX_ID)).alias("row_id"),
        version.alias("row_version"),
    ]


def with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``KEY`` and nest the input columns in a ``document`` struct to avoid collisions with internal columns."""
    return documents.select(*row_key(), struct("*").alias("document"))


def join_on_row_key(df: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``results`` to ``df`` on ``KEY``, broadcasting them if small enough and using a sort-merge join otherwise."""
    lookup = LookupTable.store(results, KEY[0])
    return df.join(
        broadcast(lookup.rows) if lookup.is_broadcast else lookup.rows.hint("merge"),
        KEY,
        how,
    )


def store_with_totals(
    df: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``df`` and compute ``aggregates`` on the stored data, so task retries cannot double-count."""
    stored = store(df, purpose)
    return (
        stored,
        stored.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


def collect_most_frequent(counts: DataFrame, key: str, max_bytes: int) -> pa.Table:
    """Collect ``key`` and ``n`` for the rows with the highest ``n``, using a histogram to stay within ``max_bytes``."""
    short_keys = counts.select(key, "n").filter(
        octet_length(key) <= _MAX_COMMON_KEY_LENGTH
    )
    count_bin = floor(8 * log2("n"))
    min_bin = None
    for bin_id, n_bytes in sorted(
        short_keys.groupBy(count_bin).agg(F.sum(octet_length(key) + 12)).collect(),
        reverse=True,
    ):
        max_bytes -= n_bytes
        if max_bytes >= 0:
            min_bin = bin_id
    return short_keys.filter(count_bin >= lit(min_bin)).toArrow()
