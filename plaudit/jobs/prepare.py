"""Preparation job: clean a raw review CSV and split it into train and test sets.

Outputs under ``output_dir``:

    sets/split=train/   the training set, as semicolon-separated CSV with a header
    sets/split=test/    the test set, in the same format
    quarantine/         invalid rows with a ``reason`` (Parquet)
    lexicon.parquet/    the lexicon built from the training set (only with ``learn_words``)
    manifest.json       the input shape and the settings; written last to mark the output as complete
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from plaudit.functions.labels import class_label
from plaudit.operators.cleaning import Normalizer, StopWords
from plaudit.operators.corpus import assign_row_ids
from plaudit.operators.preparation import (
    BASIC_WORD_LISTS,
    WORD_LISTS,
    ReviewPreprocessor,
    build_lexicon,
)
from plaudit.operators.splits import random_split
from plaudit.plans.lineage import checkpoint_with_metrics
from plaudit.plans.parallelism import run_concurrently, rebalance_partitions
from plaudit.sources import csv_sets, files
from plaudit.sources.csv_sets import (
    SPLITS,
    read_prepared_sets,
    set_path,
    write_prepared_sets,
)
from plaudit.sources.tables import read_table, table_path, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PrepareSettings:
    """``has_ids`` indicates whether the first CSV column is a unique ``review_id``; if not, ids are generated.

    ``multi_line`` allows line breaks in fields but prevents splitting files with ids across tasks; files without
    ids are always splittable. With ``learn_words``, only the replacements and stop_words word lists are required.
    """

    input_path: str
    word_lists_dir: str
    output_dir: str
    has_ids: bool = True
    test_size: float = 0.2
    seed: int = 1234
    multi_line: bool = True
    learn_words: bool = False


def run(spark: SparkSession, settings: PrepareSettings) -> DataFrame:
    """Overwrite the job's output and return the train and test sets as written."""
    manifest_path = f"{settings.output_dir}/manifest.json"
    manifest = {"version": uuid.uuid4().hex, **_provenance(spark, settings)}
    (validated_df, input_stats), preprocessor = run_concurrently(
        spark,
        [
            lambda: _read_input(spark, settings),
            lambda: (
                None
                if settings.learn_words
                else ReviewPreprocessor.load(spark, settings.word_lists_dir)
            ),
        ],
    )
    log.info(
        "Read %(n_rows)d rows of %(n_columns)d columns; %(n_quarantined)d are unusable.",
        input_stats,
    )
    files.write_json(spark, manifest_path, {})
    write_table(
        validated_df.dropna(subset="reason"), f"{settings.output_dir}/quarantine"
    )

    valid_df = validated_df.filter(isnull("reason")).drop("reason", "malformed_record")
    if not settings.has_ids:
        valid_df = assign_row_ids(valid_df).select(
            col("row_id").alias("review_id"), "review", "sentiment"
        )
    valid_df = random_split(valid_df, settings.test_size, settings.seed)
    preprocessor = preprocessor or _fit_preparer(
        valid_df.filter(col("split") == "train"), settings
    )
    write_prepared_sets(preprocessor.prepare(valid_df), settings.output_dir)
    files.write_json(spark, manifest_path, {**manifest, "input": input_stats})
    return read_prepared_sets(spark, settings.output_dir)


def load_completed_manifest(
    spark: SparkSession, settings: PrepareSettings
) -> dict[str, Any] | None:
    """Return the manifest of a completed run with the same input, word lists and settings, if its sets still exist."""
    manifest = files.read_json(spark, f"{settings.output_dir}/manifest.json")
    if not manifest or not _provenance(spark, settings).items() <= manifest.items():
        return None
    return (
        manifest
        if all(
            files.exists(spark, set_path(settings.output_dir, split))
            for split in SPLITS
        )
        else None
    )


def _read_input(
    spark: SparkSession, settings: PrepareSettings
) -> tuple[DataFrame, dict[str, int]]:
    """Parse the input once, give invalid rows a ``reason``, and checkpoint balanced partitions to shared storage."""
    if settings.has_ids:
        raw_df = rebalance_partitions(
            csv_sets.read_raw_csv(spark, settings.input_path, settings.multi_line)
        )
    else:
        raw_df = csv_sets.read_keyless_csv(spark, settings.input_path)
    df = raw_df.withColumn("reason", _quarantine_reason(settings.has_ids))
    df, counts = checkpoint_with_metrics(
        df, n_rows=count(lit(1)), n_quarantined=count("reason")
    )
    return df, {**counts, "n_columns": len(raw_df.drop("malformed_record").columns)}


def _fit_preparer(train_df: DataFrame, settings: PrepareSettings) -> ReviewPreprocessor:
    replacements, stop_words = (
        read_table(train_df.sparkSession, settings.word_lists_dir, n)
        for n in BASIC_WORD_LISTS
    )
    normalizer = Normalizer(replacements)
    lexicon = write_table(
        build_lexicon(train_df, normalizer), table_path(settings.output_dir, "lexicon")
    )
    return ReviewPreprocessor.with_lexicon_only(
        normalizer, StopWords(stop_words), lexicon
    )


def _provenance(spark: SparkSession, settings: PrepareSettings) -> dict[str, Any]:
    word_lists = BASIC_WORD_LISTS if settings.learn_words else WORD_LISTS
    paths = settings.input_path, *(
        table_path(settings.word_lists_dir, name) for name in word_lists
    )
    return {
        "settings": asdict(settings),
        "input_fingerprint": files.fingerprint(spark, *paths),
    }


def _quarantine_reason(has_ids: bool) -> Column:
    reason = when(isnotnull("malformed_record"), "malformed record")
    if has_ids:
        reason = reason.when(isnull("review_id"), "no review_id")
    return reason.when(isnull("review"), "no review").when(
        isnull(class_label(col("sentiment"))), "no class"
    )
