"""Reproducible data splits. Random splits hash the row id, so they are independent of row order and partitioning.

An exact split only needs the hash cutoff for each class. Once that is known, assigning the split is a
per-row comparison and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, when, xxhash64

from plaudit.functions.labels import CLASSES, is_valid_class
from plaudit.plans.selection import find_values_at_ranks

_MIN_HASH_VALUE = -(1 << 63)


def random_split(
    rows: DataFrame, test_size: float = 0.2, seed: int = 1234, row_id: str = "review_id"
) -> DataFrame:
    """Add ``split``, which is 'test' with probability ``test_size``. Adding rows never reassigns existing ones."""
    _validate_test_size(test_size)
    cutoff = _MIN_HASH_VALUE + int(test_size * (1 << 64))
    return rows.withColumn("split", _split_name(_seeded_hash(row_id, seed, 0) < cutoff))


def stratified_split(
    rows: DataFrame,
    test_size: float = 0.2,
    seed: int = 1234,
    row_id: str = "review_id",
    label: str = "sentiment",
) -> DataFrame:
    """Add ``split``, which is 'test' for exactly ``test_size`` of each class."""
    (is_test,) = build_shuffle_holdouts(rows, 1, test_size, seed, row_id, label)
    return rows.withColumn("split", _split_name(is_test))


def build_shuffle_holdouts(
    rows: DataFrame,
    n_splits: int = 20,
    test_size: float = 0.1,
    seed: int = 42,
    row_id: str = "review_id",
    label: str = "sentiment",
) -> list[Column]:
    """Return a holdout predicate for each of ``n_splits`` independent stratified shuffle splits.

    Each predicate selects ``test_size`` of each class, rounded half up to a whole number of rows.
    """
    _validate_test_size(test_size)
    hashes = [_seeded_hash(row_id, seed, split_no) for split_no in range(n_splits)]
    hashed_df = rows.filter(is_valid_class(col(label))).select(
        label, posexplode(array(*hashes)).alias("split_no", "value")
    )
    cutoffs = find_values_at_ranks(
        hashed_df.select(
            (col("split_no") * len(CLASSES) + col(label)).alias("group"), "value"
        ),
        lambda n_rows: [math.floor(n_rows * Fraction(str(test_size)) + Fraction(1, 2))],
    )

    def is_held_out(split_no: int) -> Column:
        class_cutoffs = {
            class_id: cutoffs.get(split_no * len(CLASSES) + class_id, {})
            for class_id in CLASSES
        }
        max_hashes = {
            class_id: lit(cutoff)
            for class_id, cutoff_by_rank in class_cutoffs.items()
            for cutoff in cutoff_by_rank.values()
        }
        return coalesce(
            hashes[split_no] <= _lookup_by_class(label, max_hashes), lit(False)
        )

    return [is_held_out(split_no) for split_no in range(n_splits)]


def assign_fold(
    rows: DataFrame,
    n_folds: int = 5,
    row_id: str = "review_id",
    label: str = "sentiment",
) -> Column:
    """Return the zero-based fold index. Each class is split into near-equal ranges of ascending ids, larger folds first."""
    if n_folds < 2:
        raise ValueError(f"Need at least two folds, got {n_folds}.")

    def get_fold_start_ranks(n_rows: int) -> list[int]:
        fold_size, remainder = divmod(n_rows, n_folds)
        return [
            fold * fold_size + min(fold, remainder) + 1 for fold in range(1, n_folds)
        ]

    ids = rows.filter(is_valid_class(col(label))).select(
        col(label).alias("group"), col(row_id).alias("value")
    )
    fold_start_ids = find_values_at_ranks(ids, get_fold_start_ranks)
    fold_by_class = {
        class_id: sum(
            (col(row_id) >= start_id).cast("int") for start_id in id_by_rank.values()
        )
        for class_id, id_by_rank in fold_start_ids.items()
    }
    return coalesce(_lookup_by_class(label, fold_by_class), lit(0))


def build_kfold_holdouts(
    rows: DataFrame,
    n_folds: int = 5,
    row_id: str = "review_id",
    label: str = "sentiment",
) -> list[Column]:
    """Return a holdout predicate for each stratified fold."""
    fold = assign_fold(rows, n_folds, row_id, label)
    return [fold == fold_no for fold_no in range(n_folds)]


def _seeded_hash(row_id: str, seed: int, split_no: int) -> Column:
    """Return a uniform 64-bit hash of the row id. The hash is a permutation of the integers, so ids never collide."""
    return xxhash64(lit(seed), lit(split_no), col(row_id))


def _lookup_by_class(label: str, values_by_class: Mapping[int, Column]) -> Column:
    return coalesce(
        *(
            when(col(label) == class_id, values_by_class.get(class_id))
            for class_id in CLASSES
        )
    )


def _split_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def _validate_test_size(test_size: float) -> None:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, got {test_size}.")
