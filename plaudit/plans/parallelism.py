"""Keep all cores busy when an input has few splits or a job has few tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_ROW_GROUP_BYTES = 128 << 20


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition ``df`` across all cores if it is too small to provide one row group per core.

    Larger inputs are returned unchanged, so the shuffle size is bounded by the cluster size.
    """
    return (
        df.repartition(_get_default_parallelism(df), *unique_key)
        if _is_small(df)
        else df
    )


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Rebalance rows parsed from unsplittable files, where a single file may hold most of the data."""
    return (
        df.repartition(_get_default_parallelism(df))
        if _is_small(df)
        else df.hint("rebalance")
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _is_small(df: DataFrame) -> bool:
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes < _get_default_parallelism(df) * _ROW_GROUP_BYTES
