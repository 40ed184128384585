"""Run NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import ctypes
import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit.plans.lineage import new_temp_path
from plaudit.sources import files

Columns = Mapping[str, Any]

# Each batch is copied several times, off-heap and in the Python worker. This limit just fits one large chunk.
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000
_SMALL_BYTES_PER_CORE = 4 << 20
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield the columns of ``schema``, keyed by name."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.Table.from_pydict(columns, arrow_schema).to_batches()
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = 2 << 20,
) -> DataFrame:
    """Apply ``func`` to chunks of rows that hold about ``chunk_bytes`` of ``text``."""
    return map_batches(
        repartition_small_input(df),
        lambda batches: map(func, text_chunks(batches, chunk_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that groups are of bounded size."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``chunk_bytes`` of text. A longer text gets its own chunk."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            limit = chunk_bytes + (end_offsets[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of up to a few megabytes per core, which would otherwise be read by a single task.

    Larger inputs are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(n_cores)
        if estimated_bytes < n_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across stages and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, and ship the library to the executors."""
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, _BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_library:
        _ship_library(spark)
        _contexts_with_library.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("plaudit"), "plaudit"):
            archive.writestr(name, source)
    file_system, zip_path = files.resolve_hadoop_path(
        spark, new_temp_path(spark, f"plaudit-{uuid.uuid4().hex}.zip")
    )
    stream = file_system.create(zip_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toString())


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
