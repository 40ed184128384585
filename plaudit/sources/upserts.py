"""Merge-on-read upserts for plain Parquet. Each batch is written as a delta, so cost scales with batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from plaudit.sources import files
from plaudit.sources.tables import create_local_df, write_partition

_COMPACTION_THRESHOLD = 8


class _Part(NamedTuple):
    number: int
    n_rows: int


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per value of ``keys``, stored as a few parts under ``folder``/parts.

    ``combine`` reduces rows with the table's schema to one per key, and must be associative and commutative.
    The list of active parts in ``folder``/state.json is written last, so an interrupted upsert has no
    effect. New parts reuse the directories of inactive ones. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self._combined(self._state()[1])

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``updates_df`` into the table, unless the latest upsert had the same ``batch_id``."""
        latest_batch_id, parts = self._state()
        if batch_id is None or batch_id != latest_batch_id:
            delta = self._write(self.combine(updates_df), parts)
            parts += [delta] if delta.n_rows else []
            self._record(batch_id, parts)
        if len(parts) > _COMPACTION_THRESHOLD:
            self._record(batch_id, self._compact(parts))

    def _compact(self, parts: list[_Part]) -> list[_Part]:
        """Merge from the oldest part that is no larger than all newer parts combined, to limit write amplification."""
        for start, part in enumerate(parts):
            if part.n_rows <= sum(newer.n_rows for newer in parts[start + 1 :]):
                return [
                    *parts[:start],
                    self._write(self._combined(parts[start:]), parts),
                ]
        return parts

    def _combined(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/parts/part={n}" for n, _ in parts)
        )
        return df if len(parts) == 1 else self.combine(df).select(df.columns)

    def _write(self, df: DataFrame, active_parts: Sequence[_Part]) -> _Part:
        part_id = lowest_unused_id(part.number for part in active_parts)
        observation = Observation()
        df = df.to(StructType.fromDDL(self.schema)).observe(
            observation, F.count(lit(1)).alias("n_rows")
        )
        write_partition(df, f"{self.folder}/parts", part=part_id)
        return _Part(part_id, observation.get["n_rows"])

    def _state(self) -> tuple[int | None, list[_Part]]:
        state = files.read_state(self.spark, f"{self.folder}/state.json") or {
            "batch_id": None,
            "parts": [],
        }
        return state["batch_id"], [_Part(*part) for part in state["parts"]]

    def _record(self, batch_id: int | None, parts: Sequence[_Part]) -> None:
        files.write_state(
            self.spark,
            f"{self.folder}/state.json",
            {"batch_id": batch_id, "parts": parts},
        )


def lowest_unused_id(used_ids: Iterable[int]) -> int:
    """Return the smallest non-negative integer that is not in ``used_ids``."""
    used_ids = set(used_ids)
    return next(candidate for candidate in count() if candidate not in used_ids)


def make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function for running totals that sums every non-key column."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in df.drop(*keys).columns)
        )

    return sum_by_key
