"""Ranks, running sums and lag/lead over groups that are too large for a single task.

A standard window shuffles an entire group to one task. This module instead range-partitions the
table by its sort order into slices of roughly equal size. Windows are evaluated within each slice,
and per-slice summary rows propagate the results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from plaudit.functions.arrays import constant
from plaudit.plans.lineage import checkpoint

SLICE_COLUMN = "_slice"

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def assign_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` and add a slice ID that is non-decreasing in ``order_by`` order.

    Range boundaries are resampled for every query plan, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame covering the entire window partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions partitioned by ``groups`` and sorted by ``order``, which must have no ties within a group."""

    sliced: DataFrame
    groups: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        return cls(
            checkpoint(assign_range_slices(df, *group_by, *order_by)),
            group_by,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def with_running_sums(self, sums: Mapping[str, Column]) -> OrderedGroups:
        """Add an inclusive running sum for each named expression, and its group total as ``<name>_total``."""
        cross_slice_window = Window.partitionBy(*self.groups).orderBy(SLICE_COLUMN)
        summary_df = self.sliced.groupBy(SLICE_COLUMN, *self.groups).agg(
            *(F.sum(value).alias(name) for name, value in sums.items())
        )
        carry_cols, output_cols = {}, {}
        for name, value in sums.items():
            carry_cols[f"_before_{name}"] = F.sum(name).over(
                cumulative_frame(cross_slice_window)
            ) - col(name)
            carry_cols[f"_beside_{name}"] = F.sum(name).over(
                unbounded_frame(cross_slice_window)
            ) - col(name)
            output_cols[name] = F.sum(value).over(
                cumulative_frame(self._within)
            ) + zeroifnull(f"_before_{name}")
            output_cols[f"{name}_total"] = F.sum(value).over(
                unbounded_frame(self._within)
            ) + zeroifnull(f"_beside_{name}")
        return self._extend(summary_df, carry_cols, output_cols)

    def with_neighbours(self, value: Column, sort_key: Column) -> OrderedGroups:
        """Add the lag and lead of ``value`` as ``previous`` and ``next``, which are null at group boundaries.

        ``value`` must be non-null, and ``sort_key`` must increase with the sort order.
        """
        cross_slice_window = Window.partitionBy(*self.groups).orderBy(SLICE_COLUMN)
        summary_df = self.sliced.groupBy(SLICE_COLUMN, *self.groups).agg(
            min_by(value, sort_key).alias("_first"),
            max_by(value, sort_key).alias("_last"),
        )
        carry_cols = {
            "_previous": lag("_last").over(cross_slice_window),
            "_next": lead("_first").over(cross_slice_window),
        }
        output_cols = {
            "previous": coalesce(lag(value).over(self._within), "_previous"),
            "next": coalesce(lead(value).over(self._within), "_next"),
        }
        return self._extend(summary_df, carry_cols, output_cols)

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(SLICE_COLUMN, *self.groups).orderBy(*self.order)

    def _extend(
        self,
        summary_df: DataFrame,
        carry_cols: Mapping[str, Column],
        output_cols: Mapping[str, Column],
    ) -> OrderedGroups:
        # Only a slice's first and last groups can span a boundary, so at most two rows per slice are broadcast.
        join_key = struct(SLICE_COLUMN, *self.groups)
        slices_per_group = count(lit(1)).over(Window.partitionBy(*self.groups))
        boundary_groups_df = (
            summary_df.withColumns({**carry_cols, "_n_pieces": slices_per_group})
            .filter(col("_n_pieces") > 1)
            .select(join_key.alias("_piece"), *carry_cols)
        )
        joined_df = self.sliced.join(
            broadcast(boundary_groups_df), join_key == col("_piece"), "left"
        )
        return replace(
            self,
            sliced=joined_df.withColumns(dict(output_cols)).drop("_piece", *carry_cols),
        )


def add_row_index(checkpointed_df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row index to a checkpointed DataFrame, in stored order and without shuffling its rows."""
    partition_sizes = dict(
        checkpointed_df.groupBy(spark_partition_id()).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = constant(list(offsets), "array<bigint>")[spark_partition_id()]
    return checkpointed_df.withColumn(output_col, offset + row_index_in_partition())
