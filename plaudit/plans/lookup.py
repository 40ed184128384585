"""Skew-aware lookups against tables of any size, since a few hot words dominate every corpus."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from plaudit.functions.arrays import constant_lookup
from plaudit.plans.limits import MAX_BROADCAST_BYTES, MAX_INLINE_ENTRIES
from plaudit.plans.lineage import checkpoint, checkpoint_with_metrics

ROW_KEY = "_row_key"

_SLOT_BYTES = 8
_INLINE_ENTRY_BYTES = 512


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with size statistics, for joining to skewed data on ``key``."""

    rows: DataFrame
    key: str
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def store(cls, lookup_df: DataFrame, key: str, **aggregates: Column) -> LookupTable:
        """Checkpoint a table, computing its size and any extra ``aggregates`` in the same pass."""
        checkpointed_df, metrics = checkpoint_with_metrics(
            lookup_df,
            n_rows=count(lit(1)),
            n_bytes=F.sum(_estimate_row_bytes(lookup_df)),
            **aggregates,
        )
        return cls(
            checkpointed_df,
            key,
            metrics.pop("n_rows"),
            metrics.pop("n_bytes") or 0,
            metrics,
        )

    @property
    def is_broadcast(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES.of(self.rows.sparkSession)

    def derive(self, df: DataFrame, n_added_values: int = 0) -> LookupTable:
        """Wrap a derived table with no extra rows and at most ``n_added_values`` more numeric values per row."""
        n_bytes = self.n_bytes + self.n_rows * n_added_values * _SLOT_BYTES
        return LookupTable(df, self.key, self.n_rows, n_bytes)

    def narrow(self, df: DataFrame, n_dropped_values: int) -> LookupTable:
        """Wrap a derived table with the same rows and at least ``n_dropped_values`` fewer numeric values per row."""
        return self.derive(df, -n_dropped_values)

    def join(
        self, df: DataFrame, how: str = "inner", uses: DataFrame | None = None
    ) -> DataFrame:
        """Add this table's columns to ``df`` with an inner or left join.

        A table within the broadcast limit is broadcast in full. For a larger table, only the entries
        for hot keys are broadcast, and rows with rare keys use a sort-merge join. This scans ``df``
        three times, or twice if ``uses`` provides precomputed row counts per key.
        """
        if self.is_broadcast:
            return df.join(broadcast(self.rows), self.key, how)

        uses = (
            df.groupBy(self.key).count()
            if uses is None
            else uses.toDF(self.key, "count")
        )
        hot_keys_df = broadcast(
            self._hot_keys(uses, MAX_BROADCAST_BYTES.of(df.sparkSession))
        )
        hot_entries_df = broadcast(self.rows.join(hot_keys_df, self.key, "left_semi"))
        flagged_df = df.join(
            hot_keys_df.withColumn("_hot", lit(True)), self.key, "left"
        )
        is_hot = col("_hot").isNotNull() | col(self.key).isNull()
        hot_df = flagged_df.filter(is_hot).join(hot_entries_df, self.key, how)
        rare_df = flagged_df.filter(~is_hot).join(
            self.rows.hint("merge"), self.key, how
        )
        return hot_df.unionByName(rare_df).drop("_hot")

    def _hot_keys(self, uses: DataFrame, budget_bytes: int) -> DataFrame:
        """Return the keys whose share of input rows is at least their entries' share of the broadcast budget.

        The row shares sum to one, so the combined entries for these keys fit within the budget.
        """
        uses, metrics = checkpoint_with_metrics(uses, n_rows=F.sum("count"))
        key_sizes_df = self.rows.groupBy(self.key).agg(
            F.sum(_estimate_row_bytes(self.rows)).alias("n_bytes")
        )
        n_bytes = coalesce("n_bytes", _estimate_row_bytes(uses))
        is_hot = col("count") / (metrics["n_rows"] or 1) * budget_bytes >= n_bytes
        return checkpoint(
            uses.join(key_sizes_df.hint("merge"), self.key, "left")
            .filter(is_hot)
            .select(self.key)
        )


class ArrayLookup:
    """A string-keyed lookup applied to every element of an array column.

    A small lookup is inlined in the query plan as a literal, which avoids a shuffle. For a large one, only
    the most frequent entries are inlined, provided key counts are available. The remaining elements are
    exploded and joined, and only the matches are shuffled back to their source rows.
    """

    def __init__(self, entries_df: DataFrame, uses: DataFrame | None = None):
        """``entries_df`` holds unique keys and their values, with no nulls. See ``LookupTable.join`` for ``uses``."""
        self._entries = entries_df.toDF("key", "value")
        self._uses = uses
        self._value_type = self._entries.schema["value"].dataType.simpleString()
        self.inlined = _collect_if_small(self._entries)

    def look_up(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Add the array ``output_col`` with the value for each element of ``keys``, or null if there is no match."""
        if self.inlined is not None:
            return df.withColumn(
                output_col,
                transform(keys, constant_lookup(self.inlined, self._value_type)),
            )
        if ROW_KEY not in df.columns:
            return self.look_up(checkpoint_with_row_key(df), keys, output_col).drop(
                ROW_KEY
            )

        inline_lookup = constant_lookup(self._most_used, self._value_type)
        exploded_df = df.select(
            ROW_KEY, posexplode_outer(keys).alias("position", "key")
        )
        hit = struct("position", "value")
        matched_df = self._table.join(
            exploded_df.filter(inline_lookup(col("key")).isNull()), uses=self._uses
        )
        hits_df = matched_df.groupBy(ROW_KEY).agg(
            sort_array(collect_list(hit)).alias("_hits")
        )
        joined_values = self._at_their_positions(col("_hits"), array_size(keys))
        values = zip_with(
            keys, joined_values, lambda key, value: coalesce(value, inline_lookup(key))
        )
        return (
            df.join(hits_df.hint("merge"), ROW_KEY, "left")
            .withColumn(output_col, values)
            .drop("_hits")
        )

    def _at_their_positions(self, hits: Column, length: Column) -> Column:
        def nulls_between(prev_pos: Column, next_pos: Column) -> Column:
            return array_repeat(
                lit(None).cast(self._value_type),
                next_pos - coalesce(prev_pos, lit(-1)) - 1,
            )

        def left_pad_hit(hit: Column, index: Column) -> Column:
            return concat(
                nulls_between(get(hits, index - 1)["position"], hit["position"]),
                array(hit["value"]),
            )

        up_to_last_hit = coalesce(flatten(transform(hits, left_pad_hit)), array())
        return concat(
            up_to_last_hit,
            nulls_between(try_element_at(hits, lit(-1))["position"], length),
        )

    @cached_property
    def _table(self) -> LookupTable:
        return LookupTable.store(self._entries, "key")

    @cached_property
    def _most_used(self) -> dict[str, Any]:
        """Inlinable entries with at least ``1 / limit`` of their total usage. At most ``limit`` can qualify."""
        limit = MAX_INLINE_ENTRIES.of(self._entries.sparkSession)
        if self._uses is None or not limit:
            return {}
        inlinable_df = self._table.rows.filter(
            _estimate_row_bytes(self._entries) <= _INLINE_ENTRY_BYTES
        )
        usage_df = inlinable_df.join(
            self._uses.toDF("key", "count").hint("merge"), "key"
        )
        usage_df, metrics = checkpoint_with_metrics(usage_df, n_uses=F.sum("count"))
        frequent_df = usage_df.filter(col("count") >= (metrics["n_uses"] or 0) / limit)
        return _collect_if_small(frequent_df.select("key", "value")) or {}


def checkpoint_with_row_key(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with a unique surrogate key for joining results back to their source rows."""
    return checkpoint(df.withColumn(ROW_KEY, monotonically_increasing_id()))


def _collect_if_small(entries_df: DataFrame) -> dict[str, Any] | None:
    limit = MAX_INLINE_ENTRIES.of(entries_df.sparkSession)
    entry = when(
        _estimate_row_bytes(entries_df) <= _INLINE_ENTRY_BYTES, struct("key", "value")
    )
    arrow_table = entries_df.select(entry.alias("entry")).limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit or arrow_table["entry"].null_count:
        return None
    keys, values = arrow_table.flatten().columns
    return dict(zip(keys.to_pylist(), values.to_pylist()))


def _estimate_row_bytes(df: DataFrame) -> Column:
    column_sizes = (
        _estimate_value_bytes(col(column.name), column.dataType) for column in df.schema
    )
    return sum(column_sizes, lit(_SLOT_BYTES))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = array_size(value) * _SLOT_BYTES
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[subfield.name], subfield.dataType)
            for subfield in kind
        )
    else:
        return lit(_SLOT_BYTES)
    return coalesce(payload_bytes, lit(0)) + 2 * _SLOT_BYTES
