"""Helpers for building expressions over array elements."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    crc32,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    try_element_at,
    when,
)

_ENTRIES_PER_BUCKET = 4


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    An expression referenced inside an array lambda is otherwise re-evaluated for every
    element, which makes the per-row cost quadratic in the array length.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def positions(array: Column) -> Column:
    """Return the zero-based indices of an array's elements."""
    return transform(array, lambda _, index: index)


def array_remove_all(array: Column, to_remove: Column) -> Column:
    """Return the elements that are not in ``to_remove``. Unlike ``array_except``, this preserves duplicates.

    The elements to remove are hash-bucketed to keep lookups cheap for large arrays.
    """

    def remove_values(distinct_values: Column) -> Column:
        n_buckets = sqrt(array_size(distinct_values)).cast("int")

        def bucket_index(element: Column) -> Column:
            return pmod(F.hash(element), n_buckets)

        def build_bucket(index: Column) -> Column:
            return F.filter(
                distinct_values, lambda element: bucket_index(element) == index
            )

        def drop_matches(buckets: Column) -> Column:
            return F.filter(
                array,
                lambda element: ~array_contains(
                    buckets[bucket_index(element)], element
                ),
            )

        buckets = transform(sequence(lit(0), n_buckets - 1), build_bucket)
        return when(n_buckets > 0, bind_once(buckets, drop_matches)).otherwise(array)

    return bind_once(array_distinct(to_remove), remove_values)


def constant(value: Any, data_type: str) -> Column:
    """Build a single literal from a nested list or mapping; ``lit`` would create one expression per element."""
    return from_json(
        lit(json.dumps(value, separators=(",", ":"))), data_type, {"mode": "FAILFAST"}
    )


def constant_lookup(
    entries: Mapping[str, Any], value_type: str = "string"
) -> Callable[[Column], Column]:
    """Build a function that looks up a key column in a small mapping, returning null for missing keys.

    Spark map lookups are linear scans, so the entries are bucketed into small maps by CRC32.
    """
    buckets: list[dict[str, Any]] = [
        {} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)
    ]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = constant(buckets, f"array<map<string,{value_type}>>")

    def look_up(key: Column) -> Column:
        bucket_index = (crc32(key.cast("binary")) % len(buckets)).cast("int")
        return try_element_at(get(hash_table, bucket_index), key)

    return look_up
