"""Find the exact values at given ranks (order statistics) without sorting or shuffling the input rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from plaudit.plans.ordering import cumulative_frame
from plaudit.sources.tables import create_local_df

_HISTOGRAM_BITS = 12
_MAX_SORT_ROWS = 1 << 14


class _RankSearch(NamedTuple):
    """Search state: the target is the ``remaining``-th smallest of the ``n_rows`` values in ``[low, high]``."""

    group: int
    rank: int
    remaining: int
    n_rows: int
    low: int
    high: int

    @property
    def shift(self) -> int:
        """The number of low-order bits dropped when bucketing values for the next histogram."""
        if self.n_rows <= _MAX_SORT_ROWS:
            return 0
        return max(0, (self.high - self.low).bit_length() - _HISTOGRAM_BITS)


def find_values_at_ranks(
    df: DataFrame, get_ranks: Callable[[int], Iterable[int]]
) -> dict[int, dict[int, int]]:
    """Return ``{group: {rank: value}}`` for the requested ranks, with values ranked in ascending order.

    ``df`` must have the integer columns ``group`` (low cardinality) and ``value``.
    ``get_ranks`` maps a group's row count to one-based target ranks; out-of-range ranks are skipped.

    Each pass builds a histogram over the range known to contain a target value and narrows the
    range to one bucket, so four passes are enough for a trillion uniformly distributed values.
    """
    group_stats = (
        df.groupBy("group").agg(count(lit(1)), F.min("value"), F.max("value")).collect()
    )
    searches = [
        _RankSearch(group, rank, rank, n_rows, low, high)
        for group, n_rows, low, high in group_stats
        for rank in set(get_ranks(n_rows))
        if 1 <= rank <= n_rows
    ]
    results: dict[int, dict[int, int]] = {}
    while searches:
        for search in searches:
            if search.low == search.high:
                results.setdefault(search.group, {})[search.rank] = search.low
        searches = _narrow_searches(
            df, [search for search in searches if search.low < search.high]
        )
    return results


def _narrow_searches(df: DataFrame, searches: list[_RankSearch]) -> list[_RankSearch]:
    if not searches:
        return []
    ranges_df = create_local_df(
        df.sparkSession,
        [(*search, search.shift) for search in searches],
        "group int, rank bigint, remaining bigint, n_rows bigint, low bigint, high bigint, shift int",
    )
    histogram_df = (
        df.join(broadcast(ranges_df), "group")
        .filter(col("value").between(col("low"), col("high")))
        .groupBy(
            "group", "rank", "remaining", expr("shiftright(value, shift)").alias("bar")
        )
        .agg(
            count(lit(1)).alias("n_rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    rows_before = F.sum("n_rows").over(
        cumulative_frame(Window.partitionBy("group", "rank").orderBy("bar"))
    ) - col("n_rows")
    target_buckets_df = (
        histogram_df.withColumn("remaining", col("remaining") - rows_before)
        .filter(col("remaining").between(1, col("n_rows")))
        .select(*_RankSearch._fields)
    )
    return [_RankSearch(*row) for row in target_buckets_df.collect()]
