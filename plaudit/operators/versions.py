"""Deduplicate a change log to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_cols``.

    Rows are partially aggregated before the shuffle, so keys with long histories don't cause skew.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("latest")
    )
    return latest.select(*key_cols, "latest.*")
