"""Maintain the raw corpus: assign surrogate keys to records and merge versioned file deliveries."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from plaudit.functions.labels import CLASS_ALIASES, is_valid_class
from plaudit.operators.versions import get_latest_per_key
from plaudit.plans.lineage import checkpoint
from plaudit.plans.lookup import LookupTable
from plaudit.plans.parallelism import repartition_if_small
from plaudit.sources.deliveries import parse_records, filter_well_formed
from plaudit.sources.tables import create_local_df, write_partition
from plaudit.sources.upserts import UpsertTable, lowest_unused_id

log = logging.getLogger(__name__)

# A version's records are in a load partition of n_files versions; n_moves counts how often compaction has moved them.
_VERSIONS_SCHEMA = "file_name string, file_id bigint, exported_at timestamp, n_moves int, load int, n_files bigint"
_RECORDS_SCHEMA = "file_id bigint, review string, sentiment string, load int"


def filter_labelled_rows(prepared_df: DataFrame, split: str | None = None) -> DataFrame:
    """Return the prepared rows with sentiment 0 or 1, optionally restricted to one split."""
    labelled_df = prepared_df.filter(is_valid_class(col("sentiment")))
    return labelled_df if split is None else labelled_df.filter(col("split") == split)


def filter_class(reviews: DataFrame, label: int) -> DataFrame:
    """Return the raw reviews of one class, using a filter simple enough for predicate pushdown."""
    return reviews.filter(col("sentiment").isin(*CLASS_ALIASES[label]))


def assign_row_ids(
    records: DataFrame, copies_per_task: int = 100_000, id_bits: int = 64
) -> DataFrame:
    """Give each ``(review, sentiment)`` record an ``occurrence`` among its copies and a ``row_id``.

    The id is a hash of the three, so it survives reordering and later deliveries. Records whose hashes
    clash are logged and all hashed anew, until no id occurs twice. Copies are counted and then written
    out again, in blocks if there are many, rather than ranked in one task.
    """
    n_copies = col("count")
    chunk_start = col("first")
    groups = records.groupBy("review", "sentiment").count()
    small_groups = groups.filter(n_copies <= copies_per_task).withColumn(
        "first", lit(1).cast("bigint")
    )
    skewed_groups = (
        groups.filter(n_copies > copies_per_task)
        .withColumn("first", explode(sequence(lit(1), n_copies, lit(copies_per_task))))
        .repartition(
            records.sparkSession.sparkContext.defaultParallelism, "review", "first"
        )
    )
    occurrences = sequence(
        chunk_start, least(chunk_start + copies_per_task - 1, n_copies)
    )
    numbered_df = small_groups.unionByName(skewed_groups).select(
        "review", "sentiment", explode(occurrences).alias("occurrence")
    )
    hash_cols = numbered_df.columns
    df = checkpoint(
        numbered_df.select(_content_hash(hash_cols, 0, id_bits).alias("row_id"), "*")
    )
    for attempt in count(1):
        collisions = LookupTable.store(
            df.groupBy("row_id").count().filter("count > 1"), "row_id"
        )
        if not collisions.n_rows:
            return df
        for row_id, n_records in collisions.rows.toLocalIterator():
            log.warning(
                "%d records clash on the id %d and get new ones.", n_records, row_id
            )
        row_id = when(isnull("count"), col("row_id")).otherwise(
            _content_hash(hash_cols, attempt, id_bits)
        )
        df = collisions.join(df, "left").select(row_id.alias("row_id"), *hash_cols)


class DeliveredCorpus:
    """Stores the records of the latest version of each delivered file in ``folder``.

    A merge writes the records of new or updated files to one ``load`` partition, then upserts the small
    table of current versions by ``file_name``. The upsert is the commit point, so an interrupted merge
    has no visible effect. Only live partitions are read. Once most versions in a partition are superseded,
    the next merge compacts the rest into its own partition, and a later load overwrites the old one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._records_path = f"{folder}/records"
        self._versions = UpsertTable(
            spark,
            f"{folder}/versions",
            _VERSIONS_SCHEMA,
            ["file_name"],
            _get_latest_versions,
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Merge delivered files into the corpus, skipping any that are stale or already merged."""
        versions = self._versions.read()
        existing_df = versions.select(
            "file_name", _version_sort_key().alias("stored_recency")
        )
        incoming_df = _get_latest_versions(
            deliveries.select(
                "file_name", "file_id", "exported_at", lit(0).alias("n_moves")
            )
        )
        is_newer = col("stored_recency").isNull() | (
            _version_sort_key() > col("stored_recency")
        )
        updates = LookupTable.store(
            incoming_df.join(existing_df, "file_name", "left")
            .filter(is_newer)
            .drop("stored_recency"),
            "file_id",
        )
        if not updates.n_rows:
            return
        live_ratios = _compute_live_ratios(versions)
        load_id = lowest_unused_id(live_ratios)
        loads_to_compact = [load for load, ratio in live_ratios.items() if ratio < 0.5]
        moved_versions = versions.filter(col("load").isin(loads_to_compact)).join(
            updates.rows, "file_name", "left_anti"
        )

        records = filter_well_formed(
            parse_records(
                updates.join(
                    repartition_if_small(
                        deliveries.select("file_id", "csv_text"), "file_id"
                    )
                )
            )
        )
        records = records.select("file_id", "review", "sentiment")
        write_partition(
            records.union(
                self._records(moved_versions, loads_to_compact).drop("file_name")
            ),
            self._records_path,
            load=load_id,
        )
        written_versions = updates.rows.union(
            moved_versions.withColumn("n_moves", col("n_moves") + 1).select(
                updates.rows.columns
            )
        )
        self._versions.upsert(
            written_versions.withColumns(
                {"load": lit(load_id), "n_files": lit(written_versions.count())}
            )
        )

    def read(self) -> DataFrame:
        """Return the current corpus as ``file_name``, ``file_id``, ``review`` and ``sentiment``."""
        versions = self._versions.read()
        return self._records(versions, list(_compute_live_ratios(versions)))

    def _records(self, versions: DataFrame, load_ids: list[int]) -> DataFrame:
        reader = self._spark.read.schema(_RECORDS_SCHEMA).option(
            "basePath", self._records_path
        )
        paths = [f"{self._records_path}/load={load_id}" for load_id in load_ids]
        records = (
            reader.parquet(*paths)
            if paths
            else create_local_df(self._spark, [], _RECORDS_SCHEMA)
        )
        # Skew is bounded: each join key covers the records of one file, which was delivered in a single row.
        return records.join(versions, ["load", "file_id"]).select(
            "file_name", "file_id", "review", "sentiment"
        )


def _compute_live_ratios(versions: DataFrame) -> dict[int, float]:
    """Return the fraction of versions that are still current in each live load partition."""
    return dict(
        versions.groupBy("load").agg(F.count(lit(1)) / F.max("n_files")).collect()
    )


def _version_sort_key() -> Column:
    return struct("exported_at", "file_id")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_per_key(
        versions, ["file_name"], ["exported_at", "file_id", "n_moves"]
    )


def _content_hash(columns: list[str], attempt: int, n_bits: int) -> Column:
    # Spark's hash skips nulls, so each value is prefixed with a null flag. Attempt 0 is passed as null and adds no salt.
    parts = (part for column in columns for part in (isnull(column), col(column)))
    return shiftright(xxhash64(lit(attempt or None), *parts), 64 - n_bits)
