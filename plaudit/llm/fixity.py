"""Audit replicas of WARC archives with Merkle trees.

The leaves of an archive's tree are the SHA-256 digests of its records as stored, and of any unreadable
bytes between them, so every byte is covered. Each parent hashes, in order, the children that start in
its offset range. Corruption therefore changes only the affected leaves and their ancestors, which the audit
traverses from the root down. Trees are small, so each site can hash its own replica and transfer only the trees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnull,
    lit,
    lower,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from plaudit.llm import warc
from plaudit.llm.batches import Columns, map_batches
from plaudit.plans.lineage import store
from plaudit.plans.lookup import LookupTable

# A level 1 node spans 64 KiB and each higher level 32 times more, so the root spans the 2 GiB maximum file size.
_FAN_OUT_BITS = (16, 5, 5, 5)
ROOT_LEVEL = len(_FAN_OUT_BITS)

_LEAF_COLUMNS = "node", "length", "digest", "is_readable", "record_id", "target_uri"
_LEAF_SCHEMA = "node bigint, length bigint, digest binary, is_readable boolean, record_id string, target_uri string"
_FILE_KEY = ["replica", "archive"]


def read_replicas(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read archives as replica, archive and content columns. ``paths`` maps replica names to directories."""
    replicas = (
        warc.read_archives(spark, path).withColumn("replica", lit(name))
        for name, path in paths.items()
    )
    return reduce(DataFrame.union, replicas)


def build_merkle_trees(archives: DataFrame) -> DataFrame:
    """Build a Merkle tree per replica and archive, one row per node. The result can be saved for later audits.

    Level 0 holds the records, with their offset as ``node``. A null, empty or unnamed archive has no
    tree and is treated as missing. Duplicate rows are counted once.
    """
    archives = archives.select(*_FILE_KEY, "content").dropna()
    leaves = map_batches(
        archives, _hash_extents, f"replica string, archive string, {_LEAF_SCHEMA}"
    )
    levels = [store(leaves.distinct(), "leaves").withColumn("level", lit(0))]
    for level in range(1, ROOT_LEVEL + 1):
        levels.append(
            store(_build_parent_nodes(levels[-1], level), "ranges").withColumn(
                "level", lit(level)
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels)


def audit_replica(trees: DataFrame, trusted: str, replica: str) -> DataFrame:
    """Compare ``replica`` with the ``trusted`` replica, returning one row per finding or intact archive.

    The columns are archive, trusted_root, root, finding, offset, length, record_id, target_uri and moved_to.
    A trusted record can be ``altered``, ``unreadable``, ``missing``, or ``moved`` to another offset by corruption
    earlier in the file. Data found only in the replica is ``unexpected``. An archive with no findings is ``intact``.
    """
    trusted_df, replica_df = (
        trees.filter(col("replica") == name).drop("replica")
        for name in (trusted, replica)
    )

    def get_roots(tree: DataFrame, name: str) -> DataFrame:
        return tree.filter(col("level") == ROOT_LEVEL).select(
            "archive", lower(F.hex("digest")).alias(name)
        )

    archives = get_roots(trusted_df, "trusted_root").join(
        get_roots(replica_df, "root"), "archive", "full"
    )
    findings = _classify_mismatches(find_mismatches(trusted_df, replica_df)[-1])
    return archives.join(findings, "archive", "left").fillna("intact", "finding")


def find_mismatches(trusted_df: DataFrame, replica_df: DataFrame) -> list[DataFrame]:
    """Return the mismatched nodes of each level, roots first, as structs ``ours`` (trusted) and ``theirs`` (replica).

    Only the children of mismatched nodes are compared.
    """
    mismatches: list[LookupTable] = []
    for level in range(ROOT_LEVEL, -1, -1):
        sides = []
        for name, tree in (("ours", trusted_df), ("theirs", replica_df)):
            nodes = tree.filter(col("level") == level).select(
                "archive", "node", struct(*_LEAF_COLUMNS).alias(name)
            )
            if mismatches:
                mismatched_parents = mismatches[-1].rows.select(
                    "archive", col("node").alias("parent")
                )
                mismatched_parents = (
                    broadcast(mismatched_parents)
                    if mismatches[-1].is_broadcast
                    else mismatched_parents
                )
                nodes = nodes.withColumn(
                    "parent", shiftright("node", _FAN_OUT_BITS[level])
                )
                nodes = nodes.join(
                    mismatched_parents, ["archive", "parent"], "left_semi"
                ).drop("parent")
            sides.append(nodes)
        pairs = sides[0].join(sides[1], ["archive", "node"], "full")
        mismatches.append(
            LookupTable.store(
                pairs.filter("ours.digest IS DISTINCT FROM theirs.digest"), "node"
            )
        )
    return [table.rows for table in mismatches]


def _build_parent_nodes(nodes: DataFrame, level: int) -> DataFrame:
    children = sort_array(collect_list(struct("node", "digest")))
    child_entries = transform(
        children, lambda child: concat_ws(":", child["node"], F.hex(child["digest"]))
    )
    digest = unhex(sha2(concat_ws(" ", lit(level), child_entries), 256)).alias("digest")
    parents = nodes.groupBy(
        *_FILE_KEY, shiftright("node", _FAN_OUT_BITS[level - 1]).alias("parent")
    ).agg(digest)
    return parents.withColumnRenamed("parent", "node")


def _classify_mismatches(leaves: DataFrame) -> DataFrame:
    """Classify mismatched leaves, joining on digest to detect moved records and then on offset for the rest."""
    copy_no = (
        row_number()
        .over(Window.partitionBy("archive", "digest").orderBy("node"))
        .alias("copy_no")
    )

    def select_side(name: str) -> DataFrame:
        side_df = leaves.filter(col(name).isNotNull()).select(
            "archive", "node", f"{name}.digest", name
        )
        return side_df.select("archive", "digest", copy_no, name)

    paired = select_side("ours").join(
        select_side("theirs"), ["archive", "digest", "copy_no"], "full"
    )
    moved = paired.dropna(subset=["ours", "theirs"]).select("archive", "ours", "theirs")
    trusted_only = paired.filter(isnull("theirs")).select(
        "archive", "ours.node", "ours"
    )
    replica_only = paired.filter(isnull("ours")).select(
        "archive", "theirs.node", "theirs"
    )
    mismatches = moved.unionByName(
        trusted_only.join(replica_only, ["archive", "node"], "full").drop("node")
    )

    is_moved = col("ours.digest") == col("theirs.digest")
    finding = (
        when(isnull("ours"), "unexpected")
        .when(isnull("theirs"), "missing")
        .when(is_moved, "moved")
        .when(col("theirs.is_readable"), "altered")
        .otherwise("unreadable")
    )
    leaf = coalesce("ours", "theirs")
    return mismatches.select(
        "archive",
        finding.alias("finding"),
        leaf["node"].alias("offset"),
        *(leaf[name].alias(name) for name in ("length", "record_id", "target_uri")),
        when(is_moved, col("theirs.node")).alias("moved_to"),
    )


def _hash_extents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for replica, archive, content in zip(*batch.to_pydict().values()):
            leaves = [
                (
                    replica,
                    archive,
                    offset,
                    length,
                    hashlib.sha256(
                        memoryview(content)[offset : offset + length]
                    ).digest(),
                    headers is not None,
                    *map((headers or {}).get, ("warc-record-id", "warc-target-uri")),
                )
                for offset, length, headers in warc.iter_extents(
                    content, archive.endswith(".gz")
                )
            ]
            if leaves:
                yield dict(zip((*_FILE_KEY, *_LEAF_COLUMNS), zip(*leaves)))
