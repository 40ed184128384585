"""Self-join a corpus on the Jaccard similarity of word n-gram (shingle) sets, using MinHash LSH banding.

1. Documents are deduplicated by shingle set, so exact duplicates add no further cost.
2. Band hashes are shuffled, and each bucket with several sets uses its smallest node id as its leader.
3. A text is shuffled once per distinct leader rather than once per band. Each candidate pair is verified
   exactly once, on its full shingle sets, under the leader of the first band that the pair shares.
4. The sets that share a leader form a group. Each group is split into blocks, and each pair of blocks is a
   tile processed by one task. Tiles return link counts and a spanning forest instead of the matching pairs.
5. A hot group (one that spans several blocks) is first compared with its most central set. Sets that are
   similar enough to that centre form a core, whose internal pairs need no tiles. The cost of a very large
   group of near-duplicates is therefore linear in its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    map_values,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from plaudit.llm.batches import Columns, map_groups, map_texts
from plaudit.llm.components import connected_components
from plaudit.llm.minhash import Banding, ShingleSets
from plaudit.llm.tables import (
    KEY,
    KEY_SCHEMA,
    join_on_row_key,
    doc_id,
    with_row_key,
    row_key,
    sanitized_text,
)
from plaudit.plans.lineage import store
from plaudit.plans.lookup import LookupTable
from plaudit.sources.tables import create_local_df

_LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"
_HOT_BUCKET_SCHEMA = "node bigint, n_rows bigint, home bigint, is_near boolean"


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    A pair with similarity ``threshold`` is found with probability ``recall``; more similar pairs are found
    with higher probability. ``block_sets`` and ``block_shingles`` are approximate limits on the number of
    sets and shingles per block. Neither limit causes links to be missed.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_sets: int = 1024
    block_shingles: int = 500_000

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def similarity_classes(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return doc_id, class_id, n_links and n_copies for each input row.

    Two rows are linked if their similarity is at least the threshold. ``class_id`` is the smallest doc_id
    in the row's connected component, ``n_links`` counts the other rows directly linked to it, and ``n_copies``
    counts those with an identical n-gram set. Duplicate rows count as copies. Texts shorter than one n-gram
    are linked if their words are equal, so null and blank texts form a single class. ``class_id`` is null
    if every doc_id in the class is null. Other columns are dropped.
    """
    # Jaccard distance is a metric, so all sets within half the maximum distance of a centre are pairwise linked.
    signatures, classes = _assign_classes(
        documents, settings, core_similarity=(1 + settings.threshold) / 2 + 1e-9
    )
    joined = classes.join(signatures.select("digest", "doc_id"), "left")
    class_id = coalesce("first.doc_id", "doc_id").alias("class_id")
    return joined.select(
        "doc_id",
        class_id,
        *(coalesce(name, lit(0)).alias(name) for name in ("n_links", "n_copies")),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row with the smallest doc_id from each similarity class, preserving all columns."""
    # Sets linked to the same centre belong to the same class, even if they are not linked to each other.
    signatures, classes = _assign_classes(
        documents, settings, core_similarity=settings.threshold
    )
    members = classes.join(signatures.select("digest", *KEY))
    is_first = (col("row_id") == col("first.row_id")) & (
        col("row_version") == col("first.row_version")
    )
    flagged = join_on_row_key(
        with_row_key(documents),
        members.select(*KEY, is_first.alias("is_first")).distinct(),
        "left",
    )
    deduplicated = flagged.filter(isnull("is_first")).union(
        flagged.filter("is_first").dropDuplicates(KEY)
    )
    return deduplicated.select("document.*")


def _assign_classes(
    documents: DataFrame, settings: JoinSettings, core_similarity: float
) -> tuple[DataFrame, LookupTable]:
    """Return per-row signatures and a lookup from each linked digest to its class's first row, n_links and n_copies."""
    texts = documents.select(*row_key(), doc_id(), sanitized_text())
    schema = f"{KEY_SCHEMA}, doc_id bigint, digest binary, n_shingles bigint, bands array<bigint>"
    signatures = store(
        map_texts(texts, partial(_compute_signatures, settings=settings), schema),
        "signatures",
    )

    representative = F.min(
        struct(struct(*KEY, "doc_id").alias("first"), "n_shingles", "bands")
    ).alias("set")
    shingle_sets = signatures.groupBy("digest").agg(
        representative, count("*").alias("n_rows")
    )
    shingle_sets = store(
        shingle_sets.select(
            monotonically_increasing_id().alias("node"), "digest", "n_rows", "set.*"
        ),
        "sets",
    )

    bucket_members = _find_bucket_members(shingle_sets, settings.banding.n_bands)
    hot_bucket_sets = _find_hot_bucket_sets(
        texts, bucket_members, settings, core_similarity
    )
    tiled = _join_texts(_with_tiles(bucket_members, hot_bucket_sets, settings), texts)
    tiled = tiled.select("node", "n_rows", "leaders", "core", "text", inline("tiles"))
    verified = map_groups(
        tiled,
        ["leader", "low", "high"],
        partial(_verify_candidates, settings=settings),
        _LINKS_SCHEMA,
    )
    links = store(
        verified.union(_links_within_cores(hot_bucket_sets.filter("is_near"))), "links"
    )

    linked_nodes = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = linked_nodes.join(
        connected_components(links.select("node", "root")), "node"
    )
    members = shingle_sets.join(linked_nodes, "node", "left").filter(
        (col("n_rows") > 1) | col("n_links").isNotNull()
    )
    members = members.select(
        "digest",
        "first",
        coalesce("component", "node").alias("component"),
        (coalesce("n_links", lit(0)) + col("n_rows") - 1).alias("n_links"),
        (col("n_rows") - 1).alias("n_copies"),
    )
    members = store(members, "members")
    first_rows = LookupTable.store(
        members.groupBy("component").agg(F.min("first").alias("first")), "component"
    )
    return signatures, LookupTable.store(
        first_rows.join(members.drop("first")).drop("component"), "digest"
    )


def _find_bucket_members(shingle_sets: DataFrame, n_bands: int) -> DataFrame:
    """Return the sets that share an LSH bucket with another set.

    ``leaders`` holds the leader for each band, which is the set itself in a singleton bucket. ``shared`` holds
    the distinct leaders of the set's non-singleton buckets.
    """
    band_entries = shingle_sets.select(
        "node", posexplode("bands").alias("band", "bucket")
    )
    buckets = band_entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    collisions = LookupTable.store(
        buckets.filter("size > 1").drop("size"), "bucket"
    ).join(band_entries)
    leader_by_band = map_from_entries(collect_list(struct("band", "leader"))).alias(
        "by_band"
    )
    members = collisions.groupBy("node").agg(leader_by_band)
    members = members.join(
        shingle_sets.select("node", "n_rows", "n_shingles", "first.*"), "node"
    )

    bands = sequence(lit(0), lit(n_bands - 1))
    leaders = transform(
        bands, lambda band: coalesce(try_element_at("by_band", band), col("node"))
    )
    members = members.withColumns(
        {"leaders": leaders, "shared": array_distinct(map_values("by_band"))}
    )
    return store(members.drop("by_band", "doc_id"), "followers")


def _find_hot_bucket_sets(
    texts: DataFrame, followers: DataFrame, settings: JoinSettings, similarity: float
) -> DataFrame:
    """Return the sets that belong to a hot group, meaning one that spans several blocks.

    ``home`` is the smallest leader among the set's hot groups, and ``is_near`` is true if the set reaches
    ``similarity`` with that home's centre. The centre is the home's set with the most bands in hot groups.
    """
    by_leader = followers.withColumn("leader", explode("shared")).groupBy("leader")
    hot_leaders = LookupTable.store(
        by_leader.agg(_n_blocks(lit(True), settings).alias("n")).filter("n > 1"),
        "leader",
    )
    if not hot_leaders.n_rows:
        return create_local_df(texts.sparkSession, [], _HOT_BUCKET_SCHEMA)

    hot_bands = hot_leaders.join(
        followers.withColumn("leader", explode("leaders"))
    ).groupBy(*KEY, "node", "n_rows")
    home_aggs = F.min("leader").alias("home"), min_by("n", "leader").alias("n")
    members = store(hot_bands.agg(*home_aggs, count("*").alias("n_bands")), "crowds")
    centres = members.groupBy("home").agg(
        max_by("node", struct("n_bands", "node")).alias("centre")
    )
    all_blocks = sequence(lit(0), col("n") - 1)
    assigned_block = array(pmod(F.hash("node"), "n"))
    block = explode(
        when(col("node") == col("centre"), all_blocks).otherwise(assigned_block)
    )
    blocks = _join_texts(
        LookupTable.store(centres, "home").join(members), texts
    ).withColumn("block", block)
    compare = partial(
        _compare_with_centre, n_words=settings.n_words, similarity=similarity
    )
    return store(
        map_groups(blocks, ["home", "block"], compare, _HOT_BUCKET_SCHEMA).distinct(),
        "cores",
    )


def _with_tiles(
    followers: DataFrame, crowded: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add each set's ``core`` id and the ``tiles`` it is assigned to. A set outside any core gets a unique core id.

    Within a leader's group, sets in the core of that leader's home are assigned negative block ids.
    Two negative blocks are never paired.
    """
    core_id = when(col("is_near"), col("home")).otherwise(-1 - col("node"))
    followers = followers.join(crowded.drop("n_rows"), "node", "left").withColumn(
        "core", core_id
    )
    leader_homes = LookupTable.store(
        crowded.select(col("node").alias("leader"), "home"), "leader"
    )
    memberships = leader_homes.join(
        followers.select(
            "node", "n_shingles", "core", explode("shared").alias("leader")
        ),
        "left",
    )

    is_in_core = col("core").eqNullSafe(col("home"))
    block_counts = _n_blocks(is_in_core, settings).alias("n_inner"), _n_blocks(
        ~is_in_core, settings
    ).alias("n_outer")
    block_counts = (
        memberships.groupBy("leader")
        .agg(*block_counts)
        .filter("n_inner > 0 OR n_outer > 1")
    )
    memberships = (
        LookupTable.store(block_counts, "leader")
        .join(memberships, "left")
        .fillna({"n_inner": 0, "n_outer": 1})
    )

    def build_tile(other_block: Column) -> Column:
        low = least(block, other_block).alias("low")
        high = greatest(block, other_block).alias("high")
        return struct("leader", low, high, block.alias("block"))

    block = when(is_in_core, -1 - pmod(F.hash("node"), "n_inner")).otherwise(
        pmod(F.hash("node"), "n_outer")
    )
    paired_blocks = sequence(
        when(is_in_core, 0).otherwise(-col("n_inner")), col("n_outer") - 1
    )
    tiles = flatten(collect_list(transform(paired_blocks, build_tile))).alias("tiles")
    tiles = memberships.filter("n_outer > 0").groupBy("node").agg(tiles)
    return followers.join(tiles, "node").select(
        *KEY, "node", "n_rows", "leaders", "core", "tiles"
    )


def _n_blocks(condition: Column, settings: JoinSettings) -> Column:
    n_sets = count_if(condition)
    n_shingles = F.sum(when(condition, col("n_shingles")))
    blocks_needed = greatest(
        n_sets / settings.block_sets, n_shingles / settings.block_shingles
    )
    return least(ceil(blocks_needed), n_sets).cast("int")


def _join_texts(shingle_sets: DataFrame, texts: DataFrame) -> DataFrame:
    return join_on_row_key(texts.drop("doc_id"), shingle_sets, "inner").dropDuplicates(
        ["node"]
    )


def _links_within_cores(members: DataFrame) -> DataFrame:
    cores = members.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("n_rows").alias("n_core_rows")
    )
    links = LookupTable.store(cores, "home").join(members)
    return links.select(
        "node", "root", (col("n_core_rows") - col("n_rows")).alias("n_links")
    ).filter("n_links > 0")


def _compute_signatures(chunk: pa.RecordBatch, settings: JoinSettings) -> Columns:
    shingle_sets = ShingleSets.of(chunk["text"], settings.n_words)
    bands = shingle_sets.band_hashes(settings.banding)
    return {
        **{name: chunk[name] for name in (*KEY, "doc_id")},
        "digest": shingle_sets.digests(),
        "n_shingles": shingle_sets.sizes,
        "bands": pa.FixedSizeListArray.from_arrays(bands.ravel(), bands.shape[1]),
    }


def _compare_with_centre(block: pa.Table, n_words: int, similarity: float) -> Columns:
    centre_idx = np.flatnonzero(
        block["node"].to_numpy() == block["centre"].to_numpy()
    ).repeat(len(block))
    similarities = ShingleSets.of(block["text"].combine_chunks(), n_words).similarities(
        np.arange(len(block)), centre_idx
    )
    return {
        **{name: block[name] for name in ("node", "n_rows", "home")},
        "is_near": similarities >= similarity,
    }


def _verify_candidates(tile: pa.Table, settings: JoinSettings) -> Columns:
    nodes, n_rows, blocks, cores = (
        tile[name].to_numpy() for name in ("node", "n_rows", "block", "core")
    )
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    low_idx = np.flatnonzero(blocks == low)
    high_idx = np.flatnonzero(blocks == high)

    is_pending = ((low_idx[:, None] < high_idx) | (low != high)) & (
        cores[low_idx, None] != cores[high_idx]
    )
    is_candidate = np.zeros_like(is_pending)
    for band_leaders in (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
    ):
        is_first_collision = is_pending & (
            band_leaders[low_idx, None] == band_leaders[high_idx]
        )
        is_candidate |= is_first_collision & (band_leaders[high_idx] == leader)
        is_pending ^= is_first_collision
        if not is_pending.any():
            break
    left, right = np.nonzero(is_candidate)
    left, right = low_idx[left], high_idx[right]

    shingle_sets = ShingleSets.of(tile["text"].combine_chunks(), settings.n_words)
    is_link = shingle_sets.similarities(left, right) >= settings.threshold
    src = np.concatenate([left[is_link], right[is_link]])
    dst = np.concatenate([right[is_link], left[is_link]])

    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    n_links = np.bincount(src, n_rows[dst], len(tile)).astype(np.int64)
    return {
        "node": nodes[n_links > 0],
        "root": min_nodes[roots][n_links > 0],
        "n_links": n_links[n_links > 0],
    }
