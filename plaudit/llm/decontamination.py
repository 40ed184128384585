"""Find benchmark items inside training documents, using only built-in Spark functions.

Every item-length window of a document gets a SimHash fingerprint. A multi-index over the items'
fingerprints returns all windows within a Hamming radius, and each candidate is then verified
against the actual words. Case and punctuation are ignored throughout.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_size,
    bit_count,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    log1p,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from plaudit.llm.batches import repartition_small_input
from plaudit.llm.simhash import block_keys, index_contains, window_fingerprints
from plaudit.llm.tables import KEY, join_on_row_key, doc_id, with_row_key, row_key
from plaudit.plans.limits import MAX_BROADCAST_BYTES
from plaudit.plans.lineage import store
from plaudit.plans.lookup import LookupTable

# Each item uses the largest size below its word count, and all its windows of that size are indexed.
WINDOW_SIZES = (1, 3, 5, 7, 9, 11, 13, 17, 21, 27, 33, 41, 51, 63)


@dataclass(frozen=True)
class LeakSettings:
    """Matching thresholds for leak detection.

    A candidate within ``radius`` bits is a leak if it contains at least ``threshold`` of the item's shingle weight.
    Shingles common to many items weigh less, so a shared prompt is not mistaken for a leaked question.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 9


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return doc_id, item_id, similarity and start_word (0-based) of the best match per document and leaked item.

    Ties go to the earliest position. Duplicate rows in either table are reported once, and null ids are
    passed through. Items that are null or shorter than one shingle never match, nor do null or empty
    documents.
    """
    return _match_items(documents, benchmark, settings).drop(*KEY)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return doc_id, contaminated, n_items and the best match (or nulls) per row. Ties go to the lowest item_id."""
    best = min_by(
        struct("item_id", "similarity", "start_word"),
        struct(-col("similarity"), "item_id"),
    )
    leaks = _match_items(documents, benchmark, settings).groupBy(KEY)
    df = documents.select(*row_key(), doc_id())
    df = join_on_row_key(
        df, leaks.agg(count("*").alias("n_items"), best.alias("closest")), "left"
    ).fillna(0, "n_items")
    return df.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "closest.*"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows that contain no benchmark item, keeping all their columns."""
    contaminated_keys = _match_items(documents, benchmark, settings).select(KEY)
    return join_on_row_key(
        with_row_key(documents), contaminated_keys, "left_anti"
    ).select("document.*")


def _match_items(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    items = _build_weighted_items(benchmark, settings.shingle_words)
    texts = repartition_small_input(documents.select(*row_key(), doc_id(), "text"))
    candidates = _find_candidate_positions(
        texts.select(*KEY, _words()), items, settings.radius
    ).distinct()
    candidates = candidates.groupBy(KEY).agg(
        collect_list(struct("item", "start_word", "n_words")).alias("places")
    )

    # Pad the passage, since words inserted into a leaked item lengthen it and shift its candidate position.
    padding = (col("n_words") / 10).cast("int") + 2
    passage_start = greatest(col("start_word") - padding, lit(0))
    passage = F.slice(
        "words",
        passage_start + 1,
        col("start_word") + col("n_words") + padding - passage_start,
    )
    passages = (
        join_on_row_key(texts, candidates, "inner")
        .select("*", _words())
        .select("*", inline("places"))
    )
    passages = passages.select(
        *KEY, "doc_id", "item", passage_start.alias("first"), passage.alias("words")
    )
    passages = items.join(
        passages.withColumn("found", _shingles(settings.shingle_words)).drop("words")
    )

    def sum_weights(shingles: Column | str) -> Column:
        return aggregate(
            shingles, lit(0.0), lambda acc, shingle: acc + shingle["weight"]
        )

    shared_shingles = F.filter(
        "shingles", lambda shingle: array_contains("found", shingle["text"])
    )
    start_word = col("first") + array_position("found", get("shared", 0)["text"]) - 1
    scored = passages.withColumn("shared", shared_shingles).withColumns(
        {
            "similarity": F.round(sum_weights("shared") / sum_weights("shingles"), 9),
            "start_word": start_word,
        }
    )
    best = min_by(
        struct("similarity", "start_word"), struct(-col("similarity"), "start_word")
    )
    matches = scored.groupBy(*KEY, "doc_id", "item_id").agg(best.alias("best"))
    return matches.select(*KEY, "doc_id", "item_id", "best.*").filter(
        col("similarity") >= settings.threshold
    )


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> LookupTable:
    """Build a lookup of each item's words, window size and distinct shingles, weighted by inverse item frequency."""
    items = (
        benchmark.select("item_id", _words())
        .filter(array_size("words") >= shingle_words)
        .distinct()
    )
    items = LookupTable.store(
        items.withColumn("item", monotonically_increasing_id()), "item"
    )
    item_shingles = items.rows.select(
        "item", explode(array_distinct(_shingles(shingle_words))).alias("text")
    )
    weights = item_shingles.groupBy("text").agg(
        log1p(items.n_rows / count("*")).alias("weight")
    )

    ranked = items.rows.select(
        "item",
        posexplode(array_distinct(_shingles(shingle_words))).alias("rank", "text"),
    )
    shingles = sort_array(collect_list(struct("rank", "text", "weight"))).alias(
        "shingles"
    )
    weighted = items.rows.join(
        ranked.join(weights, "text").groupBy("item").agg(shingles), "item"
    )
    window_size = array_max(
        F.filter(lit(list(WINDOW_SIZES)), lambda size: size < array_size("words"))
    )
    return LookupTable.store(
        weighted.withColumn("item_size", window_size),
        "item",
        sizes=collect_set("item_size"),
    )


def _find_candidate_positions(
    texts: DataFrame, items: LookupTable, radius: int
) -> DataFrame:
    """Return the implied item start position for each document window within ``radius`` bits of an item window.

    The index is broadcast. If it exceeds the broadcast limit, it is sharded and the corpus is scanned once per shard.
    """
    sizes = sorted(items.totals["sizes"]) or WINDOW_SIZES[:1]
    item_df = items.rows.select(
        "item", "item_size", array_size("words").alias("n_words"), "words"
    )
    item_df = window_fingerprints(item_df, sizes).filter(
        col("size") == col("item_size")
    )
    keys = explode(block_keys(radius)).alias("key")
    index = item_df.select(
        keys,
        "item",
        "n_words",
        col("start").alias("offset"),
        col("fingerprint").alias("wanted"),
    )
    index = LookupTable.store(index, "key")
    n_shards = max(
        1, math.ceil(index.n_bytes / MAX_BROADCAST_BYTES.of(texts.sparkSession))
    )

    probes = window_fingerprints(texts, sizes).withColumn("key", explode(block_keys()))
    in_radius = bit_count(col("fingerprint").bitwiseXOR(col("wanted"))) <= radius
    candidate_columns = (
        *KEY,
        "item",
        (col("start") - col("offset")).alias("start_word"),
        "n_words",
    )

    def search_shard(shard: DataFrame) -> DataFrame:
        matches = (
            probes.filter(index_contains(col("key"), shard))
            .join(broadcast(shard), "key")
            .filter(in_radius)
        )
        return store(matches.select(*candidate_columns), "places")

    shards = (
        index.rows.filter(pmod(F.hash("*"), lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    )
    return reduce(DataFrame.union, map(search_shard, shards))


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _shingles(n_words: int) -> Column:
    n_shingles = array_size("words") - n_words + 1
    starts = when(n_shingles > 0, sequence(lit(1), n_shingles))
    return transform(
        starts, lambda start: array_join(F.slice("words", start, n_words), " ")
    )
