"""Check near-duplicate clusters and neighbor counts against a brute-force all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from plaudit.llm import jaccard_join, queries
from plaudit.llm.components import connected_components
from plaudit.llm.jaccard_join import JoinSettings
from plaudit.llm.minhash import Banding, ShingleSets
from plaudit.sources.tables import create_local_df
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.tables import assert_same_rows, read_rows, to_tuples


def reference_clusters(rows):
    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    shingle_sets = [
        shingles([word.decode() for word in (text or "").lower().encode().split()])
        for _, text, *_ in rows
    ]
    adjacency = [
        {
            i
            for i, b in enumerate(shingle_sets)
            if 9 * len(a & b) >= 4 * (len(a) + len(b))
        }
        for a in shingle_sets
    ]
    for (doc_id, *_), shingle_set, neighbors in zip(rows, shingle_sets, adjacency):
        component = neighbors
        while (
            expanded := set().union(*(adjacency[i] for i in component))
        ) != component:
            component = expanded
        ids = [rows[i][0] for i in component if rows[i][0] is not None]
        yield doc_id, min(ids, default=None), len(neighbors) - 1, shingle_sets.count(
            shingle_set
        ) - 1


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def make_mixed_rows():
    original = generate_text("original", 150)
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, 60)) for doc_id in range(100, 130)),
    ]
    rows += [
        (doc_id, replace_random_words(original, doc_id, doc_id % 5))
        for doc_id in range(200, 260)
    ]
    rows += [
        (300 + step, make_numbered_words(8 * step, 8 * step + 100))
        for step in range(12)
    ]
    # Documents 1 and 2 have a Jaccard similarity of exactly 0.8; documents 3 and 4 fall just below it.
    rows += [(1, make_numbered_words(1000, 1044)), (2, make_numbered_words(1000, 1054))]
    rows += [(3, make_numbered_words(2000, 2044)), (4, make_numbered_words(2000, 2055))]
    return [
        *rows,
        (5, "Word\n"),
        (6, replace_random_words(generate_text("long", 30_000), 6, 50)),
        (None, replace_random_words(original, "x", 1)),
    ]


@pytest.mark.parametrize(
    "settings", [JoinSettings(), JoinSettings(block_sets=9, block_shingles=5_000)]
)
def test_clusters_match_reference_with_single_or_multiple_tiles(spark, settings):
    rows = make_mixed_rows()
    actual = to_tuples(
        jaccard_join.similarity_classes(documents(spark, rows), settings)
    )
    assert_same_rows(actual, reference_clusters(rows))
    assert {
        (2, 1, 1, 0),
        (4, 4, 0, 0),
        (311, 300, 1, 0),
        (9006, 6, 1, 0),
        (9008, 9008, 1, 1),
    } < set(actual)


def test_dense_near_duplicate_cluster_skips_tiling(spark, monkeypatch):
    rows = [
        (doc_id, f"{generate_text('shared', 400)} {doc_id}") for doc_id in range(300)
    ]
    tiled_row_counts = []
    original_with_tiles = jaccard_join._with_tiles

    def with_tiles_spy(*args):
        tiled_df = original_with_tiles(*args)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(jaccard_join, "_with_tiles", with_tiles_spy)
    actual = jaccard_join.similarity_classes(
        documents(spark, rows), JoinSettings(block_sets=20)
    )
    assert_same_rows(actual, [(doc_id, 0, 299, 0) for doc_id in range(300)])
    assert tiled_row_counts == [0]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = make_mixed_rows()
    deduplicated_df = jaccard_join.drop_near_duplicates(
        documents(spark, rows), JoinSettings(block_sets=9)
    )
    expected = {
        row
        for row, (doc_id, cluster_id, *_) in zip(rows, reference_clusters(rows))
        if doc_id == cluster_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert are_input_columns_preserved(deduplicated_df)


def test_sample_corpus_matches_reference(spark, data_dir):
    assert_same_rows(
        queries.minhash_jaccard_join(spark, data_dir),
        reference_clusters(read_rows(data_dir, "documents")),
    )


def test_empty_input(spark):
    assert jaccard_join.similarity_classes(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (1.0, 0.99)]
)
def test_banding_maximizes_rows_per_band_for_target_recall(threshold, recall):
    banding = Banding.for_recall(threshold, recall, 192)
    assert (
        banding.n_bands * banding.n_rows <= 192 and banding.recall(threshold) >= recall
    )
    assert (
        Banding(192 // (banding.n_rows + 1), banding.n_rows + 1).recall(threshold)
        < recall
    )
    with pytest.raises(ValueError, match="can't reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_collision_rate_at_threshold_matches_predicted_recall():
    texts = [
        make_numbered_words(100 * pair, 100 * pair + length)
        for pair in range(3_000)
        for length in (44, 54)
    ]
    banding = Banding.for_recall(0.8, 0.9, 192)
    bands = ShingleSets.of(pa.array(texts), 5).band_hashes(banding)
    assert (bands[::2] == bands[1::2]).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 100) for node in [*range(100, 400), 500]),
    ]
    actual = connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    assert_same_rows(actual, [*expected, (900, 900), (901, 900)])
