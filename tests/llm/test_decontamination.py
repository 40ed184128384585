"""Test SimHash fingerprints and the index against brute-force references, and detection of injected leaks."""

import math
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import arrays_overlap, col, lit, split

from plaudit.llm import decontamination, queries, simhash
from plaudit.plans.limits import MAX_BROADCAST_BYTES
from plaudit.sources.tables import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.tables import assert_same_rows, read_rows, to_tuples

PROMPT = "please answer the following made up question as well as you possibly can and explain it"
BENCHMARK_ITEMS = [
    (1, generate_text("short", 14)),
    (2, generate_text("middle", 45)),
    (3, generate_text("large", 300)),
    (None, generate_text("unnamed", 14)),
]
EDGE_CASE_ITEMS = [(1, generate_text("short", 14)), (7, None), (8, ""), (9, "ba")]


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string").withColumn(
        "words", lit(1)
    )


def embed_passage(seed, passage):
    return f"{generate_text(seed, 1_010)} {passage} {generate_text(-seed, 50)}"


def make_contaminated_rows():
    words = BENCHMARK_ITEMS[1][1].split()
    return [
        (1, BENCHMARK_ITEMS[0][1]),
        (2, embed_passage(2, BENCHMARK_ITEMS[1][1].upper().replace(" ", "!! "))),
        (3, embed_passage(3, " ".join([*words[:20], "changed", *words[21:]]))),
        (4, embed_passage(4, f"{BENCHMARK_ITEMS[2][1]} and {BENCHMARK_ITEMS[0][1]}")),
        (5, embed_passage(5, BENCHMARK_ITEMS[3][1])),
        (5, embed_passage(5, BENCHMARK_ITEMS[3][1])),
        (None, embed_passage(6, BENCHMARK_ITEMS[0][1])),
        (9009, embed_passage(7, " ".join([*words[:20], "inserted", *words[20:]]))),
    ]


def make_clean_rows():
    words = BENCHMARK_ITEMS[1][1].split()
    return [
        *make_edge_case_rows(),
        (20, embed_passage(20, " ".join(words[:34]))),
        (21, embed_passage(21, " ".join(sorted(words)))),
    ]


def test_fingerprints_match_bitwise_majority_of_word_hashes(spark):
    def hash_word(word, next_word):
        word_hash = xxhash.xxh64_intdigest(word, 42)
        return (
            word_hash if len(word) > 3 else xxhash.xxh64_intdigest(next_word, word_hash)
        )

    texts = [generate_text(1, 1_100).split(), ["one"], [], None]
    window_sizes = (1, 5, 13, 33)
    df = create_local_df(spark, enumerate(texts), "number int, words array<string>")
    expected = []
    for doc_id, words in enumerate(texts):
        hashes = np.array([hash_word(*pair) for pair in pairwise(words or [])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        for size in window_sizes:
            majority_bits = (
                2 * bits[i : i + size].sum(axis=0) > size
                for i in range(len(bits) - size + 1)
            )
            expected += [
                (doc_id, i, size, int(np.packbits(m).view("<i8")[0]))
                for i, m in enumerate(majority_bits)
            ]
    assert_same_rows(simhash.window_fingerprints(df, window_sizes), expected)


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    rng = random.Random(radius)
    flips_per_block = (
        counts
        for counts in product(range(radius + 1), repeat=4)
        if sum(counts) == radius
    )
    flipped_bits = (
        [
            16 * block + bit
            for block, n in enumerate(counts)
            for bit in rng.sample(range(16), n)
        ]
        for counts in flips_per_block
    )
    masks = [sum(1 << bit for bit in bits) for bits in flipped_bits]
    originals = np.array([rng.getrandbits(64) for _ in masks], np.uint64)
    pairs = zip(
        originals.view(np.int64).tolist(),
        (originals ^ np.array(masks, np.uint64)).view(np.int64).tolist(),
    )
    df = create_local_df(spark, pairs, "fingerprint bigint, near bigint").withColumn(
        "size", lit(13)
    )
    df = df.withColumn("indexed", simhash.block_keys(radius)).withColumn(
        "fingerprint", col("near")
    )
    assert df.filter(~arrays_overlap("indexed", simhash.block_keys())).isEmpty()


def test_generated_code_stays_below_jit_method_size_limit(spark, data_dir, set_options):
    set_options({"spark.sql.adaptive.enabled": False})
    df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", split("text", " ").alias("words")
    )
    query_execution = simhash.window_fingerprints(
        df, decontamination.WINDOW_SIZES
    )._jdf.queryExecution()
    stages = query_execution.debug().codegenToSeq()
    assert (
        0
        < max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < 8_000
    )
    assert not re.search(
        "Python|Arrow|Exchange", query_execution.executedPlan().toString()
    )


def test_flags_only_contaminated_documents(spark):
    docs_df = documents(spark, [*make_contaminated_rows(), *make_clean_rows()])
    actual = to_tuples(
        decontamination.flag_contaminated(
            docs_df, benchmark(spark, [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS])
        )
    )
    expected_leaks = [
        (1, 1, 1, 1.0, 0),
        (2, 1, 2, 1.0, 1_010),
        (3, 1, 2, 36 / 41, 1_010),
        (4, 2, 1, 1.0, 1_311),
        *[(5, 1, None, 1.0, 1_010)] * 2,
        (None, 1, 1, 1.0, 1_010),
        (9009, 1, 2, 37 / 41, 1_010),
    ]
    expected_clean = [
        (doc_id, False, 0, None, None, None) for doc_id, _ in make_clean_rows()
    ]
    assert_same_rows(
        actual,
        [*((doc_id, True, *leak) for doc_id, *leak in expected_leaks), *expected_clean],
    )


def test_drops_same_rows_when_index_exceeds_broadcast_limit(spark, set_options):
    set_options({MAX_BROADCAST_BYTES.key: 500_000})
    docs_df = documents(spark, [*make_contaminated_rows(), *make_clean_rows()])
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(clean_df.select("doc_id", "text"), make_clean_rows())
    assert are_input_columns_preserved(clean_df)


def test_prompt_shared_by_all_items_is_downweighted(spark):
    items_df = benchmark(
        spark, [(item_id, f"{PROMPT} number {item_id} please") for item_id in range(30)]
    )
    docs_df = documents(
        spark, [(1, f"{PROMPT} number unknown"), (2, f"so {PROMPT} number 4 please")]
    )
    leaks_df = decontamination.find_leaks(
        docs_df, items_df, decontamination.LeakSettings(threshold=0.1)
    )
    prompt_share = 13 * math.log(2) / (13 * math.log(2) + 2 * math.log(31))
    assert prompt_share < 0.8 < 13 / 15
    assert_same_rows(
        leaks_df.filter("item_id = 4"), [(1, 4, prompt_share, 0), (2, 4, 1.0, 1)]
    )


def test_sample_corpus_matches_substring_search(spark, larger_data_dir):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [normalize(text) for _, text in read_rows(larger_data_dir, "benchmark")]
    texts = {
        row[0]: normalize(row[1]) for row in read_rows(larger_data_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.simhash_decontamination(spark, larger_data_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_handles_empty_inputs(spark):
    assert decontamination.flag_contaminated(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS[:1])
    ).isEmpty()
    assert (
        decontamination.drop_contaminated(
            documents(spark, [(1, "a b")]), benchmark(spark, [])
        ).count()
        == 1
    )
