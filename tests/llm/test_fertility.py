"""Test fertility metrics against the reference tokenizers, and acceptance bands on synthetic low-quality text."""

import math
import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import avg, col, lit, unhex

from plaudit.llm import fertility, queries, queries_sql
from plaudit.llm.subwords import Vocabulary
from plaudit.sources.tables import create_local_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.tables import assert_same_rows, run_sql, to_tuples

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LATIN_TO_GREEK = str.maketrans("abdefghiklmnoprstuvwz", "αβδεφγηικλμνοπρστυθωζ")


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.load(name) for name in queries.FERTILITY_VOCABULARIES]


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_and_measures_match_reference_on_edge_cases(spark, vocabularies):
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )

    def reference_measures(text):
        words = re.findall(WORD_PATTERN, text)
        if not (ids := tokenizer.encode(" ".join(words))):
            return None, None, None
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        entropy_normalizer = math.log2(min(max(len(ids), 2), 256))
        return (
            len("".join(words)) / len(ids),
            sum(tokenizer.is_byte(ids)) / len(ids),
            entropy / entropy_normalizer,
        )

    half_repeated = " ".join([*map(str, range(25)), *["a"] * 25])
    rows = [
        *make_edge_case_rows(),
        (1, "a b c a b c d\n#x|\n\n \n#x|\n \n#x|\r"),
        (2, half_repeated),
        (3, half_repeated + " a"),
    ]
    result_df = fertility.evaluate_documents(documents(spark, rows), vocabularies)

    measure_cols = (f"piece_bpe_32k_{name}" for name in fertility.MEASURES)
    expected = [
        (doc_id, *reference_counts(text or ""), *reference_measures(text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", *fertility.COUNTS, "base_failed", *measure_cols),
        expected,
    )
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_bands_are_computed_per_language_and_script(spark, vocabularies):
    clean_docs = [("xx", generate_text(seed, 200)) for seed in range(40)]
    clean_docs += [
        (lang, generate_text(seed, 200).translate(LATIN_TO_GREEK))
        for seed in range(20)
        for lang in ("xx", None)
    ]
    text = generate_text("junk", 200)
    junk_texts = [
        text.replace(" ", "#%& "),
        text.replace("a", "\ua9c5\ua9c4"),
        " ".join(map(str, range(200))),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*clean_docs, *(("xx", text) for text in junk_texts)]
        )
    ]

    result_df = fertility.evaluate_documents(
        create_local_df(spark, rows, "doc_id int, lang string, text string"),
        vocabularies,
    )

    assert_same_rows(
        result_df.select("doc_id", "kept"),
        [(doc_id, doc_id < len(clean_docs)) for doc_id in range(len(rows))],
    )
    mean_by_script = dict(
        to_tuples(
            result_df.filter("kept")
            .groupBy("script")
            .agg(avg("piece_bpe_32k_chars_per_token"))
        )
    )
    assert mean_by_script["greek"] < 0.7 * mean_by_script["latin"]
    assert (
        "piece_bpe_32k_fallback_share"
        in result_df.filter(col("doc_id") == len(clean_docs) + 1).first().outside
    )


def test_sample_corpus_matches_sql_counts_and_quality_labels(spark, larger_data_dir):
    result_df = queries.tokenizer_fertility(spark, larger_data_dir)
    counts_df = result_df.select("doc_id", *fertility.COUNTS, "base_failed")
    assert_same_rows(
        counts_df, to_tuples(run_sql(larger_data_dir, queries_sql.BASE_QUALITY_COUNTS))
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{larger_data_dir}/labels.parquet"), "doc_id"
    )
    retention_rate = dict(
        to_tuples(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rate[1] > 0.97 and retention_rate[0] < 0.4


def test_handles_empty_input(spark, vocabularies):
    assert fertility.evaluate_documents(documents(spark, []), vocabularies).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, vocabularies):
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF2062")).cast("string").alias("text")
    )
    assert to_tuples(
        fertility.measure(invalid_df, vocabularies).select("n_words", "word_chars")
    ) == [(2, 3)]
