"""Query entry points that run each corpus operator with production settings, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_size, coalesce, col, crc32, lit, sha2

from plaudit.llm import (
    decontamination,
    fertility,
    jaccard_join,
    language_model,
    line_templates,
    packing,
    suffix_dedup,
    toxicity,
    url_filter,
)
from plaudit.llm.subwords import Vocabulary
from plaudit.llm.tables import read_table
from plaudit.sources.tables import create_local_df

FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
LANGUAGE_MODEL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"

# One fold is held out so that each model can be evaluated on unseen documents.
LANGUAGE_MODEL_FOLDS = 5
TOXICITY_FOLDS = 3

# Crawl policy: allow/block rules by host and path, plus a blocklist of advertising, adult, gambling and spam domains.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def is_held_out(n_folds: int) -> Column:
    """Return true where the CRC-32 of doc_id as a string is 1 modulo ``n_folds``, or where doc_id is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 1, lit(True))


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels for the toxicity model, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(TOXICITY_FOLDS))


def tokenizer_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's tokenizer fertility and check it against the accepted range for its language."""
    vocabularies = [Vocabulary.load(name) for name in FERTILITY_VOCABULARIES]
    return fertility.evaluate_documents(
        read_table(spark, data_dir, "documents"), vocabularies
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, replacing each piece's token ids with a checksum."""
    pieces_df = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"), Vocabulary.load(PACKING_VOCABULARY)
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def bloom_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against the crawl policy."""
    rules_df = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    domains_df = create_local_df(spark, zip(BLOCKED_DOMAINS), "domain string")
    return url_filter.evaluate_urls(
        read_table(spark, data_dir, "pages"), rules_df, domains_df
    )


def minhash_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.similarity_classes(read_table(spark, data_dir, "documents"))


def simhash_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs_df, benchmark_df)


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return line_templates.drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and summarise the removed and retained text per document."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        array_size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def attention_lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a self-attention language model on 80% of the documents, and score every document."""
    docs_df = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(LANGUAGE_MODEL_VOCABULARY)
    return language_model.score_documents(
        docs_df, is_held_out(LANGUAGE_MODEL_FOLDS), vocabulary
    )


def string_kernel_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels, and score every document."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = toxicity.score_documents(
        docs_df, toxicity.train(docs_df, toxicity_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        "predicted",
        "worst_word",
    )
