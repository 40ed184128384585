"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves
the schema of ``docs``, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from plaudit.llm import decontamination, jaccard_join, line_templates, packing, toxicity
from plaudit.llm.queries import PACKING_VOCABULARY, toxicity_labels
from plaudit.llm.subwords import Vocabulary
from plaudit.llm.tables import read_table
from plaudit.plans.lineage import new_temp_path
from plaudit.session import build_session
from plaudit.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it flags. Null and empty texts are kept."""
    model = toxicity.train(
        read_table(spark, sf_dir, "documents"), toxicity_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines matching recurring templates, drop documents left blank as a result, and update ``n_chars``.

    Each template is kept in its first document. Lines in near duplicates also recur, and would otherwise be removed
    from every copy before the next stage can keep one. Null, empty and duplicate texts pass through to that stage.
    """
    wrapped = docs.select("doc_id", "text", struct("*").alias("original"))
    cleaned = line_templates.drop_template_lines(wrapped, keep_first=True)
    is_unchanged = col("n_lines_dropped") == 0
    document = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("original.n_chars")).otherwise(length("text"))
        document = document.withField("n_chars", n_chars)
    return (
        cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(document.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and blank texts form a single cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    chunks = packing.split_into_pieces(docs, Vocabulary.load(PACKING_VOCABULARY))
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result under ``output_dir`` or a temporary directory."""
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir)
