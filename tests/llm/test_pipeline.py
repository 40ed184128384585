"""Check that each stage drops the expected documents and keeps clean ones. All texts and insults are synthetic."""

from pyspark.sql.functions import length

import corpus_pipeline
from plaudit.llm.tables import SCHEMAS
from plaudit.sources.tables import create_local_df
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.tables import assert_same_rows, to_tuples

BENCHMARK_ITEM = generate_text("item", 14)


def write_corpus(spark, folder, texts, labels, benchmark_items):
    rows_by_table = {
        "documents": [(doc_id, text, None, "test", None) for doc_id, text in texts],
        "labels": labels,
        "benchmark": benchmark_items,
    }
    for name, rows in rows_by_table.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    clean_rows = [
        (doc_id, f"{generate_text(doc_id, 100)}\nPrinted on day {doc_id}")
        for doc_id in range(40)
    ]
    toxic_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} dunkwit {generate_text(-doc_id, 30)} gormclod dunkwit",
        )
        for doc_id in range(100, 125)
    ]
    dedup_rows = [
        (200, "Printed on day 7"),
        (201, generate_text(201, 200, 200)),
        (202, replace_random_words(generate_text(201, 200, 200), 1, 1)),
    ]
    rows = [
        *clean_rows,
        *toxic_rows,
        *dedup_rows,
        (203, f"{generate_text(203, 50)} {BENCHMARK_ITEM}"),
        *make_edge_case_rows(),
    ]
    labels = [
        *((doc_id, 1, 0) for doc_id in range(30)),
        *((doc_id, 1, 1) for doc_id in range(100, 120)),
    ]
    folder = write_corpus(spark, tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])

    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{folder}/{name}")
        dropped_ids_by_stage[name] = set(
            input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .toArrow()["doc_id"]
            .to_pylist()
        )
        assert docs_df.dtypes == input_df.dtypes and are_input_columns_preserved(
            docs_df
        )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)

    assert dropped_ids_by_stage == {
        "toxicity": set(range(100, 125)),
        "line_dedup": {200},
        "near_duplicates": {202, 9002, 9003, 9008, None},
        "decontamination": {203},
    }
    expected = [
        clean_rows[0],
        *((doc_id, generate_text(doc_id, 100)) for doc_id in range(1, 40)),
    ]
    actual = docs_df.filter("doc_id BETWEEN 0 AND 99").select(
        "doc_id", "text", "n_chars"
    )
    assert_same_rows(actual, [(doc_id, text, len(text)) for doc_id, text in expected])
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        to_tuples(docs_df.select("doc_id")),
    )
    assert packed_df.filter(
        "length(ids) != 4 * length OR offset + length > 2048"
    ).isEmpty()


def test_empty_corpus_writes_output_for_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], []), str(tmp_path / "out")
    ).isEmpty()
    assert all(
        (tmp_path / "out" / name / "_SUCCESS").exists()
        for name, _ in corpus_pipeline.STAGES
    )
