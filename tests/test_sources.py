"""Test that CSV ingestion, deliveries and upserts lose no data, even on interrupted writes. All text is synthetic."""

import csv
import io
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from plaudit.operators.corpus import DeliveredCorpus, assign_row_ids
from plaudit.queries import corpus, corpus_sql
from plaudit.sources import csv_records, deliveries, files
from plaudit.sources.tables import SCHEMAS, create_local_df, read_table, write_table
from plaudit.sources.upserts import UpsertTable, make_sum_combiner
from tests.support.failures import InjectedFailure, inject_failure
from tests.support.odd_tables import START_TIME
from tests.support.tables import assert_same_rows, run_sql, read_rows, to_tuples

CSV_FIELDS = st.lists(
    st.sampled_from([*'a ,;"\\\n\r\t#é\0\ufeff', "\r\n", "null", "\\N", '""']),
    max_size=5,
).map("".join)
CSV_BODIES = st.lists(
    st.sampled_from([*'a,,""\n\n', "\r\n", "b\r "]), min_size=40, max_size=90
).map("".join)


@settings(max_examples=5)
@given(
    st.lists(st.lists(CSV_FIELDS, min_size=1, max_size=3), min_size=150, max_size=150)
)
def test_parse_records_round_trips_stdlib_csv_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["review", "sentiment"], *records])
    parsed_df = deliveries.parse_records(
        create_local_df(
            spark, [(1, buffer.getvalue())], "file_id bigint, csv_text string"
        )
    )
    expected = [
        (1, record[0] or None, record[1] or None)
        for record in records
        if len(record) == 2
    ]
    assert_same_rows(deliveries.filter_well_formed(parsed_df), expected)
    assert deliveries.malformed(parsed_df).count() == len(records) - len(expected)


@settings(max_examples=3)
@given(st.lists(CSV_BODIES, min_size=8, max_size=8))
def test_reading_many_input_splits_matches_whole_file_parsing(
    spark, tmp_path_factory, set_options, bodies
):
    set_options({"spark.sql.files.maxPartitionBytes": 24})
    folder = tmp_path_factory.mktemp("keyless")
    texts = [f"\ufeff\nreview,sentiment\r\n{body}" for body in bodies]
    texts.append(
        'review,sentiment\n"'
        + 'many ""lines""\r\n\n' * 9
        + '",1\nsa"id,0\n"x",1\n"cut\noff'
    )
    for file_id, text in enumerate(texts):
        (folder / f"{file_id}.csv").write_bytes(text.encode())
    expected_df = deliveries.parse_records(
        create_local_df(spark, enumerate(texts), "file_id bigint, csv_text string")
    )
    actual_df = deliveries.validate_records(
        csv_records.read_records(spark, str(folder))
    )
    assert_same_rows(
        actual_df.drop("file", "record"),
        to_tuples(expected_df.drop("file_id", "record")),
    )


def test_large_field_is_parsed_without_truncation(spark):
    review = 'a "b",\n' * 100_000
    csv_text = 'review,sentiment\n"' + review.replace('"', '""') + '",1'
    parsed_df = deliveries.parse_records(
        create_local_df(spark, [(1, csv_text)], "file_id bigint, csv_text string")
    )
    assert_same_rows(deliveries.filter_well_formed(parsed_df), [(1, review, "1")])


def test_malformed_records_are_quarantined_with_file_id(spark, odd_dir, tmp_path):
    corpus.read_raw_csv(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).filter("file_id in (3, 4)"),
        [
            (3, 3, "alone", "wrong number of fields"),
            (3, 4, "a,b,c", "wrong number of fields"),
            (3, 5, " ", "wrong number of fields"),
            (3, 6, '"cut off, here\nbad,negative\n', "broken quoting"),
            (4, 1, 'sa"id,1', "broken quoting"),
            (4, 2, '"closed"late,1', "broken quoting"),
        ],
    )


def test_row_ids_are_unique_and_duplicates_are_numbered(spark, any_dir):
    rows = to_tuples(corpus.assign_row_ids(spark, any_dir))
    record_counts = Counter(
        row[1:] for row in to_tuples(run_sql(any_dir, corpus_sql.WELL_FORMED_RECORDS))
    )
    assert len({row[0] for row in rows}) == len(rows)
    assert_same_rows(
        [row[1:] for row in rows],
        [(*record, n + 1) for record, k in record_counts.items() for n in range(k)],
    )


def test_row_ids_stay_stable_and_partitions_balanced_with_many_new_duplicates(spark):
    schema = "review string, sentiment string"
    records = [("a", None), (None, "a"), ("a", None), (None, None)]
    rows_before = to_tuples(assign_row_ids(create_local_df(spark, records, schema)))
    after_df = assign_row_ids(
        create_local_df(spark, [("a", None)] * 1003 + records[::-1], schema),
        copies_per_task=10,
    )
    assert set(rows_before) < set(to_tuples(after_df))
    assert sorted(
        n for (n,) in to_tuples(after_df.filter("review = 'a'").select("occurrence"))
    ) == list(range(1, 1006))
    assert (
        max(n for _, n in to_tuples(after_df.groupBy(spark_partition_id()).count()))
        < 500
    )


def test_row_id_collisions_are_logged_and_resolved_deterministically(spark, caplog):
    schema = "review string, sentiment string"
    records = [(f"review {n}", "1") for n in range(200)]
    rows = to_tuples(
        assign_row_ids(create_local_df(spark, records, schema), id_bits=11)
    )
    assert "clash on the id" in caplog.text
    assert len({row[0] for row in rows}) == len(rows) == len(records)
    assert_same_rows(
        assign_row_ids(
            create_local_df(spark, records[::-1], schema).repartition(7), id_bits=11
        ),
        rows,
    )


def test_merge_replaces_and_cleans_up_superseded_loads(spark, tmp_path):
    store = DeliveredCorpus(spark, str(tmp_path))
    file_ids = iter(range(100))
    for names in ("abcd", *["abc"] * 4):
        batch = [
            (n, name, f"review,sentiment\n{name}{n},1", START_TIME)
            for name, n in zip(names, file_ids)
        ]
        store.merge(create_local_df(spark, batch, SCHEMAS["review_files"]))
    assert_same_rows(store.read().select("review"), zip(["a13", "b14", "c15", "d3"]))
    reviews_on_disk = {
        review
        for (review,) in to_tuples(
            spark.read.parquet(f"{tmp_path}/records").select("review")
        )
    }
    assert len(reviews_on_disk) <= 11 and not {"a0", "a4"} & reviews_on_disk


def test_merge_is_order_independent_idempotent_and_atomic(spark, odd_dir, tmp_path):
    deliveries_df = read_table(spark, odd_dir, "review_files")
    store = DeliveredCorpus(spark, str(tmp_path))
    file_ids = [row[0] for row in read_rows(odd_dir, "review_files")]
    random.Random(2).shuffle(file_ids)
    first, second, third = (
        deliveries_df.filter(col("file_id").isin(file_ids[start::3]))
        for start in range(3)
    )
    assert store.read().isEmpty()

    store.merge(first)
    rows_before = to_tuples(store.read())
    with inject_failure(UpsertTable, "upsert"), pytest.raises(InjectedFailure):
        store.merge(second)
    assert_same_rows(store.read(), rows_before)
    for batch in (second, third, second, first):
        store.merge(batch)

    assert_same_rows(
        store.read(), to_tuples(run_sql(odd_dir, corpus_sql.CURRENT_RECORDS))
    )


def make_totals_table(spark, folder):
    return UpsertTable(
        spark, str(folder), "key int, n bigint", ["key"], make_sum_combiner("key")
    )


def make_unit_counts_df(spark, keys):
    return create_local_df(spark, [(key, 1) for key in keys], "key int, n bigint")


@pytest.mark.parametrize("is_recorded", [False, True])
def test_interrupted_upsert_is_applied_exactly_once_on_replay(
    spark, tmp_path, is_recorded
):
    table = make_totals_table(spark, tmp_path)
    table.upsert(make_unit_counts_df(spark, [1, 2, None]), batch_id=0)
    with inject_failure(files, "write_state", let_finish=is_recorded), pytest.raises(
        InjectedFailure
    ):
        table.upsert(make_unit_counts_df(spark, [2, 3, None]), batch_id=1)
    for _ in range(2):
        table.upsert(make_unit_counts_df(spark, [2, 3, None]), batch_id=1)
    table.upsert(make_unit_counts_df(spark, []), batch_id=2)
    assert_same_rows(table.read(), [(1, 1), (2, 2), (3, 1), (None, 2)])


def test_upsert_writes_only_batch_rows_and_compacts_small_parts(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    table.upsert(spark.range(200_000).selectExpr("int(id) AS key", "1L AS n"))
    base_files = set(tmp_path.rglob("*.parquet"))
    table.upsert(make_unit_counts_df(spark, range(0, 200_000, 2_000)))
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("*.parquet")) - base_files)
        ).count()
        == 100
    )

    for _ in range(17):
        table.upsert(make_unit_counts_df(spark, range(0, 200_000, 2_000)))
    assert (
        base_files < set(tmp_path.rglob("*.parquet"))
        and len(list(tmp_path.glob("parts/part=*"))) <= 10
    )
    assert_same_rows(table.read().groupBy("n").count(), [(1, 199_900), (19, 100)])


def test_write_table_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / "theirs"))
    assert (tmp_path / "theirs" / "notes.txt").exists()
    assert [
        write_table(spark.range(n), str(tmp_path / "ours")).count() for n in (3, 2)
    ] == [3, 2]


def test_read_state_recovers_from_partial_write(spark, tmp_path):
    files.write_json(spark, str(tmp_path / "state.json.spare"), {"n": 1})
    (tmp_path / "state.json").write_text('{"n"')
    assert files.read_state(spark, str(tmp_path / "state.json")) == {"n": 1}
