"""Test that the plan helpers match standard joins and windows and produce scalable physical plans."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    lag,
    lead,
    spark_partition_id,
    when,
)

from plaudit.operators.metrics import roc_auc, roc_curve
from plaudit.plans.limits import MAX_BROADCAST_BYTES, MAX_INLINE_ENTRIES
from plaudit.plans.lineage import checkpoint, new_scratch_path, get_checkpoint_dir
from plaudit.plans.lookup import ArrayLookup, LookupTable
from plaudit.plans.ordering import (
    SLICE_COLUMN,
    OrderedGroups,
    unbounded_frame,
    add_row_index,
)
from plaudit.plans.selection import find_values_at_ranks
from plaudit.queries import cleaning, corpus, evaluation, features, scoring, words
from plaudit.sources.tables import create_local_df
from tests.support.tables import assert_same_rows, to_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_join_spreads_skewed_keys_across_partitions(
    spark, set_options, how
):
    set_options({MAX_BROADCAST_BYTES.key: 1000})
    id_col = col("id")
    key = (
        when(id_col % 3 == 0, 7)
        .when(id_col % 6 == 1, -1)
        .when(id_col % 6 != 2, id_col % 2000)
    )
    df = spark.range(12_000, numPartitions=4).withColumn("key", key)
    lookup_df = spark.range(1500).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )

    joined_df = LookupTable.store(lookup_df, "key").join(df, how)

    assert_same_rows(joined_df, to_tuples(df.join(lookup_df, "key", how)))
    tasks_per_key = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(count_distinct("task"))
    )
    assert {key for key, n_tasks in to_tuples(tasks_per_key) if n_tasks > 1} == (
        {7} if how == "inner" else {7, -1, None}
    )


def test_array_lookup_with_oversized_entry_is_joined_not_inlined(spark):
    lookup_df = create_local_df(
        spark, [("a", "x" * 5000), ("b", "y")], "key string, value string"
    )
    df = create_local_df(
        spark,
        [(["b", "c", None, "a", "b"],), (["c"],), (["c"],), ([],), (None,)],
        "keys array<string>",
    )
    lookup = ArrayLookup(lookup_df)
    assert lookup.inlined is None
    result_df = lookup.look_up(df, col("keys"), "values")
    assert result_df.columns == ["keys", "values"]
    assert_same_rows(
        result_df.select("values"),
        zip([["y", None, None, "x" * 5000, "y"], [None], [None], [], None]),
    )


@pytest.mark.parametrize("broadcast_bytes", [200, 100_000])
def test_large_array_lookup_joins_only_infrequent_keys(
    spark, set_options, monkeypatch, broadcast_bytes
):
    set_options({MAX_INLINE_ENTRIES.key: 4, MAX_BROADCAST_BYTES.key: broadcast_bytes})
    entries = {key: key.upper() for key in "abcdefgh"}
    key_arrays = [list("aabxab"), list("abcab"), ["h", None, "a", "b"], ["x"], [], None]
    df = create_local_df(spark, zip(key_arrays), "keys array<string>")
    key_counts_df = df.select(explode("keys").alias("key")).groupBy("key").count()
    joined_keys, original_join = [], LookupTable.join

    def recording_join(table, elements_df, **options):
        joined_keys.extend(
            key for (key,) in to_tuples(elements_df.select("key")) if key
        )
        return original_join(table, elements_df, **options)

    monkeypatch.setattr(LookupTable, "join", recording_join)
    lookup = ArrayLookup(
        create_local_df(spark, entries.items(), "key string, value string"),
        key_counts_df,
    )
    result_df = lookup.look_up(df, col("keys"), "values")

    assert_same_rows(
        result_df,
        [(keys, keys and [entries.get(key) for key in keys]) for keys in key_arrays],
    )
    assert sorted(joined_keys) == list("chxx")


def test_roc_curve_is_empty_when_all_scores_are_null(spark):
    scores_df = create_local_df(
        spark, [("m", 1, None)], "model string, label int, score double"
    )
    assert roc_curve(scores_df, ["model"]).collect() == []


def test_ordered_groups_match_window_and_split_skewed_group(spark):
    id_col = col("id")
    group = when(id_col % 2 == 0, None).otherwise(id_col % 50)
    df = spark.range(4000).select(
        group.alias("g"), (-id_col).alias("at"), (id_col % 7).alias("value")
    )
    window = Window.partitionBy("g").orderBy("at")
    expected_df = df.select(
        "*",
        lag("value").over(window),
        lead("value").over(window),
        F.sum("value").over(window),
        F.sum("value").over(unbounded_frame(window)),
    )

    ordered_groups = OrderedGroups.of(df, ["g"], ["at"])
    result = ordered_groups.with_neighbours(col("value"), col("at")).with_running_sums(
        {"sum": col("value")}
    )

    assert_same_rows(result.rows, to_tuples(expected_df))
    assert (
        max(
            n for _, n in to_tuples(ordered_groups.sliced.groupBy(SLICE_COLUMN).count())
        )
        < 1400
    )


def test_row_index_follows_checkpointed_order(spark):
    df = checkpoint(
        spark.range(1000, numPartitions=9)
        .filter("id < 100 or id > 600")
        .orderBy(desc("id"))
    )
    expected = [
        (value, index)
        for index, value in enumerate([*range(999, 600, -1), *range(99, -1, -1)])
    ]
    assert_same_rows(add_row_index(df, "index"), expected)


def test_find_values_at_ranks_handles_skewed_values(spark):
    rng = random.Random(3)
    groups = {
        0: [-(2**63), 2**63 - 1, *range(40_000)],
        1: [5] * 30_000 + [rng.randrange(-(2**63), 2**63) for _ in range(30_000)],
        2: [9],
    }
    pairs = [(group, value) for group, values in groups.items() for value in values]
    df = create_local_df(spark, pairs, "group int, value bigint")

    result = find_values_at_ranks(df, lambda n: [0, 1, n // 7, n // 2, n, n + 1])

    for group, values in groups.items():
        sorted_values, n = sorted(values), len(values)
        assert result[group] == {
            rank: sorted_values[rank - 1] for rank in (1, n // 7, n // 2, n) if rank
        }


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "query", [cleaning.normalize_text, words.extract_entities, words.remove_entities]
)
def test_cleaning_is_one_stage_without_joins_or_python_udfs(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert set(extract_operators(plan)) <= {
        "Scan",
        "Exchange",
        "Project",
        "Generate",
        "Filter",
        "AdaptiveSparkPlan",
    }
    assert extract_operators(plan).count("Exchange") == 1
    assert "ReadSchema: struct<review_id:bigint,review:string>" in plan
    assert "from_json" not in plan


@pytest.mark.parametrize(
    "query",
    [
        corpus.stratified_split,
        corpus.stratified_kfold,
        corpus.stratified_shuffle_splits,
    ],
)
def test_stratified_split_plans_have_no_exchange(spark, data_dir, plan_of, query):
    assert "Exchange" not in extract_operators(plan_of(query(spark, data_dir)))


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_curve,
        evaluation.roc_auc,
        features.tfidf,
        scoring.predict_scores,
        words.spelling_corrections,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_auc_shuffles_once_to_deduplicate_and_once_to_rank(spark, data_dir, plan_of):
    exchanges = re.findall(
        r"Arguments: (\w+)partitioning\((.*)",
        plan_of(evaluation.roc_auc(spark, data_dir)),
    )
    assert [kind for kind, keys in exchanges if "score" in keys] == ["hash", "range"]
    assert (
        extract_operators(plan_of(evaluation.roc_auc(spark, data_dir))).count("Window")
        == 1
    )


def test_auc_is_half_for_constant_score_spanning_slices(spark):
    scores_df = spark.range(5_000).selectExpr(
        "id", "'m' AS model", "int(id % 3 = 0) AS label"
    )
    scores_df = scores_df.withColumn(
        "score", when(col("label") == 1, 0.0).otherwise(-0.0)
    )
    assert to_tuples(roc_auc(scores_df, ["model"])) == [("m", 1_667, 3_333, 0.5)]


def test_top_features_applies_limit_before_shuffle(spark, data_dir, plan_of):
    assert (
        extract_operators(plan_of(scoring.top_features(spark, data_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )
