"""Test that dataset splits have the requested sizes, are unbiased and do not depend on partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, ntile

from plaudit.operators import splits
from plaudit.queries import corpus
from tests.support.plain_models import load_docs
from tests.support.plain_text import SENTIMENT_TO_LABEL
from tests.support.tables import assert_same_rows, read_rows, to_tuples


def labelled(spark, n_negative, n_positive):
    ids_df = spark.range(n_negative + n_positive).select(
        (col("id") * 3).alias("review_id")
    )
    return ids_df.withColumn(
        "sentiment", (col("review_id") >= n_negative * 3).cast("int")
    )


def has_expected_test_fraction(split_names):
    return abs(split_names.count("test") - 0.2 * len(split_names)) <= 1.6 * math.sqrt(
        len(split_names)
    )


def test_random_split_holds_out_about_20_percent_of_each_subset(spark, larger_data_dir):
    split_by_id = dict(to_tuples(corpus.random_split(spark, larger_data_dir)))
    reviews = sorted(read_rows(larger_data_dir, "reviews"))
    assert len(split_by_id) == len(reviews)
    for subset in (
        reviews,
        reviews[: len(reviews) // 2],
        [row for row in reviews if row[2] == "negative"],
    ):
        assert has_expected_test_fraction([split_by_id[row[0]] for row in subset])


def test_stratified_split_is_exact_within_each_class(spark, any_dir):
    rows = to_tuples(corpus.stratified_split(spark, any_dir))
    expected = [
        (row[0], SENTIMENT_TO_LABEL[row[2]])
        for row in read_rows(any_dir, "reviews")
        if row[2] in SENTIMENT_TO_LABEL
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    for label, n_rows in Counter(label for _, label in expected).items():
        assert sum(row[1:] == (label, "test") for row in rows) == round(n_rows / 5)


@pytest.mark.parametrize("split", [splits.random_split, splits.stratified_split])
def test_large_split_depends_on_seed_but_not_partitioning(spark, split):
    df = labelled(spark, 2, 60_000)
    assignments = sorted(to_tuples(split(df)))
    assert assignments == sorted(to_tuples(split(df.repartition(7))))
    assert assignments != sorted(to_tuples(split(df, seed=1)))
    assert has_expected_test_fraction(
        [split_name for *_, split_name in assignments[:10_000]]
    )


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [((4, 5), [0, 1]), ((25, 0), [3, 0]), ((35, 40_005), [4, 4001])],
)
def test_holdout_sizes_round_half_up(spark, sizes, held_out):
    df = labelled(spark, *sizes)
    for condition in splits.build_shuffle_holdouts(df, n_splits=2):
        counts = Counter(label for _, label in to_tuples(df.filter(condition)))
        assert [counts[0], counts[1]] == held_out


def test_shuffle_splits_produce_distinct_stratified_holdouts(spark, any_dir):
    rows = to_tuples(corpus.stratified_shuffle_splits(spark, any_dir))
    train = load_docs(any_dir, "train")
    assert_same_rows(
        [row[:3] for row in rows],
        [(n, doc.review_id, doc.sentiment) for n in range(20) for doc in train],
    )
    holdouts = {
        frozenset(row[1:3] for row in rows if row[0] == n and row[3]) for n in range(20)
    }
    expected_counts = {
        label: (n + 5) // 10
        for label, n in Counter(doc.sentiment for doc in train).items()
    }
    assert len(holdouts) == 20
    assert all(
        Counter(label for _, label in holdout) == expected_counts
        for holdout in holdouts
    )


@pytest.mark.parametrize("sizes", [(7, 3), (1, 0), (0, 0), (2, 50_003)])
def test_assign_fold_matches_ntile(spark, sizes):
    df = labelled(spark, *sizes)
    expected_df = df.withColumn(
        "fold", ntile(5).over(Window.partitionBy("sentiment").orderBy("review_id")) - 1
    )
    assert_same_rows(
        df.withColumn("fold", splits.assign_fold(df)), to_tuples(expected_df)
    )


def test_invalid_split_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="test_size"):
        splits.random_split(labelled(spark, 1, 1), test_size=20)
    with pytest.raises(ValueError, match="two folds"):
        splits.assign_fold(labelled(spark, 1, 1), n_folds=1)
