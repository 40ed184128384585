"""Test that approximate queries stay within their error bounds of the exact results."""

import random
from collections import Counter

import numpy as np
import pytest

from plaudit.queries import corpus, evaluation, features
from tests.support.plain_models import load_docs, term_counts
from tests.support.tables import assert_same_rows, read_rows, to_tuples, write_tables


@pytest.fixture(scope="module")
def awkward_scores_dir(spark, tmp_path_factory):
    """Write enough scores to trigger sketch compression, with distributions unsuited to fixed-width bins."""
    rng = random.Random(5)
    scorers = {
        "crowded": lambda label: 1 / (1 + np.exp(-rng.gauss(20 * label - 10, 25))),
        "wide": lambda label: rng.gauss(label, 1) ** 9,
        "tied": lambda label: rng.choice([0.5, 0.5, 0.1 * label, rng.random()]),
    }
    labels = [int(rng.random() < 0.1) for _ in range(60_000)]
    rows = [
        (n, name, "test", y, score(y), 1)
        for name, score in scorers.items()
        for n, y in enumerate(labels)
    ]
    return write_tables(tmp_path_factory.mktemp("scores"), model_scores=rows)


@pytest.fixture(params=["larger_data_dir", "odd_dir", "awkward_scores_dir"])
def scores_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_roc_auc(spark, scores_dir):
    exact = to_tuples(evaluation.roc_auc(spark, scores_dir))
    expected = [
        (name, split, positives + negatives, auc)
        for name, split, positives, negatives, auc, _ in exact
    ]
    assert_same_rows(
        evaluation.approx_roc_auc(spark, scores_dir), expected, tolerance=0.002
    )


def test_approx_roc_curve(spark, scores_dir):
    exact, estimated = {}, {}
    for name, split, _, _, fpr, tpr in sorted(
        to_tuples(evaluation.roc_curve(spark, scores_dir))
    ):
        if fpr is not None and tpr is not None:
            exact.setdefault((name, split), []).append((fpr, tpr))
    for name, split, pct, tpr in sorted(
        to_tuples(evaluation.approx_roc_curve(spark, scores_dir))
    ):
        estimated.setdefault((name, split), {})[pct] = tpr

    assert estimated.keys() == exact.keys()
    for group, curve in estimated.items():
        x, tpr = np.arange(101) / 100, np.array([*curve.values()])
        lower, upper = (
            np.interp(x + offset, *zip(*exact[group]), 0, 1) + offset
            for offset in (-0.002, 0.002)
        )
        assert list(curve) == list(range(101))
        assert (lower <= tpr).all() and (tpr <= upper).all()
        assert tpr[0] >= 0 and (np.diff(tpr) >= 0).all() and tpr[-1] == 1


def test_approx_length_quantiles(spark, any_dir):
    prepared_rows = read_rows(any_dir, "prepared_reviews")
    estimates = to_tuples(corpus.approx_length_quantiles(spark, any_dir))
    assert len({row[:3] for row in estimates}) == len(estimates) == 24
    for sentiment, measure, pct, n_values, estimate in estimates:
        col_index = {"number_of_sentences": 4, "review_length": 5}[measure]
        values = [
            row[col_index]
            for row in prepared_rows
            if row[3] == sentiment and row[col_index] is not None
        ]
        assert n_values == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (pct / 100 + 0.001) * n_values + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (pct / 100 - 0.001) * n_values - 1
        )


def test_approx_vocabulary_size(spark, any_dir):
    sizes = to_tuples(features.approx_vocabulary_size(spark, any_dir))
    assert sorted(subset for subset, *_ in sizes) == ["all", "test", "train"]
    for subset, n_occurrences, n_terms in sizes:
        rows = [
            row
            for row in read_rows(any_dir, "prepared_reviews")
            if subset in ("all", row[1])
        ]
        counts = sum((term_counts(row[2]) for row in rows), Counter())
        assert (n_occurrences, n_terms) == (
            counts.total(),
            pytest.approx(len(counts), rel=0.02),
        )


def test_approx_vocabulary_size_is_zero_for_empty_corpus(spark, tmp_path):
    sizes_df = features.approx_vocabulary_size(
        spark, write_tables(tmp_path, prepared_reviews=[])
    )
    assert_same_rows(sizes_df, [("train", 0, 0), ("test", 0, 0), ("all", 0, 0)])


def test_approx_frequent_terms(spark, any_dir):
    expected = []
    for label in (0, 1):
        counts = sum(
            (
                term_counts(d.review)
                for d in load_docs(any_dir, "train")
                if d.sentiment == label
            ),
            Counter(),
        )
        top_terms = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:20]
        expected += [
            (label, rank, term, n) for rank, (term, n) in enumerate(top_terms, 1)
        ]
    assert_same_rows(features.approx_frequent_terms(spark, any_dir), expected)
