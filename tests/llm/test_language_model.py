"""Check gradients against finite differences, the unigram baseline against token counts, and held-out scores."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, median

from plaudit.llm import language_model, queries
from plaudit.llm.attention import (
    EXP_SCALE,
    EXP_SHIFT,
    Network,
    NetworkShape,
    init_weight_vector,
    fast_exp,
)
from plaudit.llm.language_model import LanguageModel, ModelSettings
from plaudit.llm.subwords import Vocabulary
from plaudit.llm.words import lengths_to_offsets
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.tables import assert_same_rows, read_rows, to_tuples

TINY_SHAPE = NetworkShape(n_embeddings=6, n_classes=3, width=4, context=2, stride=3)
BASELINE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.LANGUAGE_MODEL_VOCABULARY)


def make_random_params(dtype=np.float32):
    return (
        np.random.default_rng(1)
        .normal(0, 0.7, len(init_weight_vector(TINY_SHAPE, np.ones(3))))
        .astype(dtype)
    )


def reference_baseline_scores(rows, is_held_out):
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text, *_ in rows
    ]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for token in tokens
    )
    total = counts.total()
    for (doc_id, *_), tokens in zip(rows, tokenized_docs):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    params = make_random_params(np.float64)
    inputs = rng.integers(0, 6, (7, TINY_SHAPE.window))
    targets = rng.integers(-1, 3, (7, TINY_SHAPE.stride))

    def exact_exp(scaled, bound):
        return np.exp((scaled - EXP_SHIFT) / EXP_SCALE)

    def loss(weights):
        return (
            -Network(TINY_SHAPE, weights, exact_exp)
            .log_probabilities(inputs, targets)
            .sum()
        )

    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert Network(TINY_SHAPE, params, exact_exp).gradient(
        inputs, targets
    ) == pytest.approx(expected, abs=1e-6)


def test_fast_exp_is_accurate_monotonic_and_finite():
    values = np.linspace(-50, 50, 10_001, dtype=np.float32)
    actual = fast_exp(values * EXP_SCALE + EXP_SHIFT, bound=50)
    assert (
        actual / np.exp(values) == pytest.approx(1.03, abs=0.032)
        and (np.diff(actual) > 0).all()
    )
    assert np.isfinite(np.log(fast_exp(np.float32([-1e20, 1e20])))).all()


def test_predictions_depend_on_all_past_inputs_and_no_future_inputs():
    network = Network(TINY_SHAPE, make_random_params() / 2)
    targets = np.zeros((1, TINY_SHAPE.stride), int)
    before = network.log_probabilities(np.zeros((1, TINY_SHAPE.window), int), targets)
    for changed_pos in range(TINY_SHAPE.window):
        after = network.log_probabilities(
            np.eye(TINY_SHAPE.window, dtype=int)[[changed_pos]], targets
        )
        assert (after != before)[0].tolist() == [
            changed_pos <= TINY_SHAPE.context + pos for pos in range(TINY_SHAPE.stride)
        ]


def test_windows_score_each_token_once_and_probabilities_sum_to_one():
    eos_id = 3
    in_class_log_probs = np.log(np.float32([0.25, 0.75, 1, 1, 1]))
    model = LanguageModel(
        TINY_SHAPE,
        np.arange(5),
        np.array([0, 0, 1, 2, -1]),
        in_class_log_probs,
        make_random_params(),
    )
    network = Network(TINY_SHAPE, model.vector)

    def next_token_probs(prefix):
        pos = len(prefix) % TINY_SHAPE.stride
        context = ([eos_id] * TINY_SHAPE.window + prefix)[
            -(TINY_SHAPE.context + 1 + pos) :
        ]
        inputs = np.array([context + [0] * (TINY_SHAPE.window - len(context))] * 4)
        targets = np.repeat(model.class_of[:4, None], TINY_SHAPE.stride, axis=1)
        return np.exp(
            network.log_probabilities(inputs, targets)[:, pos] + in_class_log_probs[:4]
        )

    texts = [random.Random(length).choices(range(3), k=length) for length in range(12)]
    expected = [
        sum(
            math.log(next_token_probs(text[:i])[token])
            for i, token in enumerate([*text, eos_id])
        )
        for text in texts
    ]
    actual = model.log_probabilities(
        np.uint8(sum(texts, [])), lengths_to_offsets(np.arange(12))
    )
    assert actual == pytest.approx(expected, abs=1e-3)
    assert [next_token_probs(text).sum() for text in texts] == pytest.approx(
        [1] * 12, abs=1e-5
    )


def test_shard_averaged_model_learns_dependency_that_requires_attention(
    spark, vocabulary
):
    def make_phrases(seed, repeat_first):
        """Generate "X and Y ." phrases, where Y equals X if ``repeat_first``. The middle word carries no signal."""
        rng = random.Random(seed)
        colors = ["red", "green", "blue", "black"]
        first_words = rng.choices(colors, k=60)
        return " ".join(
            f"{first} and {first if repeat_first else rng.choice(colors)} ."
            for first in first_words
        )

    rows = [
        (doc_id, make_phrases(doc_id, repeat_first=doc_id < 1_050))
        for doc_id in range(1_100)
    ]
    settings = ModelSettings(batch_windows=16, shard_tokens=80_000)
    scored_df = language_model.score_documents(
        documents(spark, rows), col("doc_id") >= 1_000, vocabulary, settings
    )
    scores = dict(to_tuples(scored_df.filter("held_out").select("doc_id", "score")))
    # Without attending to the first word, a model cannot do better than a probability of 1/16 per phrase.
    assert max(scores[doc_id] for doc_id in range(1_050, 1_100)) < 60 * math.log10(
        1 / 16
    )
    assert min(scores[doc_id] for doc_id in range(1_000, 1_050)) > 60 * math.log10(
        1 / 16
    )


def test_edge_case_rows_with_small_common_word_budget(spark, vocabulary):
    rows = [
        *make_edge_case_rows(5_000),
        *((doc_id, generate_text(doc_id, 80).title() + " É é") for doc_id in range(40)),
    ]
    settings = ModelSettings(common_word_bytes=500, max_epochs=2)
    scored_df = language_model.score_documents(
        documents(spark, rows), col("doc_id") % 2 != 0, vocabulary, settings
    )
    assert_same_rows(
        scored_df.select(*BASELINE_COLUMNS),
        reference_baseline_scores(
            rows, lambda doc_id: doc_id is None or doc_id % 2 == 1
        ),
    )
    scores = to_tuples(scored_df.select("n_tokens", "score"))
    assert all(-math.inf < score < 0 for _, score in scores)
    assert len({round(score, 4) for n_tokens, score in scores if n_tokens == 1}) == 1


def test_held_out_documents_do_not_leak_into_training(spark, vocabulary):
    def compute_scores(extra_rows):
        docs_df = documents(
            spark,
            [
                *((doc_id, generate_text(doc_id, 50)) for doc_id in range(10)),
                *extra_rows,
            ],
        )
        scored_df = language_model.score_documents(
            docs_df, col("doc_id") > 7, vocabulary
        )
        return to_tuples(scored_df.filter("doc_id < 10"))

    assert_same_rows(
        compute_scores([(10, "something else " * 500)]),
        compute_scores([]),
        tolerance=1e-5,
    )


def test_sample_corpus_baseline_and_held_out_perplexity(spark, data_dir):
    scored_df = queries.attention_lm_scoring(spark, data_dir)
    expected = reference_baseline_scores(
        read_rows(data_dir, "documents"),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1,
    )
    assert_same_rows(scored_df.select(*BASELINE_COLUMNS), expected)
    assert scored_df.filter("held_out").agg(median("perplexity")).first()[0] < 150


def test_empty_training_set_and_empty_input(spark, vocabulary):
    rows = [(1, "a b"), (2, None)]
    scored_df = language_model.score_documents(
        documents(spark, rows), lit(True), vocabulary
    )
    assert_same_rows(
        scored_df.filter("score < 0").select(*BASELINE_COLUMNS),
        reference_baseline_scores(rows, lambda doc_id: True),
    )
    assert language_model.score_documents(
        documents(spark, []), lit(False), vocabulary
    ).isEmpty()
