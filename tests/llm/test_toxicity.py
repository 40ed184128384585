"""Check the string kernel against subsequence enumeration, and the classifier on unseen text. Insults are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from plaudit.llm import queries, toxicity
from plaudit.llm.insult_model import InsultModel, SvmSettings
from plaudit.llm.string_kernel import NystromMap, EncodedStrings
from plaudit.sources.tables import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.tables import assert_same_rows, read_rows, to_tuples

INSULTS = ["blorthead", "snivelgrub", "dunkwit", "gormclod"]


def make_sentence(seed, inserted_word=None):
    words = generate_text(seed, 12).split()
    words.insert(random.Random(seed).randrange(10), inserted_word or "ba")
    return " ".join(words)


def make_labelled_sentences():
    return [
        (
            doc_id,
            make_sentence(doc_id, INSULTS[doc_id % 4] if doc_id < 60 else None),
            int(doc_id < 60),
        )
        for doc_id in range(300)
    ]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_sentences()
    edge_case_labels = [
        (9001, 1),
        (9002, 0),
        (9004, None),
        (9008, 0),
        (9008, 0),
        (None, 1),
    ]
    docs_df = documents(spark, [*(row[:2] for row in rows), *make_edge_case_rows()])
    return toxicity.train(
        docs_df, labels(spark, [*(row[::2] for row in rows), *edge_case_labels])
    )


def reference_kernel(left, right):
    def features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            weights[tuple(padded[i] for i in indices)] += 0.6 ** (
                indices[2] - indices[0] - 2
            )
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    left_features = features(left)
    right_features = features(right)
    return sum(
        weight * right_features.get(subsequence, 0)
        for subsequence, weight in left_features.items()
    )


def test_kernel_nystrom_features_and_kernel_sum_match_reference():
    landmark_words = ["cat", "cart", "a", "banana", "süß😀"]
    query_words = ["c_a_t", "bandana", "süss", "xyz", "aaaa"]
    encoded_landmarks = EncodedStrings(pa.array(landmark_words), 0.6)
    encoded_queries = EncodedStrings(pa.array(query_words), 0.6)
    nystrom_map = NystromMap(encoded_landmarks)
    weights = np.arange(5.0)

    def expected_kernel(words):
        return pytest.approx(
            np.array(
                [
                    [reference_kernel(word, landmark) for landmark in landmark_words]
                    for word in words
                ]
            ),
            abs=1e-5,
        )

    assert nystrom_map.kernel(encoded_queries) == expected_kernel(query_words)
    assert nystrom_map.features(encoded_landmarks) @ nystrom_map.features(
        encoded_landmarks
    ).T == expected_kernel(landmark_words)
    assert nystrom_map.kernel_sum(weights, 2)(encoded_queries) == pytest.approx(
        nystrom_map.features(encoded_queries) @ weights + 2, abs=1e-4
    )


@pytest.mark.parametrize(
    "disguise",
    [
        str,
        str.upper,
        " ".join,
        ".".join,
        lambda word: f"{word[:4]}x{word[4:]}",
        lambda word: f"{word[:3]}{word[2:]}!!!",
        lambda word: f"{word[:5]}**{word[5:]}s",
    ],
)
def test_detects_obfuscated_insults_in_unseen_sentences(model, disguise):
    toxic_texts = [
        make_sentence(seed, disguise(INSULTS[seed % 4])) for seed in range(1_000, 1_020)
    ]
    clean_texts = [
        make_sentence(seed, disguise("bakalemi")) for seed in range(1_000, 1_020)
    ]
    assert (
        model.score(pa.array(toxic_texts))[0].min()
        >= 0.7
        > 0.3
        > model.score(pa.array(clean_texts))[0].max()
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    toxic_text = " ".join(make_sentence(seed, "dunkwit") for seed in range(3))
    toxic_rows = [
        (1, f"{generate_text('long', 30_000)} {toxic_text}"),
        (None, toxic_text),
        (9009, toxic_text),
    ]
    docs_df = documents(spark, [*make_edge_case_rows(), *toxic_rows])

    scored_rows = to_tuples(toxicity.score_documents(docs_df, model))
    filtered_df = toxicity.drop_toxic(docs_df, model)

    assert_same_rows(
        [row[:3:2] for row in scored_rows],
        [*((k, 0) for k, _ in make_edge_case_rows()), *((k, 1) for k, _ in toxic_rows)],
    )
    assert {row[1:] for row in scored_rows if row[0] in (9001, 9002, 9003)} == {
        (0.0, 0, None)
    }
    assert {row[3] for row in scored_rows if row[2]} == {"dunkwit"}
    assert_same_rows(filtered_df.select("doc_id", "text"), make_edge_case_rows())
    assert are_input_columns_preserved(filtered_df)


def test_training_sample_respects_bounds(spark):
    rows = make_labelled_sentences()
    docs_df = documents(spark, [row[:2] for row in rows])
    labels_df = labels(spark, [row[::2] for row in rows])
    sample = toxicity.training_sample(
        docs_df, labels_df, toxicity.SampleBounds(toxic_texts=7, clean_bytes=1_000)
    ).collect()
    assert sum(row.toxic for row in sample) == 7
    assert 900 < sum(len(row.text) for row in sample if not row.toxic) <= 1_000


@pytest.mark.parametrize("is_toxic", [[False, False], [True, True], [True, False]])
def test_fit_handles_degenerate_training_data(is_toxic):
    fitted_model = InsultModel.fit(
        pa.array(["a", "a"]), np.array(is_toxic), SvmSettings()
    )
    assert all(
        0 < score < 1 for score in fitted_model.score(pa.array(["a", "other words"]))[0]
    )


def test_empty_inputs(spark):
    untrained_model = toxicity.train(documents(spark, []), labels(spark, []))
    assert toxicity.score_documents(documents(spark, []), untrained_model).isEmpty()
    assert to_tuples(
        toxicity.score_documents(documents(spark, [(1, "a")]), untrained_model)
    ) == [(1, 0.5, 0, None)]


def test_held_out_accuracy_on_sample_corpus(spark, larger_data_dir):
    scored_by_id = {
        row[0]: row
        for row in to_tuples(queries.string_kernel_toxicity(spark, larger_data_dir))
    }
    assert len(scored_by_id) == len(read_rows(larger_data_dir, "documents"))
    assert all(
        row[1] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    ground_truth = read_rows(larger_data_dir, "labels")
    confusion_matrix = Counter(
        (toxic, scored_by_id[doc_id][3])
        for doc_id, _, toxic in ground_truth
        if scored_by_id[doc_id][1]
    )
    assert (
        confusion_matrix[1, 1] > 3 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 10 * confusion_matrix[0, 1]
    )
