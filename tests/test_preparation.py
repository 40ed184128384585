"""Test the text preprocessing pipeline and its joins against a pure-Python reference implementation."""

import itertools
import random

import pytest

from plaudit.operators.lemmas import Lemmatizer
from plaudit.operators.spelling import SpellCorrector
from plaudit.queries import cleaning, words
from plaudit.sources.tables import SCHEMAS, create_local_df, read_table
from tests.support import plain_text
from tests.support.plain_text import ReferencePreprocessor
from tests.support.tables import assert_same_rows, read_rows, to_tuples


def expected_per_review(folder, clean_fn):
    return [
        (review_id, text and clean_fn(text))
        for review_id, text, *_ in read_rows(folder, "reviews")
    ]


def expected_corpus(folder):
    preprocessor = ReferencePreprocessor.load(folder)
    return [
        (row[0], *preprocessor.prepare(row[1], row[2]))
        for row in read_rows(folder, "reviews")
    ]


def make_word_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "word string")


def test_strip_html(spark, any_dir):
    assert_same_rows(
        cleaning.strip_html(spark, any_dir),
        expected_per_review(any_dir, plain_text.strip_html),
    )


def test_normalize_text(spark, any_dir):
    expected = expected_per_review(
        any_dir, ReferencePreprocessor.load(any_dir).normalize
    )
    assert_same_rows(cleaning.normalize_text(spark, any_dir), expected)


def test_prepare_text(spark, any_dir):
    assert_same_rows(words.prepare_text(spark, any_dir), expected_corpus(any_dir))


def test_prepare_text_with_word_lists_too_large_to_broadcast(
    spark, odd_dir, large_data_plans
):
    prepared_rows = to_tuples(words.prepare_text(spark, odd_dir))
    assert_same_rows(prepared_rows, expected_corpus(odd_dir))
    assert ("good not like cafe see", 3, "") in {
        (row[1], row[3], row[5]) for row in prepared_rows
    }


def test_build_lexicon_writes_lexicon_table(spark, data_dir, tmp_path):
    texts = [row[1] for row in read_rows(data_dir, "reviews")]
    expected = (
        ReferencePreprocessor.load(data_dir).with_own_lexicon(texts).lexicon.items()
    )
    assert_same_rows(words.build_lexicon(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(read_table(spark, str(tmp_path), "lexicon"), expected)


def test_prepare_text_with_corpus_lexicon(spark, any_dir):
    reviews = read_rows(any_dir, "reviews")
    preprocessor = ReferencePreprocessor.load(any_dir).with_own_lexicon(
        row[1] for row in reviews
    )
    expected = [(row[0], *preprocessor.prepare(row[1])[::4]) for row in reviews]
    assert_same_rows(words.prepare_text_corpus_lexicon(spark, any_dir), expected)


def assert_corrections_match_reference(spark, lexicon, input_words):
    corrector = SpellCorrector(
        create_local_df(spark, lexicon.items(), SCHEMAS["lexicon"])
    )
    expected = [(word, *plain_text.nearest(word, lexicon)) for word in input_words]
    assert {distance for *_, distance in expected} == {0, 1, 2, None}
    assert_same_rows(corrector.nearest(make_word_df(spark, input_words)), expected)


@pytest.mark.parametrize(
    "lexicon",
    [{"abcd": 1}, {"abcab": 1}, {"aabb": 1, "cdc": 1, "dcba": 2, "": 0, "Abc": 9}],
)
def test_corrections_match_reference_for_all_short_words(spark, lexicon):
    input_words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in itertools.product("abcd", repeat=length)
    ]
    assert_corrections_match_reference(spark, lexicon, input_words)


def test_corrections_match_reference_for_long_words(spark):
    rng = random.Random(1)
    lexicon = {
        "".join(rng.choices("abc", k=length)): length % 3
        for length in [*range(21, 31), 60, 150]
    }
    input_words = set(lexicon)
    for word, n_edits in itertools.product(lexicon, [1, 2, 2, 2, 3] * 4):
        for _ in range(n_edits):
            word = rng.choice(sorted(plain_text.generate_single_edits(word, "a")))
        input_words.add(word)
    input_words |= {word[:5] + word[6] + "x" + word[5] + word[7:] for word in lexicon}
    input_words |= {word[:5] + word[7] + word[5] + word[8:] for word in lexicon}
    assert_corrections_match_reference(spark, lexicon, sorted(input_words))


def test_spell_corrector_handles_very_long_lexicon_word(spark):
    long_word = "ab" * 20_000
    corrector = SpellCorrector(
        create_local_df(spark, [(long_word, 1)], SCHEMAS["lexicon"])
    )
    assert_same_rows(
        corrector.nearest(make_word_df(spark, [f"x{long_word}y"])),
        [(f"x{long_word}y", long_word, 2)],
    )


def test_lemmas_match_reference_for_all_suffix_combinations(spark):
    suffixes = ["s", "es", "se", "men", "ve", "ie", "che", "x"]
    inputs = {
        "a" + "".join(combination)
        for n in range(5)
        for combination in itertools.product(suffixes, repeat=n)
    }
    inputs |= {"s", "ses", "as" + "s" * 3000, "ay" + "se" * 1000 + "s"}
    nouns = {
        lemma: []
        for lemma in [
            "as",
            "ase",
            "asses",
            "aman",
            "af",
            "ay",
            "aie",
            "ach",
            "ax",
            "axe",
            "asman",
        ]
    }
    nouns |= {"Zed": ["aves", "ase"], "bb": ["aves"], "ba": ["aves"]}
    lemmatizer = Lemmatizer(
        create_local_df(spark, nouns.items(), SCHEMAS["noun_lemmas"])
    )
    assert_same_rows(
        lemmatizer.lemmas(make_word_df(spark, inputs)),
        [(w, plain_text.lemma(w, nouns)) for w in inputs],
    )
