"""Test batched word annotation against a word-by-word pure-Python reference implementation."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from plaudit.functions import capitals
from plaudit.sources.tables import create_local_df
from tests.support.tables import assert_same_rows

# Synthetic text fragments, concatenated at random to build test inputs.
FRAGMENTS = [
    "Ada ",
    "van ",
    "HBO ",
    "O'Brien",
    "Élan",
    "é",
    "中",
    "\U00010400",
    "\U0001f600",
    *"AIb  -'’.!…“\n,7",
]
LETTERS_PATTERN = "[A-Za-zÉ́中\U00010400]+"
WORD_PATTERN = f"{LETTERS_PATTERN}(?:['’](?=[A-ZÉ\U00010400][a-z]){LETTERS_PATTERN})*"


def reference_word_annotations(text):
    """Yield each word with its position and flags, whether it is a name candidate, and whether a period follows it."""
    words = re.findall(WORD_PATTERN, text)
    separators = re.split(WORD_PATTERN, text)
    is_all_caps = [len(word) > 1 and all(map(str.isupper, word)) for word in words] + [
        False
    ]
    is_acronym = [
        is_all_caps[i] and not is_all_caps[i - 1] and not is_all_caps[i + 1]
        for i in range(len(words))
    ]
    is_capitalised = [
        word[0].isupper() and any(map(str.islower, word)) or is_acronym[i]
        for i, word in enumerate(words)
    ]
    is_capitalised = [*is_capitalised, False]
    is_adjacent = [sep in (" ", "-") for sep in separators]
    is_candidate = False
    for i, word in enumerate(words):
        is_mid_sentence = i > 0 and not re.search("[.!…“\n]", separators[i])
        follows_candidate = is_adjacent[i] and is_candidate
        precedes_capitalised = is_adjacent[i + 1] and is_capitalised[i + 1]
        is_candidate = (
            is_capitalised[i]
            or is_capitalised[i - 1]
            and is_adjacent[i]
            and precedes_capitalised
        )
        yield (
            word,
            i,
            is_capitalised[i],
            is_mid_sentence,
            follows_candidate,
            precedes_capitalised,
        ), is_candidate, separators[i + 1].startswith(".")


@pytest.fixture
def texts(monkeypatch):
    monkeypatch.setattr(capitals, "_BYTES_AT_ONCE", 200)
    rng = random.Random(1)
    return [
        None,
        "",
        *(
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) or None
            for _ in range(600)
        ),
    ]


def test_name_candidates_are_independent_of_adjacent_rows(spark, texts):
    df = create_local_df(spark, zip(texts), "text string").select(
        "text", capitals.name_candidates(col("text"))
    )
    for text, candidates in df.collect():
        if text is None:
            assert set(candidates) == {None}
        else:
            assert list(zip(*candidates)) == [
                annotation
                for annotation, is_candidate, _ in reference_word_annotations(text)
                if is_candidate
            ]


def test_word_usage_counts_match_reference(spark, texts):
    flags_by_word = defaultdict(list)
    for text in filter(None, texts):
        for (
            (word, _, is_capitalised, is_mid_sentence, _, precedes_capitalised),
            is_candidate,
            has_period,
        ) in reference_word_annotations(text):
            is_name = is_mid_sentence and is_capitalised
            is_non_name = is_mid_sentence and not is_capitalised
            name_flags = (
                is_name,
                is_name and has_period,
                is_name and precedes_capitalised,
            )
            non_name_flags = (
                is_non_name and precedes_capitalised,
                is_non_name and is_candidate,
            )
            flags_by_word[word.lower()].append(
                (is_candidate, is_mid_sentence, *name_flags, *non_name_flags)
            )
    expected = [(word, *map(sum, zip(*flags))) for word, flags in flags_by_word.items()]
    assert_same_rows(
        capitals.count_word_usage(
            create_local_df(spark, zip(texts), "text string"), "text"
        ),
        expected,
    )


def test_handles_texts_with_no_words_or_invalid_utf8(spark):
    # The invalid UTF-8 input is synthetic.
    for raw, expected in [
        (None, None),
        (b"", []),
        (b"7 - 7", []),
        (b"Ada\xffStone", ["Ada", "Stone"]),
    ]:
        df = create_local_df(spark, [(raw,)], "raw binary").select(
            col("raw").cast("string").alias("text")
        )
        assert (
            df.select(capitals.name_candidates(col("text"))["word"]).first()[0]
            == expected
        )
        assert capitals.count_word_usage(df, "text").count() == len(expected or [])
