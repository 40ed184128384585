"""Example-based, property-based and stress tests for the text column functions. All test data is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import array_size, col

from plaudit.functions import labels, markup, text, tokens
from plaudit.functions.arrays import constant_lookup
from plaudit.sources.tables import create_local_df
from tests.support import plain_text


def apply(spark, function, values):
    df = create_local_df(spark, [(value,) for value in values], "value string")
    return (
        df.select(function(col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("function", "examples"),
    [
        (
            labels.encode_label,
            {
                "positive": 1,
                "negative": 0,
                "-1": -1,
                "Positive": None,
                "01": None,
                "1\n": None,
            },
        ),
        (labels.class_label, {"positive": 1, "0": 0, "2": None, " 1": None}),
        (
            text.sentence_count,
            {
                "Good. Bad!!! Why?": 3,
                "One.<br />Two.": 1,
                "": 0,
                "\xa0": 0,
                'a." b. ': 2,
            },
        ),
        (text.text_length, {"<b>é</b>": 8, "😀": 1, "": 0}),
        (
            text.remove_urls,
            {
                "see https://example.com/a, ok": "see  ok",
                "http://www2.a.bc": "http://www2.a.bc",
            },
        ),
        (
            text.collapse_repeats,
            {"sooo goood good 1000 ééé Aaa !!!": "so god good 10 é Aaa !!!"},
        ),
        (text.strip_whitespace, {"\ta b\n\xa0": "a b", "\u3000": "", "\x1ca": "\x1ca"}),
        (text.remove_digits, {"a1b 10/10 ٣½": "ab / ½"}),
        (
            markup.strip_html,
            {
                "a<br /><br />b &amp;amp; c <3": "a b &amp; c <3",
                "<p></p>": "",
                "&am<b>p;": "&am p;",
            },
        ),
        (
            markup.strip_html,
            {
                '<script>var t="</p>";</script><!-- x --><p>hi</p>': "hi",
                "a <b c='>": "a <b c='>",
            },
        ),
        (
            markup.strip_html,
            {
                "a<script>b": "a b",
                "a<!--b>c": "a<!--b>c",
                "a <!-- 3 > 2 <i>b": "a <!-- 3 > 2  b",
            },
        ),
        (
            markup.unescape_html,
            {
                "&#65279;&#x1F600&#128;&#xD800;": "\ufeff😀€\ufffd",
                "&#0000000065b": "Ab",
            },
        ),
        (
            tokens.tokenize_alpha,
            {"well-made, Dora's": ["well", "made", "Dora", "s"], "42": []},
        ),
        (tokens.terms, {"A good x_1 ÉTÉ!": ["good", "x_1", "été"]}),
    ],
)
def test_returns_expected_values_and_propagates_null(spark, function, examples):
    assert apply(spark, function, [*examples, None]) == [*examples.values(), None]


def make_texts_strategy(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=14).map("".join),
        min_size=150,
        max_size=150,
    )


HTML_TEXTS = make_texts_strategy(
    *"<>=\"'/!?&#; ax1",
    "<a",
    "<!--",
    "-->",
    "<script>",
    "</SCRIPT>",
    "<style",
    "</style",
    "&amp",
    "&#",
)
URL_TEXTS = make_texts_strategy(
    *"a-.w/ \xa0", "http://", "HTTPS://", "www.", "WWW", "b.cd", "ſ"
)
PROSE_TEXTS = make_texts_strategy(*"aA_1.!?)” \n\xa0\x85é😀𝒂", "aaa", "𝒂𝒂")


@pytest.mark.parametrize(
    ("function", "plain", "texts"),
    [
        (markup.strip_html, plain_text.strip_html, HTML_TEXTS),
        (
            markup.strip_html,
            plain_text.strip_html,
            HTML_TEXTS.map(lambda texts: ["x" * 2_000 + text for text in texts]),
        ),
        (text.remove_urls, plain_text.remove_urls, URL_TEXTS),
        (text.collapse_repeats, plain_text.collapse_repeats, PROSE_TEXTS),
        (text.sentence_count, plain_text.count_sentences, PROSE_TEXTS),
        (
            text.strip_whitespace,
            lambda value: value.strip(plain_text.WHITESPACE_CHARS),
            PROSE_TEXTS,
        ),
    ],
)
@settings(max_examples=8)
@given(data=st.data())
def test_matches_python_reference_on_random_texts(spark, function, plain, texts, data):
    values = data.draw(texts)
    assert apply(spark, function, values) == [plain(value) for value in values]


def test_whitespace_chars_match_unicode_definition():
    assert text.WHITE_SPACE == plain_text.WHITESPACE_CHARS


def test_handles_very_long_matches_without_truncation(spark):
    long_tag = "<a " + "x='>' " * 50_000 + ">end"
    assert apply(
        spark, markup.strip_html, [long_tag, "<!--" + "-" * 300_000 + "-->end"]
    ) == ["end", "end"]
    assert apply(spark, text.collapse_repeats, ["o" * 300_000 + " end"]) == ["o end"]
    assert apply(spark, text.remove_urls, ["www.a." + "😀b" * 100_000 + " end"]) == [
        " end"
    ]
    assert apply(
        spark, lambda value: array_size(tokens.terms(value)), ["𝒂b" * 100_000 + " end"]
    ) == [2]


@pytest.mark.parametrize(
    ("opener", "left"),
    [("<a href ", "<a href "), ("<!-- x > ", "<!-- x > "), ("<SCRIPT><style>x", "x ")],
)
def test_strip_html_runs_in_linear_time_on_unclosed_tags(spark, opener, left):
    n_openers = 1_000_000 // len(opener)
    start_time = time.perf_counter()
    df = create_local_df(spark, [(opener * n_openers,)], "value string").repartition(1)
    assert (
        df.select(markup.strip_html(col("value"))).first()[0].split()
        == (left * n_openers).split()
    )
    assert time.perf_counter() - start_time < 15


def test_tokenize_whitespace_matches_mllib_tokenizer(spark):
    values = ["", " ", "\t\n", " Not good ", "a  b", "a\xa0b", "İ ΟΔΟΣ\x0bx"]
    df = create_local_df(spark, [(value,) for value in values], "value string")
    expected = (
        Tokenizer(inputCol="value", outputCol="cut")
        .transform(df)
        .toArrow()["cut"]
        .to_pylist()
    )
    assert apply(spark, tokens.tokenize_whitespace, [*values, None]) == [
        *expected,
        [""],
    ]


def test_token_counts(spark):
    counts = apply(
        spark,
        lambda value: tokens.token_counts(tokens.tokenize_alpha(value)),
        ["b a b c b", "", None],
    )
    assert counts == [
        [{"token": "a", "n": 1}, {"token": "b", "n": 3}, {"token": "c", "n": 1}],
        [],
        None,
    ]


@pytest.mark.parametrize(
    "entries",
    [{}, {"": "empty", '"\\\n': "", "😀": "é"}, {str(n): "x" * n for n in range(99)}],
)
def test_constant_lookup(spark, entries):
    keys = [*entries, "absent", None]
    assert apply(spark, constant_lookup(entries), keys) == [
        entries.get(key) for key in keys
    ]
