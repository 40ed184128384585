"""Synthetic text for tests, and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plaudit.sources.tables import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa zu".split()
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 5) for rank in range(len(WORDS))))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_id row_version document words lines dropped score judged piece length offset node digest first "
    "is_first spans start key keys hits host places row original held_out"
).split()


def generate_text(seed: object, n_words: int, words_per_line: int = 25) -> str:
    words = random.Random(str(seed)).choices(
        WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, n_words, words_per_line)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(WORDS[300:])
    return " ".join(words)


def make_edge_case_rows(
    n_long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and long texts, plus duplicate rows and null or duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f\n"),
        (9004, "word"),
        (
            9005,
            "Ünï\xa0cödé e\u0301 ΟΔΟΣ 日本語のテキスト 😀 \0 it's <|endoftext|> 3.14",
        ),
        (9006, generate_text("long", n_long_words)),
        (9007, "x" * 3_000),
        (9008, generate_text("twice", 70)),
        (9008, generate_text("twice", 70)),
        (9009, generate_text("one", 70)),
        (9009, generate_text("other", 70)),
        (None, generate_text("nameless", 70)),
        (None, generate_text("nameless too", 70)),
        (None, None),
        (-(2**63), generate_text("least", 70)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to test for name collisions."""
    df = create_local_df(spark, rows, "doc_id bigint, text string")
    return df.withColumns(
        {name: lit(f"my {name}") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def are_input_columns_preserved(result_df: DataFrame) -> bool:
    actual = (
        result_df.select(*CONFLICTING_COLUMNS, "`dotted.name`").distinct().collect()
    )
    return actual == [
        tuple(f"my {name}" for name in [*CONFLICTING_COLUMNS, "dotted.name"])
    ]
