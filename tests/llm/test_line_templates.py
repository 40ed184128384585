"""Check boilerplate removal against a reference that enumerates every line's templates. All notices are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from plaudit.llm import queries
from plaudit.llm.line_templates import TemplateSettings, drop_template_lines
from tests.llm.corpus import (
    WORDS,
    documents,
    make_edge_case_rows,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.tables import assert_same_rows, read_rows, to_tuples


def reference_templates(line, settings):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked = [
        None if re.search(r"[0-9@]|://|^www\.", token) else token for token in tokens
    ]
    tokens = tuple(masked if any(masked) else tokens)
    suffix = tokens[settings.depth :]
    n = min(len(suffix), settings.max_fields)
    fields = [
        suffix[i * len(suffix) // n : (i + 1) * len(suffix) // n] for i in range(n)
    ]
    return [
        (
            len(tokens),
            tokens[: settings.depth],
            *(
                "*" if i in wildcard_indices else field
                for i, field in enumerate(fields)
            ),
        )
        for wildcard_indices in combinations(range(n), settings.n_wildcards(n))
        if tokens
    ]


def reference_remove_boilerplate(rows, settings=TemplateSettings()):
    texts_by_template = defaultdict(set)
    for text in {row[1] or "" for row in rows}:
        for line in text.split("\n"):
            for template in reference_templates(line, settings):
                texts_by_template[template].add(text)

    def should_keep(line):
        return all(
            len(texts_by_template[template]) < settings.min_documents
            for template in reference_templates(line, settings)
        )

    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = list(filter(should_keep, lines))
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def make_page_text(page_number):
    name, topic, town = random.Random(page_number).sample(WORDS, 3)
    return (
        f"Page {page_number} of 99\n\n{generate_text(page_number, 60)}\n"
        f"Posted by {name} under {topic} from {town} with kind regards\n"
        f"{page_number}:00 Write to {name}@example.com\r"
    )


def test_drops_template_lines_and_preserves_prose(spark):
    log = "\n".join(f"Worker task {word} has finished well" for word in WORDS[:30])
    unchanged_rows = [
        *make_edge_case_rows(),
        (50, log),
        *[(60, generate_text("copied", 60))] * 9,
    ]
    unchanged_rows += [
        (70 + i, f"Only four pages say this\nHe said {word}")
        for i, word in enumerate(WORDS[:4])
    ]
    unchanged_rows += [
        (80 + i, f"He said {word}\n{i} {i}") for i, word in enumerate(WORDS[4:12])
    ]
    pages = [
        *((i, make_page_text(i)) for i in range(5)),
        (0, make_page_text(0)),
        (None, make_page_text(7)),
        (9009, make_page_text(8)),
    ]

    cleaned_df = drop_template_lines(
        documents(spark, [*pages, (40, "Page 1 of 2"), *unchanged_rows])
    )

    expected = [
        (doc_id, "\n".join(text.split("\n")[1:-2]), 3) for doc_id, text in pages
    ]
    expected += [(40, "", 1), *((*row, 0) for row in unchanged_rows)]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_lines_dropped"), expected)
    assert are_input_columns_preserved(cleaned_df)


def test_keep_first_preserves_first_occurrence(spark):
    rows = [
        (None, make_page_text(0)),
        *((i, make_page_text(i)) for i in range(1, 6)),
        (9, make_page_text(1)),
    ]
    cleaned_df = drop_template_lines(documents(spark, rows), keep_first=True)
    assert_same_rows(
        cleaned_df.filter("n_lines_dropped != 3").select("doc_id", "text"),
        [(1, make_page_text(1)), (9, make_page_text(1))],
    )


@pytest.mark.parametrize(
    "settings",
    [TemplateSettings(), TemplateSettings(3, depth=1, max_fields=4, min_constant=2)],
)
def test_small_vocabulary_lines_matching_multiple_templates(spark, settings):
    rng = random.Random(1)

    def make_random_line():
        return " ".join(
            rng.choices(["a", "b", "c", "1", "2"], [5, 3, 1, 1, 1], k=rng.randrange(16))
        )

    rows = [
        (doc_id, "\n".join(make_random_line() for _ in range(6)))
        for doc_id in range(200)
    ]
    actual = to_tuples(
        drop_template_lines(documents(spark, rows), settings).select(
            "doc_id", "text", "n_lines_dropped"
        )
    )
    assert_same_rows(actual, reference_remove_boilerplate(rows, settings))
    assert 100 < sum(row[2] for row in actual) < 1_000


def test_sample_corpus_matches_reference(spark, data_dir):
    assert_same_rows(
        queries.template_line_dedup(spark, data_dir),
        reference_remove_boilerplate(read_rows(data_dir, "documents")),
    )


def test_empty_input(spark):
    assert drop_template_lines(documents(spark, [])).isEmpty()
