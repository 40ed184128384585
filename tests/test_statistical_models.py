"""Test the unsupervised sentence boundary model and name tagger on held-out text."""

import random

from plaudit.operators.cleaning import StopWords
from plaudit.operators.entities import explode_mentions
from plaudit.operators.name_tagger import NameTagger
from plaudit.operators.sentences import SentenceModel
from plaudit.plans import lookup
from plaudit.plans.limits import MAX_INLINE_ENTRIES
from plaudit.queries import cleaning, words
from plaudit.sources.tables import create_local_df, read_table
from tests.support.odd_tables import WORD_LISTS
from tests.support.plain_text import count_sentences
from tests.support.tables import assert_same_rows, to_tuples, write_tables

# Synthetic vocabulary and fictional names.
COMMON_WORDS = (
    "the a film plot was is good bad slow and with we it so up story actor ends".split()
)
NAMES = ["Ada Stone", "Bo van Elm", "Cyd", "Renée van Oak", "Ivo Lark-Finch"]
ABBREVIATION_PHRASES = ["Dr. Cyd", "Mr. Stone", "e.g. the", "vs. a"]


def generate_annotated_texts(seed, phrases, n_texts):
    """Yield random texts as (text, sentence count, inserted phrases) tuples."""
    rng = random.Random(seed)
    for _ in range(n_texts):
        sentences, inserted = [], []
        for _ in range(rng.randint(1, 6)):
            parts = rng.choices(COMMON_WORDS, k=rng.randint(4, 12))
            if rng.random() < 0.5:
                inserted.append(rng.choice(phrases))
                parts.insert(rng.randrange(len(parts)), inserted[-1])
            sentence = " ".join(parts)
            sentences.append(sentence[0].upper() + sentence[1:] + rng.choice("...!"))
        yield " ".join(sentences), len(sentences), inserted


def reviews(spark, texts):
    return create_local_df(spark, enumerate(texts), "review_id bigint, review string")


def fit_tagger(spark):
    stop_words = StopWords(create_local_df(spark, [("the",), ("we",)], "word string"))
    return NameTagger.fit(
        reviews(
            spark, [text for text, _, _ in generate_annotated_texts(1, NAMES, 300)]
        ),
        stop_words,
    )


def test_sentence_model_counts_sentences_in_unseen_texts(spark):
    model = SentenceModel.fit(
        reviews(
            spark,
            [
                text
                for text, _, _ in generate_annotated_texts(1, ABBREVIATION_PHRASES, 300)
            ],
        )
    )
    cases = [
        (text, n_sentences)
        for text, n_sentences, _ in generate_annotated_texts(
            2, ABBREVIATION_PHRASES, 100
        )
    ]
    cases += [
        ("We saw the Dr. The film ends.", 2),
        ("Slow... and bad... It ends", 2),
        ("", 0),
        (None, None),
    ]
    assert sum(count_sentences(text) != n for text, n in cases if text) > 50
    assert_same_rows(
        model.count(reviews(spark, [text for text, _ in cases])),
        enumerate(n for _, n in cases),
    )


def test_sentence_model_never_exceeds_rule_based_count(spark, any_dir):
    rule_counts = {
        review_id: n
        for review_id, n, _ in to_tuples(cleaning.sentence_count(spark, any_dir))
    }
    model_counts = dict(to_tuples(cleaning.sentence_count_statistical(spark, any_dir)))
    assert model_counts.keys() == rule_counts.keys()
    assert all(
        1 <= model_counts[key] <= n if n else model_counts[key] == n
        for key, n in rule_counts.items()
    )
    assert model_counts != rule_counts


def test_abbreviation_detection_is_scale_invariant(spark):
    counts = [
        ("dr", 50, 49),
        ("e.g", 9, 9),
        ("approx", 20, 19),
        ("whatsoever", 1_000, 700),
        ("it", 900, 700),
    ]
    for factor in (1, 10_000):
        rows = [
            (word, n * factor, n_with_period * factor, 0)
            for word, n, n_with_period in counts
        ]
        counts_df = create_local_df(
            spark,
            rows,
            "word string, n bigint, n_with_period bigint, n_lower_case bigint",
        )
        abbreviations_df = SentenceModel.from_counts(counts_df).abbreviations.rows
        assert_same_rows(abbreviations_df.select("word"), zip(["dr", "e.g", "approx"]))


def test_urls_and_rare_words_are_not_learned_as_abbreviations(spark, larger_data_dir):
    model = SentenceModel.fit(read_table(spark, larger_data_dir, "reviews"))
    abbreviations = {word for word, _ in to_tuples(model.abbreviations.rows)}
    assert (
        {"dr", "mr"} <= abbreviations
        and not {"www", "notes"} & abbreviations
        and len(abbreviations) < 15
    )


def test_sentence_model_handles_very_long_acronym(spark):
    acronym = "a.b." * 50_000
    model = SentenceModel.fit(reviews(spark, [f"The {acronym} story ends"] * 5))
    assert_same_rows(
        model.count(reviews(spark, [f"The {acronym} story. The {acronym}- end"])),
        [(0, 2)],
    )


def test_tagger_ignores_title_case_and_uppercase_common_words(spark):
    rng = random.Random(3)

    def randomize_case(word):
        return (
            rng.choice([str, str, str.title, str.upper])(word)
            if word in COMMON_WORDS
            else word
        )

    cases = [
        (" ".join(map(randomize_case, text.split())), names)
        for text, _, names in generate_annotated_texts(2, NAMES, 100)
    ]
    cases += [
        (
            "A film with O'Brien on HBO is Not Good, it is SO VERY SLOW, like Cyd's",
            ["O'Brien", "HBO", "Cyd"],
        )
    ]
    mentions_df = explode_mentions(
        fit_tagger(spark).find(reviews(spark, [text for text, _ in cases])), "review_id"
    )
    expected = [
        (review_id, name.replace("-", " "))
        for review_id, (_, names) in enumerate(cases)
        for name in names
    ]
    assert_same_rows(mentions_df.drop("token_no"), expected)


def test_tagger_finds_names_in_unseen_texts(spark):
    cases = [
        (text, [name.replace("-", " ") for name in names])
        for text, _, names in generate_annotated_texts(2, NAMES, 100)
    ]
    cases += [
        (
            "Good Ada Stone, Cyd. Film with Zo Quill and The end. BAD",
            ["Ada Stone", "Cyd", "Zo Quill"],
        )
    ]
    cases += [("", []), (None, [])]
    mentions_df = explode_mentions(
        fit_tagger(spark).find(reviews(spark, [text for text, _ in cases])), "review_id"
    )
    expected = [
        (review_id, name)
        for review_id, (_, names) in enumerate(cases)
        for name in names
    ]
    assert_same_rows(mentions_df.drop("token_no"), expected)


def test_tagger_finds_same_names_with_join_based_lookup(spark, large_data_plans):
    tagged_df = fit_tagger(spark).find(
        reviews(spark, ["Bo van Elm was good. Good Cyd", None])
    )
    assert_same_rows(
        explode_mentions(tagged_df, "review_id"), [(0, 0, "Bo van Elm"), (0, 6, "Cyd")]
    )


def test_tagger_precision_and_recall_against_unseen_gazetteer(spark, larger_data_dir):
    reference = {
        (row[0], row[2])
        for row in to_tuples(words.extract_entities(spark, larger_data_dir))
    }
    predicted = {
        (row[0], row[2])
        for row in to_tuples(words.extract_entities_statistical(spark, larger_data_dir))
    }
    assert len(reference & predicted) > 0.85 * len(reference)
    assert not {"Dr", "Mr", "The"} & {name for _, name in predicted}
    assert 0.6 * len(predicted) < len(reference & predicted) < len(predicted)


def test_pipeline_removes_tagged_names_missing_from_gazetteer(spark, tmp_path):
    texts = [
        "Good <b>flim</b>, not Zo Quill",
        None,
        "the film is Not Good, the O'Brien plot is Bad",
    ]
    texts += [text for text, _, _ in generate_annotated_texts(1, NAMES, 100)]
    input_dir = write_tables(
        tmp_path,
        **WORD_LISTS,
        reviews=[(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    cleaned = sorted(to_tuples(words.prepare_text_tagged_names(spark, input_dir)))
    assert cleaned[:3] == [
        (0, "good film not", "Zo Quill"),
        (1, None, None),
        (2, "film not good plot bad", "O'Brien"),
    ]
    assert not any("stone" in review for _, review, _ in cleaned[2:])


def test_large_vocabulary_tagger_joins_narrow_rows_and_inlines_frequent_names(
    spark, set_options, monkeypatch
):
    set_options({MAX_INLINE_ENTRIES.key: 20})
    checkpointed_cols = set()
    joined_keys = []
    checkpoint = lookup.checkpoint
    original_join = lookup.LookupTable.join

    def recording_join(table, elements_df, **options):
        joined_keys.extend(
            key for (key,) in to_tuples(elements_df.select("key")) if key
        )
        return original_join(table, elements_df, **options)

    monkeypatch.setattr(
        lookup,
        "checkpoint",
        lambda df: checkpointed_cols.update(df.columns) or checkpoint(df),
    )
    monkeypatch.setattr(lookup.LookupTable, "join", recording_join)
    texts = ["it was Ada Stone"] * 50 + [f"so {word} {word}s" for word in COMMON_WORDS]
    tagger = NameTagger.fit(
        reviews(spark, texts),
        StopWords(create_local_df(spark, [("the",)], "word string")),
    )
    tagged_df = tagger.find(reviews(spark, ["Film with Ada Stone"]))
    assert_same_rows(explode_mentions(tagged_df, "review_id"), [(0, 2, "Ada Stone")])
    assert joined_keys == ["film", "with"]
    assert "review" in checkpointed_cols and not {"_words", "_gaps"} & checkpointed_cols


def test_tagger_joins_only_candidate_name_tokens(spark, set_options, monkeypatch):
    set_options({MAX_INLINE_ENTRIES.key: 0})
    joined_keys = []
    original_join = lookup.LookupTable.join

    def recording_join(table, elements_df, **options):
        joined_keys.extend(key for (key,) in to_tuples(elements_df.select("key")))
        return original_join(table, elements_df, **options)

    monkeypatch.setattr(lookup.LookupTable, "join", recording_join)
    tagged_df = fit_tagger(spark).find(
        reviews(spark, ["so slow " * 500 + "with Bo van Elm, and Cyd"])
    )
    assert_same_rows(
        explode_mentions(tagged_df, "review_id"),
        [(0, 1001, "Bo van Elm"), (0, 1005, "Cyd")],
    )
    assert joined_keys == ["bo", "van", "elm", "cyd"]
