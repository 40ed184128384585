"""End-to-end text preprocessing, from raw reviews to model-ready tokens."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from plaudit.functions.labels import encode_label
from plaudit.functions.text import sentence_count, text_length
from plaudit.functions.tokens import (
    drop_short_and_join,
    lowercase_tokens,
    tokenize_alpha,
)
from plaudit.operators.cleaning import Normalizer, StopWords
from plaudit.operators.entities import (
    CapitalizedRunExtractor,
    EntityExtractor,
    Gazetteer,
    remove_entities,
)
from plaudit.operators.lemmas import Lemmatizer
from plaudit.operators.name_tagger import NameTagger
from plaudit.operators.spelling import SpellCorrector
from plaudit.operators.words import (
    MIN_LEXICON_FREQ,
    apply_rewrites,
    build_corpus_lexicon,
    add_rewrites,
)
from plaudit.plans.lineage import checkpoint
from plaudit.plans.parallelism import run_concurrently, repartition_if_small
from plaudit.sources.tables import read_table

BASIC_WORD_LISTS = ("replacements", "stop_words")
WORD_LISTS = (*BASIC_WORD_LISTS, "gazetteer", "lexicon", "noun_lemmas")


@dataclass(frozen=True)
class ReviewPreprocessor:
    """Cleans reviews using a set of word lists that are loaded once and reused across calls."""

    normalizer: Normalizer
    stop_words: StopWords
    entity_finder: EntityExtractor
    speller: SpellCorrector
    lemmatizer: Lemmatizer

    @classmethod
    def load(cls, spark: SparkSession, word_lists_dir: str) -> ReviewPreprocessor:
        """Load the replacements, stop_words, gazetteer, lexicon and noun_lemmas tables from a directory."""
        stages = zip(
            (Normalizer, StopWords, Gazetteer, SpellCorrector, Lemmatizer), WORD_LISTS
        )
        loaders = [
            partial(stage_cls, read_table(spark, word_lists_dir, table))
            for stage_cls, table in stages
        ]
        return cls(*run_concurrently(spark, loaders))

    @classmethod
    def with_lexicon_only(
        cls, normalizer: Normalizer, stop_words: StopWords, lexicon: DataFrame
    ) -> ReviewPreprocessor:
        """Build a preprocessor that also uses ``lexicon`` for lemmas and treats capitalised runs as named entities."""
        nouns = lexicon.select(
            col("word").alias("lemma"),
            array().cast("array<string>").alias("irregular_forms"),
        )
        return cls(
            normalizer,
            stop_words,
            CapitalizedRunExtractor(),
            SpellCorrector(lexicon),
            Lemmatizer(nouns),
        )

    def prepare(self, reviews: DataFrame) -> DataFrame:
        """Clean ``review``, encode ``sentiment``, and add raw text statistics and named entities."""
        return self.clean(_add_text_stats(repartition_if_small(reviews))).withColumn(
            "sentiment", encode_label(col("sentiment"))
        )

    def clean(self, reviews: DataFrame) -> DataFrame:
        """Reduce ``review`` to lower-case lemmas and add ``ne``, the named entities removed from it."""
        return self.clean_normalized(self.normalizer.normalize(reviews, "review"))

    def clean_normalized(self, reviews: DataFrame) -> DataFrame:
        """Run the token-level cleaning stages on reviews that are already normalised."""
        return self.clean_tokens(self.entity_finder.find(self.with_tokens(reviews)))

    def with_tokens(self, reviews: DataFrame) -> DataFrame:
        """Tokenise the normalised ``review`` into ``tokens`` and remove stop words."""
        return self.stop_words.remove(
            reviews.withColumn("tokens", tokenize_alpha(col("review"))), "tokens"
        )

    def clean_tokens(self, reviews: DataFrame) -> DataFrame:
        """Remove entities, correct spelling and lemmatise. Requires the ``tokens`` and ``mentions`` columns."""
        tokens = col("tokens")
        df = (
            reviews.withColumn("ne", col("mentions.entity"))
            .withColumn("tokens", remove_entities(tokens, col("ne")))
            .drop("review", "mentions")
            .transform(add_rewrites, "tokens", self._with_final_forms, "final_form")
        )
        cleaned_text = drop_short_and_join(
            apply_rewrites(lowercase_tokens(tokens), col("rewrites"))
        )
        return df.withColumn("review", cleaned_text).drop("tokens", "rewrites")

    def _with_final_forms(self, words: DataFrame) -> DataFrame:
        """Add ``final_form``: the spell-corrected lemma, or an empty string if the correction is a stop word."""
        corrected = self.speller.nearest(words).select(
            *words.columns, coalesce("correction", "word").alias("spelled")
        )
        stop_words_df = self.stop_words.words.select(
            col("word").alias("spelled"), lit("").alias("nothing")
        )
        lemmas = self.lemmatizer.lemmas(corrected, "spelled")
        return lemmas.join(stop_words_df, "spelled", "left").withColumn(
            "final_form", coalesce("nothing", "lemma")
        )


def build_lexicon(
    reviews: DataFrame, normalizer: Normalizer, min_freq: int = MIN_LEXICON_FREQ
) -> DataFrame:
    """Build a spelling dictionary ``(word, freq)`` from the frequent words in the normalised reviews."""
    return build_corpus_lexicon(
        normalizer.normalize(repartition_if_small(reviews), "review"),
        tokenize_alpha(col("review")),
        min_freq,
    )


def clean_without_dictionaries(
    reviews: DataFrame,
    normalizer: Normalizer,
    stop_words: StopWords,
    min_freq: int = MIN_LEXICON_FREQ,
) -> DataFrame:
    """Clean reviews using their own frequent words as the lexicon and lemmas, and capitalised runs as named entities."""
    normalized = checkpoint(
        normalizer.normalize(repartition_if_small(reviews), "review")
    )
    lexicon = checkpoint(
        build_corpus_lexicon(normalized, tokenize_alpha(col("review")), min_freq)
    )
    return ReviewPreprocessor.with_lexicon_only(
        normalizer, stop_words, lexicon
    ).clean_normalized(normalized)


def clean_with_tagged_names(
    reviews: DataFrame, preprocessor: ReviewPreprocessor
) -> DataFrame:
    """Clean reviews, removing the names found by a tagger fitted on them, whether or not they are in the gazetteer."""
    normalized = checkpoint(
        preprocessor.normalizer.normalize(repartition_if_small(reviews), "review")
    )
    tagger = NameTagger.fit(normalized, preprocessor.stop_words)
    # The tagger only needs the text, so tokenise afterwards to keep the token arrays out of its join.
    return preprocessor.clean_tokens(preprocessor.with_tokens(tagger.find(normalized)))


def _add_text_stats(reviews: DataFrame) -> DataFrame:
    raw_text = col("review")
    return reviews.withColumns(
        {
            "number_of_sentences": sentence_count(raw_text),
            "review_length": text_length(raw_text),
        }
    )
