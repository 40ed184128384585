"""Queries for the individual token-level cleaning steps and the full preprocessing pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from plaudit.functions import markup, text, tokens
from plaudit.operators import entities, preparation
from plaudit.operators.cleaning import Normalizer, StopWords
from plaudit.operators.lemmas import Lemmatizer
from plaudit.operators.name_tagger import NameTagger
from plaudit.operators.spelling import SpellCorrector
from plaudit.operators.words import word_counts
from plaudit.plans.lineage import new_scratch_path
from plaudit.queries.shared import flatten_prepared, read_raw_texts
from plaudit.sources.tables import read_table, table_path, write_table


def tokenize_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw review into alphabetic tokens."""
    return _join_tokens(
        _read_raw_tokens(spark, data_dir).withColumn("n_tokens", array_size("tokens"))
    )


def lowercase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the tokens of each raw review."""
    return _join_tokens(
        _read_raw_tokens(spark, data_dir).withColumn(
            "tokens", tokens.lowercase_tokens(col("tokens"))
        )
    )


def drop_short_and_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tokens shorter than two letters from each raw review and join the rest."""
    return _read_raw_tokens(spark, data_dir).withColumn(
        "tokens", tokens.drop_short_and_join(col("tokens"))
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each raw review, keeping 'no' and 'not'."""
    tokens_df = _read_raw_tokens(spark, data_dir).withColumn(
        "n_before", array_size("tokens")
    )
    return _add_removed_count(
        _load_stop_words(spark, data_dir).remove(tokens_df, "tokens")
    )


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions of the entities listed in the gazetteer."""
    gazetteer = entities.Gazetteer(read_table(spark, data_dir, "gazetteer"))
    return entities.explode_mentions(
        gazetteer.find(_read_raw_tokens(spark, data_dir)), "review_id"
    )


def extract_capitalized_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract runs of capitalised tokens as likely named entities."""
    tokens_df = _load_stop_words(spark, data_dir).remove(
        _read_raw_tokens(spark, data_dir), "tokens"
    )
    return entities.explode_mentions(
        entities.CapitalizedRunExtractor().find(tokens_df), "review_id"
    )


def extract_entities_statistical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named entities with a tagger trained on the same reviews."""
    texts_df = read_raw_texts(spark, data_dir).withColumn(
        "review", text.remove_urls(markup.strip_html(col("review")))
    )
    tagger = NameTagger.fit(texts_df, _load_stop_words(spark, data_dir))
    return entities.explode_mentions(tagger.find(texts_df), "review_id")


def remove_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each raw review the tokens of the named entities it mentions."""
    mentions_df = entities.Gazetteer(read_table(spark, data_dir, "gazetteer")).find(
        _read_raw_tokens(spark, data_dir)
    )
    filtered_tokens = entities.remove_entities(col("tokens"), col("mentions.entity"))
    return _add_removed_count(
        mentions_df.withColumns(
            {"n_before": array_size("tokens"), "tokens": filtered_tokens}
        )
    )


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mention counts and review sentiment per named entity in the prepared corpus."""
    return entities.aggregate_entity_sentiment(
        read_table(spark, data_dir, "prepared_reviews")
    )


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word missing from the lexicon with its best correction."""
    word_counts_df = word_counts(
        read_raw_texts(spark, data_dir), tokens.tokenize_alpha(col("review"))
    )
    corrections_df = SpellCorrector(read_table(spark, data_dir, "lexicon")).nearest(
        word_counts_df
    )
    return corrections_df.filter(~col("distance").eqNullSafe(0)).withColumnRenamed(
        "freq", "n_occurrences"
    )


def correct_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the misspelt tokens in each raw review."""
    corrector = SpellCorrector(read_table(spark, data_dir, "lexicon"))
    return _join_tokens(corrector.correct(_read_raw_tokens(spark, data_dir), "tokens"))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the tokens of each raw review and replace nouns with their lemmas."""
    lemmatizer = Lemmatizer(read_table(spark, data_dir, "noun_lemmas"))
    return _join_tokens(
        lemmatizer.lemmatize(_read_raw_tokens(spark, data_dir), "tokens")
    )


def build_lexicon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a spelling dictionary from the corpus and write it to the lexicon table in ``output_dir``."""
    lexicon_df = preparation.build_lexicon(
        read_raw_texts(spark, data_dir), _load_normalizer(spark, data_dir)
    )
    return write_table(
        lexicon_df,
        table_path(output_dir or new_scratch_path(spark, "word-lists"), "lexicon"),
    )


def prepare_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preprocessing pipeline on the raw reviews."""
    reviews_df = read_table(spark, data_dir, "reviews").select(
        "review_id", "review", "sentiment"
    )
    return flatten_prepared(
        preparation.ReviewPreprocessor.load(spark, data_dir).prepare(reviews_df),
        "review_id",
    )


def prepare_text_corpus_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw reviews without an external lexicon, noun list or gazetteer."""
    cleaned_df = preparation.clean_without_dictionaries(
        read_raw_texts(spark, data_dir),
        _load_normalizer(spark, data_dir),
        _load_stop_words(spark, data_dir),
    )
    return cleaned_df.select("review_id", "review", array_join("ne", "|").alias("ne"))


def prepare_text_tagged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw reviews using the trained name tagger instead of the gazetteer."""
    preprocessor = preparation.ReviewPreprocessor.load(spark, data_dir)
    cleaned_df = preparation.clean_with_tagged_names(
        read_raw_texts(spark, data_dir), preprocessor
    )
    return cleaned_df.select("review_id", "review", array_join("ne", "|").alias("ne"))


def _load_normalizer(spark: SparkSession, data_dir: str) -> Normalizer:
    return Normalizer(read_table(spark, data_dir, "replacements"))


def _load_stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    return StopWords(read_table(spark, data_dir, "stop_words"))


def _read_raw_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_texts(spark, data_dir).select(
        "review_id", tokens.tokenize_alpha(col("review")).alias("tokens")
    )


def _join_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", array_join("tokens", " "))


def _add_removed_count(df: DataFrame) -> DataFrame:
    n_removed = col("n_before") - array_size("tokens")
    return _join_tokens(df.select("review_id", "tokens", n_removed.alias("n_removed")))
