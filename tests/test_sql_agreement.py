"""Test that every query expressible in SQL returns the same rows, column names and types as DuckDB."""

import pytest

from plaudit.queries import (
    cleaning,
    cleaning_sql,
    corpus,
    corpus_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    models,
    models_sql,
    pages,
    pages_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    tuning,
    tuning_sql,
    words,
    words_sql,
)
from tests.support.tables import assert_same_rows, run_sql, to_tuples

SQL_BY_QUERY = {
    corpus.read_raw_csv: corpus_sql.WELL_FORMED_RECORDS,
    corpus.table_shape: corpus_sql.FILE_PROFILES,
    corpus.merge_deliveries: corpus_sql.CURRENT_RECORDS,
    corpus.prepared_csv_round_trip: corpus_sql.PREPARED_SETS,
    corpus.encode_label: corpus_sql.ENCODED_LABELS,
    corpus.filter_class: corpus_sql.POSITIVE_REVIEWS,
    corpus.class_profile: corpus_sql.CLASS_PROFILE,
    corpus.stratified_kfold: corpus_sql.FOLDS,
    cleaning.sentence_count: cleaning_sql.SENTENCE_COUNT_AND_LENGTH,
    cleaning.remove_urls: cleaning_sql.WITHOUT_URLS,
    cleaning.collapse_repeats: cleaning_sql.WITHOUT_REPEATS,
    cleaning.strip_whitespace: cleaning_sql.STRIPPED,
    cleaning.remove_digits: cleaning_sql.WITHOUT_DIGITS,
    cleaning.fold_accents: cleaning_sql.TRANSLITERATED,
    cleaning.expand_contractions: cleaning_sql.EXPANDED_CONTRACTIONS,
    words.tokenize_alpha: words_sql.WORDS,
    words.lowercase_tokens: words_sql.LOWER_CASE_WORDS,
    words.drop_short_and_join: words_sql.WITHOUT_SHORT_WORDS,
    words.remove_stopwords: words_sql.WITHOUT_STOP_WORDS,
    words.extract_entities: words_sql.GAZETTEER_MENTIONS,
    words.remove_entities: words_sql.WITHOUT_ENTITIES,
    words.extract_capitalized_runs: words_sql.CAPITALIZED_RUNS,
    words.entity_sentiment: words_sql.ENTITY_SENTIMENT,
    words.spelling_corrections: words_sql.SPELLING_CORRECTIONS,
    words.correct_spelling: words_sql.CORRECTED_WORDS,
    words.lemmatize: words_sql.LEMMAS,
    features.tokenize_whitespace: features_sql.WHITESPACE_TOKENS,
    features.tfidf_vocabulary: features_sql.VOCABULARY,
    features.tfidf: features_sql.TFIDF_WEIGHTS,
    models.naive_bayes: models_sql.NAIVE_BAYES_PARAMETERS,
    models.naive_bayes_predict: models_sql.NAIVE_BAYES_PREDICTIONS,
    scoring.feature_coefficients: scoring_sql.RANKED_COEFFICIENTS,
    scoring.top_features: scoring_sql.TOP_FEATURES,
    scoring.predict_scores: scoring_sql.ALL_MODEL_SCORES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.roc_curve: evaluation_sql.ROC_CURVES,
    evaluation.roc_auc: evaluation_sql.ROC_AUCS,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD,
    tuning.cross_validate: tuning_sql.NAIVE_BAYES_FOLD_AUCS,
    tuning.tune_naive_bayes_grid: tuning_sql.NAIVE_BAYES_GRID_TRIALS,
    tuning.best_trial_per_run: tuning_sql.BEST_TRIALS,
    pages.page_marker_flag: pages_sql.MISSING_PAGE_FLAGS,
    pages.page_availability_spells: pages_sql.AVAILABILITY_INTERVALS,
    streams.page_watch_stream: streams_sql.PAGE_ALERTS,
    streams.page_status_stream: streams_sql.PAGE_STATUS,
    streams.naive_bayes_stream: streams_sql.NAIVE_BAYES_ON_COUNTS,
    streams.confusion_matrix_stream: streams_sql.CONFUSION_COUNTS,
    streams.trial_state_stream: streams_sql.TRIAL_STATES,
}

SIZE_DEPENDENT_QUERIES = [
    cleaning.fold_accents,
    cleaning.expand_contractions,
    words.remove_stopwords,
    words.extract_entities,
    words.correct_spelling,
    features.tfidf,
    models.naive_bayes_predict,
    scoring.predict_scores,
    tuning.cross_validate,
]


def assert_query_matches_sql(spark, folder, query):
    actual = query(spark, folder).toArrow()
    expected = run_sql(folder, SQL_BY_QUERY[query])
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert expected.num_rows > 0
    assert_same_rows(to_tuples(actual), to_tuples(expected))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, any_dir, query):
    assert_query_matches_sql(spark, any_dir, query)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_query_with_large_table_plan_matches_sql(
    spark, odd_dir, large_data_plans, query
):
    assert_query_matches_sql(spark, odd_dir, query)
