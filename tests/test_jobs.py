"""End-to-end tests for the batch jobs, including reruns and interruptions."""

import csv
import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from plaudit import cli
from plaudit.jobs import prepare, score, stream
from plaudit.ml.settings import Hyperparams
from plaudit.ml.trainer import Trainer
from plaudit.ml.vectorizers import HASHED, TFIDF
from plaudit.queries import evaluation_sql, tuning
from plaudit.queries.shared import read_training_rows
from plaudit.sources.tables import read_table
from tests.support import plain_models as plain
from tests.support.odd_tables import START_TIME
from tests.support.plain_models import Doc, load_docs
from tests.support.plain_text import SENTIMENT_TO_LABEL, ReferencePreprocessor
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    read_rows,
    to_tuples,
    write_tables,
)


def expected_valid_reviews(data_dir):
    preprocessor = ReferencePreprocessor.load(data_dir)
    rows = (
        row
        for row in read_rows(data_dir, "reviews")
        if row[1] is not None and row[2] in SENTIMENT_TO_LABEL
    )
    return [(row[0], *preprocessor.prepare(row[1], row[2])) for row in rows]


def test_cli_runs_query_and_writes_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name=evaluation.roc_auc",
            f"--data-dir={odd_dir}",
            f"--result-path={tmp_path}/aucs",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/aucs"),
        to_tuples(run_sql(odd_dir, evaluation_sql.ROC_AUCS)),
    )


def assert_roc_points_match_scores(spark, run_dir):
    scores, points = (
        spark.read.parquet(f"{run_dir}/{table}").collect()
        for table in ("scores", "roc_curves")
    )
    for split, _, threshold, *rates in points:
        by_class = (
            [
                row.score
                for row in scores
                if (row.split, row.sentiment) == (split, label)
            ]
            for label in (0, 1)
        )
        assert rates == pytest.approx(
            [np.mean(np.array(values) >= (threshold or np.inf)) for values in by_class]
        )
    assert {(split, rate, rate) for split in ("train", "test") for rate in (0, 1)} < {
        (p[0], *p[3:]) for p in points
    }


@pytest.mark.parametrize(
    ("setting", "vectorizer"),
    [(Hyperparams.naive_bayes(), HASHED), (Hyperparams.log_reg(), TFIDF)],
)
def test_saved_model_scores_raw_reviews(spark, odd_dir, tmp_path, setting, vectorizer):
    Trainer(read_training_rows(spark, odd_dir), vectorizer).fit(setting).save(
        f"{tmp_path}/model"
    )
    reviews = [row for row in read_rows(odd_dir, "reviews") if row[1] is not None]
    docs = [
        Doc(row[0], "", ReferencePreprocessor.load(odd_dir).prepare(row[1])[0], None)
        for row in reviews
    ]
    ref_model = plain.fit(load_docs(odd_dir, "train"), setting, vectorizer is HASHED)
    expected_scores = plain.sigmoid(ref_model.margins(docs)).tolist()

    if vectorizer is HASHED:
        scored_df = score.run(
            spark,
            score.ScoreSettings(odd_dir, str(tmp_path), model_dir=f"{tmp_path}/model"),
        )
        assert_same_rows(
            scored_df.drop("prediction"),
            zip((doc.review_id for doc in docs), expected_scores),
        )
    else:
        settings = stream.StreamSettings(
            "daily-sentiment", odd_dir, str(tmp_path), model_dir=f"{tmp_path}/model"
        )
        total = sum(
            day.n_reviews * day.mean_score
            for day in stream.run(spark, settings).collect()
        )
        assert total == pytest.approx(
            sum(value for value, row in zip(expected_scores, reviews) if row[4]),
            rel=1e-3,
        )


def test_refits_best_logged_trial_and_writes_results(spark, odd_dir, tmp_path):
    trial_log = [
        (1, 1, 0, "log_reg", None, "l2", 99.0, "ok", 0.99, START_TIME),
        (2, 1, 1, "naive_bayes", 0.5, None, None, "ok", 0.98, START_TIME),
        (3, 1, 1, "naive_bayes", 0.5, None, None, "fail", 0.98, START_TIME),
        (4, 3, 0, "naive_bayes", 0.5, None, None, "ok", 0.9, START_TIME),
        (5, 2, 7, "log_reg", 0.3, "l2", 2.0, "ok", 0.9, START_TIME),
    ]
    input_dir = write_tables(
        tmp_path,
        trial_log=trial_log,
        prepared_reviews=read_rows(odd_dir, "prepared_reviews"),
    )
    ref_model = plain.fit(load_docs(input_dir, "train"), Hyperparams.log_reg("l2", 2))
    test = load_docs(input_dir, "test")

    result = tuning.select_best_and_evaluate(spark, input_dir, str(tmp_path / "out"))

    assert_same_rows(
        result,
        [
            (
                *trial_log[4][1:7],
                len(test),
                round(ref_model.auc(test), 2),
                *ref_model.confusion(test),
            )
        ],
    )
    top_weights_df = (
        spark.read.parquet(str(tmp_path / "out" / "top_terms"))
        .filter("term_rank = 1")
        .select("weight")
    )
    assert_same_rows(
        top_weights_df,
        [(float(ref_model.weights.min()),), (float(ref_model.weights.max()),)],
        tolerance=1e-3,
    )
    assert tuning.select_best_and_evaluate(
        spark, write_tables(tmp_path, trial_log=trial_log[:3])
    ).isEmpty()
