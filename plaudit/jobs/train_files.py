"""Train on externally prepared files that have no ids, and score their records by row number.

The run directory has the same layout as in ``plaudit.jobs.train``, plus a ``predictions`` table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plaudit.jobs import report, train
from plaudit.ml.model import LinearModel
from plaudit.ml.search import SearchSettings
from plaudit.ml.settings import HYPERPARAMS_SCHEMA
from plaudit.plans.parallelism import run_concurrently
from plaudit.sources.csv_sets import read_keyless_set
from plaudit.sources.tables import create_local_df, write_table

_RESULT_SCHEMA = f"split string, row_no bigint, sentiment int, {HYPERPARAMS_SCHEMA}, cv_auc double, score double, prediction int"


@dataclass(frozen=True)
class TrainFilesSettings:
    """Job settings. Each input path is a semicolon-delimited file or directory with review and sentiment columns."""

    train_path: str
    test_path: str
    output_dir: str
    run_name: str = field(default_factory=train.timestamp)
    n_top_terms: int = report.N_TOP_TERMS
    search: SearchSettings = SearchSettings()

    @property
    def run_dir(self) -> str:
        return f"{self.output_dir}/{self.run_name}"


def run(spark: SparkSession, settings: TrainFilesSettings) -> DataFrame:
    """Score every record, labelled or not, with the best model. The result is empty if no trial has a score."""
    paths = settings.train_path, settings.test_path
    train_df, test_df = run_concurrently(
        spark, [partial(read_keyless_set, spark, path) for path in paths]
    )
    records = train_df.withColumns(
        {"split": lit("train"), "review_id": 2 * col("row_no")}
    ).unionByName(
        test_df.withColumns({"split": lit("test"), "review_id": 2 * col("row_no") + 1})
    )

    predictions = create_local_df(spark, [], _RESULT_SCHEMA)
    if best := train.search_and_publish(
        records, settings.run_dir, settings.search, settings.n_top_terms
    ):
        scored = LinearModel.load(spark, f"{settings.run_dir}/model").score(records)
        predictions = scored.select(
            "split",
            "row_no",
            "sentiment",
            *train.trial_columns(best),
            "score",
            "prediction",
        )
    return write_table(predictions, f"{settings.run_dir}/predictions")
