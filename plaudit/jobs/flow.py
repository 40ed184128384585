"""End-to-end flow: prepare the data, train, then write a completion notice. Safe to restart at any point.

Writes ``prepared``, ``runs`` and finally ``notice.json`` under ``output_dir``. A stage counts as
complete only once its final JSON file is fully written, and completed stages are skipped.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from plaudit.jobs import prepare, report, score, train
from plaudit.ml.search import SearchSettings
from plaudit.ml.settings import HYPERPARAMS_SCHEMA, Hyperparams
from plaudit.sources import files
from plaudit.sources.tables import create_local_df

log = logging.getLogger(__name__)

_RESULT_SCHEMA = f"review_id bigint, split string, sentiment int, {HYPERPARAMS_SCHEMA}, score double, prediction int"


@dataclass(frozen=True)
class FlowSettings:
    input_path: str
    word_lists_dir: str
    output_dir: str
    has_ids: bool = True
    test_size: float = 0.2
    seed: int = 1234
    multi_line: bool = True
    learn_words: bool = False
    search: SearchSettings = SearchSettings()

    @property
    def preparation(self) -> prepare.PrepareSettings:
        shared = {
            field.name: getattr(self, field.name)
            for field in fields(prepare.PrepareSettings)
        }
        return prepare.PrepareSettings(
            **{**shared, "output_dir": f"{self.output_dir}/prepared"}
        )

    def training(self, data_version: str) -> train.TrainSettings:
        """Build the training settings. The run name hashes the data version and search, so only matches resume."""
        run_name = hashlib.sha256(
            f"{data_version}{asdict(self.search)}".encode()
        ).hexdigest()[:16]
        return train.TrainSettings(
            self.preparation.output_dir,
            f"{self.output_dir}/runs",
            run_name,
            search=self.search,
        )


def run(spark: SparkSession, settings: FlowSettings) -> DataFrame:
    """Return the saved model's score for each valid review. Without a model, return no rows and write no notice."""
    if prepare.load_completed_manifest(spark, settings.preparation):
        log.info("The prepared sets are complete; skipping preparation.")
    else:
        prepare.run(spark, settings.preparation)
    train_settings = settings.training(
        prepare.load_completed_manifest(spark, settings.preparation)["version"]
    )

    model_path = f"{train_settings.run_dir}/model/model.json"
    if files.read_json(spark, model_path):
        log.info("Run %s is complete; skipping training.", train_settings.run_name)
    else:
        train.run(spark, train_settings)
    model = files.read_json(spark, model_path)
    if not model:
        return create_local_df(spark, [], _RESULT_SCHEMA)

    _write_completion_notice(
        spark, f"{settings.output_dir}/notice.json", train_settings.run_dir, model
    )
    hyperparam_columns = report.setting_columns(Hyperparams(**model["setting"]))
    scores = spark.read.parquet(f"{train_settings.run_dir}/scores")
    return scores.select(
        "review_id", "split", "sentiment", *hyperparam_columns, "score", "prediction"
    )


def run_and_score(
    spark: SparkSession, settings: FlowSettings, score_settings: score.ScoreSettings
) -> DataFrame:
    """Run the flow, then score raw reviews with its saved model. Reviews in neither split are marked 'unlabelled'."""
    flow_scores = run(spark, settings).drop("sentiment")
    if flow_scores.isEmpty():
        return flow_scores
    notice = files.read_json(spark, f"{settings.output_dir}/notice.json")
    scored = score.run(
        spark, replace(score_settings, model_dir=f"{notice['run_dir']}/model")
    )
    split = coalesce("split", lit("unlabelled")).alias("split")
    hyperparam_columns = report.setting_columns(Hyperparams(**notice["setting"]))
    scored = scored.join(flow_scores.select("review_id", "split"), "review_id", "left")
    return scored.select("review_id", split, *hyperparam_columns, "score", "prediction")


def _write_completion_notice(
    spark: SparkSession, path: str, run_dir: str, model: dict
) -> None:
    existing_notice = files.read_json(spark, path)
    if not existing_notice or existing_notice["run_dir"] != run_dir:
        finished_at = datetime.now(timezone.utc).isoformat()
        notice = {
            "finished_at": finished_at,
            "run_dir": run_dir,
            "setting": model["setting"],
            **model["metrics"],
        }
        files.write_json(spark, path, notice)
