"""Cross-validate the two model families independently, then test and save only the better one.

Each family's score is cached in ``output_dir``/validation, so the two can run as separate
applications. The comparison validates any family without a cached score and writes ``output_dir``/model.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plaudit.ml.model import MARGIN_DECIMALS, LinearModel
from plaudit.ml.settings import FAMILIES, LOG_REG, NAIVE_BAYES, Hyperparams
from plaudit.ml.trainer import Trainer, Validator
from plaudit.operators.corpus import filter_labelled_rows
from plaudit.operators.metrics import roc_auc
from plaudit.plans.parallelism import run_concurrently
from plaudit.sources import files
from plaudit.sources.tables import create_local_df, read_table, table_path

# Ties are broken in favour of the first candidate.
CANDIDATE_MODELS = {
    LOG_REG: Hyperparams.log_reg(),
    NAIVE_BAYES: Hyperparams.naive_bayes(),
}


@dataclass(frozen=True)
class CompareSettings:
    """If ``only_validate`` is set, only that family is cross-validated and no model is selected."""

    data_dir: str
    output_dir: str
    only_validate: str = field(default="", metadata={"choices": FAMILIES})


def run(spark: SparkSession, settings: CompareSettings) -> DataFrame:
    """Return each family's ``cv_auc`` and ``is_best`` flag, plus ``test_auc`` for the best family."""
    prepared = read_table(spark, settings.data_dir, "prepared_reviews")
    cv_aucs = _cross_validate(prepared, settings)
    eligible_families = [
        family
        for family, auc in cv_aucs.items()
        if auc is not None and not settings.only_validate
    ]
    best_family = max(eligible_families, key=cv_aucs.get, default=None)
    test_aucs = {}
    if best_family:
        model = Trainer(filter_labelled_rows(prepared, "train")).fit(
            CANDIDATE_MODELS[best_family]
        )
        test_aucs[best_family] = _test_auc(model, prepared)
        model.save(
            f"{settings.output_dir}/model",
            cv_auc=cv_aucs[best_family],
            test_auc=test_aucs[best_family],
        )
    rows = [
        (family, auc, family == best_family, test_aucs.get(family))
        for family, auc in cv_aucs.items()
    ]
    return create_local_df(
        spark, rows, "family string, cv_auc double, is_best boolean, test_auc double"
    )


def _cross_validate(
    prepared: DataFrame, settings: CompareSettings
) -> dict[str, float | None]:
    """Return the mean AUC of each requested family, reusing cached results for the same input fingerprint."""
    spark = prepared.sparkSession
    families = [settings.only_validate] if settings.only_validate else CANDIDATE_MODELS
    paths = {
        family: f"{settings.output_dir}/validation/{family}.json" for family in families
    }
    fingerprint = files.fingerprint(
        spark, table_path(settings.data_dir, "prepared_reviews")
    )

    def is_cached(family: str) -> bool:
        cached = files.read_json(spark, paths[family])
        return cached is not None and cached["input_fingerprint"] == fingerprint

    def validate_and_cache(validator: Validator, family: str) -> None:
        (result,) = validator.validate([CANDIDATE_MODELS[family]])
        files.write_json(
            spark,
            paths[family],
            {"cv_auc": result.mean_auc, "input_fingerprint": fingerprint},
        )

    if missing := [family for family in families if not is_cached(family)]:
        validator = Validator.k_fold(filter_labelled_rows(prepared, "train"))
        run_concurrently(
            spark,
            [partial(validate_and_cache, validator, family) for family in missing],
        )
    return {
        family: files.read_json(spark, path)["cv_auc"] for family, path in paths.items()
    }


def _test_auc(model: LinearModel, prepared: DataFrame) -> float | None:
    scored = model.score(
        filter_labelled_rows(prepared, "test").select(
            "review_id", "split", "sentiment", "review"
        )
    )
    predictions = scored.withColumns(
        {"label": col("sentiment"), "score": F.round("margin", MARGIN_DECIMALS)}
    )
    auc_row = roc_auc(predictions, ["split"]).first()
    return auc_row.auc if auc_row else None
