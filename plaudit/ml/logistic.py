"""Logistic regression that minimises penalty + C * summed log loss, with an unpenalised intercept.

All fits, regardless of size, use the solver and convergence criterion in ``plaudit.ml.descent``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, lit

from plaudit.ml.blocks import cache_blocks
from plaudit.ml.descent import Fit, minimize
from plaudit.ml.settings import Hyperparams
from plaudit.ml.training_set import FittedModels, TrainingSet
from plaudit.plans.lineage import store
from plaudit.plans.ordering import add_row_index


class Logistic:
    """Logistic regression estimator that caches the rows as blocks once and reuses them for every split and setting."""

    def __init__(self, training: TrainingSet):
        self._training = training
        self._indexed = add_row_index(training.vocabulary.rows, "index")
        self._blocks, self._n_shared = cache_blocks(
            training.docs, self._indexed, training.vectorizer.normalises
        )

    def fit(self, settings: Sequence[Hyperparams]) -> FittedModels:
        training = self._training
        fits = [
            Fit(
                fit_id,
                split,
                size.n_fitted,
                setting.c,
                float(setting.penalty == "l1"),
                size.log_odds,
            )
            for fit_id, ((split, size), setting) in enumerate(
                product(enumerate(training.sizes), settings)
            )
        ]

        def group_by_split(values: Sequence) -> list[Sequence]:
            return [
                values[start : start + len(settings)]
                for start in range(0, len(fits), len(settings))
            ]

        weight = array(
            *(
                F.slice("weights", ids[0] + 1, len(settings))
                for ids in group_by_split(range(len(fits)))
            )
        )
        weights_df, margins_df = self._solve(fits, len(settings))
        weights_df = weights_df.select("feature", "idf", weight.alias("weight"))
        # Materialise only if the last split has no held-out rows, since it yields a model. Other weights are rarely read.
        weights_df = (
            weights_df
            if training.sizes[-1].n_held_out
            else store(weights_df, "weights")
        )
        terms = training.vocabulary.derive(
            weights_df, len(fits) + 2 * len(training.splits)
        )
        return FittedModels(
            terms,
            group_by_split([fit.intercept for fit in fits]),
            group_by_split([0.0] * len(fits)),
            margins_df,
        )

    def _solve(
        self, fits: Sequence[Fit], n_settings: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the vocabulary with ``weights[fit]`` (0 for fits missing a class), and the held-out margins."""
        n_fits = len(fits)
        solvable_ids = [fit.number for fit in fits if fit.intercept is not None]
        if not solvable_ids:
            return (
                self._indexed.withColumn("weights", array_repeat(lit(0.0), n_fits)),
                None,
            )

        def to_weight_columns(indices: np.ndarray, solved_weights: np.ndarray) -> list:
            weights = np.zeros((len(indices), n_fits))
            weights[:, solvable_ids] += solved_weights
            return [
                indices,
                pa.ListArray.from_arrays(
                    np.arange(len(indices) + 1) * n_fits, weights.ravel()
                ),
            ]

        def to_margin_columns(fit_ids: np.ndarray, *other_columns: np.ndarray) -> list:
            return [*np.divmod(fit_ids.astype(np.int32), n_settings), *other_columns]

        weights, margins = minimize(
            self._training.spark,
            self._blocks,
            self._n_shared,
            [fits[i] for i in solvable_ids],
        )
        weights = self._table(
            weights, to_weight_columns, index="bigint", weights="array<double>"
        )
        margins = self._table(
            margins,
            to_margin_columns,
            split_no="int",
            setting_no="int",
            row_no="bigint",
            label="int",
            margin="double",
        )
        return self._indexed.join(weights.hint("merge"), "index"), margins

    def _table(
        self, chunks: RDD, to_columns: Callable[..., list], **column_types: str
    ) -> DataFrame:
        """Convert an RDD of array tuples to a DataFrame via Arrow, without creating a Python object per value."""

        def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (chunk for batch in batches for chunk in batch[0]):
                yield pa.record_batch(
                    to_columns(*pickle.loads(chunk.as_py())), list(column_types)
                )

        pickled_df = self._training.spark.createDataFrame(
            chunks.map(pickle.dumps), "binary"
        )
        return pickled_df.mapInArrow(
            deserialize, ", ".join(map(" ".join, column_types.items()))
        )
