"""Cached sparse count blocks for a training set, and the per-block aggregations used by the solver.

A feature value is count * idf * row scale, so one count matrix serves every split and hyperparameter setting. Each
block consists of tiles of a few thousand rows. Most terms in a corpus are *singletons* that occur in only one row
(the ``own_*`` fields). Their optimal weights follow from that row's margin, so they are solved locally and never
shuffled during optimisation.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, posexplode

from plaudit.plans.limits import MAX_BLOCK_ENTRIES
from plaudit.plans.lineage import checkpoint
from plaudit.plans.ordering import add_row_index

# Pickle this module's functions by value and use plain namespaces as records, so executors don't need Plaudit.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
Block = Tile = SimpleNamespace

# Maximum number of smaller blocks that a full block is split into to keep all cores busy.
_MAX_CUTS = 16
# Approximate task memory cost of one shared term, measured in count entries.
_ENTRIES_PER_TERM = 30
_ENTRIES_PER_PRODUCT = 4096
_PADDING = 1.15


def cache_blocks(
    docs: DataFrame, vocabulary: DataFrame, normalises: bool
) -> tuple[RDD, int]:
    """Return a cached RDD of blocks keyed by block ID, one per partition, and the number of shared terms.

    A shared term occurs in more than one row. ``docs`` has ``sentiment``, ``held_out[split]`` and ``counts``;
    ``vocabulary`` has ``feature``, ``index``, ``n_docs`` and ``idf[split]``. Only each tile's distinct features are
    joined to the vocabulary.
    """
    spark = docs.sparkSession
    n_entries, n_shared = vocabulary.agg(
        F.sum("n_docs"), count_if(col("n_docs") > 1)
    ).first()
    n_full_blocks = (
        (n_entries or 1) + _ENTRIES_PER_TERM * n_shared
    ) / MAX_BLOCK_ENTRIES.of(spark)
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = min(
        math.ceil(n_full_blocks * _MAX_CUTS),
        n_cores * math.ceil(n_full_blocks / n_cores),
    )

    schema = f"features array<{vocabulary.schema['feature'].dataType.simpleString()}>, rows binary"
    encoded = docs.select("sentiment", "held_out", "counts").mapInArrow(_encode, schema)
    encoded = add_row_index(checkpoint(encoded), "tile")
    terms = encoded.select("tile", posexplode("features").alias("place", "feature"))
    terms = terms.join(vocabulary.hint("merge"), "feature").select(
        "tile", "place", "index", "n_docs", "idf"
    )
    rows = encoded.selectExpr("tile AS number", "rows", f"{normalises} AS normalises")
    tiles = (
        rows.groupBy("number")
        .cogroup(terms.groupBy("tile"))
        .applyInArrow(_build_tile, "number bigint, tile binary")
    )
    partitioned = tiles.rdd.map(
        lambda row: (row.number % n_blocks, tuple(row))
    ).partitionBy(n_blocks)
    return (
        partitioned.mapPartitionsWithIndex(_build_block, True).persist(
            StorageLevel.MEMORY_AND_DISK
        ),
        n_shared,
    )


def block_sums(
    block: Block,
    fits: Sequence,
    weights: np.ndarray,
    intercepts: np.ndarray,
    n_sums: int,
) -> tuple:
    """Aggregate over each fit's training rows, given the shared terms' per-count ``weights[term][fit]``.

    Returns per-term sums and overall totals. The per-term sums are the first ``n_sums`` of x * residual,
    x^2 * curvature, x and x^2, where x is the feature value without its idf. The totals are the loss (including the
    singleton terms' penalty / C), the residual and the curvature.
    """
    term_sums = np.zeros((n_sums, *weights.shape))
    totals = np.zeros((3, len(fits)))
    splits = [fit.split for fit in fits]
    for tile in block.tiles:
        scale = (tile.scale * tile.is_fitted).take(splits, 1)
        is_fitted = tile.is_fitted.take(splits, 1)
        errors, _, singleton_penalty = _compute_errors(tile, fits, weights, intercepts)
        odds = np.exp(-np.abs(errors))
        prob = is_fitted / (1 + odds)
        residual = np.where(errors > 0, 1, odds) * prob * tile.sign
        curvature = odds * prob * prob
        loss = (np.maximum(errors, 0) + np.log1p(odds)) * is_fitted
        totals += loss.sum(0) + singleton_penalty, residual.sum(0), curvature.sum(0)
        for term_sum, factor, power in zip(
            term_sums, (residual, curvature, 1, 1), (1, 2, 1, 2)
        ):
            term_sum[tile.terms] += _sparse_matmul(
                tile.by_term, factor * scale**power, power
            )
    return term_sums, totals


def own_weights(
    block: Block, fits: Sequence, weights: np.ndarray, intercepts: np.ndarray
) -> Iterator[tuple]:
    """Yield each tile's singleton term indices and their optimal ``weights[term][fit]``.

    Under L1, the weight is split evenly among the singleton terms with the largest value in the row.
    """
    for tile in block.tiles:
        _, shifts, _ = _compute_errors(tile, fits, weights, intercepts)
        shifts = -tile.sign[tile.owners] * shifts
        solution = np.zeros((len(tile.own_terms), len(fits)))
        for fit_idx, fit in enumerate(fits):
            x = tile.own_values[:, fit.split]
            active_x = (
                x * (x == tile.own_reach[tile.owner, fit.split, 1]) if fit.l1 else x
            )
            sq_norm = np.bincount(tile.owner, active_x * x)[tile.owner]
            np.divide(
                shifts[tile.owner, fit_idx] * active_x,
                sq_norm,
                out=solution[:, fit_idx],
                where=sq_norm > 0,
            )
        yield tile.own_terms, solution


def held_out_margins(
    block: Block, fits: Sequence, weights: np.ndarray, intercepts: np.ndarray
) -> Iterator[tuple]:
    """Yield the fit IDs, row indices, labels and margins of each tile's held-out rows.

    A held-out row's singleton terms were never fitted, so they don't contribute to its margin.
    """
    for tile in block.tiles:
        rows, columns = np.nonzero(~tile.is_fitted.take([fit.split for fit in fits], 1))
        fit_ids = np.array([fit.number for fit in fits])
        labels = (tile.sign[rows, 0] < 0).astype(np.int32)
        yield fit_ids[columns], rows, labels, _compute_margins(
            tile, fits, weights, intercepts
        )[rows, columns]


def _compute_margins(
    tile: Tile, fits: Sequence, weights: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    return (
        _sparse_matmul(tile.by_row, weights[tile.terms])
        * tile.scale.take([fit.split for fit in fits], 1)
        + intercepts
    )


def _compute_errors(
    tile: Tile, fits: Sequence, weights: np.ndarray, intercepts: np.ndarray
) -> tuple:
    """Return each row's wrong-class log-odds, the reduction due to singleton terms, and those terms' penalty / C."""
    errors = _compute_margins(tile, fits, weights, intercepts) * tile.sign
    shifts = np.zeros((len(tile.owners), len(fits)))
    penalties = np.zeros(len(fits))
    for fit_idx, fit in enumerate(fits):
        effective_c = np.maximum(
            fit.c * tile.own_reach[:, fit.split, int(fit.l1)], 1e-300
        )
        shift = (_l1_shift if fit.l1 else _l2_shift)(
            errors[tile.owners, fit_idx], effective_c
        )
        shifts[:, fit_idx], penalties[fit_idx] = shift, np.sum(
            (shift if fit.l1 else shift * shift / 2) / effective_c
        )
    errors[tile.owners] -= shifts
    return errors, shifts, penalties


def _l1_shift(error: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Return the u that minimises |u| / reach + log(1 + exp(error - u))."""
    return np.maximum(error + np.log(np.maximum(reach - 1, 1e-300)), 0) * (reach > 1)


def _l2_shift(error: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Return the u that minimises u^2 / (2 * reach) + log(1 + exp(error - u)).

    Uses Newton's method, with an initial value from which it cannot overshoot.
    """
    shift, step = np.clip(error, 0, reach), np.ones(1)
    while np.abs(step).max(initial=0) > 1e-5:
        prob = (1 + np.tanh((error - shift) / 2)) / 2
        step = (reach * prob - shift) / (1 + reach * prob * (1 - prob))
        shift += step
    return shift


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each batch as one tile: its distinct features, and pickled rows that index into them."""
    for batch in filter(len, batches):
        features, counts = batch["counts"].flatten().flatten()
        features = features.dictionary_encode()
        held_out = batch["held_out"].flatten().fill_null(True)
        lengths = batch["counts"].value_lengths().fill_null(0)
        columns = batch["sentiment"], held_out, lengths, features.indices, counts
        arrays = [
            _downcast(column.to_numpy(zero_copy_only=False)) for column in columns
        ]
        distinct_features = pa.ListArray.from_arrays(
            [0, len(features.dictionary)], features.dictionary
        )
        yield pa.record_batch(
            [distinct_features, pa.array([pickle.dumps(arrays)])], ["features", "rows"]
        )


def _build_tile(encoded: pa.Table, terms: pa.Table) -> pa.Table:
    labels, held_out, lengths, positions, counts = pickle.loads(
        encoded["rows"][0].as_py()
    )
    is_fitted = held_out.reshape(len(labels), -1) == 0
    n_rows, n_splits = is_fitted.shape
    terms = terms.sort_by("place")
    indices = terms["index"].to_numpy()
    is_shared = terms["n_docs"].to_numpy() > 1
    idf = terms["idf"].combine_chunks().flatten().to_numpy().reshape(-1, n_splits)
    rows = np.repeat(np.arange(n_rows), lengths)
    scale = np.ones(is_fitted.shape)
    if encoded["normalises"][0].as_py():
        norms = np.sqrt(
            [
                np.bincount(rows, (counts * split_idf[positions]) ** 2, n_rows)
                for split_idf in idf.T
            ]
        ).T
        scale /= np.where(norms > 0, norms, np.inf)

    shared_mask = is_shared[positions]
    singleton_mask = ~is_shared[positions]
    columns = (np.cumsum(is_shared) - 1)[positions[shared_mask]]
    singleton_rows, row_inverse = np.unique(rows[singleton_mask], return_inverse=True)
    singleton_values = (
        counts[singleton_mask, None]
        * idf[positions[singleton_mask]]
        * (scale * is_fitted)[rows[singleton_mask]]
    )
    # The effect of a row's singleton terms depends on their sum of squares under L2, and on their maximum under L1.
    singleton_norms = np.zeros((len(singleton_rows), n_splits, 2))
    np.add.at(singleton_norms[..., 0], row_inverse, singleton_values**2)
    np.maximum.at(singleton_norms[..., 1], row_inverse, singleton_values)
    tile = Tile(
        sign=1 - 2.0 * labels[:, None],
        is_fitted=is_fitted,
        scale=scale,
        by_row=_build_sparse_matrix(
            rows[shared_mask], columns, counts[shared_mask], n_rows
        ),
        by_term=_build_sparse_matrix(
            columns, rows[shared_mask], counts[shared_mask], is_shared.sum()
        ),
        owners=singleton_rows,
        owner=row_inverse,
        own_terms=indices[positions[singleton_mask]],
        own_values=singleton_values,
        own_reach=singleton_norms,
    )
    return pa.table(
        {
            "number": encoded["number"],
            "tile": [pickle.dumps((tile, indices[is_shared], idf[is_shared]))],
        }
    )


def _build_block(number: int, dealt: Iterable[tuple]) -> Iterator[tuple[int, Block]]:
    """Merge a partition's tiles into a block, remapping each tile's ``terms`` to positions in the block's ``terms``."""
    if records := [pickle.loads(payload) for _, (_, payload) in sorted(dealt)]:
        tiles, indices, idf = zip(*records)
        terms, first_indices = np.unique(np.concatenate(indices), return_index=True)
        for tile, tile_indices in zip(tiles, indices):
            tile.terms = _downcast(np.searchsorted(terms, tile_indices))
        yield number, Block(
            tiles=tiles, terms=terms, idf=np.concatenate(idf)[first_indices]
        )


def _build_sparse_matrix(
    rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, n_rows: int
) -> tuple:
    """Build a sparse matrix with rows bucketed by length, zero-padded so each group multiplies as one dense array."""
    order = np.argsort(_downcast(rows), kind="stable")
    columns = _downcast(columns)[order]
    counts = counts[order]
    lengths = np.bincount(rows, minlength=n_rows)
    starts = np.cumsum(lengths) - lengths
    nonempty_rows = np.flatnonzero(lengths)
    groups = []
    buckets = np.log(lengths[nonempty_rows]) // np.log(_PADDING)
    for bucket in np.unique(buckets):
        bucket_rows = nonempty_rows[buckets == bucket]
        offsets = np.arange(lengths[bucket_rows].max())
        group_size = max(_ENTRIES_PER_PRODUCT // len(offsets), 1)
        for group in np.split(
            bucket_rows, range(group_size, len(bucket_rows), group_size)
        ):
            is_entry = offsets < lengths[group, None]
            entries = starts[group, None] + offsets * is_entry
            groups.append(
                (
                    _downcast(group),
                    columns[entries],
                    (counts[entries] * is_entry)[:, None],
                )
            )
    return n_rows, groups


def _sparse_matmul(sparse: tuple, dense: np.ndarray, power: int = 1) -> np.ndarray:
    """Multiply a sparse count matrix by a dense matrix, squaring the counts first if ``power`` is 2."""
    n_rows, groups = sparse
    result = np.zeros((n_rows, 1, dense.shape[1]))
    for rows, columns, counts in groups:
        result[rows] = (
            counts if power == 1 else np.square(counts, dtype=float)
        ) @ dense.take(columns, 0)
    return result[:, 0]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
