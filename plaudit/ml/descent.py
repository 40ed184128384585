"""Distributed L-BFGS solver for logistic regression with any number of rows and terms.

Rows are cached in blocks and coefficients in shards, and all folds and hyperparameter settings share each pass over
the data. In a pass, each shard sends each block the weights of that block's terms and receives per-term sums back.
Steps use L-BFGS on centred features scaled by their curvature; under L1, no weight crosses zero within a step. The
search direction needs only dot products, as in Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce" (2014), so
no vectors are collected to the driver. A step that increases the objective is retried with a smaller step size.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import SparkSession

from plaudit.ml.blocks import Block, block_sums, held_out_margins, own_weights
from plaudit.plans.limits import MAX_DENSE_COEFFICIENTS, MAX_SOLVER_ITERATIONS

cloudpickle.register_pickle_by_value(sys.modules[__name__])
# A shard holds one Part per fit: the slice of that fit's vectors for the shard's terms.
Shard = Part = SimpleNamespace

# A fit has converged when the decrease predicted from its gradient is at most this fraction of the objective.
TOLERANCE = 1e-7

_TYPICAL_LOSS_CURVATURE = 0.125
# Fraction of its typical curvature added to each term's curvature, to keep steps short where the loss is flat.
_DAMPING = 0.03
_HISTORY_SIZE = 8
_PASSES_PER_CHECKPOINT = 15
_PASSES_PER_CURVATURE = 3


class NotConverged(RuntimeError):
    """Raised when a logistic regression does not converge within the iteration limit."""


@dataclass
class Fit:
    """Optimiser state for one objective: penalty + ``c`` * summed log loss over a split's training rows."""

    number: int
    split: int
    n_rows: int
    c: float
    l1: float
    intercept: float | None
    is_done: bool = False
    is_accepted: bool = True
    objective: float = math.inf
    rate: float = 1.0
    # Coefficients of the next search direction: over the stored steps, and over the gradient differences followed
    # by the current gradient.
    of_steps: Sequence[float] = ()
    of_slopes: Sequence[float] = ()

    def assess(
        self, totals: np.ndarray, step_dot_grad: np.ndarray, grad_dot_grad: np.ndarray
    ) -> None:
        """Check convergence at the trial point, then either backtrack or accept it and run the two-loop recursion."""
        objective, sq_grad_norm = totals
        self.is_done = sq_grad_norm / 2 <= TOLERANCE * objective
        self.is_accepted = objective <= self.objective
        if not self.is_accepted:
            self.rate /= 3
            return
        self.objective, self.rate = objective, min(2 * self.rate, 1)
        curvatures = step_dot_grad.diagonal()
        usable = np.flatnonzero(curvatures > 1e-8 * grad_dot_grad.diagonal()[:-1])
        self.of_steps, self.of_slopes = np.zeros(len(curvatures)), np.append(
            np.zeros(len(curvatures)), -1
        )
        for i in usable[::-1]:
            self.of_steps[i] = step_dot_grad[i] @ self.of_slopes / curvatures[i]
            self.of_slopes[i] = -self.of_steps[i]
        self.of_slopes *= (
            curvatures[usable[-1]] / grad_dot_grad[usable[-1], usable[-1]]
            if len(usable)
            else 0.5
        )
        for i in usable:
            prev_steps_dot = step_dot_grad[:i, i] @ self.of_steps[:i]
            self.of_steps[i] -= (
                grad_dot_grad[i] @ self.of_slopes + prev_steps_dot
            ) / curvatures[i]


def minimize(
    spark: SparkSession, blocks: RDD, n_shared_terms: int, fits: Sequence[Fit]
) -> tuple[RDD, RDD]:
    """Minimise each fit's objective and set its intercept, or raise ``NotConverged``.

    Returns an RDD of ``(indices, weights[term][fit])`` chunks and an RDD of ``held_out_margins`` chunks.
    """
    n_blocks = blocks.getNumPartitions()
    max_steps = MAX_SOLVER_ITERATIONS.of(spark)
    terms_per_shard = max(
        MAX_DENSE_COEFFICIENTS.of(spark) // (len(fits) * _HISTORY_SIZE), _HISTORY_SIZE
    )
    n_shards = max(math.ceil(n_shared_terms / terms_per_shard), n_blocks)
    n_partitions = min(n_shards, max(n_blocks, spark.sparkContext.defaultParallelism))
    shards = (
        blocks.flatMap(partial(_term_requests, n_shards))
        .groupByKey(n_partitions)
        .map(_build_shard, True)
    )
    if n_shards == 1:
        # With one block and one shard there is nothing to shuffle, so run all passes in one task, not one job each.
        shards = _shuffle_to_cached(
            shards.mapValues(lambda shard: (0, shard)),
            blocks,
            partial(_minimize_single_shard, fits, max_steps),
        )
        shards.persist(StorageLevel.MEMORY_AND_DISK)
    else:
        shards = _minimize_distributed(shards, blocks, fits, max_steps)
    try:
        offsets = (
            shards.values()
            .map(lambda shard: _compute_centering_offsets(shard, fits))
            .collect()
        )
        if not offsets:
            raise NotConverged(
                f"Logistic regression has not converged in {max_steps} steps; see {MAX_SOLVER_ITERATIONS.key}."
            )
        for fit, intercept in zip(fits, sum(offsets)):
            fit.intercept = float(intercept)
        solved = shards.mapValues(_drop_history)
        solved.checkpoint()
        solved.count()
    finally:
        shards.unpersist()
    shared_weights = solved.values().map(
        lambda shard: (shard.terms, _weights(shard, fits)[: len(shard.terms)])
    )

    def map_blocks(func: Callable[..., Iterable]) -> RDD:
        weight_msgs = solved.values().flatMap(partial(_weight_messages, fits))
        return _shuffle_to_cached(
            weight_msgs,
            blocks,
            lambda _, block, received: func(block, fits, *_offered(block, received)),
        )

    return shared_weights.union(map_blocks(own_weights)), map_blocks(held_out_margins)


def _iter_passes(
    fits: Sequence[Fit], max_steps: int
) -> Iterator[tuple[list[Fit], int]]:
    """Yield, for each pass, the unconverged fits and the number of per-term sums they need."""
    for step in range(max_steps + 1):
        if not (active_fits := [fit for fit in fits if not fit.is_done]):
            return
        yield active_fits, (
            4 if step == 0 else 2 if step % _PASSES_PER_CURVATURE == 0 else 1
        )


def _minimize_distributed(
    shards: RDD, blocks: RDD, fits: Sequence[Fit], max_steps: int
) -> RDD:
    """Return the cached shards at convergence, or an empty RDD if any fit does not converge."""
    for pass_no, (active_fits, n_sums) in enumerate(_iter_passes(fits, max_steps), 1):
        weight_msgs = (
            shards.values()
            .map(partial(_take_step, active_fits))
            .flatMap(partial(_weight_messages, active_fits))
        )
        sum_msgs = _shuffle_to_cached(
            weight_msgs, blocks, partial(_sum_messages, active_fits, n_sums)
        )
        prev_shards = shards
        shards = _shuffle_to_cached(
            sum_msgs, shards, partial(_update_shard, active_fits), keeps_keys=True
        )
        shards.persist(StorageLevel.MEMORY_AND_DISK)
        if pass_no % _PASSES_PER_CHECKPOINT == 0:
            shards.checkpoint()
        totals = (
            shards.values()
            .map(lambda shard: shard.totals)
            .reduce(_sum_partial_aggregates)
        )
        prev_shards.unpersist()
        for fit, fit_totals in zip(active_fits, totals):
            fit.assess(*fit_totals)
    if all(fit.is_done for fit in fits):
        return shards
    return shards.unpersist().context.emptyRDD()


def _minimize_single_shard(
    fits: Sequence[Fit], max_steps: int, number: int, block: Block, received: dict
) -> Iterator[tuple]:
    """Run all passes within one task, and yield the shard only if every fit converges."""
    (shard,) = received.values()
    for active_fits, n_sums in _iter_passes(fits, max_steps):
        ((_, weight_msg),) = _weight_messages(
            active_fits, _take_step(active_fits, shard)
        )
        ((_, sum_msg),) = _sum_messages(
            active_fits, n_sums, number, block, dict([weight_msg])
        )
        ((_, shard),) = _update_shard(active_fits, number, shard, dict([sum_msg]))
        for fit, fit_totals in zip(active_fits, shard.totals):
            fit.assess(*fit_totals)
    if all(fit.is_done for fit in fits):
        yield number, shard


def _shuffle_to_cached(
    messages: RDD, cached: RDD, func: Callable[..., Iterable], keeps_keys: bool = False
) -> RDD:
    """Join ``(key, (sender, payload))`` messages to the cached records and apply ``func`` to each record.

    Only the messages are shuffled. ``keeps_keys`` is passed to Spark as ``preservesPartitioning``.
    """

    def join_partition(records: Iterable[tuple]) -> Iterator:
        received = defaultdict(dict)
        for key, record in records:
            if isinstance(record, tuple):
                received[key].update([record])
            else:
                yield from func(key, record, dict(sorted(received.pop(key).items())))

    # A union of co-partitioned RDDs concatenates matching partitions, so the messages precede the cached records.
    return (
        messages.partitionBy(cached.getNumPartitions())
        .union(cached)
        .mapPartitions(join_partition, keeps_keys)
    )


def _places(block: Block, n_shards: int) -> list[np.ndarray]:
    """Return the positions of each shard's terms within ``block.terms``."""
    shard_ids = block.terms % n_shards
    return np.split(
        np.argsort(shard_ids, kind="stable"),
        np.cumsum(np.bincount(shard_ids, minlength=n_shards))[:-1],
    )


def _term_requests(n_shards: int, numbered: tuple[int, Block]) -> Iterator[tuple]:
    block_id, block = numbered
    for shard_id, positions in enumerate(_places(block, n_shards)):
        yield shard_id, (block_id, block.terms[positions], block.idf[positions])


def _build_shard(requests: tuple[int, Iterable[tuple]]) -> tuple[int, Shard]:
    """Build a shard from the blocks' term requests.

    Shard 0 has one extra, unpenalised coefficient: the centred intercept, which is the margin of the mean row.
    """
    shard_id, (block_ids, indices, idf) = requests[0], zip(*requests[1])
    terms, first_indices = np.unique(np.concatenate(indices), return_index=True)
    positions = {
        block_id: np.searchsorted(terms, requested)
        for block_id, requested in zip(block_ids, indices)
    }
    idf = np.pad(np.concatenate(idf)[first_indices], [(0, int(shard_id == 0)), (0, 0)])
    # A term absent from a split's training rows has zero gradient there, so any placeholder idf is safe.
    idf, is_term = np.where(idf > 0, idf, 1).T.copy(), np.arange(len(idf)) < len(terms)
    return shard_id, Shard(
        number=shard_id,
        terms=terms,
        places=positions,
        idf=idf,
        is_term=is_term,
        parts={},
    )


def _take_step(fits: Sequence[Fit], shard: Shard) -> Shard:
    """Return a copy of the shard with the next trial weights, rounded to the float32 precision used to send them."""
    shard = Shard(**{**vars(shard), "parts": dict(shard.parts)})
    for fit in fits:
        if fit.number not in shard.parts:
            shard.parts[fit.number] = Part(
                w=fit.intercept * ~shard.is_term, mean=-1.0 * ~shard.is_term, best=None
            )
            continue
        part = shard.parts[fit.number] = copy(shard.parts[fit.number])
        if fit.is_accepted:
            steps, grads = _history(shard, fit, part)
            direction = fit.of_steps @ steps + fit.of_slopes @ grads / part.curvature
            orthant = (
                np.sign(np.where(part.w == 0, -grads[-1], part.w))
                * shard.is_term
                * fit.l1
            )
            part.best = Part(
                w=part.w,
                slope=part.slope,
                direction=direction,
                side=orthant.astype(np.int8),
            )
        w = part.best.w + fit.rate * part.best.direction
        idf = shard.idf[fit.split]
        part.w = np.where(w * part.best.side < 0, 0, (w * idf).astype(np.float32) / idf)
    return shard


def _weight_messages(fits: Sequence[Fit], shard: Shard) -> Iterator[tuple]:
    """Yield one message per block with its terms' per-count weights and this shard's partial intercepts."""
    count_weights = (
        _weights(shard, fits) * shard.idf[[fit.split for fit in fits]].T
    ).astype(np.float32)
    offsets = _compute_centering_offsets(shard, fits)
    for block_id, positions in shard.places.items():
        yield block_id, (shard.number, (count_weights[positions], offsets))


def _offered(block: Block, offers: dict) -> tuple[np.ndarray, np.ndarray]:
    chunks, offsets = zip(*offers.values())
    weights = np.empty((len(block.terms), len(offsets[0])))
    weights[np.concatenate(_places(block, len(offers)))] = np.concatenate(chunks)
    return weights, sum(offsets)


def _sum_messages(
    fits: Sequence[Fit], n_sums: int, number: int, block: Block, offers: dict
) -> Iterator[tuple]:
    term_sums, totals = block_sums(block, fits, *_offered(block, offers), n_sums)
    for shard_id, positions in enumerate(_places(block, len(offers))):
        yield shard_id, (number, (term_sums[:, positions].astype(np.float32), totals))


def _update_shard(
    fits: Sequence[Fit], number: int, shard: Shard, received: dict
) -> Iterator[tuple[int, Shard]]:
    """Yield the shard updated to the trial point, with each fit's partial aggregates in ``totals``."""
    shard, (chunks, block_totals) = _take_step(fits, shard), zip(*received.values())
    term_sums = np.zeros((len(chunks[0]), len(shard.is_term), len(fits)))
    for block_id, chunk in zip(received, chunks):
        term_sums[:, shard.places[block_id]] += chunk
    by_fit = zip(fits, term_sums.transpose(2, 0, 1), sum(block_totals).T)
    shard.totals = [
        _apply_sums(shard, fit, sums, *(fit.c * totals)) for fit, sums, totals in by_fit
    ]
    yield number, shard


def _apply_sums(
    shard: Shard,
    fit: Fit,
    sums: np.ndarray,
    loss: float,
    residual: float,
    curvature: float,
) -> tuple:
    """Update a fit's gradient, curvature and history, and return this shard's partial aggregates for ``Fit.assess``."""
    part = shard.parts[fit.number]
    idf = shard.idf[fit.split]
    l1 = fit.l1 * shard.is_term
    l2 = (1 - fit.l1) * shard.is_term
    if part.best is None:
        sum_x, sum_sq = sums[2] * idf, sums[3] * idf**2
        centred_sq = np.where(
            shard.is_term,
            np.maximum(sum_sq - sum_x * sum_x / fit.n_rows, 1e-6 * sum_sq),
            fit.n_rows,
        )
        part.mean, part.centred_share = np.where(
            shard.is_term, sum_x / fit.n_rows, -1
        ), centred_sq / np.where(sum_sq > 0, sum_sq, 1)
        part.typical = np.maximum(
            _TYPICAL_LOSS_CURVATURE * fit.c * centred_sq + l2, 1e-9
        )
        # Under L1, a term whose values sum to less than 1/C can never outweigh its penalty, so it stays at zero.
        part.may_move = fit.c * sum_x >= l1
        part.steps = part.changes = np.zeros((0, len(idf)), np.float32)
    uncentred_grad = fit.c * sums[0] * idf + l2 * part.w
    part.slope = uncentred_grad - part.mean * residual
    if len(sums) > 1:
        loss_curvature = np.where(
            shard.is_term, fit.c * sums[1] * idf**2 * part.centred_share, curvature
        )
        part.curvature = loss_curvature + l2 + _DAMPING * part.typical
    if part.best is not None:
        part.steps = _append_history(part.steps, part.w - part.best.w)
        part.changes = _append_history(part.changes, part.slope - part.best.slope)

    objective = l1 @ np.abs(part.w) + l2 @ part.w**2 / 2 + loss * (shard.number == 0)
    sq_grad_norm = np.sum(
        _pseudo_gradient(part.w, np.where(shard.is_term, uncentred_grad, residual), l1)
        ** 2
        / part.typical
    )
    steps, grads = _history(shard, fit, part)
    return (
        np.array([objective, sq_grad_norm]),
        steps @ grads.T,
        grads / part.curvature @ grads.T,
    )


def _history(shard: Shard, fit: Fit, part: Part) -> tuple[np.ndarray, np.ndarray]:
    """Return the stored steps, and the gradient differences followed by the current pseudo-gradient.

    Weights that L1 holds at zero are masked out.
    """
    pseudo_grad = (
        _pseudo_gradient(part.w, part.slope, fit.l1 * shard.is_term) * part.may_move
    )
    is_free = (part.w != 0) | (pseudo_grad != 0)
    return (part.steps * is_free).astype(float), np.vstack(
        [part.changes * is_free, pseudo_grad]
    )


def _pseudo_gradient(w: np.ndarray, grad: np.ndarray, l1: np.ndarray) -> np.ndarray:
    return np.where(w == 0, grad - np.clip(grad, -l1, l1), grad + l1 * np.sign(w))


def _append_history(history: np.ndarray, latest: np.ndarray) -> np.ndarray:
    return np.vstack([history[1 - _HISTORY_SIZE :], latest], dtype=np.float32)


def _sum_partial_aggregates(
    ours: Sequence[tuple], theirs: Sequence[tuple]
) -> list[tuple]:
    return [tuple(map(np.add, *pair)) for pair in zip(ours, theirs)]


def _weights(shard: Shard, fits: Sequence[Fit]) -> np.ndarray:
    return np.column_stack([shard.parts[fit.number].w for fit in fits])


def _compute_centering_offsets(shard: Shard, fits: Sequence[Fit]) -> np.ndarray:
    return np.array(
        [-shard.parts[fit.number].mean @ shard.parts[fit.number].w for fit in fits]
    )


def _drop_history(shard: Shard) -> Shard:
    parts = {
        fit_id: Part(w=part.w, mean=part.mean) for fit_id, part in shard.parts.items()
    }
    return Shard(**{**vars(shard), "parts": parts})
