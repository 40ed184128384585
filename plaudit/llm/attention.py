"""A small causal self-attention network in NumPy, which predicts the class of the next token.

One masked attention head reads token and position embeddings, its output is added to the residual stream,
and a softmax follows. With a single head, the query and key projections are fused into one matrix, as are
the value and output projections.

A window has ``context + stride`` inputs and makes predictions only at the last ``stride`` positions.
Consecutive windows overlap by ``context``, so every token is predicted exactly once and always with context.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

EXP_SCALE = 2**23 / math.log(2)
EXP_SHIFT = 127.0 * 2**23

_MAX_EXPONENT = 70
_ADAM_DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. ``width`` must be even."""

    n_embeddings: int = 2048
    n_classes: int = 96
    width: int = 8
    context: int = 4
    stride: int = 12

    @property
    def window(self) -> int:
        return self.context + self.stride


class Weights(NamedTuple):
    tokens: np.ndarray
    positions: np.ndarray
    query: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def within(cls, vector: np.ndarray, shape: NetworkShape) -> Weights:
        """Return the weight matrices as views into the flat vector used for optimisation and averaging."""
        shapes = _weight_shapes(shape)
        parts = np.split(
            vector, np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])[:-1]
        )
        return cls(
            *(part.reshape(part_shape) for part, part_shape in zip(parts, shapes))
        )


def init_weight_vector(
    shape: NetworkShape, class_priors: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Initialise small random weights that predict roughly ``class_priors`` regardless of context.

    Position embeddings start on a circle, and the query matrix rotates them back slightly, so attention
    initially favours recent tokens. A network this small rarely learns that bias from uniform attention.
    """
    size = sum(n_rows * n_cols for n_rows, n_cols in _weight_shapes(shape))
    vector = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
    weights = Weights.within(vector, shape)
    angle_step = 2 * math.pi / shape.window
    weights.bias[:, 0] = np.log(class_priors)
    angles = angle_step * np.arange(shape.window)
    rotation = 1.2 * angle_step
    weights.positions[:] = 0
    weights.positions[:, :2] = 2 * np.column_stack([np.cos(angles), np.sin(angles)])
    weights.query[:2, :2] = [
        [math.cos(rotation), -math.sin(rotation)],
        [math.sin(rotation), math.cos(rotation)],
    ]
    return vector


def fast_exp(scaled: np.ndarray, bound: float = math.inf) -> np.ndarray:
    """Approximate ``exp(x)`` by linear interpolation between powers of two (Schraudolph, 1999).

    ``scaled`` holds ``x * EXP_SCALE + EXP_SHIFT``, which, truncated to an integer, is the bit pattern of the
    result. Softmaxes normalise by the sum of these same approximations, so probabilities still sum to one.
    ``bound`` is an upper bound on ``abs(x)``. The result may overwrite ``scaled``, which halves a batch's
    CPU cache footprint.
    """
    if bound > _MAX_EXPONENT:
        clip_limit = _MAX_EXPONENT * EXP_SCALE
        scaled = scaled.clip(EXP_SHIFT - clip_limit, EXP_SHIFT + clip_limit)
    flat = scaled.astype(np.float32, copy=False).ravel()
    np.copyto(flat.view(np.int32), flat, casting="unsafe")
    return flat.reshape(scaled.shape)


class Network:
    """Single-head causal self-attention model.

    ``inputs`` are embedding indices, one row per window. ``targets`` are class ids, or -1 past the end of a text.
    Constants and per-token factors are applied to the smaller side of each matrix product, where they cost least.
    """

    def __init__(
        self,
        shape: NetworkShape,
        vector: np.ndarray,
        exp: Callable[..., np.ndarray] = fast_exp,
    ):
        self.shape = shape
        self.vector = vector.copy()
        self._exp = exp
        self._gradient_vector = np.empty_like(vector)
        self._weights, self._gradient = Weights.within(
            self.vector, shape
        ), Weights.within(self._gradient_vector, shape)
        self._causal_mask = np.tri(
            shape.stride, shape.window, shape.context, vector.dtype
        )
        self._every_class = np.ones(shape.n_classes, vector.dtype)

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target, or zero where there is no target."""
        exp_logits = self._forward(inputs)[-1]
        target_probs = exp_logits.ravel().take(self._places(targets)) / (
            self._every_class @ exp_logits
        )
        return np.log(target_probs).reshape(targets.shape) * (targets >= 0)

    def train(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        batches: list[np.ndarray],
        learning_rate: float,
    ) -> None:
        """Run one Adam step per batch of window indices, decaying the learning rate linearly to zero."""
        first_moment = np.zeros_like(self.vector)
        second_moment = np.zeros_like(self.vector)
        beta1, beta2 = _ADAM_DECAYS
        for step, batch in enumerate(batches, 1):
            # The epsilon keeps the moments of unused embeddings from decaying into subnormal floats, which are slow.
            gradient = (
                self.gradient(inputs.take(batch, axis=0), targets.take(batch, axis=0))
                + 1e-15
            )
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            rate = (
                learning_rate
                * (1 - (step - 1) / len(batches))
                * math.sqrt(1 - beta2**step)
                / (1 - beta1**step)
            )
            self.vector -= rate * first_moment / (np.sqrt(second_moment) + 1e-4)

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood as a flat vector, which the next call overwrites."""
        shape = self.shape
        weights = self._weights
        gradient = self._gradient
        (
            embedded,
            query_inputs,
            queries,
            attention,
            attention_norm,
            attended,
            hidden,
            exp_logits,
        ) = self._forward(inputs)

        # Subtracting the softmax denominator at the target yields the logit gradient scaled by that denominator.
        denominators = self._every_class @ exp_logits
        exp_logits.ravel()[self._places(targets)] -= denominators
        factors = (targets.ravel() >= 0) / denominators
        gradient.output[:], gradient.bias[:, 0] = (
            exp_logits @ (hidden[:-1] * factors).T,
            exp_logits @ factors,
        )
        d_hidden = weights.output.T @ exp_logits
        d_hidden *= factors

        d_projected = d_hidden * attention_norm
        gradient.value[:] = (d_projected @ attended).T
        d_attended = d_projected.T @ weights.value.T
        weighted_mean = (
            (d_attended * attended)
            @ np.ones(shape.width, exp_logits.dtype)
            * attention_norm
        )
        d_attended = d_attended.reshape(queries.shape)
        d_scores = d_attended @ embedded.mT
        d_scores -= weighted_mean.repeat(shape.window).reshape(d_scores.shape)
        d_scores *= attention
        d_queries = (d_scores @ embedded).reshape(query_inputs.shape)
        gradient.query[:] = query_inputs.T @ d_queries

        d_embedded = attention.mT @ d_attended
        d_embedded += d_scores.mT @ (queries * (1 / EXP_SCALE))
        d_hidden += weights.query @ d_queries.T
        d_embedded[:, shape.context :] += d_hidden.T.copy().reshape(queries.shape)
        gradient.positions[:] = d_embedded.sum(axis=0)
        _sum_rows(
            d_embedded.reshape(-1, shape.width),
            inputs.ravel().astype(np.intp),
            gradient.tokens,
        )
        return self._gradient_vector

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return its activations.

        ``attention`` and ``attended`` are unnormalised. ``hidden`` and ``exp_logits`` have one column per token.
        """
        shape, weights = self.shape, self._weights
        embedded = weights.tokens.take(inputs, axis=0)
        embedded += weights.positions
        query_inputs = embedded[:, shape.context :].reshape(-1, shape.width)
        scaled_queries = (query_inputs @ (weights.query * EXP_SCALE)).reshape(
            -1, shape.stride, shape.width
        )

        scores = scaled_queries @ embedded.mT
        bound = max(scores.max(), -scores.min()) / EXP_SCALE
        scores += EXP_SHIFT
        attention = self._exp(scores, bound)
        attention *= self._causal_mask
        attention_norm = 1 / (
            attention.reshape(-1, shape.window) @ np.ones(shape.window, attention.dtype)
        )
        attended = (attention @ embedded).reshape(query_inputs.shape)

        hidden = np.empty((shape.width + 1, len(query_inputs)), query_inputs.dtype)
        residual = np.matmul(weights.value.T, attended.T, out=hidden[:-1])
        residual *= attention_norm
        residual += query_inputs.T
        hidden[-1] = 1
        output = np.hstack([weights.output, weights.bias])
        bound = (
            np.abs(output) @ np.maximum(hidden.max(axis=1), -hidden.min(axis=1))
        ).max()
        output[:, -1] += EXP_SHIFT / EXP_SCALE
        exp_logits = self._exp((output * EXP_SCALE) @ hidden, bound)
        return (
            embedded,
            query_inputs,
            scaled_queries,
            attention,
            attention_norm,
            attended,
            hidden,
            exp_logits,
        )

    @staticmethod
    def _places(targets: np.ndarray) -> np.ndarray:
        """Return each target's index in the flattened class-by-position matrix; -1 wraps to the last class."""
        return targets.ravel() * np.intp(targets.size) + np.arange(targets.size)


def _sum_rows(values: np.ndarray, row_indices: np.ndarray, out: np.ndarray) -> None:
    """Zero ``out`` and scatter-add ``values`` into its rows, two columns at a time as complex numbers."""
    complex_dtype = np.result_type(values, np.complex64)
    out[:] = 0
    for column, addends in zip(out.view(complex_dtype).T, values.view(complex_dtype).T):
        np.add.at(column, row_indices, addends)


def _weight_shapes(shape: NetworkShape) -> list[tuple[int, int]]:
    row_counts = (
        shape.n_embeddings,
        shape.window,
        shape.width,
        shape.width,
        shape.n_classes,
    )
    return [*((n_rows, shape.width) for n_rows in row_counts), (shape.n_classes, 1)]
