"""Gap-weighted subsequence kernel for short strings (Lodhi et al., 2002).

Similarity is based on shared three-character subsequences, which need not be contiguous. Each skipped
character multiplies a match's weight by ``decay``, so an insertion lowers the similarity without
eliminating it. Strings are padded with a boundary marker at both ends, and the kernel is normalised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plaudit.llm.words import lengths_to_offsets

# Alphabet size of the subsequence lookup tables. If the landmarks have more characters, the rarest share slots.
_ALPHABET_SIZE = 128
_END_MARK = ord(" ")
_STRINGS_PER_BATCH = 512


class EncodedStrings:
    """Strings encoded as code point matrices, one column per string, along with their kernel norms."""

    def __init__(self, strings: pa.StringArray, decay: float):
        self.size, self.decay = len(strings), decay
        lengths = pc.utf8_length(strings).to_numpy()
        joined = "".join(strings.to_numpy(zero_copy_only=False))
        self.code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        starts = lengths_to_offsets(lengths)
        self._blocks = []
        for length in np.unique(lengths[lengths > 0]):
            bucket = np.flatnonzero(lengths == length)
            for indices in np.split(
                bucket, range(_STRINGS_PER_BATCH, len(bucket), _STRINGS_PER_BATCH)
            ):
                padded = np.full((length + 2, len(indices)), _END_MARK, np.int32)
                padded[1:-1] = self.code_points[
                    starts[indices] + np.arange(length)[:, None]
                ]
                self._blocks.append(
                    (indices, padded, np.sqrt(_self_kernel(padded, decay)))
                )

    def subsequences(
        self, slot_map: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's string indices, subsequence ids, per-row gap weights and per-string norms."""
        for indices, padded, norms in self._blocks:
            first, second, third, weights = _triples(len(padded), self.decay)
            slots = slot_map.take(padded, mode="clip")
            yield indices, (slots * _ALPHABET_SIZE**2)[first] + (
                slots * _ALPHABET_SIZE
            )[second] + slots[third], weights, norms


@dataclass(frozen=True)
class KernelSum:
    """The function ``bias + sum(coefficient * kernel(landmark, string))``, precomputed per subsequence.

    Evaluation uses a lookup table, so its cost is independent of the number of landmarks.
    """

    slot_of: np.ndarray = field(repr=False)
    subsequences: np.ndarray = field(repr=False)
    values: np.ndarray = field(repr=False)
    bias: float

    def __call__(self, strings: EncodedStrings) -> np.ndarray:
        lookup_table = np.zeros(_ALPHABET_SIZE**3, np.float32)
        lookup_table[self.subsequences] = self.values
        scores = np.full(strings.size, self.bias, np.float32)
        for indices, subsequences, weights, norms in strings.subsequences(self.slot_of):
            scores[indices] += weights @ lookup_table.take(subsequences) / norms
        return scores


class NystromMap:
    """Nystrom feature map (Williams and Seeger, 2001). Dot products of its features approximate the kernel."""

    def __init__(self, landmarks: EncodedStrings):
        characters, counts = np.unique(landmarks.code_points, return_counts=True)
        ranks = np.argsort(np.argsort(-counts, kind="stable")) + 2
        half = _ALPHABET_SIZE // 2
        self._slot_of = np.zeros(characters.max(initial=_END_MARK) + 2, np.int32)
        self._slot_of[characters] = np.where(
            ranks < _ALPHABET_SIZE, ranks, half + ranks % half
        )
        self._slot_of[_END_MARK] = 1

        blocks = list(landmarks.subsequences(self._slot_of))
        self._subsequences = np.unique(
            np.concatenate([block[1].ravel() for block in blocks])
        )
        self._row_of = np.zeros(_ALPHABET_SIZE**3, np.int32)
        self._row_of[self._subsequences] = 1 + np.arange(len(self._subsequences))
        self._vectors = np.zeros(
            (1 + len(self._subsequences), landmarks.size), np.float32
        )
        for indices, subsequences, weights, norms in blocks:
            np.add.at(
                self._vectors,
                (self._row_of[subsequences], indices),
                weights[:, None] / norms,
            )

        eigvals, eigvecs = np.linalg.eigh(self.kernel(landmarks).astype(np.float64))
        self._whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)

    def kernel(self, strings: EncodedStrings) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and the landmarks."""
        kernel_matrix = np.zeros((strings.size, self._vectors.shape[1]), np.float32)
        for indices, subsequences, weights, norms in strings.subsequences(
            self._slot_of
        ):
            for string_idx, rows, norm in zip(
                indices, self._row_of[subsequences.T], norms
            ):
                kernel_matrix[string_idx] = weights @ self._vectors[rows] / norm
        return kernel_matrix

    def features(self, strings: EncodedStrings) -> np.ndarray:
        return self.kernel(strings) @ self._whitening

    def kernel_sum(self, weights: np.ndarray, bias: float) -> KernelSum:
        """Return a ``KernelSum`` that computes ``features(strings) @ weights + bias``."""
        values = self._vectors[1:] @ (self._whitening @ weights).astype(np.float32)
        return KernelSum(self._slot_of, self._subsequences, values, bias)


@cache
def _triples(length: int, decay: float) -> tuple[np.ndarray, ...]:
    first, second, third = np.array(list(combinations(range(length), 3))).T
    return first, second, third, (decay ** (third - first - 2)).astype(np.float32)


def _self_kernel(padded: np.ndarray, decay: float) -> np.ndarray:
    """Compute the unnormalised kernel of each column with itself.

    Sums, over pairs of equal middle characters, the product of the weighted matches before and after them.
    """
    length, n_strings = padded.shape
    matches = (padded[:, None] == padded[None, :]).astype(np.float32)
    distance = np.subtract.outer(np.arange(length), np.arange(length))
    gap_weights = np.where(distance > 0, decay ** (np.abs(distance) - 1.0), 0).astype(
        np.float32
    )
    before, after = (
        w @ (w @ matches.reshape(length, -1)).reshape(matches.shape)
        for w in (gap_weights, gap_weights.T)
    )
    return (matches * before * after).reshape(-1, n_strings).sum(axis=0)
