"""Word n-gram shingling, MinHash LSH banding and exact Jaccard similarity for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plaudit.llm.words import Words, lengths_to_offsets, owners, mix64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_BATCH = 1 << 13
_PAIRS_PER_BATCH = 1 << 11


@dataclass(frozen=True)
class Banding:
    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Maximise rows per band, to minimise false positives, while reaching ``recall`` at similarity ``threshold``."""
        for n_rows in range(max_hashes, 0, -1):
            match_prob = threshold**n_rows
            if cls(max_hashes // n_rows, n_rows).recall(threshold) >= recall:
                return cls(
                    (
                        math.ceil(math.log1p(-recall) / math.log1p(-match_prob))
                        if match_prob < 1
                        else 1
                    ),
                    n_rows,
                )
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}."
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit hashes of each text's distinct n-grams. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, n_words: int) -> ShingleSets:
        """Shingle the lowercased words. A text with fewer than ``n_words`` words, even zero, yields one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        padding = (n_words - words.counts).clip(0)
        padded = np.insert(
            words.distinct_hashes()[words.codes],
            np.repeat(words.offsets[1:], padding),
            0,
        )
        shingles = np.zeros(len(padded) - n_words + 1, np.uint64)
        for pos in range(n_words):
            shingles = shingles * _ODD_MULTIPLIER + padded[pos : pos + len(shingles)]
        shingles = mix64(shingles)

        sets = []
        for start, end in pairwise(lengths_to_offsets(words.counts + padding).tolist()):
            doc_hashes = np.sort(shingles[start : end - n_words + 1])
            sets.append(
                doc_hashes[np.concatenate(([True], doc_hashes[1:] != doc_hashes[:-1]))]
            )
        return cls(
            np.concatenate(sets),
            lengths_to_offsets([len(doc_hashes) for doc_hashes in sets]),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def band_hashes(self, banding: Banding) -> np.ndarray:
        """Return one row per set and one column per band, hashing the band's index and MinHash values."""
        seeds = mix64(
            np.arange(1, 1 + banding.n_bands * banding.n_rows, dtype=np.uint64)
        )
        values = self.hashes.astype(np.uint32)
        starts = self.offsets[:-1]
        permuted = np.empty_like(values)
        bands = np.tile(seeds[: banding.n_bands, None], len(starts))
        for hash_idx, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
            bands[hash_idx // banding.n_rows] = mix64(
                bands[hash_idx // banding.n_rows] + min_hashes
            )
        return bands.view(np.int64).T

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute each pair's exact Jaccard similarity, using bitsets over the shingles found in multiple sets."""
        codes, _ = pd.factorize(self.hashes)
        is_shared = np.bincount(codes) > 1
        set_idx = owners(self.sizes)[is_shared[codes]]
        bit_idx = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
        overlaps = np.zeros(len(left), np.int64)
        n_bits = int(is_shared.sum())
        for bit_start in range(0, n_bits, _BITS_PER_BATCH):
            in_batch = (bit_start <= bit_idx) & (bit_idx < bit_start + _BITS_PER_BATCH)
            bitsets = np.zeros(
                (
                    len(self.sizes),
                    64 * math.ceil(min(_BITS_PER_BATCH, n_bits - bit_start) / 64),
                ),
                bool,
            )
            bitsets[set_idx[in_batch], bit_idx[in_batch] - bit_start] = True
            packed = np.packbits(bitsets, axis=1).view(np.uint64)
            for pair_start in range(0, len(left), _PAIRS_PER_BATCH):
                pairs = slice(pair_start, pair_start + _PAIRS_PER_BATCH)
                overlaps[pairs] += np.bitwise_count(
                    packed[left[pairs]] & packed[right[pairs]]
                ).sum(1, np.int64)
        return np.where(
            left == right,
            1,
            overlaps / (self.sizes[left] + self.sizes[right] - overlaps),
        )
