"""Exact set membership from a cascade of Bloom filters (Larisch et al., "CRLite", 2017).

The first filter holds the member keys. The second holds the first filter's false positives within the
universe, the third holds the members that pass the second, and so on until a filter has no false
positives. For any key in that universe, the first filter that rejects it determines its membership.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count,
    explode,
    expr,
    forall,
    from_json,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from plaudit.plans.lineage import checkpoint_with_metrics

# The first filter is probed with the whole universe, so its false positive rate is 1/128; later ones use 1/16.
_FIRST_LEVEL_HASHES = 7
_LATER_LEVEL_HASHES = 4


class CascadeTooLarge(ValueError):
    """Raised when the filters would exceed the size limit."""


@dataclass(frozen=True)
class BloomFilter:
    level: int
    n_hashes: int
    words: np.ndarray = field(repr=False)

    @classmethod
    def of(
        cls, keys: DataFrame, level: int, n_hashes: int, n_words: int
    ) -> BloomFilter:
        """Build a filter on ``key`` in Spark, collecting only the non-zero 64-bit words (at most ``n_words``)."""
        bits = keys.select(
            explode(array(*_bit_positions(col("key"), level, n_hashes, n_words))).alias(
                "bit"
            )
        )
        word = expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word")
        nonzero_words = (
            bits.groupBy(shiftright("bit", 6).alias("place")).agg(word).toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(level, n_hashes, words)

    def might_contain(self, key: Column) -> Column:
        words = from_json(lit(json.dumps(self.words.tolist())), "array<bigint>")

        def is_set(bit: Column) -> Column:
            return (
                bit_get(
                    get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
                )
                == 1
            )

        return forall(
            array(*_bit_positions(key, self.level, self.n_hashes, len(self.words))),
            is_set,
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int
    ) -> BloomCascade:
        """Build a cascade that encodes which keys of ``universe`` are in ``members``.

        Both inputs need a string ``key`` column; nulls and duplicates are ignored. The universe is scanned
        once, and only keys that pass the first filter are shuffled.
        """
        level_keys = members.select("key").dropna().distinct()
        probe_keys = universe.select("key").dropna()
        levels: list[BloomFilter] = []
        while True:
            level_keys, metrics = checkpoint_with_metrics(level_keys, n_keys=count("*"))
            if not metrics["n_keys"]:
                return cls(tuple(levels))
            n_hashes = _LATER_LEVEL_HASHES if levels else _FIRST_LEVEL_HASHES
            n_words = math.ceil(metrics["n_keys"] * n_hashes / math.log(2) / 64)
            if 8 * n_words + sum(level.words.nbytes for level in levels) > max_bytes:
                raise CascadeTooLarge(f"The cascade needs more than {max_bytes} bytes.")
            bloom = BloomFilter.of(level_keys, len(levels), n_hashes, n_words)
            positives = probe_keys.filter(bloom.might_contain(col("key")))
            false_positives = (
                positives
                if levels
                else positives.distinct().join(level_keys, "key", "left_anti")
            )
            level_keys, probe_keys = false_positives, level_keys
            levels.append(bloom)

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member. Exact for members and keys in the universe; false for null."""
        is_member = lit(False)
        for bloom in reversed(self.levels):
            is_member = bloom.might_contain(key) & ~is_member
        return key.isNotNull() & is_member


def _bit_positions(
    key: Column, level: int, n_hashes: int, n_words: int
) -> list[Column]:
    return [
        pmod(xxhash64(lit(level * 64 + seed), key), lit(64 * n_words))
        for seed in range(n_hashes)
    ]
