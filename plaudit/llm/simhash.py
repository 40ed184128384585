"""SimHash fingerprints of sliding word windows, and their search by Hamming distance, in plain SQL expressions.

Bit ``b`` of a window's fingerprint is the majority of bit ``b`` over the 64-bit hashes of its words
(Charikar, 2002). All 64 votes are counted at once: a counter is one number per binary digit, and words
are added to it by full adders made of bitwise operators. Windows of several sizes that start at the
same word share one counter.

Short words are the common ones, and would pull the fingerprints of unrelated texts together. Each is
therefore hashed together with the word after it, so a window of ``size`` votes reads one word more.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    col,
    concat,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from plaudit.functions.arrays import constant
from plaudit.sources.tables import create_local_df

_N_BLOCKS = 4
_BLOCK_BITS = 64 // _N_BLOCKS
_SHORT_WORD_LENGTH = 3
# A long text is handled in segments of this many windows, which bounds what one row can fan out to.
_SEGMENT_LENGTH = 1024
# The JVM doesn't compile methods of over 8,000 bytes, so a stage of generated code gets this many gates.
_GATES_PER_STAGE = 60


def window_fingerprints(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Replace the array ``words`` by one row for each window: its ``start`` (from 0), ``size`` and ``fingerprint``.

    ``sizes`` are odd and ascending, so that no vote is tied.
    """
    carried = [name for name in rows.columns if name != "words"]
    votes = transform(
        "words", lambda word, place: _feature_hash(word, get("words", place + 1))
    )
    n_votes = array_size("votes") - 1
    firsts = when(
        n_votes >= sizes[0], sequence(lit(0), n_votes - sizes[0], lit(_SEGMENT_LENGTH))
    )
    segment = F.slice(
        "votes",
        col("first") + 1,
        least(lit(_SEGMENT_LENGTH + sizes[-1] - 1), n_votes - col("first")),
    )
    rows = rows.withColumn("votes", votes).select(
        *carried, "votes", explode(firsts).alias("first")
    )
    rows = _break_codegen_stage(rows.select(*carried, "first", segment.alias("hashes")))
    n_starts = least(lit(_SEGMENT_LENGTH), array_size("hashes") - sizes[0] + 1)
    rows = rows.select(
        *carried,
        "first",
        "hashes",
        explode(sequence(lit(0), n_starts - 1)).alias("place"),
    )
    rows = rows.selectExpr(
        "*", "first + place AS start", "array_size(hashes) - place AS n_left"
    )

    circuit = _Circuit()
    majorities = circuit.majorities(sizes)
    rows = circuit.evaluate(rows).select(
        "*", posexplode(array(*majorities)).alias("size_no", "fingerprint")
    )
    rows = rows.withColumn("size", get(lit(list(sizes)), "size_no")).filter(
        col("size") <= col("n_left")
    )
    return rows.select(*carried, "start", "size", "fingerprint")


def block_keys(radius: int = 0) -> Column:
    """The multi-index keys of ``size`` and ``fingerprint`` (Norouzi et al., 2012).

    Each of the four blocks is allowed about a quarter of ``radius``, so that exceeding every allowance takes
    more than ``radius`` differing bits. Two fingerprints that near thus share a key when one side gives the
    radius, and lists each block's variants within its allowance, and the other gives none.
    """

    def key(block: int) -> Column:
        bits = shiftright("fingerprint", block * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        return expr(
            f"shiftleft(shiftleft(shiftright(size, 1), 2) | {block}, {_BLOCK_BITS})"
        ).bitwiseOR(bits)

    def variants(block: int) -> Column:
        distances = range(max(0, radius - block) // _N_BLOCKS + 1)
        flips = [
            sum(1 << bit for bit in bits)
            for n in distances
            for bits in combinations(range(_BLOCK_BITS), n)
        ]
        return transform(
            constant(flips, "array<bigint>"), lambda flip: key(block).bitwiseXOR(flip)
        )

    return (
        concat(*map(variants, range(_N_BLOCKS)))
        if radius
        else array(*map(key, range(_N_BLOCKS)))
    )


def index_contains(key: Column, index: DataFrame) -> Column:
    """Whether ``index`` has this block key, by a bitmap of all possible ones.

    Most keys lead nowhere, and the bitmap, unlike a join's hash table, stays in the processor's cache.
    """
    bits = expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")
    filled = index.groupBy(shiftright("key", 6).alias("place")).agg(bits).toArrow()
    places = filled["place"].to_numpy()
    bitmap = np.zeros(places.max(initial=0) + 1, np.int64)
    bitmap[places] = filled["bits"].to_numpy()
    bitmap = create_local_df(
        index.sparkSession, [(bitmap,)], "bitmap array<bigint>"
    ).scalar()
    word = get(bitmap, shiftright(key, 6).cast("int"))
    return call_function("shiftright", word, key.cast("int")).bitwiseAND(1) == 1


def _break_codegen_stage(rows: DataFrame) -> DataFrame:
    """End a stage of generated code, by a ``coalesce`` that keeps all partitions."""
    return rows.coalesce(2**31 - 1)


def _feature_hash(word: Column, following: Column) -> Column:
    return xxhash64(word, when(length(word) <= _SHORT_WORD_LENGTH, following))


class _Wire(NamedTuple):
    depth: int
    sql: str


class _Circuit:
    """Bitwise gates as layers of named columns. Only the first layer reads the array of word hashes."""

    def __init__(self) -> None:
        self._layers: dict[int, list[str]] = {}

    def majorities(self, sizes: Sequence[int]) -> list[str]:
        """For each size, the column that holds the bitwise majority of that many words."""
        counter: list[_Wire] = []
        names = []
        for counted, size in zip([0, *sizes], sizes):
            words = [
                _Wire(0, f"coalesce(get(hashes, place + {word}), 0L)")
                for word in range(counted, size)
            ]
            counter = self._add(counter, words)
            exceeds_half = "0L"
            for digit in range(len(counter)):
                exceeds_half = f"({{{digit}}} {'&' if size // 2 >> digit & 1 else '|'} {exceeds_half})"
            names.append(self._gate(exceeds_half, *counter).sql)
        return names

    def evaluate(self, rows: DataFrame) -> DataFrame:
        """Add the gates' columns."""
        n_gates = 0
        for depth, gates in sorted(self._layers.items()):
            rows = rows.selectExpr("*", *gates).drop("hashes")
            n_gates = n_gates + len(gates)
            if depth in (1, len(self._layers)) or n_gates >= _GATES_PER_STAGE:
                rows, n_gates = _break_codegen_stage(rows), 0
        return rows

    def _add(self, counter: list[_Wire], addends: list[_Wire]) -> list[_Wire]:
        """The digits, lowest first, of a counter plus some ones."""
        if not addends:
            return counter
        wires, carries = sorted(counter[:1] + addends), []
        while len(wires) > 1:
            inputs = wires[:3]
            is_full = len(inputs) == 3
            carries.append(
                self._gate(
                    "({0} & {1}) | ({2} & ({0} | {1}))" if is_full else "{0} & {1}",
                    *inputs,
                )
            )
            wires = sorted(
                [
                    *wires[3:],
                    self._gate("{0} ^ {1} ^ {2}" if is_full else "{0} ^ {1}", *inputs),
                ]
            )
        return wires + self._add(counter[1:], carries)

    def _gate(self, template: str, *inputs: _Wire) -> _Wire:
        depth = 1 + max(wire.depth for wire in inputs)
        names = [
            self._gate("{0}", wire).sql if depth > 1 and not wire.depth else wire.sql
            for wire in inputs
        ]
        layer = self._layers.setdefault(depth, [])
        name = f"gate_{depth}_{len(layer)}"
        layer.append(f"{template.format(*names)} AS {name}")
        return _Wire(depth, name)
