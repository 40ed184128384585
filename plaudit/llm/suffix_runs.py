"""Front coding and k-way merging of sorted suffix runs.

The merge tracks longest common prefixes (LCPs) to avoid comparing the same bytes again. It uses the
LCP-aware loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import zstandard

# (LCP length with the previous suffix, suffix, payload)
Entry = tuple[int, bytes, Any]

# A suffix's row key and byte position, its length ("after") and the length of its left context ("before").
ORIGIN_DTYPE = np.dtype(
    [
        ("row_id", "<i8"),
        ("row_version", "<i4"),
        ("position", "<i4"),
        ("after", "<u2"),
        ("before", "<u2"),
    ]
)

_HEADER_DTYPE = np.dtype([("shared", "<u2"), ("origin", ORIGIN_DTYPE)])
_EXHAUSTED: Entry = (-1, b"", None)


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``known`` bytes match."""
    end = min(len(one), len(other))
    if known == end or one[known] != other[known]:
        return known
    diff_bits = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def encode_run(contexts: Sequence[tuple[bytes, bytes]], origins: np.ndarray) -> bytes:
    """Serialise and compress sorted (suffix, left context) pairs, front-coding the suffixes."""
    header = np.empty(len(contexts), _HEADER_DTYPE)
    lcps = [0, *(common_prefix(prev[0], curr[0]) for prev, curr in pairwise(contexts))]
    header["shared"], header["origin"] = lcps, origins
    byte_planes = header.view(np.uint8).reshape(len(contexts), -1).T.tobytes()
    texts = [
        left_context + suffix[lcp:]
        for (suffix, left_context), lcp in zip(contexts, lcps)
    ]
    return zstandard.compress(
        b"".join([len(contexts).to_bytes(4), byte_planes, *texts]), 1
    )


def decode_run(encoded_run: bytes, first_id: int) -> tuple[np.ndarray, Iterator[Entry]]:
    """Return a run's origins and entries. Each payload is (left context, suffix id), numbered from ``first_id``."""
    content = zstandard.decompress(encoded_run)
    count = int.from_bytes(content[:4])
    byte_planes = np.frombuffer(content, np.uint8, count * _HEADER_DTYPE.itemsize, 4)
    header = byte_planes.reshape(-1, count).T.copy().view(_HEADER_DTYPE).ravel()
    origins = header["origin"]

    def iter_entries() -> Iterator[Entry]:
        suffix, end = b"", 4 + len(byte_planes)
        lengths = zip(
            header["shared"].tolist(),
            origins["before"].tolist(),
            origins["after"].tolist(),
        )
        for suffix_id, (lcp, context_len, suffix_len) in enumerate(lengths, first_id):
            start, context_end = end, end + context_len
            end = context_end + suffix_len - lcp
            suffix = suffix[:lcp] + content[context_end:end]
            yield lcp, suffix, (content[start:context_end], suffix_id)

    return origins, iter_entries()


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one, yielding each suffix with its LCP with the previous output suffix.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. Along a new
    suffix's path to the root, all these LCPs are relative to the last output suffix. The candidate with
    the longer LCP therefore sorts first; bytes are compared only on a tie, and only beyond the LCP.
    """
    n_leaves = 1 << (len(runs) - 1).bit_length()
    heads = [next(run, _EXHAUSTED) for run in runs] + [_EXHAUSTED] * (
        n_leaves - len(runs)
    )
    losers = [0] * n_leaves
    loser_lcps = [0] * n_leaves

    def break_tie(node: int, run: int, known_lcp: int) -> int:
        suffix = heads[run][1]
        loser_suffix = heads[losers[node]][1]
        loser_lcps[node] = end = common_prefix(suffix, loser_suffix, known_lcp)
        if loser_suffix[end : end + 1] < suffix[end : end + 1]:
            losers[node], run = run, losers[node]
        return run

    def build_tree(node: int) -> int:
        if node >= n_leaves:
            return node - n_leaves
        losers[node], run = sorted(
            map(build_tree, (2 * node, 2 * node + 1)), key=lambda i: heads[i][0]
        )
        loser_lcps[node] = heads[losers[node]][0]
        return run if loser_lcps[node] < 0 else break_tie(node, run, 0)

    run = build_tree(1)
    lcp = heads[run][0]
    while lcp >= 0:
        yield lcp, heads[run][1], heads[run][2]
        heads[run] = head = next(runs[run], _EXHAUSTED)
        lcp, node = head[0], (run + n_leaves) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                losers[node], run = run, losers[node]
                loser_lcps[node], lcp = lcp, loser_lcp
            elif loser_lcp == lcp >= 0:
                run = break_tie(node, run, lcp)
            node >>= 1
