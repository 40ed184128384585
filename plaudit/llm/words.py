"""Dictionary-encoded word arrays for a chunk of texts, so each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Words:
        """Split texts on ASCII whitespace. ``texts`` must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        token_offsets = token_lists.offsets.to_numpy().astype(np.int64)
        offsets = token_offsets - np.searchsorted(
            np.flatnonzero(~is_word), token_offsets
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per distinct word, over the words of each text."""
        return segment_sums(word_values.take(self.codes), self.offsets)

    def distinct_hashes(self) -> np.ndarray:
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive segments that make up ``values``. Empty segments sum to zero."""
    dtype = {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, np.int64)
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of a numeric array into one binary value, which Spark transfers much faster than a list."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets; the inverse of ``to_binary``."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values, lengths_to_offsets(
        pc.binary_length(column).to_numpy() // values.itemsize
    )
