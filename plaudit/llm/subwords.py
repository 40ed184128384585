"""Subword tokenisation with public vocabularies, caching each distinct word's token ids per worker."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from plaudit.llm.words import Words, lengths_to_offsets

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 2_000
_ID_LISTS = pa.list_(pa.int32())
# Pre-tokenisation regex that byte-level BPE rank files expect to be applied before merging.
_RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` (.json), SentencePiece (.model) or ``tiktoken`` (.tiktoken) vocabulary file.

    The file's content is serialised with the tasks, so executors don't need access to the file. Texts are
    encoded word by word. For vocabularies that discard whitespace, this is identical to encoding the whole
    text; for the others, it is identical to encoding the text with a single space before each word.
    """

    name: str
    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> Vocabulary:
        """Load a vocabulary file from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        if path.suffix not in _READERS:
            raise ValueError(
                f"{path.name} is none of the known kinds of vocabulary: {', '.join(_READERS)}."
            )
        return cls(path.stem, path.suffix, path.read_bytes())

    @property
    def size(self) -> int:
        return len(self.is_fallback)

    @property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of the byte-fallback token ids, which encode out-of-vocabulary characters as raw bytes."""
        return _get_encoder(self).is_fallback

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, along with each text's start offset."""
        ids_per_word = _get_encoder(self).look_up(words.distinct).take(words.codes)
        return ids_per_word.flatten().to_numpy(), ids_per_word.offsets.to_numpy()[
            words.offsets
        ].astype(np.int64)


class _CachingEncoder:
    """Caches token ids by word, evicting all but the current batch when the cache exceeds its size limit."""

    def __init__(
        self, encode_fn: Callable[[list[str]], pa.ListArray], is_fallback: list[bool]
    ):
        self.is_fallback = np.array(is_fallback)
        self._encode = encode_fn
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)

    def look_up(self, distinct_words: pa.StringArray) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = [
            self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])

        token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = distinct_words, token_ids
        return token_ids


@lru_cache(maxsize=4)
def _get_encoder(vocabulary: Vocabulary) -> _CachingEncoder:
    return _READERS[vocabulary.suffix](vocabulary.content)


def _read_tokenizer(content: bytes) -> _CachingEncoder:
    tokenizer = Tokenizer.from_buffer(content)

    def encode(words: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32),
            pa.array(encoding.ids, pa.int32()),
        )

    decoded_tokens = (
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    )
    return _CachingEncoder(
        encode, ["\N{REPLACEMENT CHARACTER}" in token for token in decoded_tokens]
    )


def _read_sentencepiece(content: bytes) -> _CachingEncoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_fallback = model.is_byte(list(range(model.vocab_size())))
    return _CachingEncoder(
        lambda words: pa.array(model.encode(words, num_threads=1), _ID_LISTS),
        is_fallback,
    )


def _read_tiktoken(content: bytes) -> _CachingEncoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    fallback_ranks = {
        rank
        for token, rank in ranks.items()
        if token.decode(errors="ignore").encode() != token
    }

    def encode(words: list[str]) -> pa.ListArray:
        return pa.array(
            [encoding.encode_ordinary(f" {word}") for word in words], _ID_LISTS
        )

    return _CachingEncoder(
        encode, [rank in fallback_ranks for rank in range(encoding.n_vocab)]
    )


_READERS = {
    ".json": _read_tokenizer,
    ".model": _read_sentencepiece,
    ".tiktoken": _read_tiktoken,
}
