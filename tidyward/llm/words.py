"""Dictionary encoding of the words in a batch of texts, so that expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidyward.llm.arrays import RaggedArray, lengths_to_offsets

ASCII_SPACE = b" \t\n\x0b\x0c\r"
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, and per-text ``codes`` that index into them."""

    distinct: pa.Array
    codes: RaggedArray

    @classmethod
    def _encode(cls, words: RaggedArray, text_offsets: np.ndarray) -> EncodedWords:
        encoded = words.to_binary().dictionary_encode()
        return cls(
            encoded.dictionary, RaggedArray(np.asarray(encoded.indices), text_offsets)
        )

    @classmethod
    def cut(cls, texts: RaggedArray, split_offsets: np.ndarray) -> EncodedWords:
        """Split the texts into words before each byte position in ``split_offsets``. No bytes are dropped."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[split_offsets] = is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls._encode(
            RaggedArray(texts.values, boundaries),
            np.searchsorted(boundaries, texts.offsets),
        )

    @classmethod
    def between(cls, texts: RaggedArray, separators: np.ndarray) -> EncodedWords:
        """Split the texts on ``separators``, a ``byte_class`` table, into non-empty, ASCII-lowercased words."""
        in_word = ~separators[texts.values]
        continues = np.zeros(len(in_word) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        ends = np.flatnonzero(in_word & ~continues[1:]) + 1
        words = RaggedArray(
            LOWERCASE_TABLE[texts.values[in_word]], lengths_to_offsets(ends - starts)
        )
        return cls._encode(words, np.searchsorted(starts, texts.offsets))

    def spell(self, token_ids: RaggedArray) -> RaggedArray:
        """Return the token ids of each text, given the token ids of each distinct word."""
        return token_ids.take(self.codes.values).joined(self.codes.offsets)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one value per distinct word, over the words of each text."""
        return RaggedArray(word_values[self.codes.values], self.codes.offsets).sums()


class WordCache:
    """A bounded cache of token ids for the first short words a worker sees, which tend to be the frequent ones."""

    MAX_WORDS = 340_000
    MAX_WORD_BYTES = 16

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}

    def ids(
        self, distinct_words: pa.Array, encode: Callable[[list[bytes]], RaggedArray]
    ) -> RaggedArray:
        """Return the 32-bit token ids of each word. Cache misses are passed to ``encode`` in one batch."""
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed = pa.array(
            map(self._known.get, words), pa.large_binary(), size=len(words)
        )
        is_miss = np.asarray(packed.is_null())
        if is_miss.any():
            uncached_words = words[is_miss].tolist()
            encoded = encode(uncached_words).to_binary()
            self._remember(uncached_words, encoded)
            indices = np.where(
                is_miss, len(words) + np.cumsum(is_miss) - 1, np.arange(len(words))
            )
            packed = pa.concat_arrays([packed, encoded]).take(indices)
        data, offsets = RaggedArray.of_bytes(packed)
        return RaggedArray(data.view(np.int32), offsets // 4)

    def _remember(self, words: list[bytes], encoded: pa.Array) -> None:
        if free_slots := self.MAX_WORDS - len(self._known):
            entries = zip(words, encoded.to_numpy(zero_copy_only=False))
            self._known.update(
                islice(
                    (
                        entry
                        for entry in entries
                        if len(entry[0]) <= self.MAX_WORD_BYTES
                    ),
                    free_slots,
                )
            )
