"""Batch tokenization using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import string
from functools import cached_property
from urllib.parse import urlparse

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidyward.llm.arrays import RaggedArray, lengths_to_offsets
from tidyward.llm.words import ASCII_SPACE, WordCache, EncodedWords, byte_class
from tidyward.llm.workers import prepare_workers
from tidyward.sources.files import read_bytes

WORDS_PER_CALL = 2_000

_SPACE = byte_class(ASCII_SPACE)
_LETTER = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(b".,;:!?")
_VISIBLE = byte_class(bytes(range(0x21, 0x7F)))
# Lead bytes of two-byte UTF-8 characters. No whitespace character starts with one of these.
_UTF8_LEAD = byte_class(bytes(range(0xC3, 0xE0)))


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a URI or from a local path on the driver."""
    if urlparse(path).scheme:
        return read_bytes(spark, path)
    with open(path, "rb") as file:
        return file.read()


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return positions where the byte-level pre-tokenizer regex always splits, regardless of the wider context.

    These are whitespace following a visible character, and punctuation following a letter.
    """
    positions = np.flatnonzero((_SPACE | _PUNCTUATION)[data[2:]]) + 2
    prev_bytes = data[positions - 1]
    return positions[
        np.where(
            _SPACE[data[positions]],
            _VISIBLE[prev_bytes] | _UTF8_LEAD[data[positions - 2]],
            _LETTER[prev_bytes],
        )
    ]


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens cover all bytes and never span a ``_find_word_boundaries`` split."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex"),
        )
        == ("ByteLevel", False, True)
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            token["content"].isascii()
            and not (_SPACE | _PUNCTUATION)[list(token["content"].encode())].any()
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


class BatchTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE tokenizers run once per distinct word; all others run once per text. Each worker builds the
    tokenizer lazily and caches it for the lifetime of the broadcast.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._by_word = _is_plain_byte_level_bpe(json.loads(definition))
        self._cache = WordCache()

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> Broadcast:
        """Broadcast a tokenizer for the vocabulary at ``path``, so executors do not need a copy of the file."""
        prepare_workers(spark)
        return spark.sparkContext.broadcast(cls(read_vocabulary(spark, path).decode()))

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text."""
        words = self._words(texts)
        return words.spell(self._word_ids(words))

    def count(self, texts: RaggedArray) -> np.ndarray:
        """Return the token count of each text."""
        words = self._words(texts)
        return words.totals(self._word_ids(words).lengths)

    def _words(self, texts: RaggedArray) -> EncodedWords:
        return EncodedWords.cut(
            texts,
            _find_word_boundaries(texts.values) if self._by_word else texts.offsets,
        )

    def _word_ids(self, words: EncodedWords) -> RaggedArray:
        return self._cache.ids(
            words.distinct,
            self._encode_together if self._by_word else self._encode_singly,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        tokenizer = self._tokenizer
        return np.array(
            [
                len(tokenizer.id_to_token(token) or "")
                for token in range(tokenizer.get_vocab_size())
            ]
        )

    def _ids(self, words: list[bytes]) -> np.ndarray:
        texts = [word.decode(errors="replace") for word in words]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _encode_singly(self, texts: list[bytes]) -> RaggedArray:
        ids = [self._ids([text]) for text in texts]
        return RaggedArray(
            np.concatenate(ids), lengths_to_offsets(np.array(list(map(len, ids))))
        )

    def _encode_together(self, words: list[bytes]) -> RaggedArray:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        ids = np.concatenate(
            [
                self._ids(words[i : i + WORDS_PER_CALL])
                for i in range(0, len(words), WORDS_PER_CALL)
            ]
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        word_offsets = lengths_to_offsets(np.array(list(map(len, words))))
        if token_offsets[-1] != word_offsets[-1]:
            # Invalid UTF-8 bytes were decoded to longer replacement characters, so the offsets no longer align.
            return self._encode_singly(words)
        return RaggedArray(ids, np.searchsorted(token_offsets, word_offsets))
