"""Bag-of-subwords features built from hashed lowercase words and their character n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tidyward.llm.arrays import (
    RaggedArray,
    iter_bounded_slices,
    lengths_to_offsets,
    mix_hashes,
    iter_text_slices,
)
from tidyward.llm.words import ASCII_SPACE, EncodedWords, byte_class
from tidyward.llm.workers import Columns

NGRAM_LENGTHS = range(3, 7)
HASH_BITS = 23

# Relative frequencies are summed as fixed-point integers, so the result does not depend on summation order.
SHARE_UNITS = 10**9

_SEPARATORS = byte_class(ASCII_SPACE + string.punctuation.encode())


def _hash_ngrams(words: pa.Array) -> RaggedArray:
    """Hash each word and its character n-grams, using spaces as word boundary markers."""
    data, offsets = RaggedArray.of_bytes(words)
    delimited = (
        np.insert(data, offsets, ord(" ")).tobytes().decode(errors="replace").lower()
    )
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
    boundaries = np.flatnonzero(code_points == ord(" "))
    n, widths = boundaries[-1], np.diff(boundaries)
    code_points = np.append(code_points, np.zeros(NGRAM_LENGTHS[-1], np.uint32))
    remaining_chars = np.repeat(boundaries[1:], widths) - np.arange(n) + 1

    hashes = np.zeros(n, np.uint64)
    ngrams = np.empty((n, len(NGRAM_LENGTHS) + 1), np.int32)
    for length in range(1, NGRAM_LENGTHS[-1] + 1):
        hashes = mix_hashes(hashes + code_points[length - 1 : length - 1 + n])
        if length in NGRAM_LENGTHS:
            ngrams[:, NGRAM_LENGTHS.index(length)] = hashes >> (64 - HASH_BITS)
    positional_hashes = mix_hashes(
        mix_hashes((remaining_chars << 21 | code_points[:n]).view(np.uint64))
    )
    ngrams[boundaries[:-1], -1] = RaggedArray(positional_hashes, boundaries).sums() >> (
        64 - HASH_BITS
    )
    is_valid = remaining_chars[:, None] >= np.array([*NGRAM_LENGTHS, n + 2])
    is_valid[boundaries[:-1], -1] = True
    return RaggedArray(
        ngrams[is_valid],
        lengths_to_offsets(
            1 + sum(np.maximum(widths + 2 - length, 0) for length in NGRAM_LENGTHS)
        ),
    )


def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """For each slice, yield the document frequency and summed relative term frequency per n-gram and label."""
    for rows, texts in iter_text_slices(batches):
        words = EncodedWords.between(texts, _SEPARATORS)
        labels = np.asarray(rows["label"])
        ngrams = _hash_ngrams(words.distinct)
        gram_label_keys = []
        frequencies = []
        for chunk in iter_bounded_slices(texts.lengths, 2**18, len(rows)):
            codes = words.codes.take(np.arange(chunk.start, chunk.stop))
            bags = ngrams.take(codes.values).joined(codes.offsets)
            pairs, counts = np.unique(
                bags.owners << HASH_BITS | bags.values, return_counts=True
            )
            gram_label_keys.append(
                (pairs % 2**HASH_BITS * 2 + labels[chunk][pairs >> HASH_BITS]).astype(
                    np.int32
                )
            )
            frequencies.append(
                (counts * SHARE_UNITS // bags.lengths[pairs >> HASH_BITS]).astype(
                    np.int32
                )
            )
        encoded = pa.array(np.concatenate(gram_label_keys)).dictionary_encode()
        gram, label = np.divmod(encoded.dictionary, 2)
        frequency_sums = np.bincount(encoded.indices, np.concatenate(frequencies))
        yield {
            "gram": gram,
            "label": label,
            "n_texts": np.bincount(encoded.indices),
            "share": frequency_sums,
        }


@dataclass(frozen=True)
class Vocabulary:
    """Maps hashed n-grams to vector ids. Out-of-vocabulary n-grams map to id 0."""

    grams: np.ndarray

    @cached_property
    def _vector_of(self) -> np.ndarray:
        lookup = np.zeros(2**HASH_BITS, np.int16)
        lookup[self.grams] = np.arange(1, len(self.grams) + 1)
        return lookup

    def bags(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's vector ids (0 always first) and relative frequencies. An empty bag is 100% id 0."""
        words = EncodedWords.between(texts, _SEPARATORS)
        n_vectors = len(self.grams) + 1
        ngrams = _hash_ngrams(words.distinct)
        vector_ids = self._vector_of[ngrams.values]
        in_vocab = np.flatnonzero(vector_ids)
        ids_by_text = words.spell(
            RaggedArray(vector_ids[in_vocab], np.searchsorted(in_vocab, ngrams.offsets))
        )
        bag_sizes = np.maximum(words.totals(ngrams.lengths), 1)
        oov_keys = np.arange(len(texts.offsets)) * n_vectors
        keys, counts = np.unique(
            np.append(
                ids_by_text.owners * n_vectors + ids_by_text.values, oov_keys[:-1]
            ),
            return_counts=True,
        )
        offsets = np.searchsorted(keys, oov_keys)
        counts[offsets[:-1]] = bag_sizes - ids_by_text.lengths
        return (
            RaggedArray(keys % n_vectors, offsets),
            counts / bag_sizes[keys // n_vectors],
        )
