"""Compute each document's word shingles, keeping only those shared with another document.

Only shared shingles can appear in an intersection, and most shingles are not shared. A set's size and shared members
are therefore all that the downstream join needs, and it never has to process the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    collect_list,
    first,
    monotonically_increasing_id,
    octet_length,
    sort_array,
)

from tidyward.llm.arrays import (
    SLICE_ROWS,
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix_hashes,
    iter_text_slices,
)
from tidyward.llm.documents import KEY_TYPE, select_keyed_texts
from tidyward.llm.repeats import DuplicateKeyDetector, is_repeated
from tidyward.llm.words import ASCII_SPACE, EncodedWords, byte_class
from tidyward.llm.workers import Columns, map_batches, stream_groups
from tidyward.session import get_shuffle_partitions

# A posting is a 64-bit integer: the shingle hash (high bits) and the document's row index in the slice (low bits).
ROW_BITS = (SLICE_ROWS - 1).bit_length()
SHINGLE_BITS = 64 - ROW_BITS

# Target amount of input text per bucket of postings.
TEXT_BYTES_PER_BUCKET = 2**22

_SPACE = byte_class(ASCII_SPACE)
_DOCUMENT_SCHEMA = f"node bigint, key {KEY_TYPE}, size bigint, known array<bigint>"


def _build_postings(texts: RaggedArray, width: int) -> np.ndarray:
    """Return a slice's sorted, distinct postings. Texts are zero-padded so that a short text yields one shingle."""
    words = EncodedWords.between(texts, _SPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    n_words = words.codes.lengths
    padded = np.insert(
        word_hashes[words.codes.values], np.repeat(words.codes.offsets[1:], width), 0
    )
    hashes = padded[:-width]
    for step in range(1, width):
        hashes = mix_hashes(hashes) + padded[step : step - width]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    hashes = hashes[concat_ranges(lengths_to_offsets(n_words + width)[:-1], n_shingles)]
    postings = np.sort(
        hashes >> ROW_BITS << ROW_BITS
        | np.repeat(np.arange(len(n_words), dtype=np.uint64), n_shingles)
    )
    return postings[run_start_mask(postings)]


def _split(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (postings >> ROW_BITS).astype(np.int64), (
        postings & (2**ROW_BITS - 1)
    ).astype(np.int16)


def _partition_postings(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[Columns]:
    """Emit one row per document, with the shingles shared within its slice as ``known``, and one per non-empty bucket.

    Postings are deduplicated by shingle within each slice, regardless of how many documents contain the shingle.
    """
    for rows, texts in iter_text_slices(batches):
        postings = _build_postings(texts, width)
        nodes = np.asarray(rows["node"])
        shingles, row_indices = _split(postings)
        is_shared = is_repeated(shingles)
        shared_by_row = shingles[is_shared][
            np.argsort(row_indices[is_shared], kind="stable")
        ]
        yield {
            "bucket": mix_hashes(nodes.view(np.uint64)) % n_buckets,
            "node": nodes,
            "key": rows["key"],
            "size": np.bincount(row_indices, minlength=len(rows)),
            "known": RaggedArray(
                shared_by_row,
                lengths_to_offsets(
                    np.bincount(row_indices[is_shared], minlength=len(rows))
                ),
            ).to_lists(),
        }
        deduplicated = postings[run_start_mask(shingles)]
        buckets = (deduplicated >> 32) * n_buckets >> 32
        starts = np.flatnonzero(run_start_mask(buckets))
        packed = RaggedArray(
            deduplicated, np.append(starts, len(deduplicated))
        ).to_binary()
        yield {
            "bucket": buckets[starts],
            "node": np.full(len(starts), nodes[0]),
            "postings": packed,
        }


def _match_postings(bucket: Iterable[pa.Table]) -> Iterator[Columns]:
    """Emit ``node, shingle`` for shingles that occur in multiple slices. Document rows pass through unchanged.

    A shingle may occur in every slice of the corpus, so only the bucket's distinct shingles are kept in memory.
    """
    detector = DuplicateKeyDetector(np.int64)
    for batch in bucket:
        posting_rows, document_rows = batch.filter(
            batch["postings"].is_valid()
        ), batch.filter(batch["postings"].is_null())
        yield {
            name: document_rows[name].combine_chunks()
            for name in document_rows.column_names
        }
        packed = RaggedArray.of_bytes(posting_rows["postings"].combine_chunks())
        shingles, row_indices = _split(packed.values.view(np.uint64))
        nodes = (
            np.repeat(np.asarray(posting_rows["node"]), packed.lengths // 8)
            + row_indices
        )
        shared = detector.add(
            shingles, pa.StructArray.from_arrays([nodes, shingles], ["node", "shingle"])
        )
        yield dict(zip(shared.type.names, shared.flatten()))


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's unique ``node`` id, ``key``, shingle set ``size`` and sorted ``shared`` shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is the ``SHINGLE_BITS``-bit hash of ``width``
    consecutive words, or of all the words if the text has fewer. A text with no words has no shingles.
    """
    texts = select_keyed_texts(docs)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET),
    )
    # Sort first so that node ids are deterministic across task retries.
    numbered = texts.sortWithinPartitions("key").withColumn(
        "node", monotonically_increasing_id()
    )
    partition_postings = partial(_partition_postings, width=width, n_buckets=n_buckets)
    bucketed = map_batches(
        numbered, partition_postings, f"bucket int, {_DOCUMENT_SCHEMA}, postings binary"
    )
    matched = stream_groups(
        bucketed, "bucket", _match_postings, f"{_DOCUMENT_SCHEMA}, shingle bigint"
    )
    shared = array_union(first("known", ignorenulls=True), collect_list("shingle"))
    return matched.groupBy("node").agg(
        first("key", ignorenulls=True).alias("key"),
        F.max("size").alias("size"),
        sort_array(shared).alias("shared"),
    )
