"""SentencePiece encoding and decoding that distributes large documents across tasks with a max-plus parallel scan.

A document can be split into chunks at any position, even inside a word. The *state* at a chunk boundary is the piece
that ends at or crosses it, plus its overhang (the number of characters past the boundary). A chunk's transfer matrix
holds the best score from each start state to each end state. Max-plus matrix multiplication is associative, so a tree
reduction finds the best state at every boundary, and each chunk is then encoded independently. A short document is a
single chunk whose states are known in advance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    forall,
    length,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from tidyward.llm.arrays import (
    SLICE_BYTES,
    SLICE_ROWS,
    RaggedArray,
    iter_bounded_slices,
    iter_text_slices,
)
from tidyward.llm.documents import doc_id, text_or_empty
from tidyward.llm.piece_lattice import CHARACTERS_PER_SEARCH, SPACE_MARKER, Lattice
from tidyward.llm.tokenizer import read_vocabulary
from tidyward.llm.workers import Columns, map_batches, map_groups, prepare_workers
from tidyward.sources.scratch import materialize

CHUNK_SIZE = 2**15

State = tuple[int, int]

# A chunk's text overlaps the previous chunk by ``lead`` characters and the next chunk by ``trail`` characters.
_CHUNK_SCHEMA = "serial bigint, chunk int, doc_id bigint, text_sha256 string, text string, lead int, trail int"
_MATRIX_SCHEMA = "serial bigint, chunk int, overhangs array<int>, scores array<double>"
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, round_trip boolean"


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring, where max replaces sum and sum replaces product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at every boundary of a chain of transfer matrices, including both ends.

    Multiplies adjacent pairs, recurses on the half-length chain, then fills in the intermediate states.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_states(
        [max_plus_product(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), start, end in zip(pairs, outer_states, outer_states[1:]):
        states += [start, int((left[start] + right[:, end]).argmax())]
    return states + outer_states[len(pairs) :]


def _get_boundary_states(lattice: Lattice, text: str, boundary: int) -> list[State]:
    """Return the overhang and id of every piece that covers the character before ``boundary``."""
    if boundary == 0 or text[boundary - 1] not in lattice.ids:
        return [(0, lattice.unknown)]
    starts = range(max(boundary - lattice.longest, 0), boundary)
    spans = (
        (start, end)
        for start in starts
        for end in range(boundary, min(start + lattice.longest, len(text)) + 1)
    )
    return [
        (end - boundary, lattice.ids[text[start:end]])
        for start, end in spans
        if text[start:end] in lattice.ids
    ]


def _remove_middle_words(text: str, margin: int) -> str:
    """Remove whole words between the margins, since they only add a constant to every transfer matrix entry."""
    inner = text[margin:-margin]
    start = inner.find(SPACE_MARKER, len(inner) - len(inner.lstrip(SPACE_MARKER)))
    end = len(inner[: inner.rfind(SPACE_MARKER) + 1].rstrip(SPACE_MARKER))
    return text[: margin + start] + text[margin + end :] if start >= 0 else text


def _compute_transfer_matrices(
    lattice: Lattice, chunks: list[tuple[str, int, int]]
) -> list[tuple[list[State], np.ndarray]]:
    """Compute each chunk's end states and transfer matrix, using one forward search per start state."""
    end_states = [
        _get_boundary_states(lattice, text, len(text) - trail)
        for text, _, trail in chunks
    ]
    searches = [
        (chunk_idx, lead + overhang, piece_id)
        for chunk_idx, (text, lead, _) in enumerate(chunks)
        for overhang, piece_id in _get_boundary_states(lattice, text, lead)
    ]
    matrix_rows = [[] for _ in chunks]
    sizes = np.array([len(chunks[chunk_idx][0]) for chunk_idx, _, _ in searches])
    for batch_slice in iter_bounded_slices(
        sizes, 4 * CHARACTERS_PER_SEARCH, len(searches)
    ):
        strings = [
            chunks[chunk_idx][0][start:]
            for chunk_idx, start, _ in searches[batch_slice]
        ]
        scores, last_ids = lattice.forward(
            strings, np.array([piece_id for _, _, piece_id in searches[batch_slice]])
        )
        for (chunk_idx, _, _), string_end in zip(
            searches[batch_slice], scores.offsets[1:] - 1
        ):
            overhangs, piece_ids = np.array(end_states[chunk_idx]).T
            positions = string_end - chunks[chunk_idx][2] + overhangs
            matrix_rows[chunk_idx].append(
                np.where(
                    last_ids[positions] == piece_ids, scores.values[positions], -np.inf
                )
            )
    return list(zip(end_states, map(np.array, matrix_rows)))


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], model: Broadcast, chunk_size: int
) -> Iterator[Columns]:
    overlap = model.value.longest
    for rows, texts in iter_text_slices(batches):
        originals, normalized = (
            column.to_binary().to_pylist()
            for column in (texts, model.value.normalize(texts))
        )
        for row_idx, text in enumerate(map(bytes.decode, normalized)):
            n_chunks = max(1, min(-(-len(text) // chunk_size), len(text) // overlap))
            boundaries = np.arange(n_chunks + 1) * len(text) // n_chunks
            yield {
                name: rows[name].take([row_idx] * n_chunks)
                for name in ("serial", "doc_id")
            } | {
                "chunk": np.arange(n_chunks),
                "text_sha256": [hashlib.sha256(originals[row_idx]).hexdigest()]
                * n_chunks,
                "text": [
                    text[max(start - overlap, 0) : end + overlap]
                    for start, end in pairwise(boundaries)
                ],
                "lead": np.minimum(boundaries[:-1], overlap),
                "trail": np.minimum(len(text) - boundaries[1:], overlap),
            }


def _summarise_chunks(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[Columns]:
    for rows, _ in iter_text_slices(batches):
        boundary_texts = (
            _remove_middle_words(text, 2 * model.value.longest)
            for text in rows["text"].to_pylist()
        )
        chunks = list(
            zip(boundary_texts, rows["lead"].to_pylist(), rows["trail"].to_pylist())
        )
        distinct_chunks = list(dict.fromkeys(chunks))
        summaries = dict(
            zip(
                distinct_chunks,
                _compute_transfer_matrices(model.value, distinct_chunks),
            )
        )
        yield {
            "serial": rows["serial"],
            "chunk": rows["chunk"],
            "overhangs": [
                [overhang for overhang, _ in summaries[chunk][0]] for chunk in chunks
            ],
            "scores": [summaries[chunk][1].ravel() for chunk in chunks],
        }


def _scan_document(chunks: pa.Table) -> Iterator[Columns]:
    """Compute the best path's overhang at the start and end of each chunk of one document."""
    chunks = chunks.sort_by("chunk").to_pydict()
    matrices = [
        np.reshape(scores, (-1, len(ends)))
        for scores, ends in zip(chunks["scores"], chunks["overhangs"])
    ]
    overhangs = [
        ends[state]
        for ends, state in zip(chunks["overhangs"], find_best_states(matrices)[1:])
    ]
    yield {
        "serial": chunks["serial"],
        "chunk": chunks["chunk"],
        "into": [0, *overhangs[:-1]],
        "beyond": overhangs,
    }


def _trace_chunks(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        yield dict(zip(rows.column_names, rows.columns)) | {
            "ids": model.value.encode(texts).to_lists()
        }


def _encode_short(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        ids = model.value.encode(model.value.normalize(texts))
        round_trip = pc.equal(
            pa.array(model.value.decode(ids), pa.large_binary()), texts.to_binary()
        )
        yield {
            "doc_id": rows["doc_id"],
            "ids": ids.to_lists(),
            "round_trip": round_trip,
        }


class SentencePieceCodec:
    """Encodes and decodes exactly as ``SentencePieceProcessor`` does, for a BPE model with byte fallback."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        lattice = Lattice(read_vocabulary(spark, model_path))
        lattice.check()
        prepare_workers(spark)
        self._n_pieces = len(lattice.pieces)
        self._model = spark.sparkContext.broadcast(lattice)

    def encode(self, docs: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
        """Return each row's ``doc_id``, token ``ids`` and ``round_trip`` (whether the ids decode to the original text).

        Texts longer than ``chunk_size`` bytes are split into chunks, which never changes the ids. Null or empty text
        produces no ids. Rows with a null ``doc_id`` and duplicate rows are encoded normally. Other columns are ignored.
        """
        texts = docs.select(doc_id(), text_or_empty())
        is_large = octet_length("text") > chunk_size
        encoded_short = map_batches(
            texts.filter(~is_large),
            partial(_encode_short, model=self._model),
            _ENCODED_SCHEMA,
        )
        return encoded_short.unionByName(
            self._encode_giants(texts.filter(is_large), chunk_size)
        )

    def _encode_giants(self, texts: DataFrame, chunk_size: int) -> DataFrame:
        numbered = texts.withColumn("serial", monotonically_increasing_id())
        chunks = map_batches(
            numbered,
            partial(_split_into_chunks, model=self._model, chunk_size=chunk_size),
            _CHUNK_SCHEMA,
        )
        chunks = materialize(chunks).repartition("serial", "chunk")
        matrices = map_batches(
            chunks, partial(_summarise_chunks, model=self._model), _MATRIX_SCHEMA
        )
        overhangs = map_groups(
            matrices,
            "serial",
            _scan_document,
            "serial bigint, chunk int, into int, beyond int",
        )

        start = col("lead") + col("into")
        end = length("text") - col("trail") + col("beyond")
        spans = chunks.join(overhangs, ["serial", "chunk"]).withColumn(
            "text", substring("text", start + 1, end - start)
        )
        schema = "serial bigint, chunk int, doc_id bigint, text_sha256 string, ids array<int>"
        encoded_chunks = map_batches(
            spans, partial(_trace_chunks, model=self._model), schema
        )
        ids = flatten(sort_array(collect_list(struct("chunk", "ids")))["ids"]).alias(
            "ids"
        )
        decoded_docs = self.decode(
            encoded_chunks.groupBy("serial", "doc_id", "text_sha256").agg(ids)
        )
        return decoded_docs.select(
            "doc_id",
            "ids",
            (sha2("text", 256) == col("text_sha256")).alias("round_trip"),
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``text`` column, which is null if ``ids`` is null or has a null or out-of-range id."""
        model = self._model

        @arrow_udf("binary")
        def decode_ids(column: pa.Array) -> pa.Array:
            slices = iter_bounded_slices(
                RaggedArray.of_lists(column).lengths, SLICE_BYTES // 4, SLICE_ROWS
            )
            texts = [
                text
                for batch_slice in slices
                for text in model.value.decode(
                    RaggedArray.of_lists(column[batch_slice])
                )
            ]
            return pa.array(texts, pa.binary())

        is_valid = forall(
            "ids", lambda piece_id: piece_id.between(0, self._n_pieces - 1)
        )
        return encoded.withColumn(
            "text",
            when(is_valid, decode_ids(when(is_valid, col("ids")))).cast("string"),
        )
