"""Best-fit bin packing of documents into training sequences, planned from a histogram of piece lengths.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
Pieces of equal length are interchangeable, so the plan size depends on the sequence length, not the corpus size.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tidyward.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from tidyward.llm.documents import doc_id, text_or_empty
from tidyward.llm.tokenizer import BatchTokenizer
from tidyward.llm.workers import Columns, map_batches
from tidyward.session import get_shuffle_partitions
from tidyward.sources.scratch import materialize, create_inline_df

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class SlotRange(NamedTuple):
    """Slot assignments for pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing of ``counts[length]`` pieces of each length.

    Consecutive sequences with equal free space are processed as one run. A sequence that receives a piece becomes the
    best fit for the next, so it receives as many as fit. The plan size is bounded because each length adds at most two
    runs, and a run holds fewer than sqrt(2 * capacity) distinct lengths.
    """
    plan: list[SlotRange] = []
    open_runs: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while remaining := counts[length] - rank:
            best_fit_index = bisect_left(open_runs, (length,))
            is_new = best_fit_index == len(open_runs)
            free, run_start, run_size = (
                (capacity, n_sequences, remaining)
                if is_new
                else open_runs.pop(best_fit_index)
            )
            per_sequence = min(free // length, remaining)
            n_used = min(run_size, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    run_start,
                    per_sequence,
                    capacity - free,
                )
            )
            rank += n_used * per_sequence
            insort(open_runs, (free - per_sequence * length, run_start, n_used))
            if is_new:
                n_sequences += n_used
            elif n_used < run_size:
                insort(open_runs, (free, run_start + n_used, run_size - n_used))
    return plan


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split it into ``capacity``-token pieces, the first possibly short.

    Each piece has ``doc_id``, its index ``piece``, its token offset ``start``, its ``length``, the ``ids_crc32``
    checksum of its little-endian 32-bit token ids, and the ``ids`` if ``with_ids`` is set. Null or empty text gives one
    piece containing only ``eos_id``. Null ids and duplicate rows get no special handling; other columns are ignored.
    """
    tokenizer = BatchTokenizer.broadcast(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches):
            encoded = tokenizer.value.encode(texts)
            n_pieces = encoded.lengths // capacity + 1
            first_length = encoded.lengths % capacity + 1
            doc_index = np.repeat(np.arange(len(batch)), n_pieces)
            piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            length = np.where(piece_index == 0, first_length[doc_index], capacity)
            ids = RaggedArray(
                np.insert(encoded.values, encoded.offsets[1:], eos_id).astype("<i4"),
                lengths_to_offsets(length),
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index,
                "start": first_length[doc_index] + piece_index * capacity - length,
                "length": length,
                "ids_crc32": list(map(zlib.crc32, ids.to_binary().to_pylist())),
                "ids": ids.to_lists(),
            }

    return map_batches(
        docs.select(doc_id(), text_or_empty()),
        tokenize_and_split,
        PIECE_SCHEMA + (", ids array<int>" * with_ids),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a 0-based ``rank`` within each length, salting the window because full-length pieces cause skew."""
    key_columns = ("doc_id", "piece", "start", "ids_crc32")
    salted = pieces.withColumn(
        "slice",
        pmod(xxhash64(*key_columns), get_shuffle_partitions(pieces.sparkSession)),
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "slice")
        .count()
        .select("length", "slice", n_preceding.alias("base"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "slice").orderBy(*key_columns))
        - 1
    )
    return salted.join(offsets, ["length", "slice"]).select(
        *pieces.columns, (col("base") + local_rank).alias("rank")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Assign each piece from ``split_into_pieces`` a ``sequence_id`` and ``offset``, both 0-based and without gaps.

    Pieces of equal length are assigned in a deterministic, content-based order. Empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one token, not {capacity}")
    pieces = materialize(
        split_into_pieces(docs, tokenizer_path, capacity, eos_id, with_ids)
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    schema = ", ".join(f"{name} bigint" for name in SlotRange._fields)
    plan = create_inline_df(
        docs.sparkSession, plan_best_fit(histogram, capacity), schema
    )

    slot_index = col("rank") - col("first_rank")
    with_slots = _rank_within_length(pieces).join(broadcast(plan), "length")
    return with_slots.filter(
        (slot_index >= 0) & (col("rank") < col("end_rank"))
    ).select(
        *(name for name in pieces.columns if name != "ids"),
        (
            col("first_sequence")
            + call_function("div", slot_index, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_index % col("per_sequence") * col("length")).alias(
            "offset"
        ),
        *["ids"] * with_ids,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and, for attention masks, per-piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
