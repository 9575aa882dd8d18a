"""Exact substring deduplication (Lee et al., 2022) using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. The algorithm has three steps:

1. Compute each window's *anchor* (minimizer): the minimum hash of its shorter substrings. Equal windows have equal
   anchors, so a window with a unique anchor is unique. Consecutive windows that share an anchor form a *passage*.
2. Partition passages into shards by anchor. Find duplicate windows within each shard using its suffix array and
   longest common prefix (LCP) array.
3. Salt anchors that are too large for one shard across several. Each of these shards emits its distinct windows as a
   sorted run, range-partitioned by binary search. Merge the runs in each range to find duplicates across shards.

Windows are compared by their bytes within a shard, and by a 128-bit digest across shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    get,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tidyward.llm.arrays import (
    HASH_MULTIPLIERS,
    SLICE_BYTES,
    RaggedArray,
    iter_bounded_slices,
    concat_ranges,
    run_start_mask,
    mix_hashes,
    iter_text_slices,
)
from tidyward.llm.documents import (
    KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    unpack_row,
)
from tidyward.llm.repeats import DuplicateKeyDetector
from tidyward.llm.suffix_array import build_lcp_array, build_suffix_array
from tidyward.llm.workers import (
    Columns,
    map_batches,
    map_groups,
    release_shuffles,
    stream_groups,
)
from tidyward.operators.skew import hot_keys_from_counts, spread_join
from tidyward.sources.scratch import materialize, materialize_with_cleanup

MIN_BYTES = 200

# Average shard size. Anchors larger than 1/16 of a shard get dedicated shards, so that random skew cannot push a
# shard past the suffix array limit, which is four times this size.
SHARD_BYTES = 2**19
OWN_SHARD_SHARE = 1 / 16

# Anchors are computed in blocks that fit in the CPU cache. This also caps the number of windows per passage.
BLOCK_WINDOWS = 2**15

_DIGEST = np.dtype("S16")
_PLACE = f"key {KEY_TYPE}, start int"
_ROUTE = "shard bigint, spread_anchor bigint, n_shards int"
# A row with digests is a sorted run of windows. A row without them lists duplicate spans found within one shard.
_RUN = f"range bigint, high array<bigint>, low array<bigint>, spans array<struct<key:{KEY_TYPE},start:int,end:int>>"


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _rolling_hashes(
    data: np.ndarray, width: int, multiplier: np.uint64 = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Return the 64-bit hash of each sliding window of ``width`` bytes."""
    byte_hashes = mix_hashes(mix_hashes(np.arange(1, 257, dtype=np.uint64), multiplier))
    return _rolling_reduce(
        byte_hashes[data],
        width,
        lambda left, right: mix_hashes(left, multiplier) + right,
    ).view(np.int64)


def _find_passages(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[Columns]:
    """Yield the passages of each text. ``recurs`` flags an anchor repeated within a passage, as in periodic text."""
    anchor_bytes = max(1, min_bytes // 3)
    for rows, (data, offsets) in iter_text_slices(batches):
        blocks = []
        for block_start in range(0, len(data) - min_bytes + 1, BLOCK_WINDOWS):
            hashes = _rolling_hashes(
                data[block_start : block_start + BLOCK_WINDOWS + min_bytes - 1],
                anchor_bytes,
            )
            anchors = _rolling_reduce(hashes, min_bytes - anchor_bytes + 1, np.minimum)
            is_boundary = np.append(run_start_mask(anchors), True)
            is_boundary[
                offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [block_start, block_start + len(anchors)]
                        )
                    )
                ]
                - block_start
            ] = True
            bounds = np.flatnonzero(is_boundary)
            anchor_repeats = (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
            recurs = np.logical_or.reduceat(anchor_repeats, bounds[:-1])
            blocks.append(
                (
                    anchors[bounds[:-1]],
                    recurs,
                    block_start + bounds[:-1],
                    block_start + bounds[1:] + min_bytes - 1,
                )
            )
        if blocks:
            anchors, recurs, starts, ends = map(np.concatenate, zip(*blocks))
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            lengths = np.minimum(ends, offsets[doc_indices + 1]) - starts
            has_full_window = lengths >= min_bytes
            yield {
                "key": rows["key"].take(doc_indices[has_full_window]),
                "start": (starts - offsets[doc_indices])[has_full_window],
                "length": lengths[has_full_window],
                "anchor": anchors[has_full_window],
                "recurs": recurs[has_full_window],
            }


def _assign_passage_shards(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``key, passages``: each document's passages with a non-unique anchor, and their assigned shards."""
    schema = f"{_PLACE}, length int, anchor bigint, recurs boolean"
    passages = materialize(
        map_batches(
            select_keyed_texts(docs),
            partial(_find_passages, min_bytes=min_bytes),
            schema,
        )
    )
    occurrences = F.sum(1 + col("recurs").cast("int")).alias("n_rows")
    anchors = (
        passages.groupBy("anchor")
        .agg(occurrences, F.sum("length").alias("n_bytes"))
        .filter("n_rows > 1")
    )
    anchors = materialize(anchors)
    n_shared_shards = math.ceil(
        (anchors.agg(F.sum("n_bytes")).first()[0] or 1) / SHARD_BYTES
    )

    salt = xxhash64("key", "start")
    candidates = spread_join(
        passages,
        anchors,
        "anchor",
        "inner",
        spread_by=salt,
        hot=hot_keys_from_counts(anchors, "anchor"),
    )
    n_shards = ceil(col("n_bytes") / SHARD_BYTES).cast("int")
    shard = when(
        col("n_bytes") > SHARD_BYTES * OWN_SHARD_SHARE,
        xxhash64("anchor", pmod(salt, n_shards)),
    )
    assignment = struct(
        "start",
        "length",
        shard.otherwise(pmod(xxhash64("anchor"), n_shared_shards)).alias("shard"),
        when(n_shards > 1, col("anchor")).alias("spread_anchor"),
        n_shards.alias("n_shards"),
    )
    return candidates.groupBy("key").agg(collect_set(assignment).alias("passages"))


def _keep_two_copies(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two rows per key. Duplicate rows have the same spans, and two copies are enough to detect them."""
    indexed = pa.Table.from_struct_array(rows["key"]).append_column(
        "row", pa.array(np.arange(len(rows)))
    )
    row_bounds = indexed.group_by(rows["key"].type.names, use_threads=False).aggregate(
        [("row", "min"), ("row", "max")]
    )
    return (
        rows
        if len(row_bounds) == len(rows)
        else rows.take(np.union1d(row_bounds["row_min"], row_bounds["row_max"]))
    )


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in map(_keep_two_copies, batches):
        data, offsets = RaggedArray.of_bytes(batch["text"])
        passages, doc_indices = batch["passages"].flatten(), np.asarray(
            pc.list_parent_indices(batch["passages"])
        )
        starts, lengths = offsets[doc_indices] + np.asarray(
            passages.field("start")
        ), np.asarray(passages.field("length"))
        for chunk in iter_bounded_slices(lengths, SLICE_BYTES, len(lengths)):
            content = [
                data[start : start + length].tobytes()
                for start, length in zip(starts[chunk], lengths[chunk])
            ]
            columns = {
                name: passages.field(name)[chunk] for name in passages.type.names
            }
            yield columns | {
                "key": batch["key"].take(doc_indices[chunk]),
                "content": content,
            }


def _window_classes(
    distinct: RaggedArray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's window positions in suffix order, and a mask of windows that differ from their predecessor."""
    suffix_array = build_suffix_array(distinct.values)
    class_ids = np.cumsum(build_lcp_array(distinct.values, suffix_array) < min_bytes)
    is_window = np.zeros(len(suffix_array), bool)
    is_window[
        concat_ranges(distinct.offsets[:-1], distinct.lengths - min_bytes + 1)
    ] = True
    window_mask = is_window[suffix_array]
    return suffix_array[window_mask], run_start_mask(class_ids[window_mask])


def _search_shard(shard: pa.Table, min_bytes: int) -> Iterator[Columns]:
    """Yield the duplicate spans within a shard, plus its sorted runs if its anchor is salted across several shards."""
    encoded = shard["content"].combine_chunks().dictionary_encode()
    distinct = RaggedArray.of_bytes(encoded.dictionary)
    codes = np.asarray(encoded.indices)
    keys = shard["key"].combine_chunks()
    passage_ids = distinct.owners
    shifts = np.asarray(shard["start"]) - distinct.offsets[codes]

    def build_spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        fields = [keys.take(rows), starts + shifts[rows], ends + shifts[rows]]
        return pa.StructArray.from_arrays(fields, ["key", "start", "end"])

    windows, is_first = _window_classes(distinct, min_bytes)
    occurrences = np.add.reduceat(
        np.bincount(codes)[passage_ids[windows]], np.flatnonzero(is_first)
    )
    is_repeated = np.zeros(len(passage_ids), bool)
    is_repeated[windows] = (occurrences > 1)[np.cumsum(is_first) - 1]

    boundaries = np.append(
        np.flatnonzero(run_start_mask(is_repeated) | run_start_mask(passage_ids)),
        len(passage_ids),
    )
    starts, ends = (
        bounds[is_repeated[boundaries[:-1]]]
        for bounds in (boundaries[:-1], boundaries[1:] + min_bytes - 1)
    )
    spans_by_row = RaggedArray(
        np.arange(len(starts)), np.searchsorted(starts, distinct.offsets)
    ).take(codes)
    local_spans = build_spans(
        spans_by_row.owners, starts[spans_by_row.values], ends[spans_by_row.values]
    )
    yield {
        "range": [shard["shard"][0].as_py()],
        "spans": pa.ListArray.from_arrays([0, len(local_spans)], local_spans),
    }

    if (n_ranges := shard["n_shards"][0].as_py()) > 1:
        high, low = (
            _rolling_hashes(distinct.values, min_bytes, multiplier)
            for multiplier in HASH_MULTIPLIERS
        )
        run = windows[is_first][np.argsort(high[windows[is_first]])]
        # Windows already reported above get an empty span. They are emitted only so other shards can match them.
        rows = np.unique(codes, return_index=True)[1][passage_ids[run]]
        columns = {
            "high": high[run],
            "low": low[run],
            "spans": build_spans(rows, run, run + min_bytes * ~is_repeated[run]),
        }
        range_ids = (high[run] >> 32) * n_ranges >> 32
        nonempty_ranges = np.unique(range_ids)
        range_offsets = np.append(np.searchsorted(range_ids, nonempty_ranges), len(run))
        list_columns = {
            name: pa.ListArray.from_arrays(range_offsets, values)
            for name, values in columns.items()
        }
        yield list_columns | {
            "range": nonempty_ranges + np.int64(shard["spread_anchor"][0].as_py())
        }


def _merge_runs(parts: Iterable[pa.Table]) -> Iterator[Columns]:
    """Yield a range's shard-local duplicate spans, plus the windows that appear in more than one run.

    The same window can arrive from every shard of its anchor, so only distinct windows are kept in memory.
    """
    detector = DuplicateKeyDetector(_DIGEST)
    for rows in parts:
        runs, local_duplicates = rows.filter(rows["high"].is_valid()), rows.filter(
            rows["high"].is_null()
        )
        digests = np.column_stack(
            [RaggedArray.of_lists(runs[name]).values for name in ("high", "low")]
        ).view(_DIGEST)
        windows, spans = (
            pc.list_flatten(table["spans"]).combine_chunks()
            for table in (runs, local_duplicates)
        )
        for duplicates in (spans, detector.add(digests.ravel(), windows)):
            yield dict(zip(duplicates.type.names, duplicates.flatten()))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans per key, returning ``key, spans``.

    With starts and ends sorted independently, there is a gap after the i-th end if and only if the next start is
    greater. Duplicate rows report identical spans, which are deduplicated during aggregation.
    """
    distinct = collect_set(struct("start", "end"))
    bounds = [sort_array(distinct[name]).alias(name) for name in ("start", "end")]
    starts = F.filter("start", lambda start, i: (i == 0) | (start > get("end", i - 1)))
    ends = F.filter(
        "end", lambda end, i: (i == size("end") - 1) | (end < get("start", i + 1))
    )
    merged = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return (
        spans.filter(col("start") < col("end"))
        .groupBy("key")
        .agg(*bounds)
        .select("key", merged.alias("spans"))
    )


def mark_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add a ``spans`` column with the maximal ``start, end`` byte ranges of UTF-8 text covered by repeated windows.

    A window is repeated if it occurs at any other position in the same text or another, including overlapping
    positions. All occurrences are marked. Null, empty and short texts have no spans. Matching ignores ids, so null ids
    are allowed and duplicate rows match each other. Other columns are preserved; empty input returns no rows.
    """
    if not 1 <= min_bytes <= BLOCK_WINDOWS:
        raise ValueError(f"a window has 1 to {BLOCK_WINDOWS} bytes, not {min_bytes}")
    assignments = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_passage_shards(docs, min_bytes)
    )
    release_shuffles(docs.sparkSession)
    rows = select_keyed_rows(docs)
    # Select the whole row so that this join's shuffle is identical to the final join's and Spark can reuse it.
    sources = rows.join(assignments, "key").withColumn(
        "text", col("row.text").cast("string")
    )
    passages = map_batches(
        sources, _extract_passages, f"{_ROUTE}, {_PLACE}, content binary"
    )
    runs = map_groups(
        passages, "shard", partial(_search_shard, min_bytes=min_bytes), _RUN
    )
    spans = _merge_overlapping_spans(
        stream_groups(runs, "range", _merge_runs, f"{_PLACE}, end int")
    )
    empty_spans = array().cast("array<struct<start:int,end:int>>")
    return unpack_row(
        rows.join(spans, "key", "left"), spans=coalesce("spans", empty_spans)
    )


def _segments_between_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, text_spans in zip(texts.fill_null(b"").to_pylist(), spans.to_pylist()):
        starts, ends = [0, *(span["end"] for span in text_spans)], [
            *(span["start"] for span in text_spans),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(starts, ends)]


def text_outside_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside ``spans``, or with ``whole_characters``, a string of intact characters."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        trim = (
            (lambda segment: segment.decode(errors="ignore").encode())
            if whole_characters
            else bytes
        )
        return pa.array(
            [
                b"".join(map(trim, segments))
                for segments in _segments_between_spans(texts, span_lists)
            ],
            texts.type,
        )

    # Texts without spans stay in the JVM. The UDF is marked nondeterministic because a filter on its result would
    # otherwise evaluate it again in a second worker.
    content = text.cast("binary")
    has_spans = size(spans) > 0
    remove_spans_udf = arrow_udf(remove_spans, "binary").asNondeterministic()
    remaining = when(
        has_spans, remove_spans_udf(when(has_spans, content), spans)
    ).otherwise(content)
    return remaining.cast("string") if whole_characters else remaining


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Apply ``mark_repeated_spans`` and remove the spans from ``text``, including partially covered characters."""
    remaining = text_outside_spans(col("text"), col("spans"), whole_characters=True)
    return mark_repeated_spans(docs, min_bytes).withColumn("text", remaining)
