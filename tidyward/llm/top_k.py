"""Exact top-k maximum inner product search, using histogram-based selection instead of a full sort.

Queries and candidates are cross-joined block by block, and each pass recomputes all scores. A pass aggregates one
histogram per query across all blocks and narrows to the bin containing the k-th score. Once the bin width is 1, a final
pass emits the scores at or above that threshold. Other scores are never shuffled; nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    transform,
    when,
    xxhash64,
)

from tidyward.llm.arrays import RaggedArray
from tidyward.llm.workers import Columns, map_cogroups
from tidyward.sources.scratch import materialize, materialize_with_cleanup

# Approximate block size limits, in vector components and rows, and the number of queries a task scores at a time.
COMPONENTS_PER_BLOCK = 2**22
MAX_BLOCK_ROWS = 2**13
QUERIES_PER_STEP = 2**7

BIN_BITS = 10

# Scores are clamped to this magnitude so that the bin arithmetic cannot overflow.
SCORE_LIMIT = 2**61 - 1
_NO_SCORE = -(2**62)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null if the vector is null or has a null or non-finite value."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def _to_matrix(vectors: RaggedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors.lengths), width), np.int64)
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _scores(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Yield the state of each batch of queries, with its scores against all candidates in the block."""
    if not (len(queries) and len(candidates)):
        return
    vectors = [RaggedArray.of_lists(table["vector"]) for table in (queries, candidates)]
    left, right = (
        _to_matrix(side, max(array.lengths.max() for array in vectors))
        for side in vectors
    )
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    score_bounds = (
        np.linalg.norm(left_float, axis=1) * np.linalg.norm(right_float, axis=1).max()
    )
    state = {
        name: queries[name].to_numpy() for name in ("slot", "vec_id", "low", "wanted")
    }
    for start in range(0, len(queries), QUERIES_PER_STEP):
        batch = slice(start, start + QUERIES_PER_STEP)
        float_scores = left_float[batch] @ right_float.T
        if score_bounds[batch].max() < 2**52:
            scores = float_scores.astype(np.int64)
        else:
            # float64 would lose precision here. int64 wraps on overflow, so it is exact whenever the result fits.
            saturated = np.sign(float_scores).astype(np.int64) * SCORE_LIMIT
            scores = np.where(
                np.abs(float_scores) > 2**62, saturated, left[batch] @ right.T
            ).clip(-SCORE_LIMIT, SCORE_LIMIT)
        scores[state["vec_id"][batch, None] == candidates["vec_id"].to_numpy()] = (
            _NO_SCORE
        )
        yield {name: values[batch] for name, values in state.items()}, scores


def _count_bins(
    queries: pa.Table, candidates: pa.Table, shift: int, n_bins: int
) -> Iterator[Columns]:
    """Yield one block's partial histogram for each query.

    Bins below the block's ``wanted``-th score are pruned, since they cannot contain the global k-th score.
    """
    for state, scores in _scores(queries, candidates):
        bin_indices = ((scores - state["low"][:, None]) >> shift).clip(-1, n_bins)
        bin_indices += np.arange(len(scores))[:, None] * (n_bins + 2) + 1
        counts = np.bincount(
            bin_indices.ravel(), minlength=len(scores) * (n_bins + 2)
        ).reshape(len(scores), -1)[:, 1:-1]
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero((counts > 0) & (n_above < state["wanted"][:, None]))
        yield {"slot": state["slot"][rows], "bin": bins, "count": counts[rows, bins]}


def _select_top_candidates(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[Columns]:
    """Yield the candidates above each query's k-th score, plus up to ``wanted`` ties with the smallest ids."""
    candidates = candidates.sort_by("vec_id")
    for state, scores in _scores(queries, candidates):
        ties = scores == state["low"][:, None]
        ties &= ties.cumsum(axis=1, dtype=np.int32) <= state["wanted"][:, None]
        rows, columns = np.nonzero(ties | (scores > state["low"][:, None]))
        yield {
            "slot": state["slot"][rows],
            "query_id": state["vec_id"][rows],
            "vec_id": candidates["vec_id"].to_numpy()[columns],
            "score": scores[rows, columns],
        }


class _VectorBlocks:
    """The valid rows of a vector table, materialized with a unique ``slot`` and hash-partitioned into ``n_blocks``."""

    def __init__(self, vectors: DataFrame) -> None:
        rows = vectors.select(
            col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
        )
        rows = rows.withColumn("slot", monotonically_increasing_id())
        self.rows = materialize(
            rows.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
        )
        sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        n_rows, width, max_sq_norm = self.rows.agg(
            count("*"), F.max(size("vector")), F.max(sq_norm)
        ).first()
        self.max_norm = math.sqrt(max_sq_norm or 0)
        block_rows = max(1, min(MAX_BLOCK_ROWS, COMPONENTS_PER_BLOCK // (width or 1)))
        self.n_blocks = max(1, math.ceil(n_rows / block_rows))

    def own_block(self) -> Column:
        return pmod(xxhash64("slot"), self.n_blocks)

    def every_block(self) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(self.n_blocks - 1)))


def _search(queries: _VectorBlocks, candidates: _VectorBlocks, k: int) -> DataFrame:
    def map_tiles(
        state: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        left = state.withColumn("tile", candidates.every_block())
        left = left.withColumn(
            "tile", queries.own_block() * candidates.n_blocks + col("tile")
        )
        right = candidates.rows.withColumn("tile", queries.every_block())
        right = right.withColumn(
            "tile", col("tile") * candidates.n_blocks + candidates.own_block()
        )
        return map_cogroups(left, right, "tile", func, schema)

    # Invariant: a query's k-th score is the ``wanted``-th highest of its scores in ``[low, low + 2**bits)``.
    bits = (
        min(
            math.ceil(queries.max_norm * candidates.max_norm * 1.000001), SCORE_LIMIT
        ).bit_length()
        + 1
    )
    initial_state = {"low": -(2 ** (bits - 1)), "wanted": k}
    state = queries.rows.withColumns(
        {name: lit(value).cast("bigint") for name, value in initial_state.items()}
    )
    while bits:
        shift = max(bits - BIN_BITS, 0)
        count_bins = partial(_count_bins, shift=shift, n_bins=2 ** (bits - shift))
        partial_histograms = map_tiles(
            state, count_bins, "slot bigint, bin bigint, count bigint"
        )
        histograms = partial_histograms.groupBy("slot", "bin").agg(
            F.sum("count").alias("count")
        )
        n_above = F.sum("count").over(
            Window.partitionBy("slot").orderBy(desc("bin"))
        ) - col("count")
        cumulative_counts = histograms.withColumn("above", n_above).join(
            state.select("slot", "wanted"), "slot"
        )
        lowest_bin_aggs = F.min("bin").alias("bin"), F.max("above").alias("above")
        kth_bins = (
            cumulative_counts.filter("above < wanted")
            .groupBy("slot")
            .agg(*lowest_bin_aggs)
        )
        updates = {
            "low": col("low") + shiftleft("bin", shift),
            "wanted": col("wanted") - col("above"),
        }
        state, bits = (
            materialize(
                state.join(kth_bins, "slot").withColumns(updates).drop("bin", "above")
            ),
            shift,
        )

    top_candidates = map_tiles(
        state,
        _select_top_candidates,
        "slot bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("slot").orderBy(desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products, or all if fewer exist.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by smallest id,
    and candidates with the same id as the query are excluded. Rows with a null id, vector or component are dropped.
    Shorter vectors are zero-padded. Neither input is deduplicated; an empty input returns no rows.
    """
    if k < 1:
        raise ValueError(f"k is at least 1, not {k}")
    return materialize_with_cleanup(
        queries.sparkSession,
        lambda: _search(_VectorBlocks(queries), _VectorBlocks(candidates), k),
    )
