"""Exact quantiles per group, for any number of groups of any size.

Each target rank is located through three levels of increasingly fine bins. Each level keeps only the bin containing
the rank, and no level has more than a few million bins even if a group contains every possible double. This bounds
every window partition, whereas ``percentile`` keeps all distinct values of a group in one task's memory. A small
table of counts is already bounded, so it skips to the last level.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tidyward.operators.distributions import magnitude_bin
from tidyward.sources.scratch import is_small

# Bins per factor of e at the first two levels; the third level uses the exact values.
COARSE_BINS = 2**10
FINE_BINS = 2**32


def _select_rank_bins(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the bin containing ``rank`` for each group and ``slot``, and make the rank relative to that bin."""
    preceding_count = F.sum("n").over(
        Window.partitionBy(*keys, "slot").orderBy("part")
    ) - col("n")
    rank = col("rank")
    return (
        bins_df.withColumn("rank", rank - preceding_count)
        .filter((rank >= 0) & (rank < col("n")))
        .drop("n")
    )


def _refine_rank_bins(
    rank_bins_df: DataFrame,
    counts_df: DataFrame,
    keys: Sequence[str],
    parent_bin: Column,
    sub_bin: Column,
) -> DataFrame:
    """Split each ``parent_bin`` that contains a target rank by ``sub_bin``, and keep the sub-bin with that rank."""
    candidates_df = counts_df.select(
        *keys, parent_bin.alias("part"), sub_bin.alias("inner"), "n"
    ).join(rank_bins_df, [*keys, "part"])
    grouped = candidates_df.groupBy(
        *keys, "size", "missing", "slot", "rank", col("inner").alias("part")
    )
    return _select_rank_bins(grouped.agg(F.sum("n").alias("n")), keys)


def _order_statistics(
    counts_df: DataFrame, keys: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Return ``size``, ``missing`` and ``found`` per group, where ``found`` maps each in-range rank to its value.

    ``ranks`` are zero-based expressions over ``size`` (the non-null count) and ``missing`` (the null count).
    """
    value = col("value")
    bin_id = col("part")
    n = col("n")
    coarse_bin = magnitude_bin(value, COARSE_BINS)
    fine_bin = magnitude_bin(value, FINE_BINS)
    levels = [value] if is_small(counts_df) else [coarse_bin, fine_bin, value]
    group_window = Window.partitionBy(*keys)
    non_null_count = F.sum(when(bin_id.isNotNull(), n).otherwise(0))
    rank_bins_df = (
        counts_df.groupBy(*keys, levels[0].alias("part"))
        .agg(F.sum(n).alias("n"))
        .withColumns(
            {
                "size": non_null_count.over(group_window),
                "missing": F.sum(n).over(group_window)
                - non_null_count.over(group_window),
                "before": non_null_count.over(group_window.orderBy(bin_id)) - n,
            }
        )
        .withColumn("slot", explode(array_distinct(array(*ranks))))
        .withColumn("rank", col("slot") - col("before"))
        .filter(bin_id.isNotNull() & (col("rank") >= 0) & (col("rank") < n))
        .drop("n", "before")
    )
    for parent_bin, sub_bin in pairwise(levels):
        rank_bins_df = _refine_rank_bins(
            rank_bins_df, counts_df, keys, parent_bin, sub_bin
        )
    rank_values = map_from_entries(collect_list(struct("slot", "part")))
    return rank_bins_df.groupBy(*keys, "size", "missing").agg(
        rank_values.alias("found")
    )


def _bounding_ranks(probability: float, size: Column) -> list[Column]:
    position = (size - 1) * probability
    return [floor(position), ceil(position)]


def _interpolate(
    probability: float, size: Column, value_at: Callable[[Column], Column]
) -> Column:
    lower, upper = map(value_at, _bounding_ranks(probability, size))
    delta = upper - lower
    fraction = (size - 1) * probability % 1
    return when(fraction < 0.5, lower + delta * fraction).otherwise(
        upper - delta * (1 - fraction)
    )


def _value_at_rank(rank: Column) -> Column:
    return try_element_at("found", rank)


def group_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, with one column per entry of ``probabilities``.

    ``counts_df`` must have non-null ``keys``, a finite or null ``value`` and its weight ``n``. It is read three
    times, so it should be materialized. Nulls are ignored, and groups with only nulls are omitted.
    """
    size = col("size")
    ranks = [rank for p in probabilities.values() for rank in _bounding_ranks(p, size)]
    return _order_statistics(counts_df, keys, ranks).select(
        *keys,
        *(
            _interpolate(p, size, _value_at_rank).alias(name)
            for name, p in probabilities.items()
        ),
    )


def median_filled_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``group_quantiles`` as if each group's nulls had been imputed with its median.

    The imputed column is never built. Its value at rank ``r`` is the median, clamped between the observed values at
    ranks ``r - missing`` and ``r``.
    """
    size, null_count = col("size"), col("missing")

    def imputed_value_at(rank: Column) -> Column:
        return least(
            _value_at_rank(rank), greatest(_value_at_rank(rank - null_count), "fill")
        )

    imputed_ranks = [
        rank
        for p in probabilities.values()
        for rank in _bounding_ranks(p, size + null_count)
    ]
    ranks = [
        *_bounding_ranks(0.5, size),
        *imputed_ranks,
        *(rank - null_count for rank in imputed_ranks),
    ]
    stats_df = _order_statistics(counts_df, keys, ranks).withColumn(
        "fill", _interpolate(0.5, size, _value_at_rank)
    )
    return stats_df.select(
        *keys,
        *(
            _interpolate(p, size + null_count, imputed_value_at).alias(name)
            for name, p in probabilities.items()
        ),
    )
