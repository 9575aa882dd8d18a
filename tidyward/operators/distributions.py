"""Exact order statistics for a small number of numeric series of any length.

Spark's ``percentile`` collects all distinct values in one task. This module instead builds a bounded-size histogram
in a first pass, then refines only the bins that contain a target rank until each has a single distinct value. Each
pass is a map-side aggregation; raw values are never shuffled or sorted. Two passes resolve millions of values, and
each additional pass multiplies that by ``FAN_OUT``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log,
    posexplode,
    signum,
    when,
)

from tidyward.operators.columns import union_all
from tidyward.sources.scratch import create_inline_df

# First-pass bins per factor of e. Typical columns use a few thousand bins; the full double range fits in 745,000.
BINS_PER_E_FOLD = 256
NULL_BIN = -(2**31)

# Maximum number of sub-bins that a bin is split into per pass.
FAN_OUT = 16_384

# Sentinel bin ID for values replaced by ``move_outside``. Each such bin has a single distinct value.
MOVED_BIN = NULL_BIN + 1

# After ``move_outside``, a series with more bins than this is compacted back to its first-pass bins.
MAX_KEPT_BINS = 20_000


def magnitude_bin(value: Column, bins_per_e_fold: float) -> Column:
    """Return a log-scale bin ID that is non-decreasing in ``value``. Zero has its own bin."""
    # The logarithm of the smallest positive double is about -744.4.
    shifted_log = coalesce(log(F.abs(value)) + 746.0, lit(0.0))
    return floor(signum(value) * shifted_log * float(bins_per_e_fold))


def stack_series(sources: Iterable[tuple[DataFrame, Sequence[Column]]]) -> DataFrame:
    """Unpivot numeric expressions into ``series, value, n`` rows, numbering the series from 0 in input order."""
    stacked_dfs, offset = [], 0
    for df, values in sources:
        exploded_df = df.select(
            posexplode(array(*values).cast("array<double>")).alias("series", "value")
        )
        stacked_dfs.append(
            exploded_df.select(
                (col("series") + offset).alias("series"), "value", lit(1).alias("n")
            )
        )
        offset += len(values)
    return union_all(stacked_dfs)


def quantile_rank_bounds(probability: float, size: int) -> tuple[int, int]:
    """Return the lower and upper zero-based ranks that bound a quantile of ``size`` values."""
    position = probability * (size - 1)
    return math.floor(position), math.ceil(position)


def interpolate_quantile(
    probability: float, size: int, value_at: Callable[[int], float]
) -> float:
    """Linearly interpolate the quantile of ``size`` sorted values at position ``probability * (size - 1)``."""
    lower, upper = map(value_at, quantile_rank_bounds(probability, size))
    delta = upper - lower
    fraction = probability * (size - 1) % 1
    # Interpolate from the nearer endpoint to match the floating-point rounding of NumPy and pandas.
    return (
        lower + delta * fraction if fraction < 0.5 else upper - delta * (1 - fraction)
    )


def _in_order(*bins: pd.DataFrame) -> pd.DataFrame:
    return pd.concat(bins, ignore_index=True).sort_values(["low", "high"])


def _merged(bins: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent sub-bins of each first-pass bin. Replaced values stay separate, as a rescan cannot find them."""
    is_group_start = (bins["bin"] != bins["bin"].shift()) | (bins["bin"] == MOVED_BIN)
    aggregations = {
        "series": "first",
        "bin": "first",
        "low": "min",
        "high": "max",
        "size": "sum",
        "total": "sum",
    }
    return bins.groupby(is_group_start.cumsum().to_numpy()).agg(aggregations)


class Distributions:
    """Per-series histograms of a DataFrame with ``series`` (int), ``value`` (finite double or null) and weight ``n``.

    The input is scanned once per pass, so it should be materialized. The number of series must be small; for
    data-dependent groups, use ``tidyward.operators.group_quantiles``. Set ``margin`` to save passes when repeatedly
    querying nearby ranks: that many bins on either side of a target bin are split along with it, and the fan-out is
    reduced so that a pass returns no more rows.
    """

    def __init__(self, values_df: DataFrame, margin: int = 0):
        self._margin = margin
        self._fan_out = max(2, FAN_OUT // (2 * margin + 1))
        initial_bin = magnitude_bin(col("value"), BINS_PER_E_FOLD).cast("int")
        self._values = values_df.withColumn("bin", coalesce(initial_bin, lit(NULL_BIN)))
        bins = self._summarize(self._values.groupBy("series", "bin"))
        is_null = bins["low"].isna()
        self._missing = dict(zip(bins["series"][is_null], bins["size"][is_null]))
        self._bins = {
            int(series): group.sort_values("low")
            for series, group in bins[~is_null].groupby("series")
        }

    @property
    def series(self) -> list[int]:
        """Sorted IDs of the series with at least one non-null value."""
        return sorted(self._bins)

    def size(self, series: int) -> int:
        """Return the number of non-null values in the series."""
        return int(self._bins[series]["size"].sum())

    def missing(self, series: int) -> int:
        """Return the number of nulls in the series."""
        return int(self._missing.get(series, 0))

    def mean(self, series: int) -> float:
        """Return the mean of the non-null values in the series."""
        return float(self._bins[series]["total"].sum()) / self.size(series)

    def values_at(
        self, ranks: Mapping[int, Sequence[int]]
    ) -> dict[int, dict[int, float]]:
        """Return the values at the given zero-based ``ranks`` of each series. All series share the same passes."""

        def find_rank_bins(series: int) -> pd.DataFrame:
            bins = self._bins[series]
            return bins.iloc[
                np.searchsorted(bins["size"].cumsum(), ranks[series], side="right")
            ]

        self._split_until_single(ranks, find_rank_bins)
        return {
            series: dict(zip(ranks[series], find_rank_bins(series)["low"].tolist()))
            for series in ranks
        }

    def quantiles(self, probabilities: Sequence[float]) -> dict[int, list[float]]:
        """Return the exact, linearly interpolated quantiles of every series with non-null values."""
        sizes = {series: self.size(series) for series in self.series}
        rank_values = self.values_at(
            {
                series: [
                    rank
                    for p in probabilities
                    for rank in quantile_rank_bounds(p, size)
                ]
                for series, size in sizes.items()
            }
        )
        return {
            series: [
                interpolate_quantile(p, size, rank_values[series].get)
                for p in probabilities
            ]
            for series, size in sizes.items()
        }

    def move_outside(
        self, replacements: Mapping[int, tuple[float, float, float]]
    ) -> dict[int, int]:
        """Replace values outside ``low..high`` with ``target``, given ``(low, target, high)`` for each series.

        Only the histogram is updated, so repeated calls never rewrite the data. Returns the number of replaced
        values per series.
        """

        def find_boundary_bins(series: int) -> pd.DataFrame:
            bins = self._bins[series]
            return pd.concat(
                bins[(bins["low"] <= point) & (point <= bins["high"])]
                for point in replacements[series]
            )

        self._split_until_single(replacements, find_boundary_bins)
        replaced_counts = {}
        for series, (low, target, high) in replacements.items():
            bins = self._bins[series]
            out_of_range = (bins["high"] < low) | (bins["low"] > high)
            replaced_counts[series] = size = int(bins["size"][out_of_range].sum())
            if size:
                replacement_bin = (
                    series,
                    MOVED_BIN,
                    target,
                    target,
                    size,
                    size * target,
                )
                bins = _in_order(
                    bins[~out_of_range],
                    pd.DataFrame([replacement_bin], columns=bins.columns),
                )
            self._bins[series] = _merged(bins) if len(bins) > MAX_KEPT_BINS else bins
        return replaced_counts

    def _split_until_single(
        self, series: Iterable[int], wanted: Callable[[int], pd.DataFrame]
    ) -> None:
        """Split the bins that ``wanted`` selects from each series until each has a single distinct value."""
        while True:
            bins_to_split = {
                series_id: bins
                for series_id in series
                if len(bins := self._worth_splitting(series_id, wanted(series_id)))
            }
            if not bins_to_split:
                return
            sub_bins = self._split(pd.concat(bins_to_split.values()))
            for series_id, bins in bins_to_split.items():
                self._bins[series_id] = _in_order(
                    self._bins[series_id].drop(bins.index),
                    sub_bins[sub_bins["series"] == series_id],
                )

    def _worth_splitting(self, series: int, wanted: pd.DataFrame) -> pd.DataFrame:
        """Return the ``wanted`` bins with multiple distinct values, plus splittable neighbours within the margin."""
        bins = self._bins[series]
        splittable = bins[bins["low"] < bins["high"]]
        in_margin = (
            pd.Series(splittable.index.isin(wanted.index))
            .rolling(2 * self._margin + 1, 1, center=True)
            .max()
        )
        return splittable[in_margin.to_numpy(bool)]

    def _split(self, bins: pd.DataFrame) -> pd.DataFrame:
        """Run one refinement pass, splitting small bins by distinct value and large ones into equal-width sub-bins."""
        ranges_df = create_inline_df(
            self._values.sparkSession,
            bins[["series", "bin", "low", "high", "size"]].itertuples(index=False),
            "series int, bin int, start double, end double, members bigint",
        )
        value = col("value")
        start = col("start")
        end = col("end")
        bucket = floor((value - start) / (end - start) * self._fan_out)
        sub_bin = (
            when(col("members") <= self._fan_out, value).otherwise(bucket).alias("part")
        )
        in_range_df = self._values.join(broadcast(ranges_df), ["series", "bin"]).where(
            value.between(start, end)
        )
        return self._summarize(in_range_df.groupBy("series", "bin", "start", sub_bin))

    @staticmethod
    def _summarize(grouped: GroupedData) -> pd.DataFrame:
        bins_df = grouped.agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("n").alias("size"),
            F.sum(col("value") * col("n")).alias("total"),
        )
        return (
            bins_df.select("series", "bin", "low", "high", "size", "total")
            .toArrow()
            .to_pandas()
        )
