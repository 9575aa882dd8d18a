"""Sketch- and bitmap-based operators for tables where the standard exact operators are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    shiftright,
    when,
)

from tidyward.functions.names import as_column, quoted
from tidyward.functions.numbers import or_zero
from tidyward.operators.columns import coerce_keys
from tidyward.operators.dedup import drop_null_keys
from tidyward.operators.repair import IQR_MULTIPLIER, FittedRepair, iqr_bounds
from tidyward.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# Distinct counts use 2**14 registers, for a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14

# Broadcast an ID bitmap if it has at most this many 16-byte rows.
MAX_BROADCAST_WORDS = 4_000_000


def _bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``number`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )


def approx_quantiles(values: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of unweighted series in one pass, returning ``series, percent, n_values, estimate``."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        values.groupBy("series")
        .agg(count("value").alias("n_values"), estimates.alias("estimates"))
        .select(
            "series", "n_values", posexplode("estimates").alias("place", "estimate")
        )
        .select(
            "series",
            get(lit(list(percentiles)), "place").alias("percent"),
            "n_values",
            "estimate",
        )
    )


def approx_repair(
    df: DataFrame, column: str, output_col: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``output_col``, with nulls and outliers replaced by an approximate median, along with the statistics used.

    As in the exact repair, ``q1`` and ``q3`` are computed after imputing nulls with ``median_value``.
    """
    value = as_column(column)
    median = df.agg(percentile_approx(value, 0.5, QUANTILE_ACCURACY)).first()[0]
    q1 = q3 = None
    repair = FittedRepair(median)
    if median is not None:
        q1, q3 = df.agg(
            percentile_approx(repair.filled(value), [0.25, 0.75], QUANTILE_ACCURACY)
        ).first()[0]
        repair = FittedRepair(median, *iqr_bounds(q1, q3, multiplier), median)
    stats = {"q1": q1, "median_value": median, "q3": q3}
    stat_cols = {name: lit(stat).cast("double") for name, stat in stats.items()}
    return df.withColumns({**stat_cols, output_col: repair.apply(value)})


def heavy_hitters(items: DataFrame, share: float) -> DataFrame:
    """Return ``series, item, n_rows, n_valid`` for non-null items that make up at least ``share`` of their series.

    Builds a frequent-items sketch per series in one pass, so the long tail is never shuffled. The frequency error is
    well below ``share / 4``: no item at or above ``share`` is missed and none below ``share / 2`` is reported.
    """
    top_k = round(2 / share)
    max_tracked = round(100 / share)
    sketch = call_function("approx_top_k", col("item"), lit(top_k), lit(max_tracked))
    return (
        items.groupBy("series")
        .agg(count("item").alias("n_valid"), sketch.alias("top"))
        .select("series", inline("top").alias("item", "n_rows"), "n_valid")
        .filter(isnotnull("item") & (col("n_rows") >= col("n_valid") * (0.75 * share)))
    )


def distinct_count_lower_bound(value: Column) -> Column:
    """Aggregate to a lower bound on the number of distinct non-null values, capped at 64.

    Each value hashes to one bit of a word, which proves a minimum cardinality far more cheaply than estimating it.
    """
    return or_zero(bit_count(bit_or(when(value.isNotNull(), _bit_mask(F.hash(value))))))


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null bigints to a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(value, HLL_LOG_REGISTERS)


def build_reach_sketches(
    df: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Return ``n_rows`` and a distinct-member ``sketch`` per group, excluding rows with a null group key or member."""
    valid_df = df.select(*map(quoted, group_cols), quoted(member_col)).na.drop()
    sketch = distinct_sketch(as_column(member_col))
    return valid_df.groupBy(*map(quoted, group_cols)).agg(
        count("*").alias("n_rows"), sketch.alias("sketch")
    )


def merge_reach_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into ``n_rows`` and ``n_members`` for each group, each subtotal and the grand total.

    A null group key marks a total. The grand total is returned even if ``sketches`` is empty.
    """
    aggregations = (
        or_zero(F.sum("n_rows")).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_members"),
    )
    columns = [quoted(name) for name in group_cols]
    subtotals = (
        sketches.cube(*columns).agg(*aggregations).na.drop(how="all", subset=columns)
    )
    return subtotals.unionByName(sketches.agg(*aggregations), allowMissingColumns=True)


class IdBitmap:
    """A bitmap of a table's integer IDs, stored as one bit per ID in 64-bit words.

    IDs are mostly sequential, so the bitmap is smaller than a Bloom filter and has no false positives.
    """

    def __init__(self, parent: DataFrame, key: str):
        self._key = key
        self._word = shiftright(quoted(key), 6)
        self._bit = _bit_mask(as_column(key))
        bitmap = (
            self._ids(parent)
            .groupBy(self._word.alias("_word"))
            .agg(bit_or(self._bit).alias("_present"))
        )
        self._words = materialize(bitmap)
        self._fits_broadcast = self._words.count() <= MAX_BROADCAST_WORDS

    def _ids(self, df: DataFrame) -> DataFrame:
        return drop_null_keys(
            coerce_keys(df.select(quoted(self._key)), [self._key]), self._key
        )

    def _absent(self, ids: DataFrame, bitmap: DataFrame) -> DataFrame:
        joined = ids.withColumn("_word", self._word).join(bitmap, "_word", "left")
        return joined.filter(or_zero("_present").bitwiseAND(self._bit) == 0).drop(
            "_word", "_present"
        )

    def orphans(self, child: DataFrame) -> DataFrame:
        """Return the IDs in ``child`` that are missing from the parent, each with its ``n_rows``.

        A small bitmap is broadcast, so only orphans are shuffled. A large one is joined to the aggregated child IDs.
        """

        def count_by_key(ids: DataFrame) -> DataFrame:
            return ids.groupBy(quoted(self._key)).agg(count("*").alias("n_rows"))

        if self._fits_broadcast:
            return count_by_key(self._absent(self._ids(child), broadcast(self._words)))
        return self._absent(count_by_key(self._ids(child)), self._words)
