"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    equal_null,
    explode,
    grouping,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)

from tidyward.functions.names import ColumnLike, as_column
from tidyward.session import get_shuffle_partitions
from tidyward.sources.scratch import is_small

# A key is hot if it has at least this many rows and would fill half of an average shuffle partition on its own. It is
# then split into salt buckets of at least ROWS_PER_SLICE rows.
HOT_KEY_ROWS = 50_000
ROWS_PER_SLICE = 2_000
SLICES_PER_PARTITION = 8

# Any key outside the top 1,000 holds under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000

SAMPLE_FRACTION = 0.01

# Limits for a multi-column sample: the total number of values collected and the size of each string in bytes.
MAX_FREQUENT_VALUES = 12_000
MAX_FREQUENT_BYTES = 200


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values, possibly including null, whose rows are distributed across ``slices`` salt buckets.

    The choice of hot keys affects only partitioning, never the result.
    """

    values: tuple = ()
    slices: int = 1

    def contain(self, key: ColumnLike) -> Column:
        """Return whether ``key`` is a hot key."""
        is_hot = as_column(key).isin(
            [value for value in self.values if value is not None]
        )
        return is_hot | as_column(key).isNull() if None in self.values else is_hot

    def salt(self, key: ColumnLike, spread_by: ColumnLike) -> Column:
        """Return a row's salt bucket: a hash of ``spread_by`` (which should vary by row) for hot keys, otherwise 0.

        The salt is deterministic, so a retried task sends every row to the same partition.
        """
        return when(
            self.contain(key), pmod(F.hash(as_column(spread_by)), self.slices)
        ).otherwise(0)


NO_HOT_KEYS = HotKeys()


@dataclass(frozen=True)
class FrequentValues:
    """Estimated row counts for a table and for each column's most frequent keys or strings, in descending order."""

    n_rows: float
    keys: Mapping[str, Mapping[int | None, float]]
    texts: Mapping[str, Mapping[str, float]]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Mapping[str, Column], texts: Sequence[str]
    ) -> FrequentValues:
        """Estimate value counts for the named bigint ``keys`` and the string columns ``texts`` from one sample.

        Null strings are excluded, as are keys with too few rows to be hot.
        """
        null = lit(None)
        # The first entry is constant across rows, so its count is the total row count.
        values = [
            (null, null),
            *((key, null) for key in keys.values()),
            *((null, as_column(name)) for name in texts),
        ]
        structs = (
            struct(
                lit(slot).alias("slot"),
                key.cast("bigint").alias("key"),
                text.cast("string").alias("text"),
            )
            for slot, (key, text) in enumerate(values, start=-1)
        )
        counts = (
            df.sample(SAMPLE_FRACTION, seed=0)
            .select(inline(array(*structs)))
            .filter(
                (col("slot") < len(keys)) | (octet_length("text") <= MAX_FREQUENT_BYTES)
            )
            .groupBy("slot", "key", "text")
            .agg((count("*") / SAMPLE_FRACTION).alias("n_rows"))
            .filter(
                (col("slot") < 0) | isnotnull("text") | (col("n_rows") >= HOT_KEY_ROWS)
            )
            .orderBy(desc("n_rows"), "slot")
            .take(1 + MAX_FREQUENT_VALUES)
        )
        frequencies = [{} for _ in (*keys, *texts)]
        for slot, key, text, n_rows in counts[1:]:
            frequencies[slot][key if slot < len(keys) else text] = n_rows
        return cls(
            counts[0].n_rows if counts else 0,
            dict(zip(keys, frequencies)),
            dict(zip(texts, frequencies[len(keys) :])),
        )


def _estimate_key_counts(df: DataFrame, key: ColumnLike) -> tuple[float, Mapping]:
    """Estimate the total row count and the row counts of the most frequent keys."""
    counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .select(as_column(key).alias("key"))
        .rollup("key")
        .agg(
            (count("*") / SAMPLE_FRACTION).alias("n_rows"),
            grouping("key").alias("is_total"),
        )
        .orderBy(desc("n_rows"), desc("is_total"))
        .take(1 + MAX_HOT_KEYS)
    )
    return counts[0].n_rows if counts else 0, {
        row.key: row.n_rows for row in counts[1:]
    }


def find_hot_keys(
    df: DataFrame, key: ColumnLike, frequent: FrequentValues | None = None
) -> HotKeys:
    """Estimate from a sample which values of ``key`` have too many rows for one task. Small tables have no hot keys.

    If ``frequent`` is provided, the table is not scanned and ``key`` must be a name in ``frequent.keys``.
    """
    if is_small(df):
        return NO_HOT_KEYS
    total, counts = (
        (frequent.n_rows, frequent.keys[key])
        if frequent
        else _estimate_key_counts(df, key)
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    hot_values = [
        value
        for value, n_rows in counts.items()
        if n_rows >= max(HOT_KEY_ROWS, total / n_partitions / 2)
    ]
    if not hot_values:
        return NO_HOT_KEYS
    n_buckets = min(
        math.ceil(counts[hot_values[0]] / ROWS_PER_SLICE),
        SLICES_PER_PARTITION * n_partitions,
    )
    return HotKeys(tuple(hot_values[:MAX_HOT_KEYS]), n_buckets)


def hot_keys_from_counts(counts: DataFrame, key: str) -> HotKeys:
    """Select the keys to salt, given one row per ``key`` with its exact ``n_rows``."""
    candidates = counts.filter(col("n_rows") >= 2 * ROWS_PER_SLICE).select(
        as_column(key).alias("key"), "n_rows"
    )
    top_rows = candidates.orderBy(desc("n_rows")).take(MAX_HOT_KEYS)
    if not top_rows:
        return NO_HOT_KEYS
    n_buckets = min(
        math.ceil(top_rows[0].n_rows / ROWS_PER_SLICE),
        get_shuffle_partitions(counts.sparkSession),
    )
    return HotKeys(tuple(row.key for row in top_rows), n_buckets)


def spread_join(
    left: DataFrame,
    right: DataFrame | Sequence[DataFrame],
    key: str,
    how: str,
    *,
    spread_by: ColumnLike,
    hot: HotKeys | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Perform a salted inner or left join on ``key``, where ``left`` may be skewed and ``right`` has few rows per key.

    Left rows with a hot key are salted by ``spread_by``, and only right rows with a hot key are replicated per salt.
    Pass ``hot`` if the hot keys are already known or are cheaper to detect on a materialized table than on ``left``.

    Returns the columns of ``left``, then the non-key columns of ``right``. Multiple right tables share one shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    hot = find_hot_keys(left, key) if hot is None else hot
    right_dfs = [right] if isinstance(right, DataFrame) else right
    right_dfs = [
        right_df.withColumnRenamed(key, "_right_key") for right_df in right_dfs
    ]
    left_key = as_column(key)
    right_key = as_column("_right_key")
    condition = equal_null(left_key, right_key) if null_safe else left_key == right_key
    if hot.values:
        all_salts = sequence(
            lit(0), when(hot.contain(right_key), hot.slices - 1).otherwise(0)
        )
        right_dfs = [
            right_df.withColumn("_right_salt", explode(all_salts))
            for right_df in right_dfs
        ]
        condition &= hot.salt(key, spread_by) == col("_right_salt")
    for right_df in right_dfs:
        left = left.join(right_df, condition, how).drop("_right_key", "_right_salt")
    return left
