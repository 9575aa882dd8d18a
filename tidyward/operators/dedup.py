"""Null-key filtering and deduplication. Every operator reduces groups map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tidyward.functions.names import quoted
from tidyward.operators.columns import coerce_keys, data_columns
from tidyward.operators.number_sets import TableStats, BitmapSet, is_compact_key
from tidyward.operators.ordering import top_per_group
from tidyward.sources.scratch import is_small


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null. Blank keys are kept."""
    return df.filter(isnotnull(quoted(key)))


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_col``."""
    return top_per_group(df, keys, [order_col], 1, "_rank").drop("_rank")


def keep_first_stored_per_key(
    df: DataFrame, key: Column, order_col: str, stats: TableStats | None = None
) -> DataFrame:
    """Deduplicate a materialized table by ``key``, keeping the lowest ``order_col`` and dropping null keys.

    For large tables, only the key and ordering column are shuffled, and a second scan filters the rows with a bitmap.
    Falls back to ``keep_first_per_key`` if ``order_col`` is not a compact key. Pass the table's ``stats`` if available.
    """
    keyed = df.withColumn("_key", key)
    if is_small(df) or not is_compact_key(df, order_col, stats):
        return keep_first_per_key(
            drop_null_keys(keyed, "_key"), ["_key"], order_col
        ).drop("_key")
    first_ids = keyed.groupBy("_key").agg(
        when(isnotnull("_key"), F.min(quoted(order_col))).alias("_first")
    )
    return (
        BitmapSet.of(first_ids, "_first")
        .flag(df, order_col, "_is_first")
        .filter("_is_first")
        .drop("_is_first")
    )


def keep_last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_col``."""
    return top_per_group(df, keys, [desc(quoted(order_col))], 1, "_rank").drop("_rank")


def deduplicate_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Collapse exact duplicates into one row with their lowest ``order_col`` and their count, ``n_copies``."""
    return (
        df.groupBy(*map(quoted, data_columns(df, order_col)))
        .agg(F.min(quoted(order_col)).alias(order_col), count("*").alias("n_copies"))
        .select(*map(quoted, df.columns), "n_copies")
    )


def row_digest(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit digest of ``columns`` as two named 64-bit hash expressions."""
    names = [quoted(name) for name in columns]
    # xxhash64 skips nulls, so include a null mask in the hash input.
    hash_input = struct(array(*map(isnull, names)), *names)
    return {f"_digest_{seed}": xxhash64(lit(seed), hash_input) for seed in (1, 2)}


def count_duplicates(
    df: DataFrame, columns: Sequence[str], extra_cols: Mapping[str, Column]
) -> DataFrame:
    """Return ``extra_cols`` and ``n_copies`` for each distinct combination of ``columns``, treating nulls as equal.

    A 128-bit digest is shuffled instead of the full row. The probability of any hash collision among a trillion
    distinct rows is about 1e-15.
    """
    grouped = df.groupBy(
        *(
            expr.alias(name)
            for name, expr in {**row_digest(columns), **extra_cols}.items()
        )
    )
    return grouped.agg(count("*").alias("n_copies")).select(*extra_cols, "n_copies")


def keep_first_per_numeric_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the first row per integer key, with counts of its rows (``n_rows``) and raw variants (``n_spellings``).

    Unlike ``keep_first_per_key`` on strings, this treats ``7`` and ``7.0`` as one key. Unparseable keys are dropped.
    """
    non_key_cols = [quoted(name) for name in df.columns if name != key]
    first_per_raw_key = df.groupBy(quoted(key)).agg(
        min_by(struct(*non_key_cols), quoted(order_col)).alias("row"),
        count("*").alias("n"),
    )
    return (
        drop_null_keys(coerce_keys(first_per_raw_key, [key]), key)
        .groupBy(quoted(key))
        .agg(
            min_by("row", col("row")[order_col]).alias("row"),
            F.sum("n").alias("n_rows"),
            count("*").alias("n_spellings"),
        )
        .select(quoted(key), "row.*", "n_rows", "n_spellings")
    )
