"""Join operators for referential integrity checks, lookups and child-row aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    shiftright,
    when,
)

from tidyward.functions.names import as_column, quoted
from tidyward.functions.numbers import or_zero
from tidyward.operators.columns import coerce_keys, transform_columns
from tidyward.operators.dedup import drop_null_keys
from tidyward.operators.number_sets import BitmapSet, BitmapCache, is_compact_key
from tidyward.operators.skew import HotKeys, spread_join
from tidyward.sources.scratch import is_small, materialize

# Maximum number of ID ranges pushed down to a scan for one batch.
MAX_ID_RANGES = 128


def distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null IDs after coercing ``key`` to an integer."""
    return drop_null_keys(coerce_keys(df.select(quoted(key)), [key]), key).distinct()


def _covering_ranges(ids_df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return at most ``MAX_ID_RANGES`` ranges covering all IDs, as tight as simple fixed-width bucketing allows."""
    value, shifts = as_column(key), range(0, 64, 4)
    bucket_counts = ids_df.agg(
        *(approx_count_distinct(shiftright(value, shift)) for shift in shifts)
    ).first()
    candidate_shifts = (
        shift for shift, count in zip(shifts, bucket_counts) if count <= MAX_ID_RANGES
    )
    bounds_dfs = (
        ids_df.groupBy(shiftright(value, shift)).agg(F.min(value), F.max(value))
        for shift in candidate_shifts
    )
    buckets = next(
        buckets
        for bounds_df in bounds_dfs
        if len(buckets := bounds_df.take(MAX_ID_RANGES + 1)) <= MAX_ID_RANGES
    )
    return [(low, high) for _, low, high in buckets]


def _in_ranges(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    if len(ranges) <= 1:
        return value.between(*ranges[0]) if ranges else lit(False)
    return _in_ranges(value, ranges[: len(ranges) // 2]) | _in_ranges(
        value, ranges[len(ranges) // 2 :]
    )


def prefilter_by_key_ranges(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return a superset of the rows in ``stored_df`` whose bigint ``key`` occurs in ``batch_df``.

    The predicate is pushed down to the scan, which skips non-matching pages if the table was written in key order.
    """
    if is_small(stored_df):
        return stored_df
    ids_df = drop_null_keys(coerce_keys(batch_df.select(quoted(key)), [key]), key)
    return stored_df.filter(_in_ranges(as_column(key), _covering_ranges(ids_df, key)))


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows in ``stored_df`` whose unique bigint ``key`` occurs in ``batch_df``.

    Apply this before an outer or anti join to avoid shuffling a large table for a small batch.
    """
    matched_df = prefilter_by_key_ranges(stored_df, batch_df, key).join(
        distinct_ids(batch_df, key), key, "left_semi"
    )
    return matched_df.select(*map(quoted, stored_df.columns))


def _join_parent_ids(
    child_df: DataFrame,
    key: str,
    parent_df: DataFrame,
    how: str,
    order_col: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    parent_ids_df = distinct_ids(parent_df, key).select(
        as_column(key).alias("_id"), lit(True).alias("_known")
    )
    keyed_df = coerce_keys(child_df.withColumn("_id", as_column(key)), ["_id"])
    return spread_join(
        keyed_df, parent_ids_df, "_id", how, spread_by=order_col, hot=hot_keys
    ).drop("_id")


def drop_orphans(
    child_df: DataFrame,
    key: str,
    parent_df: DataFrame,
    order_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return, unchanged, the child rows whose ``key`` matches a parent key when both are coerced to integers.

    Null and unparseable IDs never match, and duplicate parent keys do not duplicate child rows.
    """
    return _join_parent_ids(
        child_df, key, parent_df, "inner", order_col, hot_keys
    ).drop("_known")


def flag_has_parent(
    child_df: DataFrame,
    key: str,
    parent_df: DataFrame,
    order_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``has_parent`` to every child row, set to true if ``drop_orphans`` would keep the row."""
    joined_df = _join_parent_ids(child_df, key, parent_df, "left", order_col, hot_keys)
    return joined_df.withColumn("has_parent", isnotnull("_known")).drop("_known")


def flag_key_membership(
    df: DataFrame,
    key: str,
    members_df: DataFrame,
    output_col: str,
    order_col: str,
    hot_keys: HotKeys | None = None,
    bitmap_cache: BitmapCache | None = None,
) -> DataFrame:
    """Flag the rows of a materialized DataFrame whose non-null bigint ``key`` occurs in ``members_df``.

    A large DataFrame is not shuffled unless the member keys are too numerous or too sparse for a ``BitmapSet``.
    Pass ``bitmap_cache`` to reuse the bitmap when checking several DataFrames against the same members.
    """
    if not is_small(df) and (
        bitmap := (bitmap_cache or BitmapCache()).stored(members_df, key)
    ):
        return bitmap.flag(df, key, output_col)
    member_keys_df = (
        members_df.select(quoted(key)).distinct().withColumn("_member", lit(True))
    )
    joined_df = spread_join(
        df, member_keys_df, key, "left", spread_by=order_col, hot=hot_keys
    )
    return joined_df.withColumn(output_col, isnotnull("_member")).drop("_member")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    columns: Sequence[str],
    order_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join ``columns`` from the lookup table on ``key``. Duplicate lookup keys produce duplicate fact rows."""
    return spread_join(
        fact_df,
        lookup_df.select(*map(quoted, [key, *columns])),
        key,
        "left",
        spread_by=order_col,
        hot=hot_keys,
    )


def count_null_safe_matches(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, group_col: str, order_col: str
) -> DataFrame:
    """Count each fact row's matches per value of the lookup column ``group_col``, using a null-safe left join.

    Adds ``group_col``, ``n_matches`` and ``first_match`` (the minimum ``order_col`` of the matches). The lookup is
    aggregated before the join to avoid a row explosion for keys that are frequent on both sides.
    """
    counts_df = lookup_df.groupBy(quoted(key), quoted(group_col)).agg(
        F.count("*").alias("n_matches"), F.min(quoted(order_col)).alias("first_match")
    )
    return transform_columns(
        spread_join(
            fact_df, counts_df, key, "left", spread_by=order_col, null_safe=True
        ),
        ["n_matches"],
        or_zero,
    )


def rollup(child_df: DataFrame, key: str, measures: Mapping[str, Column]) -> DataFrame:
    """Return one row of named aggregates per non-null key."""
    grouped = drop_null_keys(child_df, key).groupBy(quoted(key))
    return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))


def find_duplicate_keys(
    df: DataFrame, key: str, order_col: str, output_col: str
) -> DataFrame:
    """Return the duplicated non-null keys, each with its minimum ``order_col`` as ``output_col``."""
    return (
        rollup(df, key, {output_col: F.min(quoted(order_col)), "_n": F.count("*")})
        .filter("_n > 1")
        .drop("_n")
    )


def flag_duplicate_keys(
    df: DataFrame, key: str, order_col: str, output_col: str
) -> DataFrame:
    """Flag the rows of a materialized DataFrame that share a non-null key with another row.

    For large inputs, only ``key`` and ``order_col`` are shuffled if ``order_col`` is unique and fits a ``BitmapSet``.
    """
    if is_small(df) or not is_compact_key(df, order_col):
        joined_df = spread_join(
            df,
            find_duplicate_keys(df, key, order_col, "_first"),
            key,
            "left",
            spread_by=order_col,
        )
        return joined_df.withColumn(output_col, isnotnull("_first")).drop("_first")
    unique_keys_df = rollup(
        df, key, {"_first": F.min(quoted(order_col)), "_n": F.count("*")}
    ).filter("_n = 1")
    flagged_df = BitmapSet.of(unique_keys_df, "_first").flag(df, order_col, "_alone")
    return flagged_df.withColumn(
        output_col, isnotnull(quoted(key)) & ~col("_alone")
    ).drop("_alone")


def attach_rollups(
    parent_df: DataFrame,
    key: str,
    rollups: Sequence[DataFrame],
    order_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join each rollup to the parent rows, filling missing aggregates with 0."""
    joined_df = spread_join(
        parent_df, rollups, key, "left", spread_by=order_col, hot=hot_keys
    )
    return transform_columns(
        joined_df, joined_df.columns[len(parent_df.columns) :], or_zero
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Column],
    order_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row. Rows with a null key get nulls.

    A window would send all rows of a key to one task, so the totals are aggregated and joined back. If the key
    column is missing, the DataFrame is returned unchanged.
    """
    if key not in df.columns:
        return df
    return spread_join(
        df, rollup(df, key, measures), key, "left", spread_by=order_col, hot=hot_keys
    )


def materialize_with_group_totals(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Column],
    order_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Like ``with_group_totals``, but materialize the rows for reuse. ``measures`` must be plain aggregate calls.

    Totals are computed in a window over key and salt, which reuses the shuffle of an immediately preceding
    ``spread_join`` on the same key. This gives the few ``hot_keys`` only partial totals per salt bucket, so they are
    re-aggregated from the materialized rows.
    """
    salted_window = Window.partitionBy(
        quoted(key), *([hot_keys.salt(key, order_col)] if hot_keys.values else [])
    )
    window_totals = {
        name: when(isnotnull(quoted(key)), measure.over(salted_window))
        for name, measure in measures.items()
    }
    materialized_df = materialize(df.withColumns(window_totals), dense=True)
    if not hot_keys.values:
        return materialized_df
    hot_key_measures = {f"_whole_{name}": measure for name, measure in measures.items()}
    joined_df = materialized_df.join(
        broadcast(
            rollup(materialized_df.filter(hot_keys.contain(key)), key, hot_key_measures)
        ),
        key,
        "left",
    )
    totals = {name: coalesce(f"_whole_{name}", name) for name in measures}
    return joined_df.withColumns(totals).select(*map(quoted, materialized_df.columns))
