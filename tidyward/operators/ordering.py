"""Row numbering and top-N selection without sorting a large table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from tidyward.functions.names import ColumnLike, as_column, quoted
from tidyward.sources.scratch import is_small, materialize, create_inline_df


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position_col``.

    Spark applies a limit of up to 1,000 in every map task before the shuffle (a partial ``WindowGroupLimit``), so
    even a heavily skewed group shuffles at most ``limit`` rows per task.
    """
    window = Window.partitionBy(*map(quoted, group_cols)).orderBy(
        *map(as_column, order_by)
    )
    return df.withColumn(position_col, row_number().over(window)).filter(
        col(position_col) <= limit
    )


def collect_ordered(value: ColumnLike, position_col: str = "position") -> Column:
    """Collect ``value`` into an array ordered by ``position_col``, for the small groups from ``top_per_group``."""
    return sort_array(
        collect_list(struct(position_col, as_column(value).alias("item")))
    )["item"]


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order_by``, which must have no ties.

    The input is materialized because sorting reads it twice. Unless it is small, it is then range-partitioned and
    numbered within each partition, with global offsets derived from the partition row counts.
    """
    df = materialize(df)
    if is_small(df):
        sorted_df = df.coalesce(1).sortWithinPartitions(*map(as_column, order_by))
        return sorted_df.withColumn(output_col, monotonically_increasing_id() + start)
    partitioned_df = materialize(
        df.orderBy(*map(as_column, order_by)).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    start_rows = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=start
    )
    offsets_df = create_inline_df(
        df.sparkSession,
        [
            (partition_id, start_row - min_id)
            for (partition_id, min_id, _), start_row in zip(partition_stats, start_rows)
        ],
        "_range int, _offset bigint",
    )
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumn(output_col, col("_serial") + col("_offset"))
        .drop("_range", "_serial", "_offset")
    )


def with_position(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Add a one-based integer ``position`` column to a report."""
    return with_row_number(df, order_by, "position", start=1).withColumn(
        "position", col("position").cast("int")
    )
