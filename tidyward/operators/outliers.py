"""Iterative outlier handling that runs until no outliers remain."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, stddev_pop, when

from tidyward.functions.names import as_column
from tidyward.operators.columns import union_all
from tidyward.operators.distributions import Distributions
from tidyward.operators.repair import IQR_MULTIPLIER, QUARTILES, iqr_bounds
from tidyward.operators.skew import spread_join
from tidyward.sources.scratch import inline_if_small, materialize, create_inline_df

Z_LIMIT = 3.0

# Quartiles and IQR bounds rarely shift by more than this many histogram bins between passes.
REPAIR_MARGIN = 8

# Per-group statistics are broadcast between passes up to this many groups; above it they are materialized and joined.
MAX_BROADCAST_GROUPS = 10_000


def replace_outliers_iteratively(
    values: DataFrame, multiplier: float = IQR_MULTIPLIER, max_passes: int = 100
) -> DataFrame:
    """Iteratively replace outliers with the median and return statistics for each series and pass.

    ``values`` holds stacked series (see ``stack_series``). A series converges on the first pass that replaces nothing.
    """
    history = []
    distributions = Distributions(materialize(values), REPAIR_MARGIN)
    active = distributions.series
    for pass_no in range(1, max_passes + 1):
        if not active:
            break
        quartiles = distributions.quantiles(list(QUARTILES.values()))
        replacements = {}
        for series in active:
            q1, median, q3 = quartiles[series]
            low, high = iqr_bounds(q1, q3, multiplier)
            replacements[series] = (low, median, high)
        n_replaced = distributions.move_outside(replacements)
        history += [
            (
                series,
                pass_no,
                *quartiles[series],
                n_replaced[series],
                distributions.mean(series),
            )
            for series in active
        ]
        active = [series for series in active if n_replaced[series]]
    return create_inline_df(
        values.sparkSession,
        history,
        "series int, round_no int, q1 double, median_value double, q3 double, n_replaced bigint, mean_after double",
    )


def population_sd(value: Column) -> Column:
    """Aggregate to the population standard deviation, which is exactly 0 for constant values under any partitioning."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def _aggregate_stats(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.count("*").alias("n_kept"),
        avg("value").alias("mean_value"),
        population_sd(col("value")).alias("population_sd"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def clip_by_zscore(
    df: DataFrame,
    group_col: str,
    column: str,
    order_col: str,
    threshold: float = Z_LIMIT,
) -> DataFrame:
    """Iteratively drop each group's values whose absolute z-score exceeds ``threshold``, and summarize the rest.

    The retained values of a group always form a contiguous range, so each pass only filters on that range and
    aggregates, without rewriting the data. Rows with a null group or value are ignored.
    """

    def within_threshold(name: str) -> Column:
        return F.abs(col(name) - col("mean_value")) <= col("population_sd") * threshold

    is_converged = (col("population_sd") == 0) | (
        within_threshold("min_value") & within_threshold("max_value")
    )
    is_inlier = col("value").between(
        col("min_value"), col("max_value")
    ) & within_threshold("value")
    values = materialize(
        df.select(group_col, order_col, as_column(column).alias("value"))
    ).na.drop()
    stats = _aggregate_stats(values.groupBy(group_col)).withColumn(
        "n_values", col("n_kept")
    )
    converged_stats = []
    for n_passes in count():
        inlined_stats = inline_if_small(stats, MAX_BROADCAST_GROUPS)
        stats = materialize(stats) if inlined_stats is None else inlined_stats
        converged_stats.append(
            stats.filter(is_converged).withColumn("n_rounds", lit(n_passes))
        )
        active_stats = stats.filter(~is_converged)
        if active_stats.isEmpty():
            break
        if inlined_stats is None:
            candidates = spread_join(
                values, active_stats, group_col, "inner", spread_by=order_col
            )
        else:
            candidates = values.join(broadcast(active_stats), group_col)
        stats = _aggregate_stats(
            candidates.filter(is_inlier).groupBy(group_col, "n_values")
        )
    return union_all(converged_stats).select(
        group_col,
        "n_values",
        "n_rounds",
        "n_kept",
        "mean_value",
        "population_sd",
        "min_value",
        "max_value",
    )
