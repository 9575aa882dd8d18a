"""Null imputation and outlier replacement for numeric columns.

Fitting and applying are separate steps: a ``FittedRepair`` holds only a few constants, so it can be applied to the
table it was fitted on, to new data or to a stream.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from tidyward.functions.names import as_column, quoted
from tidyward.operators.columns import existing_columns, transform_columns
from tidyward.operators.distributions import (
    Distributions,
    stack_series,
    interpolate_quantile,
    quantile_rank_bounds,
)
from tidyward.operators.group_quantiles import median_filled_quantiles
from tidyward.operators.skew import spread_join
from tidyward.sources.scratch import materialize

IMPUTATION_STRATEGIES = ("median", "mean")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def iqr_bounds(q1, q3, multiplier: float = IQR_MULTIPLIER):
    """Return the lower and upper outlier bounds for quartiles given as floats or columns."""
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin


@dataclass(frozen=True)
class RepairRule:
    """Impute nulls using ``strategy``, then replace outliers using the IQR ``multiplier``. None skips a step."""

    strategy: str | None = "median"
    multiplier: float | None = None

    def __post_init__(self):
        if self.strategy not in (*IMPUTATION_STRATEGIES, None):
            raise ValueError(
                f"unknown strategy {self.strategy!r}; choose from {IMPUTATION_STRATEGIES}"
            )


@dataclass(frozen=True)
class FittedRepair:
    """A fitted rule that imputes nulls with ``fill``, then replaces values outside ``low..high`` with ``median``.

    The default instance is a no-op, used for columns with no non-null values.
    """

    fill: float | None = None
    low: float = -math.inf
    high: float = math.inf
    median: float | None = None

    def filled(self, value: Column) -> Column:
        """Return ``value`` with nulls imputed."""
        return coalesce(value, lit(self.fill))

    def replaces(self, value: Column) -> Column:
        """Return whether ``value`` is an outlier after imputation."""
        return ~self.filled(value).between(self.low, self.high)

    def apply(self, value: Column) -> Column:
        """Return ``value`` with nulls imputed and outliers replaced."""
        return when(self.replaces(value), lit(self.median)).otherwise(
            self.filled(value)
        )


def _required_ranks(rule: RepairRule, n_observed: int, n_imputed: int) -> list[int]:
    ranks = (
        set(quantile_rank_bounds(0.5, n_observed))
        if rule.strategy == "median"
        else set()
    )
    if rule.multiplier is not None:
        for probability in QUARTILES.values():
            for rank in quantile_rank_bounds(probability, n_observed + n_imputed):
                ranks |= {rank, rank - n_imputed}
    return sorted(rank for rank in ranks if 0 <= rank < n_observed)


def _fit_repair(
    rule: RepairRule,
    n_observed: int,
    n_imputed: int,
    mean: float,
    observed: Mapping[int, float],
) -> FittedRepair:
    fill = (
        interpolate_quantile(0.5, n_observed, observed.get)
        if rule.strategy == "median"
        else mean if rule.strategy else None
    )
    if rule.multiplier is None:
        return FittedRepair(fill)

    def value_at_rank(rank: int) -> float:
        """Return the value at ``rank`` once ``n_imputed`` copies of ``fill`` are merged into the sorted values."""
        if not n_imputed:
            return observed[rank]
        return min(
            observed.get(rank, math.inf),
            max(observed.get(rank - n_imputed, -math.inf), fill),
        )

    q1, median, q3 = (
        interpolate_quantile(p, n_observed + n_imputed, value_at_rank)
        for p in QUARTILES.values()
    )
    return FittedRepair(fill, *iqr_bounds(q1, q3, rule.multiplier), median)


def fit_repairs(
    tables: Sequence[tuple[DataFrame, Mapping[str, RepairRule]]],
) -> list[dict[str, FittedRepair]]:
    """Fit exact repairs on the numeric columns of materialized tables and return a column-to-repair dict per table.

    All columns share the same few passes over the data. Post-imputation quartiles are computed in the same passes as
    the fill value.
    """
    rules = [rule for _, column_rules in tables for rule in column_rules.values()]
    if not rules:
        return [{} for _ in tables]
    sources = [
        (df, [as_column(name) for name in column_rules])
        for df, column_rules in tables
        if column_rules
    ]
    distributions = Distributions(stack_series(sources))
    counts = {
        i: (distributions.size(i), distributions.missing(i) if rules[i].strategy else 0)
        for i in distributions.series
    }
    observed = distributions.values_at(
        {
            i: _required_ranks(rules[i], *series_counts)
            for i, series_counts in counts.items()
        }
    )
    repairs = (
        (
            _fit_repair(rule, *counts[i], distributions.mean(i), observed[i])
            if i in counts
            else FittedRepair()
        )
        for i, rule in enumerate(rules)
    )
    return [
        {name: next(repairs) for name in column_rules} for _, column_rules in tables
    ]


def apply_repairs(df: DataFrame, repairs: Mapping[str, FittedRepair]) -> DataFrame:
    """Apply each fitted repair to its corresponding numeric column."""
    return transform_columns(
        df, repairs, lambda name: repairs[name].apply(as_column(name))
    )


def repair_columns(
    df: DataFrame, columns: Sequence[str], rule: RepairRule
) -> DataFrame:
    """Fit ``rule`` on each of the numeric ``columns`` and apply it. No rows are dropped."""
    columns = existing_columns(df, columns)
    if not columns:
        return df
    (repairs,) = fit_repairs(
        [(materialize(df.select(*map(quoted, columns))), dict.fromkeys(columns, rule))]
    )
    return apply_repairs(df, repairs)


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's exact median. All-null columns stay null."""
    return repair_columns(df, columns, RepairRule("median"))


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's mean. All-null columns stay null."""
    columns = existing_columns(df, columns)
    means = df.agg(*(avg(quoted(name)) for name in columns)).first() if columns else ()
    return apply_repairs(
        df, {name: FittedRepair(fill=mean) for name, mean in zip(columns, means)}
    )


def replace_outliers(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Replace values strictly outside the IQR bounds with the median, without iterating. Nulls are preserved."""
    return repair_columns(df, columns, RepairRule(None, multiplier))


def repair_within_groups(
    df: DataFrame,
    group_col: str,
    column: str,
    order_col: str,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Replace nulls and outliers with the group median, for each non-null value of ``group_col``.

    Adds an ``action`` column: ``kept``, ``filled``, ``outlier``, or ``missing`` if there is no median to impute.
    """
    df = materialize(df)
    value, median = as_column(column), col("median")
    counts = df.groupBy(group_col, value.alias("value")).agg(count("*").alias("n"))
    quartiles = materialize(
        median_filled_quantiles(materialize(counts), [group_col], QUARTILES)
    )
    in_bounds = value.between(*iqr_bounds(col("q1"), col("q3"), multiplier))
    action = (
        when(value.isNull() & median.isNull(), "missing")
        .when(value.isNull(), "filled")
        .when(~in_bounds, "outlier")
        .otherwise("kept")
    )
    return (
        spread_join(df, quartiles, group_col, "left", spread_by=order_col)
        .withColumns(
            {
                column: when(value.isNull() | ~in_bounds, median).otherwise(value),
                "action": action,
            }
        )
        .drop(*QUARTILES)
    )
