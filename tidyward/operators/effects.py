"""Additive model that predicts a numeric target as the mean for one categorical factor plus the effects of others.

Fitting uses two aggregations and scoring uses joins, so factors can have any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from tidyward.functions.numbers import or_zero
from tidyward.operators.skew import NO_HOT_KEYS, hot_keys_from_counts, spread_join
from tidyward.sources.scratch import is_small, materialize

# Smoothing pseudo-count: each effect is shrunk as if its level had this many extra rows with zero residual.
PRIOR_ROWS = 20

# Corrections are kept only if they reduce the cross-validated error by more than this many standard errors.
MIN_EVIDENCE = 3.0


def _explode_factor_levels(factors: Sequence[str]) -> Column:
    """Generate one ``factor, level`` row per factor. Null is treated as its own level."""
    structs = (
        struct(lit(name).alias("factor"), col(name).cast("string").alias("level"))
        for name in factors
    )
    return inline(array(*structs))


def _totals(df: DataFrame, factors: Sequence[str], value: Column) -> DataFrame:
    per_level = df.select(
        _explode_factor_levels(factors), value.cast("double").alias("value")
    ).groupBy("factor", "level")
    return materialize(
        per_level.agg(count("*").alias("n_rows"), F.sum("value").alias("total"))
    )


def _join_factor_totals(
    df: DataFrame, totals_df: DataFrame, factors: Sequence[str], order_col: str
) -> DataFrame:
    """Add a ``_<factor>`` struct per factor with the totals for the row's level, or null for an unseen level."""
    for name in factors:
        levels_df = totals_df.filter(col("factor") == name)
        hot_keys = (
            NO_HOT_KEYS if is_small(df) else hot_keys_from_counts(levels_df, "level")
        )
        lookup_df = levels_df.select(
            col("level").alias("_level"), struct("n_rows", "total").alias(f"_{name}")
        )
        keyed_df = df.withColumn("_level", col(name).cast("string"))
        df = spread_join(
            keyed_df,
            lookup_df,
            "_level",
            "left",
            spread_by=order_col,
            hot=hot_keys,
            null_safe=True,
        ).drop("_level")
    return df


@dataclass(frozen=True)
class EffectsModel:
    """Fitted additive model whose ``totals`` DataFrame holds ``n_rows`` and ``total`` per ``factor`` and ``level``.

    ``total`` sums the target for the ``base`` factor, and the residuals from the base means for the ``corrections``.
    """

    base: str
    corrections: Sequence[str]
    totals: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        base: str,
        corrections: Sequence[str],
        order_col: str,
    ) -> EffectsModel:
        """Fit on materialized data, keeping the corrections only if they significantly reduce leave-one-out error."""
        base_totals_df = _totals(df, [base], col(target_col))
        residual = col(target_col) - col(f"_{base}.total") / col(f"_{base}.n_rows")
        df = _join_factor_totals(df, base_totals_df, [base], order_col)
        effects_df = _totals(df, corrections, residual)

        leave_one_out_effect = sum(
            (col(f"_{name}.total") - residual)
            / (col(f"_{name}.n_rows") - 1 + PRIOR_ROWS)
            for name in corrections
        )
        gain = F.pow(residual, 2) - F.pow(residual - leave_one_out_effect, 2)
        is_significant = F.sum(gain) > MIN_EVIDENCE * stddev_pop(gain) * sqrt(
            count("*")
        )
        (use_corrections,) = (
            _join_factor_totals(df, effects_df, corrections, order_col)
            .agg(is_significant)
            .first()
        )
        return cls(
            base,
            corrections,
            (
                base_totals_df.unionByName(effects_df)
                if use_corrections
                else base_totals_df
            ),
        )

    def predict(self, df: DataFrame, output_col: str, order_col: str) -> DataFrame:
        """Add predictions, using the global mean for unseen base levels. Null if there was no training data."""
        (global_mean,) = (
            self.totals.filter(col("factor") == self.base)
            .agg(F.sum("total") / F.sum("n_rows"))
            .first()
        )
        base_mean = coalesce(
            col(f"_{self.base}.total") / col(f"_{self.base}.n_rows"), lit(global_mean)
        )
        effects = (
            col(f"_{name}.total") / (col(f"_{name}.n_rows") + PRIOR_ROWS)
            for name in self.corrections
        )
        joined_df = _join_factor_totals(
            df, self.totals, [self.base, *self.corrections], order_col
        )
        return joined_df.select(
            *df.columns, sum(map(or_zero, effects), base_mean).alias(output_col)
        )
