"""Pearson correlations over a many-to-many join, computed without materializing the joined rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tidyward.functions.names import as_column
from tidyward.functions.numbers import or_zero
from tidyward.operators.joins import rollup
from tidyward.operators.skew import spread_join


def _build_observation(x_col: str, y_col: str, lookup_col: str) -> Column:
    """Build one fact row's observation for a variable pair, summarising ``weight`` joined rows whose y may vary."""
    x, y = as_column(x_col), as_column(y_col)
    if y_col == lookup_col:
        weight = "_n_values"
        y_min = "_low"
        y_max = "_high"
        sum_sq_dev = "_scatter"
    else:
        weight = coalesce("_n_rows", lit(1))
        y_min = y
        y_max = y
        sum_sq_dev = lit(0.0)
    return struct(weight, x, y, y_min, y_max, sum_sq_dev).cast(
        "struct<weight bigint, x double, y double, y_low double, y_high double, y_scatter double>"
    )


def _moments_by_weight(observations: DataFrame) -> DataFrame:
    """Compute centred sums per pair and weight. A lookup of n rows has at most about sqrt(2n) distinct weights."""
    is_complete = isnotnull("x") & isnotnull("y")

    def mask_incomplete(name: str) -> Column:
        return when(is_complete, col(name))

    weight = col("weight")
    return observations.groupBy("pair", weight).agg(
        (regr_count("y", "x") * weight).alias("n"),
        regr_avgx("y", "x").alias("x"),
        regr_avgy("y", "x").alias("y"),
        (regr_sxx("y", "x") * weight).alias("sxx"),
        (regr_syy("y", "x") * weight + F.sum(mask_incomplete("y_scatter"))).alias(
            "syy"
        ),
        (regr_sxy("y", "x") * weight).alias("sxy"),
        F.min(mask_incomplete("x")).alias("x_low"),
        F.max(mask_incomplete("x")).alias("x_high"),
        F.min(mask_incomplete("y_low")).alias("y_low"),
        F.max(mask_incomplete("y_high")).alias("y_high"),
    )


def _pool_moments(moments: DataFrame) -> DataFrame:
    """Pool each pair's centred sums across weights, adding the between-group variation."""
    n, dx, dy = col("n"), col("dx"), col("dy")
    window = Window.partitionBy("pair")
    deltas = {
        f"d{v}": col(v)
        - try_divide(F.sum(n * col(v)).over(window), F.sum(n).over(window))
        for v in "xy"
    }
    return (
        moments.withColumns(deltas)
        .groupBy("pair")
        .agg(
            or_zero(F.sum(n)).alias("n_pairs"),
            F.sum(col("sxx") + n * dx * dx).alias("sxx"),
            F.sum(col("syy") + n * dy * dy).alias("syy"),
            F.sum(col("sxy") + n * dx * dy).alias("sxy"),
            (F.min("x_low") < F.max("x_high")).alias("x_varies"),
            (F.min("y_low") < F.max("y_high")).alias("y_varies"),
        )
    )


def correlate_joined(
    facts: DataFrame,
    columns: Sequence[str],
    lookup: DataFrame,
    lookup_col: str,
    join_key: str,
    order_col: str,
) -> DataFrame:
    """Compute pairwise correlations of the fact ``columns`` and ``lookup_col`` over ``facts`` left join ``lookup``.

    Returns ``variable_a, variable_b, n_pairs, correlation`` for every ordered pair, using the joined rows where both
    are non-null; the correlation is null if either is constant over those rows. Duplicate lookup keys are weighted by
    their join fan-out, but the lookup is pre-aggregated to one row of moments per key, so the cost stays linear.
    """
    value = as_column(lookup_col)
    moments = {
        lookup_col: avg(value),
        "_n_rows": count("*"),
        "_n_values": count(value),
        "_low": F.min(value),
        "_high": F.max(value),
        "_scatter": var_pop(value) * count(value),
    }
    joined = spread_join(
        facts, rollup(lookup, join_key, moments), join_key, "left", spread_by=order_col
    )
    # An all-null row does not affect the statistics, but keeps every pair in the result when there are no fact rows.
    joined = joined.unionByName(
        facts.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    pairs = list(combinations_with_replacement([*columns, lookup_col], 2))
    observations = joined.select(
        posexplode(
            array(*(_build_observation(*pair, lookup_col) for pair in pairs))
        ).alias("pair", "observation")
    )
    sums = _pool_moments(
        _moments_by_weight(observations.select("pair", "observation.*"))
    )

    a, b = (get(lit(list(names)), "pair") for names in zip(*pairs))
    pearson = try_divide("sxy", sqrt("sxx") * sqrt("syy"))
    correlation = when(
        col("y_varies"), when(a == b, 1.0).when(col("x_varies"), pearson)
    )
    orderings = [
        struct(x.alias("variable_a"), y.alias("variable_b"))
        for x, y in ((a, b), (b, a))
    ]
    return sums.select(
        inline(array_distinct(array(*orderings))),
        "n_pairs",
        correlation.alias("correlation"),
    )
