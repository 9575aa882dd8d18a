"""Tests for exact quantiles, repair rules and iterative outlier handling, checked against NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, randn

from tests import brute_force
from tests.compare import assert_rows, connect_duckdb
from tidyward.operators import distributions, outliers, repair
from tidyward.operators.distributions import Distributions
from tidyward.operators.group_quantiles import group_quantiles
from tidyward.operators.repair import RepairRule
from tidyward.queries import analytics

PROBABILITIES = (0.0, 0.01, 0.25, 0.5, 0.75, 1.0)
random = np.random.default_rng(3)

SAMPLE_DISTRIBUTIONS = [
    [5.0],
    [1.0, 2.0, 3.0, 10.0],
    [0.0, -0.0, 5e-324, -5e-324, 1e-300, -1e300, 1e300],
    [7.5] * 500,
    random.lognormal(10, 2, 3000).tolist(),
    random.normal(0, 1, 3000).round(1).tolist(),
    # Adjacent doubles that relative-width bins cannot separate, plus one high outlier.
    [*(1 + np.arange(3000) * 2.0**-52).tolist(), 1.001],
    [*[42.0] * 1000, *random.uniform(41.99, 42.01, 2000).tolist()],
]
EXPECTED_QUANTILES = {
    i: pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-14, abs=0)
    for i, values in enumerate(SAMPLE_DISTRIBUTIONS)
}


@pytest.fixture(scope="module")
def series(table):
    rows = [
        (series_id, value, 1)
        for series_id, values in enumerate([*SAMPLE_DISTRIBUTIONS, []])
        for value in [*values, None]
    ]
    return table("series int, value double, n int", rows)


@pytest.mark.parametrize("fan_out", [distributions.FAN_OUT, 64])
def test_series_quantiles_match_numpy(series, monkeypatch, fan_out):
    monkeypatch.setattr(distributions, "FAN_OUT", fan_out)
    dists = Distributions(series)
    assert dists.quantiles(PROBABILITIES) == EXPECTED_QUANTILES
    tertile_ranks = {
        i: [len(values) // 3] for i, values in enumerate(SAMPLE_DISTRIBUTIONS)
    }
    assert dists.values_at(tertile_ranks) == {
        i: {rank: sorted(SAMPLE_DISTRIBUTIONS[i])[rank]}
        for i, (rank,) in tertile_ranks.items()
    }


def test_group_quantiles_match_numpy(series, either_size):
    counts_df = series.groupBy("series", "value").agg(F.sum("n").alias("n"))
    actual = group_quantiles(
        counts_df, ["series"], {f"p{i}": p for i, p in enumerate(PROBABILITIES)}
    ).collect()
    assert {row[0]: list(row[1:]) for row in actual} == EXPECTED_QUANTILES


RULES = [
    RepairRule(strategy, multiplier)
    for strategy in ("median", "mean", None)
    for multiplier in (None, 0.0, 1.5)
]
columns_with_nulls = st.lists(
    st.none() | st.integers(-8, 8).map(lambda n: n**3 / 4), max_size=14
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(columns_with_nulls)
def test_repair_rules_match_brute_force(table, values):
    rules = {f"rule_{i}": rule for i, rule in enumerate(RULES)}
    df = table("value double", zip(values)).select(
        *(col("value").alias(name) for name in rules)
    )
    (repairs,) = repair.fit_repairs([(df, rules)])
    expected = zip(
        *(brute_force.repair(values, rule.strategy, rule.multiplier) for rule in RULES)
    )
    assert_rows(repair.apply_repairs(df, repairs), expected)


def test_imputing_first_narrows_iqr_bounds(table):
    df = table("v double", [(1.0,), (2.0,), (3.0,), (6.0,), (None,)])
    assert_rows(
        repair.replace_outliers(df, ["v", "absent"]),
        [(1.0,), (2.0,), (3.0,), (6.0,), (None,)],
    )
    repaired_df = repair.repair_columns(df, ["v"], RepairRule("median", 1.5))
    assert_rows(repaired_df, [(1.0,), (2.0,), (3.0,), (2.5,), (2.5,)])


def test_repair_within_groups_matches_brute_force(table, either_size):
    groups = [
        [
            None if random.random() < null_rate else float(random.integers(-6, 7) ** 3)
            for _ in range(size)
        ]
        for size in range(1, 40)
        for null_rate in (0, 0.2, 0.7, 1)
    ]
    rows = [(group, value) for group, values in enumerate(groups) for value in values]
    repaired = [
        value
        for values in groups
        for value in brute_force.repair(values, "median", 1.5)
    ]

    def classify_repair(before, after):
        return (
            "missing"
            if after is None
            else (
                "filled" if before is None else "kept" if before == after else "outlier"
            )
        )

    df = table(
        "fila int, kind int, v double", [(i, *row) for i, row in enumerate(rows)]
    )
    expected = [
        (i, group, repaired[i], classify_repair(before, repaired[i]))
        for i, (group, before) in enumerate(rows)
    ]
    assert_rows(repair.repair_within_groups(df, "kind", "v", "fila"), expected)


@pytest.mark.parametrize("max_passes", [100, 2])
def test_replace_outliers_iteratively(series, max_passes):
    series_ids = [0, 1, 3, 4, 5, 7]
    expected = [
        (i, *row)
        for i in series_ids
        for row in brute_force.repair_until_stable(SAMPLE_DISTRIBUTIONS[i], max_passes)
    ]
    values_df = series.filter(
        col("series").isin(*series_ids, len(SAMPLE_DISTRIBUTIONS))
    )
    assert_rows(
        outliers.replace_outliers_iteratively(values_df, max_passes=max_passes),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", [outliers.MAX_BROADCAST_GROUPS, 0])
def test_clip_by_zscore(table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(outliers, "MAX_BROADCAST_GROUPS", broadcast_limit)
    groups = {
        "": [0.1] * 70,
        "one": [3.0],
        "tail": random.lognormal(0, 0.7, 400).tolist(),
        "two tails": [*[1.0] * 40, -1e3, 1e6],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        (None, 1.0),
        ("none", None),
    ]
    df = table(
        "fila int, kind string, v double", [(i, *row) for i, row in enumerate(rows)]
    )
    expected = [
        (name, *brute_force.clip_by_zscore(values)) for name, values in groups.items()
    ]
    assert_rows(outliers.clip_by_zscore(df, "kind", "v", "fila"), expected)


def parse_valid_amounts(texts):
    return [
        value
        for text in texts
        if text is not None and (value := brute_force.amount(text)) is not None
    ]


def test_iterative_outlier_replacement_on_costs_and_results(spark, odd_dir):
    expected = [
        (column, *row)
        for table_name, column in (("consultas", "costo"), ("examenes", "resultado"))
        for (texts,) in connect_duckdb(odd_dir)
        .sql(f"SELECT list({column}) FROM {table_name}")
        .fetchall()
        for row in brute_force.repair_until_stable(parse_valid_amounts(texts))
    ]
    assert_rows(analytics.repair_outliers_until_stable(spark, odd_dir), expected)


def test_clipped_costs_per_specialty(spark, odd_dir):
    costs = {}
    visits = connect_duckdb(odd_dir).sql(
        "SELECT especialidad, costo FROM consultas WHERE especialidad IS NOT NULL"
    )
    for specialty, cost in visits.fetchall():
        costs.setdefault(brute_force.label(specialty), []).extend(
            parse_valid_amounts([cost])
        )
    expected = [
        (specialty, *brute_force.clip_by_zscore(values))
        for specialty, values in costs.items()
        if values
    ]
    assert_rows(analytics.zscore_clipping(spark, odd_dir), expected)


@pytest.mark.parametrize("size", [300_000, 3_000_000])
def test_iterative_outlier_replacement_limits_bins_at_high_cardinality(
    spark, monkeypatch, size
):
    bin_counts = []
    original_in_order = distributions._in_order
    monkeypatch.setattr(
        distributions,
        "_in_order",
        lambda *bins: bin_counts.append(sum(map(len, bins)))
        or original_in_order(*bins),
    )
    values_df = spark.range(size).select(
        lit(0).alias("series"), exp(randn(1)).alias("value"), lit(1).alias("n")
    )
    expected = brute_force.repair_until_stable(values_df.toArrow()["value"].to_numpy())
    assert_rows(
        outliers.replace_outliers_iteratively(values_df).drop("series"), expected
    )
    assert max(bin_counts) < 200_000


def test_merging_bins_after_each_pass_preserves_results(table, monkeypatch):
    monkeypatch.setattr(distributions, "MAX_KEPT_BINS", 0)
    values = (1_000 + np.random.default_rng(1).lognormal(0, 1.2, 2_001)).round(2)
    result_df = outliers.replace_outliers_iteratively(
        table("series int, value double, n int", [(0, value, 1) for value in values])
    )
    assert_rows(result_df.drop("series"), brute_force.repair_until_stable(values))
