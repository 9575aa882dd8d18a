"""Test skewed joins, referential integrity, correlations and connected components."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb
from tidyward.operators import joins, skew
from tidyward.operators.components import connected_components
from tidyward.operators.correlation import correlate_joined
from tidyward.operators.skew import HotKeys, find_hot_keys, spread_join
from tidyward.queries import (
    analytics,
    analytics_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("hot", [(), (1,), (None,), (1, 3, 9, None)])
def test_salting_preserves_join_results(table, how, null_safe, hot):
    left_rows = list(enumerate([1, 1, 1, 1, 2, 3, None, None, None]))
    right_rows = [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")]
    expected = []
    for row_id, key in left_rows:
        matches = [
            name
            for right_key, name in right_rows
            if right_key == key and (null_safe or key is not None)
        ]
        expected += [
            (row_id, key, name) for name in matches or [None] * (how == "left")
        ]
    left = table("fila int, k int", left_rows)
    right = table("k int, name string", right_rows)
    joined = spread_join(
        left,
        right,
        "k",
        how,
        spread_by="fila",
        hot=HotKeys(hot, 5),
        null_safe=null_safe,
    )
    assert_rows(joined, expected)


def test_hot_keys_are_distributed_across_partitions(spark, as_if_large, set_option):
    set_option("spark.sql.shuffle.partitions", 8)
    set_option("spark.sql.adaptive.enabled", False)
    row_id = col("id")
    left = spark.range(600_000).withColumn(
        "k", when(row_id % 3 == 0, 1).when(row_id % 3 == 1, row_id)
    )
    right = spark.range(600_000).toDF("k")
    assert set(find_hot_keys(left, "k").values) == {1, None}
    assert find_hot_keys(right, "k").values == ()
    joined = spread_join(left, right, "k", "left", spread_by="id")
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 600_000 / 4


@pytest.mark.parametrize(
    "query, sql",
    [
        (features.final_dataset, features_sql.FINAL_DATASET),
        (cleaning.cleaning_quarantine, cleaning_sql.CLEANING_QUARANTINE),
        (analytics.null_safe_lookup_join, analytics_sql.NULL_SAFE_LOOKUP_JOIN),
    ],
    ids=["final_dataset", "cleaning_quarantine", "null_safe_lookup_join"],
)
def test_salted_queries_match_reference_sql(
    spark, odd_dir, as_if_large, monkeypatch, set_option, query, sql
):
    set_option("spark.sql.shuffle.partitions", 40)
    for name, value in {
        "HOT_KEY_ROWS": 2,
        "ROWS_PER_SLICE": 3,
        "SAMPLE_FRACTION": 1.0,
    }.items():
        monkeypatch.setattr(skew, name, value)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_orphan_detection_compares_ids_numerically_and_preserves_raw_values(table):
    parent = table("id string", [("1.0",), ("1",), ("x",), (None,)])
    child = table(
        "fila int, id string", list(enumerate(["1", " 01.0", "2", "x", None]))
    )
    assert_rows(
        joins.drop_orphans(child, "id", parent, "fila"), [(0, "1"), (1, " 01.0")]
    )
    flags = joins.flag_has_parent(child, "id", parent, "fila").select(
        "fila", "has_parent"
    )
    assert_rows(flags, enumerate([True, True, False, False, False]))


def test_group_totals_are_null_for_null_keys(table):
    df = table("fila int, k int, v double", [(0, 1, 2.0), (1, 1, 3.0), (2, None, 4.0)])
    totals = joins.with_group_totals(df, "k", {"total": F.sum("v")}, "fila")
    assert_rows(totals.select("fila", "total"), [(0, 5.0), (1, 5.0), (2, None)])
    assert joins.with_group_totals(df, "absent", {"total": F.sum("v")}, "fila") is df


@pytest.mark.parametrize("hot", [(), (1,), (1, 9, None)])
def test_materialized_group_totals_include_all_salt_buckets(table, hot):
    keys = [1] * 30 + [2] * 3 + [None] * 4
    df = table("fila int, k int", list(enumerate(keys)))
    totals = joins.materialize_with_group_totals(
        df, "k", {"n": count("*")}, "fila", HotKeys(hot, 7)
    )
    assert_rows(
        totals,
        [(row_id, key, key and keys.count(key)) for row_id, key in enumerate(keys)],
    )


def test_correlations_match_many_to_many_join(table):
    rng = random.Random(5)

    def maybe_null(value):
        return None if rng.random() < 0.2 else value

    facts = [
        (i, maybe_null(rng.randint(1, 9)), maybe_null(1e9 + rng.random() * 1e3), 0.1)
        for i in range(200)
    ]
    lookup = [
        (maybe_null(rng.randint(1, 7)), maybe_null(rng.random())) for _ in range(30)
    ]
    joined = pd.DataFrame(facts, columns=["fila", "k", "x", "flat"]).merge(
        pd.DataFrame(lookup, columns=["k", "y"]).dropna(subset="k"), how="left"
    )
    expected = []
    for a in ("k", "x", "flat", "y"):
        for b in ("k", "x", "flat", "y"):
            pairs = joined[joined[a].notna() & joined[b].notna()]
            pearson = (
                None
                if "flat" in (a, b)
                else float(np.corrcoef(pairs[a], pairs[b])[0, 1])
            )
            expected.append((a, b, len(pairs), pearson))
    dfs = table("fila int, k int, x double, flat double", facts), table(
        "k int, y double", lookup
    )
    assert_rows(
        correlate_joined(dfs[0], ["k", "x", "flat"], dfs[1], "y", "k", "fila"), expected
    )


def test_connected_components_of_chains_stars_and_self_loops(table):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(600)]
    star = [(5000, leaf) for leaf in range(1000, 1200)]
    random_edges = [
        (rng.randint(-400, -1), rng.randint(-800, -401)) for _ in range(350)
    ]
    edges = chain + star + random_edges + chain[:5]
    components = defaultdict(set)
    for node, component_id in connected_components(
        table("a bigint, b bigint", [*edges, (9000, 9000)])
    ).collect():
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == brute_force.components(edges)


def test_patient_record_groups(spark, odd_dir):
    edges = []
    patients = connect_duckdb(odd_dir).sql(
        "SELECT fila, coalesce(id_paciente, ''), coalesce(telefono, '') FROM pacientes"
    )
    for row_id, raw_id, phone in patients.fetchall():
        links = {
            "id": brute_force.parse_bigint(raw_id),
            "phone": brute_force.normalize_phone(phone),
            "row": row_id,
        }
        edges += [
            (("row", row_id), link) for link in links.items() if link[1] is not None
        ]
    expected = []
    for group in brute_force.components(edges):
        row_ids = [value for kind, value in group if kind == "row"]
        expected += [
            (row_id, min(row_ids), len(row_ids), sum(kind == "id" for kind, _ in group))
            for row_id in row_ids
        ]
    assert_rows(analytics.patient_record_groups(spark, odd_dir), expected)
