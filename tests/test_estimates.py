"""Check that approximate queries match DuckDB's exact results within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_rows, connect_duckdb
from tidyward.operators import sketches
from tidyward.queries import estimates
from tidyward.queries import sql_parts as sql

RANK_ERROR = 0.001


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, statement):
    with connect_duckdb(folder) as connection:
        return connection.sql(f"{sql.WITH_CELLS} {statement}").fetchall()


def is_near_quantile(estimate, values, probability):
    values, size = sorted(values), len(values)
    min_rank = math.floor((probability - RANK_ERROR) * size)
    max_rank = math.ceil((probability + RANK_ERROR) * size) + 1
    return values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, size) - 1]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_quantile_profile(spark, folder):
    statement = f"SELECT column_name, list({sql.amount('text')}) FROM cells WHERE {sql.IS_AMOUNT} GROUP BY 1"
    values = {
        name: [value for value in cells if value is not None]
        for name, cells in run_exact_query(folder, statement)
    }
    profile = estimates.approx_quantile_profile(spark, folder).collect()
    assert len(profile) == 4 * 5
    for row in profile:
        assert row.n_values == len(values[row.column_name])
        assert is_near_quantile(
            row.estimate, values[row.column_name], row.percent / 100
        )


def test_outlier_repair_is_consistent_with_reported_quantiles(spark, folder):
    pdf = estimates.approx_outlier_repair(spark, folder).toArrow().to_pandas()
    ((q1, median, q3),) = (
        pdf[["q1", "median_value", "q3"]].drop_duplicates().itertuples(index=False)
    )
    imputed = pdf["amount"].fillna(median)
    assert is_near_quantile(median, pdf["amount"].dropna(), 0.5)
    assert is_near_quantile(q1, imputed, 0.25) and is_near_quantile(q3, imputed, 0.75)
    is_inlier = imputed.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert np.array_equal(pdf["costo"], imputed.where(is_inlier, median))


def test_distinct_profile(spark, folder):
    count_exprs = (
        f"count(text), count(DISTINCT text), count(DISTINCT {sql.label('text')})"
    )
    rows = run_exact_query(
        folder,
        f"SELECT table_name, column_name, {count_exprs} FROM cells GROUP BY ALL ORDER BY ALL",
    )
    expected = [(*row[:3], approx_count(row[3]), approx_count(row[4])) for row in rows]
    assert (
        sorted(estimates.approx_distinct_profile(spark, folder).collect()) == expected
    )


def test_hot_keys(spark, folder):
    key_counts = run_exact_query(
        folder,
        f"""SELECT table_name, {sql.key("text")} AS id, count(*), sum(count(*)) OVER (PARTITION BY table_name)
        FROM cells WHERE place = 2 AND {sql.IS_ID} AND id IS NOT NULL GROUP BY 1, 2""",
    )
    reported = {
        (row.table_name, row.id_value): row
        for row in estimates.approx_hot_keys(spark, folder).collect()
    }
    assert ("consultas", 1) in reported
    for table_name, key, n_rows, n_valid in key_counts:
        if row := reported.get((table_name, key)):
            assert n_rows >= 0.005 * n_valid
            assert (row.n_rows, row.n_valid) == (
                pytest.approx(n_rows, abs=0.005 * n_valid),
                n_valid,
            )
        else:
            assert n_rows < 0.01 * n_valid


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = col("id")
    item = when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    items = spark.range(500_000).select(lit(0).alias("series"), item.alias("item"))
    assert_rows(sketches.heavy_hitters(items, 0.01).select("item"), [(-1,)])


def test_patient_reach(spark, folder):
    rows = run_exact_query(
        folder,
        f"""SELECT coalesce(label, 'ALL'), coalesce(year, 0), count(*), count(DISTINCT patient)
        FROM (
            SELECT {sql.label("especialidad")} AS label, year({sql.day("fecha")}) AS year,
                {sql.key("id_paciente")} AS patient
            FROM consultas
        )
        WHERE COLUMNS(*) IS NOT NULL GROUP BY CUBE (label, year)""",
    )
    expected = [(*row[:3], approx_count(row[3])) for row in sorted(rows)]
    assert sorted(estimates.approx_patient_reach(spark, folder).collect()) == expected


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert_rows(estimates.approx_patient_reach(spark, empty_dir), [("ALL", 0, 0, 0)])
    assert_rows(
        estimates.approx_distinct_profile(spark, empty_dir).select(
            "n_raw", "n_normalized"
        ),
        [(0, 0)] * 29,
    )
    for query in (
        estimates.approx_quantile_profile,
        estimates.approx_outlier_repair,
        estimates.approx_hot_keys,
    ):
        assert_rows(query(spark, empty_dir), [])


@pytest.mark.parametrize("broadcast_limit", [sketches.MAX_BROADCAST_WORDS, 0])
def test_id_bitmap_is_exact_across_bigint_range(table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(sketches, "MAX_BROADCAST_WORDS", broadcast_limit)
    parent_ids = [-(2**63), -64, -1, 0, 63, 2**63 - 1]
    orphan_ids = [-(2**63) + 1, -65, 1, 31, 64, 2**63 - 2]
    parents = table("id bigint", [(key,) for key in [*parent_ids, None]])
    children = table(
        "id bigint", [(key,) for key in [*parent_ids, *orphan_ids, *orphan_ids, None]]
    )
    assert_rows(
        sketches.IdBitmap(parents, "id").orphans(children),
        [(key, 2) for key in orphan_ids],
    )
