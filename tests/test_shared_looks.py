"""Tests that pipeline steps share statistics for a large raw table without changing the logged metrics."""

import pytest
from pyspark.sql.functions import least, lit

from tests.compare import assert_matches_sql, assert_rows
from tests.scans import recorded_plans, get_scan_columns
from tidyward.operators import skew
from tidyward.operators.number_sets import TableStats
from tidyward.plans.cleaning import LazyTableProfile, find_hot_parents, normalize_values
from tidyward.plans.hospital import TABLES, VISITS, read_raw
from tidyward.queries import cleaning_sql, validation

SCHEMA = "fila bigint, id_consulta string, id_paciente string, especialidad string"

# Synthetic visits with null, blank, unparseable and duplicate IDs, plus edge-case labels.
PATIENT_IDS = ["7", "7.0", " 007", "7", None, "x", "", "8"]
SPECIALTIES = [" urgencia", "URGENCIA", "", None, "pediatría\x00", "x" * 300]
ROWS = [
    (i, str(i // 2) if i % 4 else None, PATIENT_IDS[i % 8], SPECIALTIES[i % 6])
    for i in range(48)
]


def test_run_scans_raw_tables_five_times_and_parent_ids_once(
    spark, odd_dir, tmp_path, as_if_large
):
    with recorded_plans() as plans:
        log_df = validation.run_log(spark, odd_dir, str(tmp_path))
    # One scan each for diagnostics, table statistics, sampling, finding the first row per ID, and reading full rows.
    assert [
        len(get_scan_columns(plans, f"/{table.name}.parquet")) for table in TABLES
    ] == [5] * 4
    parent_id_columns = [{"id_paciente", "has_parent"}, {"id_consulta", "has_parent"}]
    assert [
        columns for columns in get_scan_columns(plans) if columns in parent_id_columns
    ] == parent_id_columns
    counts_df = log_df.selectExpr("table_name", "step", "column_name", "n AS n_rows")
    assert_matches_sql(
        counts_df.filter("column_name != '' AND step != 'one_hot'"),
        cleaning_sql.CLEANING_AUDIT,
        odd_dir,
    )
    expected_counts = [
        (name, "read", "", df.count()) for name, df in read_raw(spark, odd_dir).items()
    ]
    assert_rows(counts_df.filter("step = 'read'"), expected_counts)


def test_table_stats_handle_duplicate_rows_null_keys_and_empty_input(table):
    assert TableStats.of(
        table(SCHEMA, ROWS + ROWS[:2]), "fila", "id_consulta"
    ) == TableStats(50, 13, 48, 1)
    assert TableStats.of(table(SCHEMA, []), "fila", "id_consulta") == TableStats(
        0, 0, 0, 0
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_shared_sample_yields_same_hot_keys_and_labels(
    table, as_if_large, monkeypatch, rows
):
    for name, value in {
        "HOT_KEY_ROWS": 10,
        "ROWS_PER_SLICE": 5,
        "SAMPLE_FRACTION": 1.0,
    }.items():
        monkeypatch.setattr(skew, name, value)
    df = table(SCHEMA, rows)
    raw_tables = {VISITS.name: df}
    frequent = LazyTableProfile(df, VISITS).frequent
    expected = skew.HotKeys((7, None), 5) if rows else skew.NO_HOT_KEYS
    assert (
        find_hot_parents(raw_tables, VISITS, frequent)
        == find_hot_parents(raw_tables, VISITS)
        == expected
    )
    assert_rows(
        normalize_values(df, VISITS, source=df, frequent=frequent),
        normalize_values(df, VISITS).collect(),
    )


def test_number_of_frequent_values_is_capped(spark, monkeypatch):
    for name, value in {
        "HOT_KEY_ROWS": 1,
        "MAX_FREQUENT_VALUES": 1,
        "SAMPLE_FRACTION": 1.0,
    }.items():
        monkeypatch.setattr(skew, name, value)
    frequent = skew.FrequentValues.of(
        spark.range(100), {"id": least("id", lit(60))}, []
    )
    assert (frequent.n_rows, frequent.keys) == (100, {"id": {60: 40}})
