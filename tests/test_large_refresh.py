"""Test the scans, shuffles and output rows of a refresh on the large-table code paths."""

import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.scans import recorded_plans, get_scan_columns
from tidyward.operators import number_sets, skew
from tidyward.queries import updates, updates_sql
from tidyward.sources.versions import VersionedTable


def test_refresh_reuses_samples_and_drops_replaced_visits_without_anti_join(
    spark, odd_dir, as_if_large, monkeypatch
):
    for name, value in {
        "HOT_KEY_ROWS": 2,
        "ROWS_PER_SLICE": 30,
        "SAMPLE_FRACTION": 1.0,
    }.items():
        monkeypatch.setattr(skew, name, value)
    with recorded_plans() as plans:
        refreshed = updates.refresh_final_dataset(spark, odd_dir)
    # One scan for table statistics, two per deduplication method, three for label variants, and one for invalid rows.
    assert len(get_scan_columns(plans, "/consultas.parquet")) == 9
    sample_plans = [
        plan
        for plan in plans
        if "Sample" in plan and len(get_scan_columns([plan])) == 1
    ]
    visit_scans = [
        columns for columns in get_scan_columns(sample_plans) if "comuna" not in columns
    ]
    assert [
        {"id_consulta", "id_paciente", "especialidad"} <= columns
        for columns in visit_scans
    ] == [True, True]
    assert not any("LeftAnti" in plan for plan in plans)
    assert_matches_sql(refreshed, updates_sql.REFRESH_FINAL_DATASET, odd_dir)


@pytest.mark.parametrize(
    "max_blocks", [number_sets.MAX_BLOCKS, 1], ids=["compact", "scattered"]
)
@pytest.mark.parametrize("changed", [[], [-1, 5, 7, 2**63 - 1]], ids=["none", "some"])
def test_in_place_read_returns_same_rows(
    spark, table, tmp_path, as_if_large, monkeypatch, max_blocks, changed
):
    monkeypatch.setattr(number_sets, "MAX_BLOCKS", max_blocks)
    versioned_table = VersionedTable(spark, str(tmp_path), ["id"])
    schema = "age string, id bigint"
    old_rows = [("old", key) for key in (None, None, -1, 0, 5, 5, 6, 6, 2**63 - 1)]
    new_rows = [("new", key) for key in changed]
    versioned_table.replace(table(schema, old_rows))
    versioned_table.add(table(schema, new_rows))
    for in_place in (False, True):
        assert_rows(
            versioned_table.read(in_place=in_place),
            [row for row in old_rows if row[1] not in changed] + new_rows,
        )
