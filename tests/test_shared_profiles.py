"""Tests that reports in a single audit job share scans and match their standalone equivalents."""

from datetime import date

import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.scans import recorded_plans, get_scan_columns
from tests.test_physical_plans import get_physical_plan
from tests.test_queries_match_sql import get_reference_sql
from tidyward.plans.exploration import explore
from tidyward.plans.hospital import read_raw
from tidyward.plans.warehouse import Warehouse
from tidyward.profiling import keys, text
from tidyward.profiling.cells import Cells
from tidyward.profiling.numeric import NumericProfile

TODAY = date(2026, 1, 1)

# Synthetic patients with null, blank, padded and duplicate IDs, plus an all-null column.
IDS = ["1", "2", None, "2", "", " ", " 1", "1", "3", "3", None, "900"]
DISTRICTS = ["norte", " Norte", "NORTE", "Norte", "", None]


@pytest.fixture
def cells(table) -> Cells:
    rows = [
        (i, patient_id, DISTRICTS[i % len(DISTRICTS)], None)
        for i, patient_id in enumerate(IDS)
    ]
    return Cells.of(
        {
            "pacientes": table(
                "fila bigint, id string, comuna string, genero string", rows
            )
        },
        "fila",
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_written_reports_match_reference_sql(
    spark, request, tmp_path, as_if_large, tables
):
    data_dir = request.getfixturevalue(tables)
    for name, report_df in explore(
        read_raw(spark, data_dir), Warehouse(spark, str(tmp_path)), TODAY
    ).items():
        assert_matches_sql(report_df, get_reference_sql(name), data_dir)


def test_materialized_value_counts_are_not_repartitioned(cells, either_size):
    materialized = text.materialize_value_counts(cells)
    for report_fn in (
        text.categorical_profile,
        text.top_values,
        text.value_distribution,
    ):
        assert "REPARTITION" not in get_physical_plan(report_fn(materialized, 5))
        assert_rows(report_fn(materialized, 5), report_fn(cells, 5).collect())


def test_numeric_reports_rescan_values_only_for_zscore_outliers(cells):
    profile = NumericProfile.of(cells).with_figures()
    with recorded_plans() as plans:
        for report_fn in (
            profile.summary,
            profile.box_stats,
            profile.extremes,
            profile.outlier_counts,
        ):
            report_fn().collect()
    assert not get_scan_columns(plans)
    assert_rows(profile.outlier_counts(), [("pacientes", "id", 8, 0, 1)])
    assert_rows(
        profile.outlier_counts(z_limit=2, multiplier=1000),
        [("pacientes", "id", 8, 1, 0)],
    )


@pytest.mark.parametrize(
    ("limit", "firsts", "rows"),
    [(2, [0, 1], [0, 1]), (6, [0, 1, 8], [0, 1, 3, 7, 8, 9])],
)
def test_duplicate_key_rows_returns_examples_regardless_of_duplicate_count(
    cells, limit, firsts, rows
):
    examples_df = keys.duplicate_key_rows(
        cells, {"pacientes": "id"}, limit, limit
    ).select("kind", "fila")
    assert_rows(
        examples_df,
        [("key", index) for index in firsts] + [("row", index) for index in rows],
    )
