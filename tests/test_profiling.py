"""Tests for profiling thresholds and for running the audit as a single job."""

from datetime import date

import pytest

from tests.compare import assert_matches_sql, assert_rows
from tidyward.plans import exploration
from tidyward.plans.hospital import read_raw
from tidyward.plans.warehouse import Warehouse
from tidyward.profiling import numeric, text, types
from tidyward.profiling.cells import Cells
from tidyward.queries import profiles, profiles_sql


@pytest.fixture
def cells_of(table):
    """Return a factory that builds single-table ``Cells`` from column values, padding shorter columns with nulls."""

    def make_cells(**columns):
        n_rows = max(map(len, columns.values()))
        rows = zip(
            range(n_rows),
            *(
                [*values, *[None] * (n_rows - len(values))]
                for values in columns.values()
            ),
        )
        schema = ", ".join(["fila bigint", *(f"{name} string" for name in columns)])
        return Cells.of({"t": table(schema, list(rows))}, "fila")

    return make_cells


def test_unparseable_value_drops_signs_for_entire_column(cells_of):
    cells = cells_of(plain=["-4", "1e1", None], forced=["-4", "1e1", "s/n"], void=[])
    audit_df = numeric.numeric_parse_audit(cells).drop("table_name")
    assert_rows(
        audit_df,
        [
            ("plain", 0, [], False, 1),
            ("forced", 1, ["s/n"], True, 1),
            ("void", 0, [], False, 3),
        ],
    )
    summary_df = (
        numeric.NumericProfile.of(cells)
        .summary()
        .select("column_name", "min_value", "max_value")
    )
    assert_rows(summary_df, [("plain", -4.0, 10.0), ("forced", 1.0, 4.0)])


def test_numeric_profile_handles_constant_columns(cells_of):
    cells = cells_of(flat=["0.1"] * 7, single=["5"])
    profile = numeric.NumericProfile.of(cells)
    assert_rows(
        profile.summary().select("column_name", "sample_sd"),
        [("flat", 0.0), ("single", None)],
    )
    assert_rows(
        profile.outlier_counts(), [("t", "flat", 7, 0, 0), ("t", "single", 1, 0, 0)]
    )
    bins = (
        numeric.histogram(profile.values, cells.columns)
        .filter("column_name = 'single'")
        .collect()
    )
    assert (
        len(bins),
        min(row.lower_edge for row in bins),
        max(row.upper_edge for row in bins),
    ) == (30, 4.5, 5.5)
    assert [(row.bin, row.n_values) for row in bins if row.n_values] == [(16, 1)]


def test_low_cardinality_includes_thirty_distinct_raw_values(cells_of):
    cells = cells_of(
        low=["a" + " " * i for i in range(30)], high=["a" + " " * i for i in range(31)]
    )
    assert_rows(text.value_distribution(cells), [("t", "low", "A", 30, 3000 / 31)])
    assert_rows(text.top_values(cells), [("t", "high", 1, "A", 31)])


def test_type_suggestions_at_thresholds(cells_of):
    cells = cells_of(
        ints=[*"123456789", "x"],
        floats=["1.5", "2"],
        too_few_numbers=[*"12345678", "x"],
        days=["2024-01-01"] * 17 + ["x"] * 3,
        twenty_values=[str(i % 20) for i in range(31)],
        twenty_one_values=[str(i % 21) for i in range(31)],
        answers=[" Sí", "NO"],
        mixed_answers=["sí", "si"],
    )
    assert_rows(
        types.type_suggestions(cells).drop("table_name", "n_values"),
        [
            ("ints", "INT", 1, ["x"], False, False, False),
            ("floats", "FLOAT", 0, [], False, False, False),
            ("too_few_numbers", None, None, None, False, False, False),
            ("days", None, None, None, True, False, False),
            ("twenty_values", "INT", 0, [], False, True, False),
            ("twenty_one_values", "INT", 0, [], False, False, False),
            ("answers", None, None, None, False, False, True),
            ("mixed_answers", None, None, None, False, False, False),
        ],
    )


def test_corrupted_labels_merge_into_most_frequent_valid_label(cells_of):
    # Synthetic district names, some deliberately corrupted.
    variants = (
        ["VILLA VELQUÃ\x89N"] * 5
        + ["villa velquén"] * 2
        + ["Villa  Velquén", "Villa Velquen", "Villa 2"]
    )
    merged_df = text.merge_label_variants(cells_of(comuna=variants))
    assert_rows(
        merged_df.select("label", "canonical", "n_rows", "n_rows_merged"),
        [
            ("Villa VelquãN", "Villa Velquén", 5, 9),
            ("Villa Velquén", "Villa Velquén", 2, 9),
            ("Villa  VelquéN", "Villa Velquén", 1, 9),
            ("Villa Velquen", "Villa Velquén", 1, 9),
            ("Villa 2", "Villa 2", 1, 1),
        ],
    )


def test_merge_label_variants_recovers_true_cardinalities(spark, medium_dir):
    canonical_df = profiles.merge_label_variants(spark, medium_dir).filter(
        "label = canonical AND label != ''"
    )
    label_counts = dict(canonical_df.groupBy("column_name").count().collect())
    expected_counts = {
        "comuna": 60,
        "diagnostico_principal": 72,
        "laboratorio": 7,
        "medicamento": 40,
    }
    assert {name: label_counts[name] for name in expected_counts} == expected_counts


def test_audit_writes_same_reports_as_standalone_queries(spark, odd_dir, tmp_path):
    reports = exploration.explore(
        read_raw(spark, odd_dir), Warehouse(spark, str(tmp_path)), date(2026, 1, 1)
    )
    assert sorted(path.name for path in (tmp_path / "reporting").iterdir()) == sorted(
        reports
    )
    for name, report_df in reports.items():
        assert_matches_sql(report_df, getattr(profiles_sql, name.upper()), odd_dir)
    row_counts = {
        (row.report, row.table_name): row.n_rows
        for row in exploration.report_sizes(reports).collect()
    }
    assert len(row_counts) == 21 * 4
    assert (
        row_counts["null_profile", "pacientes"],
        row_counts["orphan_report", "pacientes"],
    ) == (6, 0)
