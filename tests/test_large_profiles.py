"""Check that profiling shuffles distinct values into more partitions as tables grow, without changing results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.sizes import large_table_paths
from tests.test_physical_plans import get_physical_plan
from tidyward.plans.exploration import issue_register
from tidyward.profiling import text
from tidyward.profiling.cells import Cells
from tidyward.profiling.chunks import count_in_chunks

SPELLINGS = ["norte", " Norte", "NORTE", "sur", "", None]


@pytest.fixture
def cells_of(table, monkeypatch):
    """Return a factory that builds ``Cells`` for a patient table, with one task per 100 rows."""
    monkeypatch.setattr("tidyward.profiling.cells.CELLS_PER_TASK", 300)

    def build(n_rows: int) -> Cells:
        rows = [
            (i, f"{i % 450}.0", SPELLINGS[i % len(SPELLINGS)], None)
            for i in range(n_rows)
        ]
        patients = table(
            "fila bigint, id_paciente string, comuna string, genero string", rows
        )
        return Cells.of({"pacientes": patients}, "fila")

    return build


def get_shuffle_task_counts(report: DataFrame) -> list[int]:
    """Return the number of tasks after each shuffle of distinct texts or values."""
    return list(
        map(
            int,
            re.findall(
                r"hashpartitioning\(series#\d+, .*, (\d+)\)", get_physical_plan(report)
            ),
        )
    )


def assert_tasks_grow(spark, make_cells, build_report) -> None:
    for n_rows in (600, 1200):
        cells = make_cells(n_rows)
        expected = sorted(build_report(cells).collect())
        with large_table_paths(spark):
            actual = build_report(cells)
            assert get_shuffle_task_counts(actual) == [n_rows // 100]
            assert sorted(actual.collect()) == expected


def test_task_counts_values_per_chunk(spark, set_option, monkeypatch):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    monkeypatch.setattr("tidyward.profiling.chunks.CHUNK_BYTES", 1)
    counts = count_in_chunks(spark.range(0, 25, 1, 1), {7: lit("a")}, "id")
    assert counts.collect() == [(7, "a", 10, 0), (7, "a", 10, 10), (7, "a", 5, 20)]


def test_distinct_count_partitions_scale_with_row_count(spark, cells_of):
    assert_tasks_grow(spark, cells_of, text.categorical_profile)


def test_top_values_partitions_scale_with_row_count(spark, cells_of):
    assert_tasks_grow(spark, cells_of, text.top_values)


def test_issue_register_partitions_scale_with_row_count(spark, cells_of):
    assert_tasks_grow(spark, cells_of, issue_register)


@pytest.mark.parametrize("report", [text.categorical_profile, text.top_values])
def test_partitions_scale_with_row_count_when_counts_are_materialized(
    spark, cells_of, report
):
    assert_tasks_grow(spark, cells_of, lambda cells: report(cells.with_stored_counts()))
