"""Tests for the physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from tidyward.operators.skew import HotKeys
from tidyward.plans import transform
from tidyward.plans.cleaning import CleaningState
from tidyward.plans.hospital import VISITS, read_raw
from tidyward.plans.warehouse import Warehouse
from tidyward.queries import analytics, cleaning, features, profiles, steps, updates


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles_of_main_input(plan: str) -> int:
    """Count shuffles of the main input. As the leftmost input, it passes through only the operators above its scan."""
    return plan.partition("FileScan")[0].count("Exchange")


def columns_read(plans: list[str], table_name: str) -> set[str]:
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*?Location: .*?\[(.*?)\]",
        "\n".join(plans),
        re.DOTALL,
    )
    outputs = ",".join(
        output for output, path in scans if path.endswith(f"/{table_name}.parquet")
    )
    return set(re.findall(r"(\w+)#", outputs))


@pytest.fixture
def plans_of(spark, small_dir, as_if_large, set_option, monkeypatch):
    """Return a function that runs a query and lists the plans of its intermediate writes, then its result's plan."""
    set_option("spark.sql.maxMetadataStringLength", 1000)
    plans = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def capture_plans(query) -> list[str]:
        result_df = query(spark, small_dir)
        return [*plans, get_physical_plan(result_df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return capture_plans


@pytest.mark.parametrize("hot", [HotKeys(), HotKeys((1,), 8)], ids=["even", "skewed"])
def test_final_dataset_shuffle_counts(plans_of, monkeypatch, hot):
    monkeypatch.setattr(transform, "find_hot_keys", lambda *_: hot)
    *clean_plans, join_plan, final_plan = plans_of(features.final_dataset)
    assert list(map(shuffles_of_main_input, [*clean_plans, join_plan, final_plan])) == [
        0,
        0,
        0,
        0,
        2,
        0,
    ]
    assert "SortMergeJoin" not in final_plan
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition",
        "\n".join([*clean_plans, join_plan, final_plan]),
    )


def test_duplicate_keys_are_dropped_before_shuffle(plans_of):
    (plan,) = plans_of(steps.dedup_by_key)
    before_shuffle = plan.partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit.*Partial", before_shuffle)
    assert "PushedFilters: [IsNotNull(id_consulta)]" in before_shuffle


def test_summary_scans_only_required_tables_and_columns(plans_of):
    plans = plans_of(analytics.zscore_range)
    assert columns_read(plans, "consultas") == {
        "fila",
        "id_consulta",
        "id_paciente",
        "costo",
    }
    assert columns_read(plans, "pacientes") == {"fila", "id_paciente"}
    assert (
        columns_read(plans, "examenes") == columns_read(plans, "medicamentos") == set()
    )


def test_child_table_query_prunes_ancestor_tables_to_id_columns(plans_of):
    plans = plans_of(analytics.exams_out_of_range)
    assert columns_read(plans, "consultas") == {"fila", "id_consulta", "id_paciente"}
    assert columns_read(plans, "pacientes") == {"id_paciente"}


def test_null_profile_scans_each_table_once_with_single_shuffle(plans_of):
    (plan,) = plans_of(profiles.null_profile)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 1)


def test_final_dataset_cleans_up_unused_scratch_tables(
    spark, small_dir, tmp_path, scratch_files, either_size
):
    paths_before = scratch_files()
    final_df = features.final_dataset(spark, small_dir, str(tmp_path))
    (remaining_path,) = scratch_files() - paths_before
    assert final_df.count() > 0 and all(
        remaining_path.name in file for file in final_df.inputFiles()
    )


def test_only_row_level_reports_rescan_raw_tables(
    spark, small_dir, tmp_path, as_if_large, monkeypatch
):
    raw_scan_reports = []
    original_write = Warehouse.write

    def record_write(warehouse, dataset, df):
        if any("consultas.parquet" in file for file in df.inputFiles()):
            raw_scan_reports.append(dataset.name)
        return original_write(warehouse, dataset, df)

    monkeypatch.setattr(Warehouse, "write", record_write)
    profiles.exploration_run(spark, small_dir, str(tmp_path))
    row_level_reports = {
        "duplicate_key_rows",
        "duplicate_profile",
        "head_tail",
        "structure_profile",
    }
    assert set(raw_scan_reports) == row_level_reports | {"string_quality"}


def test_cleaning_does_not_shuffle_full_rows(plans_of):
    *write_plans, _ = plans_of(
        lambda spark, data_dir: CleaningState.of(read_raw(spark, data_dir)).cleaned(
            VISITS
        )
    )
    assert [
        shuffles_of_main_input(plan) for plan in write_plans if "AS has_parent" in plan
    ] == [0, 0, 0, 0]


def test_quarantine_does_not_shuffle_valid_rows(plans_of):
    plans = plans_of(cleaning.cleaning_quarantine)
    assert [
        shuffles_of_main_input(plan) for plan in plans if "AS orphaned" in plan
    ] == [0, 0, 0, 0]


def test_refresh_shuffles_raw_visits_once_and_one_hot_encodes_without_lambdas(
    plans_of, set_option
):
    set_option("spark.sql.debug.maxToStringFields", 100)
    *write_plans, _ = plans_of(updates.refresh_final_dataset)
    assert [
        shuffles_of_main_input(plan) for plan in write_plans if "kept AS action" in plan
    ] == [1]
    assert (
        "AS especialidad_onehot" in write_plans[-1]
        and "lambdafunction" not in write_plans[-1]
    )
