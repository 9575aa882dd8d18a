"""Check what pipeline runs shuffle on the large-table code paths, and that the output datasets are unchanged."""

from datetime import date

import pytest

from tests.sizes import large_table_paths
from tests.test_physical_plans import get_physical_plan, shuffles_of_main_input
from tidyward.operators.skew import HotKeys
from tidyward.plans import transform
from tidyward.plans.hospital import read_raw
from tidyward.plans.warehouse import ROW_KEY, Warehouse

TODAY = date(2026, 1, 1)


@pytest.fixture
def shuffles(monkeypatch) -> dict:
    """Record each dataset's shuffle count between the last materialized table and the final write."""
    shuffle_counts = {}
    original_write = Warehouse.write

    def record_write(warehouse, dataset, df):
        shuffle_counts[dataset] = shuffles_of_main_input(get_physical_plan(df))
        return original_write(warehouse, dataset, df)

    monkeypatch.setattr(Warehouse, "write", record_write)
    return shuffle_counts


def test_frequent_label_strings_are_not_carried_through_joins(
    spark, table, monkeypatch
):
    visits = [(i, i, i % 1000, "Urgencia" if i % 7 else None) for i in range(2000)]
    visits = table(
        "fila bigint, id_consulta bigint, id_paciente bigint, especialidad string",
        visits,
    )
    lookups = transform.VisitLookups(
        table(
            "id_paciente bigint, fila_paciente bigint, comuna string",
            [(i % 900, i, "Norte") for i in range(1000)],
        ),
        table("id_consulta bigint, n_examenes bigint", [(1, 2)]),
        table("id_consulta bigint, n_medicamentos bigint", [(2, 3)]),
    )
    hot_keys = dict.fromkeys(transform.VISIT_KEYS, HotKeys((1,), 4))
    expected = lookups.integrate(visits, hot_keys)
    join_results = []
    original_join = transform.spread_join

    def record_join(*args, **kwargs):
        join_results.append(original_join(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(transform, "spread_join", record_join)
    with large_table_paths(spark):
        actual = lookups.integrate(visits, hot_keys)
        assert join_results[0].select(
            "especialidad", "comuna"
        ).distinct().collect() == [(None, None)]
        assert actual.schema == expected.schema and sorted(actual.collect()) == sorted(
            expected.collect()
        )


def test_final_table_is_sorted_before_adding_scaled_and_one_hot_columns(
    spark, small_dir, as_if_large, set_option
):
    set_option("spark.sql.debug.maxToStringFields", 100)
    final_table = transform.FinalTable.from_raw(read_raw(spark, small_dir), TODAY)
    sorted_df = final_table.in_row_order().with_flag_columns()
    _, sort_exchange, upstream_plan = get_physical_plan(sorted_df).partition(
        "Exchange rangepartitioning"
    )
    assert (
        sort_exchange
        and "_scaled" not in upstream_plan
        and "especialidad_" not in upstream_plan
    )
    assert sorted_df.columns == final_table.with_flag_columns().columns
    assert (
        sorted_df.collect()
        == final_table.with_flag_columns().orderBy(*ROW_KEY).collect()
    )
