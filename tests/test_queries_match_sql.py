"""Compare every query that has reference SQL against DuckDB on dirty data, empty data and large-table code paths."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.compare import assert_matches_sql
from tests.sizes import large_table_paths
from tidyward.queries.catalog import QUERIES


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, empty_dir):
    """Run the selected cases concurrently, since single-threaded query planning dominates on tables this small."""
    data_dirs = {"dirty": odd_dir, "empty": empty_dir, "large": odd_dir}

    def compare_with_sql(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            get_reference_sql(name),
            data_dirs[tables],
        )

    def run_cases(*kinds: str) -> dict:
        with ThreadPoolExecutor(6) as pool:
            return {
                (c["name"], c["tables"]): pool.submit(compare_with_sql, **c)
                for c in cases
                if c["tables"] in kinds
            }

    cases = [
        test.callspec.params
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    futures = run_cases("dirty", "empty")
    with large_table_paths(spark):
        return futures | run_cases("large")


@pytest.mark.parametrize("tables", ["dirty", "empty", "large"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT 1 AS n, 2.0001::DOUBLE AS x",
        "SELECT 1 AS n, NULL::DOUBLE AS x",
        "SELECT 1::BIGINT AS n, 2::DOUBLE AS x",
        "SELECT 1 AS n, 2::DOUBLE AS x FROM range(2)",
    ],
)
def test_comparison_detects_value_type_and_row_count_mismatches(table, tmp_path, sql):
    with pytest.raises(AssertionError):
        assert_matches_sql(table("n int, x double", [(1, 2.0)]), sql, tmp_path)
