"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import EDGE_CASE_ROWS
from tests.sizes import large_table_paths
from tidyward.session import build_session
from tidyward.sources import scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "4g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: scratch.create_inline_df(spark, rows, schema)


@pytest.fixture
def set_option(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths."""
    with large_table_paths(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def scratch_files(spark):
    """Return a function that lists this session's files in the shared scratch directory."""
    scratch_dir = Path(
        scratch.new_scratch_path(spark, "probe").removeprefix("file:")
    ).parent
    return lambda: set(scratch_dir.glob("*"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small tables with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        source = pq.read_table(f"{small_dir}/{name}.parquet")
        records = [
            dict(zip(source.column_names, (10**9 + i, *row), strict=True))
            for i, row in enumerate(rows)
        ]
        combined = pa.concat_tables(
            [pa.Table.from_pylist(records[::-1], source.schema), source]
        )
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing an empty copy of each table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in EDGE_CASE_ROWS:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
