"""Materialize intermediate results in the shared scratch directory, or inline tiny ones in the query plan."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyward.sources.files import get_fs_and_path

# A single task processes a table of this on-disk size in seconds. It is also Spark's default broadcast threshold.
SMALL_TABLE_BYTES = 10 * 2**20

# Zstandard at its fastest level compresses much better than Spark's default codec, Snappy.
DENSE_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)

# Paths of the scratch tables this process has written and not yet deleted, keyed by their unique basename.
_materialized_tables: dict[str, str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidyward-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Paths are grouped by application so a retention policy can expire them."""
    return f"{get_scratch_root(spark)}/tidyward-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def _new_table_path(spark: SparkSession) -> str:
    temp_dir = _temporary_folder.get()
    return (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_scratch_path(spark, "table")
    )


def _store(df: DataFrame, path: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    _materialized_tables[path.rpartition("/")[2]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove_scratch_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)
    for name, path in list(_materialized_tables.items()):
        if path.startswith(directory):
            _materialized_tables.pop(name, None)


def materialize(df: DataFrame, *, dense: bool = False) -> DataFrame:
    """Write ``df`` to a Parquet table in the scratch directory and return a DataFrame backed by it.

    The table survives executor loss, truncates the lineage, enables column pruning on later reads, and gives the
    planner accurate size statistics for join selection. Inside ``temporary_tables`` it is deleted when the block exits.
    ``dense`` enables stronger compression, which is worthwhile for large tables of short values.
    """
    return _store(
        df, _new_table_path(df.sparkSession), **(DENSE_PARQUET if dense else {})
    )


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], *, dense: bool = False
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete any intermediate tables it materialized."""
    path = _new_table_path(spark)
    with temporary_tables(spark):
        return _store(build_fn(), path, **(DENSE_PARQUET if dense else {}))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Redirect ``materialize`` output to a temporary directory that is deleted when the block exits.

    Intended for jobs and micro-batches that write out their results: these tables must not be read after the block.
    """
    temp_dir = new_scratch_path(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        _remove_scratch_folder(spark, temp_dir)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the tables written by ``materialize`` that these DataFrames read. Other inputs are not affected."""
    for df in dfs:
        for name in {file.split("/")[-2] for file in df.inputFiles()}:
            if name in _materialized_tables:
                _remove_scratch_folder(df.sparkSession, _materialized_tables[name])


def is_small(df: DataFrame) -> bool:
    """Return whether the inputs of ``df`` total at most ``SMALL_TABLE_BYTES`` (False if unknown). Runs no Spark job."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return (
        sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
        <= SMALL_TABLE_BYTES
    )


def create_inline_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so its size is known and scans need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def inline_if_small(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Collect ``df`` and inline it with ``create_inline_df``, or return None if it has more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    return (
        create_inline_df(df.sparkSession, rows, df.schema)
        if len(rows) <= max_rows
        else None
    )
