"""Executor utilities for distributing this package, running Arrow UDFs and cleaning up shuffle files."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyward.llm.arrays import SLICE_BYTES
from tidyward.sources.files import get_fs_and_path, write_bytes_atomic
from tidyward.sources.scratch import new_scratch_path

PACKAGE_DIR = Path(__file__).parents[1]

# Spark closes a batch after the row that exceeds this size, so leave headroom for most batches to fit in one slice.
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = SLICE_BYTES * 9 // 10

# Approximate chunk size in bytes when streaming a group of unknown size.
PART_BYTES = 2**24

# Equal-length arrays keyed by column name. Missing schema columns are filled with nulls.
Columns = Mapping[str, Any]


@lru_cache(maxsize=1)
def _distribute_package(sc: SparkContext) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    fs, hadoop_path = get_fs_and_path(
        spark, f"{new_scratch_path(spark, 'library')}.zip"
    )
    path = fs.makeQualified(hadoop_path).toString()
    write_bytes_atomic(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors, and set a small Arrow batch size unless one is configured.

    A package loaded from an archive was already distributed with ``--py-files``. Several copies of each batch are held
    off-heap, so Spark's default of 64 MB would use hundreds of megabytes per executor.
    """
    spark.conf.set(
        BATCH_BYTES_OPTION, spark.conf.get(BATCH_BYTES_OPTION, f"{BATCH_BYTES}b")
    )
    if PACKAGE_DIR.is_dir():
        _distribute_package(spark.sparkContext)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of completed jobs' shuffle files to free executor disk space before the next large shuffle.

    Spark removes them on driver JVM garbage collection, which may otherwise not run for half an hour. Its listeners
    keep a reference to the latest query, so a trivial query is run first.
    """
    spark.range(1).isEmpty()
    spark._jvm.System.gc()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    arrays = [columns.get(field.name, pa.nulls(n_rows)) for field in schema]
    typed_arrays = [
        (
            array.cast(field.type)
            if isinstance(array, pa.Array)
            else pa.array(array, field.type)
        )
        for array, field in zip(arrays, schema)
    ]
    return pa.record_batch(typed_arrays, schema)


def _prepare_arrow_udf(df: DataFrame, schema: str) -> pa.Schema:
    prepare_workers(df.sparkSession)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _to_arrow_table(chunks: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        [_to_record_batch(columns, schema) for columns in chunks], schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    arrow_schema = _prepare_arrow_udf(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Share the system allocator so Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_udf(df, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def stream_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.Table]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an iterator of chunks. Unlike ``map_groups``, this supports any group size."""
    arrow_schema = _prepare_arrow_udf(df, schema)
    chunk_bytes = PART_BYTES

    # These type hints tell Spark to stream the group instead of loading it into memory.
    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(_chunk_batches(batches, chunk_bytes))
        )

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups. Group sizes must be bounded."""
    arrow_schema = _prepare_arrow_udf(left, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: _to_arrow_table(func(lhs, rhs), arrow_schema), schema
    )
