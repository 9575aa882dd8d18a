"""Shared streaming helpers for reading a landing directory and starting checkpointed queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidyward.plans.hospital import FEED_SCHEMA
from tidyward.sources.scratch import temporary_tables

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000


def build_landing_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of its modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str = FEED_SCHEMA,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using ``schema``, which defaults to the visit message schema."""
    return (
        build_landing_reader(spark, files_per_batch).schema(schema).parquet(landing_dir)
    )


def build_foreach_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to ``write_batch``, then deletes its scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``output_dir`` and resumes from that checkpoint on restart.

    With a ``trigger_interval`` such as ``"1 minute"`` it keeps running; otherwise it processes available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
