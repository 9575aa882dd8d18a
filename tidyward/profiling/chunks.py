"""Pre-aggregate string counts before a shuffle, with memory usage independent of partition size."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tidyward.functions.names import as_column

CHUNK_BYTES = 16 * 2**20


def count_in_chunks(
    df: DataFrame, text_exprs: Mapping[int, Column], order_col: str
) -> DataFrame:
    """Return partial counts (``series, text, n, first``) per expression and chunk of about ``CHUNK_BYTES``.

    A frequent string is reduced to one row per chunk. A plain ``groupBy`` would hold all strings of a file split in
    memory at once and give no control over the number of tasks in the final aggregation.
    """
    series_ids = list(text_exprs)
    chunk_bytes = CHUNK_BYTES

    def aggregate_chunk(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches)
        for series, name in zip(series_ids, chunk.column_names):
            counts = chunk.group_by(name, use_threads=False).aggregate(
                [([], "count_all"), ("first", "min")]
            )
            columns = [pa.repeat(pa.scalar(series, pa.int32()), len(counts))]
            columns += counts.select([name, "count_all", "first_min"]).columns
            yield from pa.table(
                columns, names=["series", "text", "n", "first"]
            ).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from aggregate_chunk(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from aggregate_chunk(buffer)

    aliased_exprs = (
        expr.alias(f"text_{series}") for series, expr in text_exprs.items()
    )
    text_df = df.select(*aliased_exprs, as_column(order_col).alias("first"))
    return text_df.mapInArrow(
        aggregate_partition,
        f"series int, text string, n bigint, first {text_df.dtypes[-1][1]}",
    )
