"""Join keys to their matching prefixes with a sort-merge range join.

In sorted order, the keys with a given prefix form an interval, and any two such intervals are nested or disjoint. A
single pass over the sorted keys and prefixes, with a stack of open intervals, therefore finds all matches.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, substring, xxhash64

from tidyward.llm.arrays import concat_ranges
from tidyward.llm.workers import Columns, map_batches
from tidyward.session import get_shuffle_partitions

# Range boundaries are chosen from a bounded sample of keys, each truncated to MAX_BOUNDARY_BYTES.
SAMPLES_PER_RANGE = 20
MAX_RANGES = 20_000
MAX_BOUNDARY_BYTES = 256


def _sample_range_boundaries(entries: DataFrame) -> list[bytes]:
    """Sample keys that split the entries into roughly equal ranges. The choice does not affect the join result."""
    n_ranges = min(4 * get_shuffle_partitions(entries.sparkSession), MAX_RANGES)
    n_samples = SAMPLES_PER_RANGE * n_ranges
    downsampled = entries.filter(
        pmod(xxhash64("key"), max(1, entries.count() // n_samples)) == 0
    )
    sample = (
        downsampled.orderBy(xxhash64("key"))
        .select(substring("key", 1, MAX_BOUNDARY_BYTES))
        .take(n_samples)
    )
    return sorted({bytes(row[0]) for row in sample})[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]


def _assign_ranges(
    batches: Iterable[pa.RecordBatch], borders: list[bytes]
) -> Iterator[Columns]:
    """Assign each key to its range, and replicate each prefix to every range that its interval overlaps."""
    for batch in batches:
        keys = batch["key"].to_pylist()
        first_range = np.array([bisect_right(borders, key) for key in keys])
        last_range = first_range.copy()
        for row_idx in np.flatnonzero(np.asarray(batch["is_prefix"])):
            last_range[row_idx] = bisect_right(
                borders, keys[row_idx] + b"\xff" * MAX_BOUNDARY_BYTES
            )
        replicated = batch.take(
            np.repeat(np.arange(len(batch)), last_range - first_range + 1)
        )
        yield dict(zip(replicated.column_names, replicated.columns)) | {
            "range": concat_ranges(first_range, last_range - first_range + 1)
        }


def _match_prefixes(
    batches: Iterable[pa.RecordBatch], longest_only: bool
) -> Iterator[Columns]:
    stack, current_range = [], None
    for batch in batches:
        row_indices, matches = [], []
        columns = (
            batch[name].to_pylist() for name in ("range", "key", "is_prefix", "match")
        )
        for row_idx, (key_range, key, is_prefix, match) in enumerate(zip(*columns)):
            if key_range != current_range:
                stack, current_range = [], key_range
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_prefix:
                stack.append((key, match))
            else:
                matching_prefixes = stack[-1:] if longest_only else stack
                row_indices += [row_idx] * len(matching_prefixes)
                matches += [prefix_match for _, prefix_match in matching_prefixes]
        yield {
            "item": batch["item"].take(pa.array(row_indices, pa.int64())),
            "match": matches,
        }


def prefix_join(
    items: DataFrame, prefixes: DataFrame, longest_only: bool = False
) -> DataFrame:
    """Return ``item, match`` wherever a key in ``items`` starts with a key in ``prefixes``.

    ``items`` has columns ``key, item`` and ``prefixes`` has ``key, match``. Keys must be non-null strings; ``item`` and
    ``match`` can have any type. Ranges follow the key distribution, which avoids skew however many keys one prefix
    matches. Both inputs are scanned three times.
    """
    entries = items.withColumn("is_prefix", lit(False)).unionByName(
        prefixes.withColumn("is_prefix", lit(True)), allowMissingColumns=True
    )
    entries = entries.withColumn("key", col("key").cast("binary"))
    payload_schema = ", ".join(
        f"{name} {entries.schema[name].dataType.simpleString()}"
        for name in ("item", "match")
    )
    assign_ranges = partial(_assign_ranges, borders=_sample_range_boundaries(entries))
    with_ranges = map_batches(
        entries,
        assign_ranges,
        f"range int, key binary, is_prefix boolean, {payload_schema}",
    )
    sorted_entries = with_ranges.repartition("range").sortWithinPartitions(
        "range", "key", desc("is_prefix")
    )
    return map_batches(
        sorted_entries,
        partial(_match_prefixes, longest_only=longest_only),
        payload_schema,
    )
