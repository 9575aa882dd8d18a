"""Tests for duplicate key detection in groups streamed in batches."""

import pickle
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidyward.llm.repeats import DuplicateKeyDetector
from tidyward.llm.workers import stream_groups


@pytest.mark.parametrize("key_type", ["i8", "S8"])
@settings(deadline=None)
@given(
    parts=st.lists(
        st.lists(st.integers(-3, 40) | st.sampled_from([2**8, 2**56, 32 * 2**56]))
    )
)
def test_reports_each_item_with_duplicate_key_once(key_type, parts):
    detector, keys, duplicates = DuplicateKeyDetector(key_type), [], []
    for part in parts:
        items = pa.array(np.arange(len(part)) + len(keys))
        duplicates += detector.add(
            np.array(part, np.int64).view(key_type), items
        ).to_pylist()
        keys += part
    counts = Counter(keys)
    assert sorted(duplicates) == [
        item for item, key in enumerate(keys) if counts[key] > 1
    ]


def test_state_size_is_bounded_for_hot_key():
    detector = DuplicateKeyDetector(np.int64)
    items = pa.array(np.arange(10_000))
    assert (
        sum(len(detector.add(np.full(len(items), 7), items)) for _ in range(100))
        == 1_000_000
    )
    assert len(pickle.dumps(detector)) < 1_000


def test_streams_all_rows_of_large_group_in_small_batches(spark, tiny_parts):
    def summarize_batches(batches):
        sizes = [len(batch) for batch in batches]
        yield {"n_rows": [sum(sizes)], "largest": [max(sizes)]}

    df = spark.range(3_000).selectExpr("least(id, 2) AS key", "id")
    groups = sorted(
        stream_groups(
            df, "key", summarize_batches, "n_rows bigint, largest bigint"
        ).collect()
    )
    assert [group.n_rows for group in groups] == [1, 1, 2_998]
    assert groups[-1].largest < 10
