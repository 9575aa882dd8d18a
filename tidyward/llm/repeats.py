"""Detect duplicate keys in a stream, using memory proportional to the number of distinct keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from tidyward.llm.arrays import run_start_mask


def is_repeated(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    is_run_start = run_start_mask(sorted_values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def _sorted_contains(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, keys, "right") > np.searchsorted(
        sorted_values, keys
    )


class DuplicateKeyDetector:
    """Merges batches of keyed items into a sorted array of distinct keys, and reports items with duplicate keys.

    An item is buffered only while its key is unique, so memory per key does not grow with the number of occurrences.
    """

    def __init__(self, key_type: DTypeLike) -> None:
        self._merged = self._lone_keys = np.zeros(0, key_type)
        self._lone_items: pa.Array | None = None

    def add(self, keys: np.ndarray, items: pa.Array) -> pa.Array:
        """Add a batch and return newly detected duplicates from it and earlier batches. No item is returned twice."""
        buffered_items = items[:0] if self._lone_items is None else self._lone_items
        order = np.argsort(keys)
        keys = keys[order]
        is_seen = _sorted_contains(self._merged, keys)
        is_matched = _sorted_contains(keys, self._lone_keys)
        is_unique = ~(is_seen | is_repeated(keys))

        self._merged = np.sort(
            np.concatenate([self._merged, keys[run_start_mask(keys) & ~is_seen]]),
            kind="stable",
        )
        self._lone_keys = np.concatenate(
            [self._lone_keys[~is_matched], keys[is_unique]]
        )
        self._lone_items = pa.concat_arrays(
            [buffered_items.filter(~is_matched), items.take(order[is_unique])]
        )
        return pa.concat_arrays(
            [buffered_items.filter(is_matched), items.take(np.sort(order[~is_unique]))]
        )
