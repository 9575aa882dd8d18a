"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

from __future__ import annotations

import numpy as np

from tidyward.llm.arrays import run_start_mask

# Two ranks and a position, each this many bits wide, are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_BYTES = 2**POSITION_BITS - 1

_INITIAL_DEPTH = 4


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``data`` in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007). A suffix's rank is the start position of
    its group. Each pass sorts only the groups that still have ties, by the rank of the suffix ``depth`` bytes ahead.
    """
    n = len(data)
    if n > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes, not {n}")
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(_INITIAL_DEPTH, np.int64)]
    )
    keys = sum(
        symbols[i : i + n] << 9 * (_INITIAL_DEPTH - 1 - i)
        for i in range(_INITIAL_DEPTH)
    )
    suffix_array = np.empty(n, np.int32)
    rank = np.zeros(n + 1, np.int32)
    slots = suffixes = np.arange(n, dtype=np.int32)
    depth = _INITIAL_DEPTH
    while len(slots):
        keys = np.sort(keys << POSITION_BITS | suffixes)
        suffixes = (keys & MAX_BYTES).astype(np.int32)
        is_group_start = run_start_mask(keys >> POSITION_BITS)
        groups = np.maximum.accumulate((slots + 1) * is_group_start)
        suffix_array[slots], rank[suffixes] = suffixes, groups
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            groups[unsorted].astype(np.int64) << POSITION_BITS
            | rank[np.minimum(suffixes + depth, n)]
        )
        depth *= 2
    return suffix_array


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for each pair of positions, comparing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    limits = len(data) - np.maximum(left, right)
    lengths = limits.copy()
    matching = np.flatnonzero(limits)
    depth = 0
    while len(matching):
        difference = words[left[matching] + depth] ^ words[right[matching] + depth]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        lengths[matching] = equal_bytes.astype(lengths.dtype) + depth
        depth += 8
        matching = matching[(difference == 0) & (limits[matching] > depth)]
    return np.minimum(lengths, limits)


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length between each suffix in ``suffix_array`` and its predecessor.

    Based on Kasai et al., 2001: in text order, the LCP drops by at most one per position, so the match end never
    decreases. A suffix reuses the previous match end if its predecessor also advanced by one matching byte. Only the
    remaining (irreducible) positions need a byte comparison.
    """
    n = len(data)
    predecessor = np.full(n, n, np.int32)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (predecessor[1:] == predecessor[:-1] + 1) & (
        data[:-1] == data[np.minimum(predecessor[:-1], n - 1)]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(n, np.int32)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array
