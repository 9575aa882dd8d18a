"""Tests for best-fit packing: planning from length counts and assigning document chunks to sequences."""

import struct
import zlib
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import make_edge_case_rows, random_text
from tidyward.llm.packing import assemble_sequences, pack_documents, plan_best_fit


def brute_force_best_fit(lengths, capacity) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_brute_force_best_fit(counts):
    loads, ranks = Counter(), Counter()
    for slots in plan_best_fit(counts, 24):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] = slots.end_rank
        for position in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(position, slots.per_sequence)
            assert (
                loads[slots.first_sequence + sequence_index]
                == slots.first_offset + slot_index * slots.length
            )
            loads[slots.first_sequence + sequence_index] += slots.length
    assert ranks == Counter(counts)
    assert sorted(loads.values()) == brute_force_best_fit(
        Counter(counts).elements(), 24
    )


def test_plan_size_is_bounded_for_large_chunk_counts():
    assert (
        len(
            plan_best_fit(
                {length: 10**12 // length + length**3 for length in range(1, 1025)},
                1024,
            )
        )
        < 10_000
    )


def test_packs_every_token_exactly_once_without_gaps(
    documents, vocabulary, encode, as_if_large
):
    rows = (
        [(i, random_text(i, i % 40)) for i in range(120)]
        + [(200 + n, " word" * n) for n in (63, 64, 127)]
        + make_edge_case_rows()
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(text), 2]
        for chunk, end in enumerate(reversed(range(len(ids), 0, -64))):
            tokens = ids[max(end - 64, 0) : end]
            expected[
                doc_id,
                chunk,
                end - len(tokens),
                len(tokens),
                zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)),
            ] += 1
    packed_df = pack_documents(documents(rows), vocabulary, 64, 2)
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(chunk[:5] for chunk in chunks) == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert sorted(len(row.ids) for row in sequences.values()) == brute_force_best_fit(
        [c.length for c in chunks], 64
    )
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[chunk.offset : chunk.offset + chunk.length]
            == chunk.ids
        )


def test_empty_input(documents, vocabulary):
    assert pack_documents(documents([]), vocabulary, 64, 2).collect() == []
