"""Tests for lattice tokenization and the best-path scan, verified against the SentencePiece library."""

import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import make_edge_case_rows, random_words
from tidyward.llm import queries
from tidyward.llm.arrays import RaggedArray
from tidyward.llm.piece_coding import SentencePieceCodec, find_best_states
from tidyward.llm.piece_lattice import Lattice

FRAGMENTS = [*" \n=-aé語▁🙂\U0010ffff", "the", "tion", "    ", "====", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def lattice():
    return Lattice(Path(queries.vocabulary_path(queries.PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def coder(spark):
    return SentencePieceCodec(spark, queries.vocabulary_path(queries.PIECE_MODEL))


@pytest.mark.parametrize("length", range(1, 8))
def test_find_best_states_returns_highest_scoring_path(length):
    rng = np.random.default_rng(length)
    sizes = rng.integers(1, 4, length + 1)
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
    paths = product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[i, j] for matrix, i, j in zip(matrices, path, path[1:])
        ),
    )
    assert find_best_states(matrices) == list(best_path)


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece(lattice, texts):
    ids = lattice.encode(
        lattice.normalize(RaggedArray.of_bytes([text.encode() for text in texts]))
    )
    assert ids.to_lists().to_pylist() == lattice.processor.encode(texts)


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 400) | st.integers(0, 31_999)))
def test_decode_matches_sentencepiece(lattice, ids):
    (text,) = lattice.decode(
        RaggedArray(np.array(ids, np.int32), np.array([0, len(ids)]))
    )
    assert text.decode() == lattice.processor.decode(ids)


@pytest.mark.parametrize("chunk_size", [1, 37, 5_000])
def test_token_ids_are_independent_of_chunk_size(documents, coder, lattice, chunk_size):
    mixed_text = "".join(random.Random(1).choices(FRAGMENTS, k=3_000))
    long_texts = [
        "".join(random_words(1, 1_500)),
        "a" * 5_001,
        " " * 333 + "x",
        "=" * 1_001,
        mixed_text,
    ]
    rows = [
        *enumerate(long_texts),
        *((i, text and text[: 400 * chunk_size]) for i, text in make_edge_case_rows()),
    ]
    expected = Counter(
        (i, tuple(lattice.processor.encode(text or "")), "▁" not in (text or ""))
        for i, text in rows
    )
    encoded = coder.encode(documents(rows), chunk_size).collect()
    assert (
        Counter((row.doc_id, tuple(row.ids), row.round_trip) for row in encoded)
        == expected
    )


def test_round_trip_restores_documents(spark, small_dir, coder):
    docs = queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    decoded_df = coder.decode(queries.sentencepiece_coding(spark, small_dir)).filter(
        "round_trip"
    )
    assert sorted(decoded_df.select("doc_id", "text").collect()) == sorted(
        docs.collect()
    )


def test_decode_returns_null_for_invalid_ids(table, coder):
    encoded_df = table(
        "ids array<bigint>, text int",
        [(None, 0), ([], 0), ([5, None], 0), ([-1], 0), ([32_000], 0)],
    )
    assert [row.text for row in coder.decode(encoded_df).collect()] == [
        None,
        "",
        None,
        None,
        None,
    ]


def test_empty_input(documents, coder):
    assert coder.decode(coder.encode(documents([]))).collect() == []
