"""Tests for batch tokenization over distinct words and the token length histogram."""

import math
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, make_edge_case_rows
from tidyward.llm import queries, token_counts
from tidyward.llm.arrays import RaggedArray
from tidyward.llm.token_counts import LengthHistogram, count_tokens
from tidyward.llm.tokenizer import BatchTokenizer

FRAGMENTS = [*" \n\t\r.,!'sé1\u00a0\u0085\u2003\x1c語", "the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return BatchTokenizer(Path(vocabulary).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encode, texts):
    ids = tokenizer.encode(RaggedArray.of_bytes([text.encode() for text in texts]))
    assert ids.to_lists().to_pylist() == list(map(encode, texts))


def test_invalid_utf8_bytes_become_replacement_characters(tokenizer, encode):
    # The input is intentionally invalid UTF-8.
    assert tokenizer.encode(
        RaggedArray.of_bytes([b"one \xff two"])
    ).values.tolist() == encode("one \ufffd two")


def test_other_vocabulary_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(queries.vocabulary_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    texts = EDGE_CASE_TEXTS[1:]
    ids = BatchTokenizer(tokenizer_json).encode(
        RaggedArray.of_bytes([text.encode() for text in texts])
    )
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert ids.to_lists().to_pylist() == [encoding.ids for encoding in expected]


def test_histogram_statistics_match_brute_force(
    documents, vocabulary, encode, monkeypatch
):
    monkeypatch.setattr(token_counts, "LENGTHS_PER_BLOCK", 16)
    rows = [(i, " word" * (i * i % 90)) for i in range(85)] + make_edge_case_rows()
    lengths = sorted(len(encode(text)) for _, text in rows)
    histogram = LengthHistogram.of(count_tokens(documents(rows), vocabulary))
    assert (histogram.total_docs, histogram.total_tokens) == (100, sum(lengths))
    assert histogram.quantiles([0, 0.07, 0.5, 0.99, 1]) == [
        lengths[rank] for rank in (0, 6, 49, 98, 99)
    ]

    def sum_truncated_lengths(limit):
        return sum(min(length, limit) for length in lengths)

    limits = [0, 1, 17, 64, 1024, 10**9]
    assert histogram.truncated_totals(limits) == list(
        map(sum_truncated_lengths, limits)
    )
    report = histogram.report().collect()
    assert sorted(row.n_tokens for row in report) == sorted(set(lengths))
    for row in report:
        assert (row.n_docs, row.truncated_tokens) == (
            lengths.count(row.n_tokens),
            sum_truncated_lengths(row.n_tokens),
        )
        assert math.isclose(
            row.quantile, sum(length <= row.n_tokens for length in lengths) / 100
        )


def test_empty_input(documents, vocabulary):
    histogram = LengthHistogram.of(count_tokens(documents([]), vocabulary))
    assert histogram.report().collect() == []
    assert (histogram.quantiles([0.5]), histogram.truncated_totals([8])) == (
        [None],
        [0],
    )
