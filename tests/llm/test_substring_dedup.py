"""Tests for suffix array construction and byte-level substring deduplication."""

import hashlib
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import make_edge_case_rows, random_text
from tidyward.llm import queries, substring_dedup
from tidyward.llm.documents import edit_texts
from tidyward.llm.substring_dedup import mark_repeated_spans, remove_repeated_spans
from tidyward.llm.suffix_array import build_lcp_array, build_suffix_array


def brute_force_spans(rows, width) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    doc_spans = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"x" * width
        doc_spans.append(
            (
                doc_id,
                tuple(match.span() for match in re.finditer(b"x+", duplicate_mask)),
            )
        )
    return doc_spans


def assert_spans(df, rows, width):
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)))
        for row in mark_repeated_spans(df, width).collect()
    )
    assert actual == Counter(brute_force_spans(rows, width))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"\xff", b"ab" * 9, b"\x00" * 11]), min_size=1
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert (suffix_array := build_suffix_array(data)).tolist() == expected
    lcp_lengths = [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in zip(expected, expected[1:])
    ]
    assert build_lcp_array(data, suffix_array).tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize(
    ("width", "letters"),
    [(2, string.ascii_letters + "ñ"), (13, "ab"), (40, "a" * 9 + "b")],
)
def test_matches_brute_force_with_anchors_across_shards(
    documents, monkeypatch, all_keys_hot, width, letters
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 15 * width)
    rng = random.Random(width)
    rows = [
        (i, "".join(rng.choices(letters, k=rng.randint(0, 8 * width))))
        for i in range(60)
    ]
    assert_spans(documents(rows), rows, width)


def test_matches_brute_force_when_range_is_merged_in_batches(
    documents, monkeypatch, tiny_parts
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 60)
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices("ab", k=40)) if i % 3 else "a passage that many share")
        for i in range(90)
    ]
    rows += [(100, "a row that comes again and again")] * 40
    assert_spans(documents(rows), rows, 12)


def test_handles_edge_cases_periodic_texts_and_min_length_boundary(documents):
    shared = random_text(1, 100).encode("ascii", "ignore").decode()
    short = random_text(2, 100).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{shared[:200]}>"),
        (2, f"[{shared[:200]}]"),
        (3, f"<{short[:199]}>"),
        (4, f"[{short[:199]}]"),
    ]
    rows += [
        (5, "z" * 201),
        (6, "y" * 200),
        (7, "abc" * 40_000),
        (8, short[200:300]),
        (9, short[300:400]),
    ]
    rows += [
        (10, short[200:400]),
        (11, random_text(3, 25) * 3),
        *[(None, random_text(4, 50))] * 9,
        *make_edge_case_rows(),
    ]
    assert_spans(documents(rows), rows, 200)


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(documents):
    docs = documents([(1, "aé12345éb"), (2, "cĩ12345èd"), (3, None), (4, "kept")])
    expected = documents([(1, "ab"), (2, "cd"), (3, None), (4, "kept")]).drop("spans")
    assert (
        sorted(remove_repeated_spans(docs, 5).drop("spans").collect())
        == expected.collect()
    )


def test_filter_on_edited_text_does_not_reevaluate_udf(documents):
    edited_df = edit_texts(documents([(1, "a")]), remove_repeated_spans)
    assert (
        edited_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_query_reports_removal_stats_and_remaining_text_hash(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for (doc_id, text), (_, spans) in zip(rows, brute_force_spans(rows, 200)):
        deduped = bytearray(raw := text.encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        expected.append(
            (
                doc_id,
                len(raw),
                len(raw) - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert sorted(queries.suffix_array_dedup(spark, small_dir).collect()) == sorted(
        expected
    )


def test_empty_input(documents):
    assert remove_repeated_spans(documents([])).collect() == []
