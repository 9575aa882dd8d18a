"""Tests for exact document deduplication."""

import hashlib
from collections import Counter

import pytest

from tests.llm.texts import make_edge_case_rows
from tidyward.llm import exact_dedup
from tidyward.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

ROWS = [
    (3, "Año"),
    (1, "aÑo"),
    (2, "año"),
    (None, "año"),
    (5, None),
    (4, ""),
    (7, "x"),
    (7, "x"),
    (None, "alone"),
]


def count_decisions(df) -> Counter:
    return Counter(tuple(row) for row in df.drop("text_sha256").collect())


def test_keeps_smallest_id_and_one_copy_of_identical_rows(documents):
    assert count_decisions(find_exact_duplicates(documents(ROWS))) == Counter(
        [
            (3, 3, 1, True),
            (1, 1, 1, True),
            (2, 2, 2, True),
            (None, 2, 2, False),
            (5, 4, 2, False),
            (4, 4, 2, True),
        ]
        + [(7, 7, 2, True), (7, 7, 2, False), (None, None, 1, True)]
    )


def test_ignore_case_applies_only_to_ascii(documents):
    result = find_exact_duplicates(
        documents(ROWS[:4]), keep="largest", ignore_case=True
    )
    assert count_decisions(result) == Counter(
        [(3, 3, 3, True), (1, 1, 1, True), (2, 3, 3, False), (None, 3, 3, False)]
    )
    assert (
        result.filter("doc_id = 3").first().text_sha256
        == hashlib.sha256("año".encode()).hexdigest()
    )


def test_handles_hash_collisions_and_skewed_keys(documents, monkeypatch, all_keys_hot):
    monkeypatch.setattr(exact_dedup, "HASH_DIGITS", 1)
    rows = [
        (i, "hot" if i % 3 == 0 else f"text {i % 70}") for i in range(200)
    ] + make_edge_case_rows()[:10]
    groups = {
        i: [j for j, other_text in rows if (other_text or "") == (text or "")]
        for i, text in rows
    }
    expected = Counter(
        (i, min(group), len(group), i == min(group)) for i, group in groups.items()
    )
    assert count_decisions(find_exact_duplicates(documents(rows))) == expected


def test_drop_exact_duplicates_preserves_all_columns(documents):
    expected_rows = [
        (3, "Año"),
        (1, "aÑo"),
        (2, "año"),
        (4, ""),
        (7, "x"),
        (None, "alone"),
    ]
    assert Counter(drop_exact_duplicates(documents(ROWS)).collect()) == Counter(
        documents(expected_rows).collect()
    )


def test_empty_input(documents):
    assert find_exact_duplicates(documents([])).collect() == []


def test_rejects_invalid_keep_option(documents):
    with pytest.raises(ValueError, match="newest"):
        find_exact_duplicates(documents([]), keep="newest")
