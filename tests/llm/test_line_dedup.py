"""Tests for line-level deduplication, which keeps the first occurrence of each line sequence."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tidyward.llm.documents import edit_texts
from tidyward.llm.line_dedup import remove_repeated_lines
from tidyward.sources import scratch


def brute_force_line_dedup(rows, width):
    seen, deduped = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_number, line.strip(" \t\r"))
            for line_number, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start, end in combinations(range(len(non_blank) + 1), 2):
            line_numbers, run = zip(*non_blank[start:end])
            if len(run) >= width and run in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        deduped.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                sorted(removed),
            )
        )
    return deduped


def collect_deduplicated_texts(df, **options) -> Counter:
    return Counter(
        (row.doc_id, row.text) for row in remove_repeated_lines(df, **options).collect()
    )


@pytest.mark.parametrize("width", [1, 2, 3, 5])
def test_matches_brute_force_on_low_cardinality_lines(documents, all_keys_hot, width):
    rng = random.Random(width)
    line_pool = ["a", "b", " b\r", "c", "d", "é", "", " "]
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randint(0, 25)))) for i in range(80)
    ]
    result = remove_repeated_lines(documents(rows), width).select(
        "doc_id", "text", "removed_lines"
    )
    assert sorted(map(tuple, result.collect())) == brute_force_line_dedup(rows, width)


def test_detects_duplicate_sequence_whose_lines_first_appear_separately(documents):
    rows = [
        (1, "a\nx\nb\ny\nc"),
        (2, "a\nb\nc"),
        (3, "new\n\na\n\nb\nc\n\nend"),
        (4, "a\nb\nother"),
    ]
    assert collect_deduplicated_texts(documents(rows), min_lines=3) == Counter(
        [*rows[:2], (3, "new\n\n\nend"), rows[3]]
    )
    assert collect_deduplicated_texts(documents(rows)) == Counter(
        [rows[0], (2, ""), (3, "new\n\n\nend"), (4, "other")]
    )


@pytest.mark.parametrize(
    "text",
    ["a", random_text(1, 300), "a\nb", "a\n\n \nb"],
    ids=["short", "long", "two", "spaced"],
)
def test_removes_standalone_and_embedded_duplicates_of_one_or_two_lines(
    documents, text
):
    rows = [(1, text), (2, text), (3, f"before\n{text}\nafter")]
    assert collect_deduplicated_texts(documents(rows)) == Counter(
        [rows[0], (2, ""), (3, "before\nafter")]
    )


def test_keeps_only_first_occurrence_of_frequent_line(documents, all_keys_hot):
    rows = [(i, f"Menu\nown {i}\n Menu\r") for i in range(30)]
    assert collect_deduplicated_texts(documents(rows)) == Counter(
        [(0, "Menu\nown 0"), *((i, f"own {i}") for i in range(1, 30))]
    )


def test_handles_edge_case_rows(documents):
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a\nb\nc"),
        (20, "x\ny\nz"),
        (20, "x\ny\nz"),
    ]
    assert collect_deduplicated_texts(
        documents([*unchanged, (30, "a\nb\nc")])
    ) == Counter([*unchanged, (30, "")])


def test_deduplicates_within_long_document(documents):
    half = "\n".join(f"line {i}" for i in range(40_000))
    docs = documents([(1, f"{half}\n{half}"), (2, "same\n" * 5_000)])
    assert (
        sorted(edit_texts(docs, remove_repeated_lines).collect())
        == documents([(1, half), (2, "same\n")]).collect()
    )


def test_preserves_other_columns_and_uses_no_python_workers(documents, monkeypatch):
    stored_dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, path: stored_dfs.append(df) or original_store(df, path),
    )
    docs = documents([(1, "a")])
    result = remove_repeated_lines(docs)
    assert result.drop("removed_lines").collect() == docs.collect()
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*stored_dfs, result]
    )
    assert not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_uses_shuffled_hash_join_without_broadcast_or_sort(documents):
    result = remove_repeated_lines(documents([(1, "a\nb\nc"), (2, "a\nb\nc")]))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan and "Sort" not in plan


def test_empty_input(documents):
    assert not collect_deduplicated_texts(documents([]))
