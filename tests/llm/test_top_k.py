"""Compare histogram-based top-k selection with a full sort of the scores."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tidyward.llm import top_k as search
from tidyward.llm.top_k import SCORE_LIMIT, quantize, top_k

SCHEMA = "vec_id bigint, vector array<bigint>, slot string, score string"


def usable(rows) -> list[tuple]:
    return [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector, *(vector or ()))
    ]


def brute_force_top_k(queries, candidates, k) -> Counter:
    results = Counter()
    for query_id, query in usable(queries):
        dot_products = (
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in usable(candidates)
            if i != query_id
        )
        top_matches = sorted(
            (-max(-SCORE_LIMIT, min(score, SCORE_LIMIT)), i)
            for score, i in dot_products
        )[:k]
        results.update(
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_matches, 1)
        )
    return results


def assert_top_k(table, queries, candidates, k):
    dfs = (
        table(SCHEMA, [(*row, "slot", "score") for row in rows])
        for rows in (queries, candidates)
    )
    assert Counter(map(tuple, top_k(*dfs, k).collect())) == brute_force_top_k(
        queries, candidates, k
    )


@pytest.mark.parametrize("size", [1, 3_000])
def test_matches_brute_force_across_blocks_with_ties(
    table, monkeypatch, as_if_large, size
):
    monkeypatch.setattr(search, "MAX_BLOCK_ROWS", 40)
    rng = random.Random(size)
    rows = [
        (i, [size] * 4 if i % 3 == 0 else [rng.randint(-size, size) for _ in range(4)])
        for i in range(300)
    ]
    assert_top_k(table, rows[::4], rows, 7)


def test_handles_edge_case_rows_large_scores_and_fewer_than_k_candidates(table):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, None),
        (3, [1, None]),
        (None, [9, 9]),
        (4, []),
        (5, [-1, 0, 7]),
    ]
    rows += [(6, [2**55 + 1, 1]), (7, [-(2**63), 3]), (8, [2**40, 0])]
    assert_top_k(table, rows, rows, 20)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(table):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    result = table("v array<float>", zip(vectors)).select(quantize(col("v"), 256))
    assert [row[0] for row in result.collect()] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_empty_input_or_self_match_returns_no_rows(table, queries, candidates):
    assert_top_k(table, queries, candidates, 5)
