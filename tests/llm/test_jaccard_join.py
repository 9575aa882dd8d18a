"""Tests for near-duplicate pairs and groups, verified against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.texts import make_edge_case_rows, random_text, random_words
from tidyward.llm import jaccard_join
from tidyward.llm.jaccard_join import (
    drop_near_duplicates,
    hamming_bound,
    find_near_duplicate_groups,
    similar_pairs,
)
from tidyward.llm.shingles import build_shingle_sets
from tidyward.operators.components import connected_components
from tidyward.sources import scratch


def shingles(text, width) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold) -> list[tuple]:
    scored = (
        (i, j, Fraction(len(x & y), len(x | y)))
        for (i, x), (j, y) in combinations(enumerate(sets), 2)
        if x & y
    )
    return [pair for pair in scored if pair[2] >= Fraction(str(threshold))]


def brute_force_groups(rows, width, threshold) -> Counter:
    sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j, _ in find_similar_pairs(sets, threshold):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [doc_id for (doc_id, _), other in zip(rows, labels) if other == label]
        for label in labels
    ]
    min_ids = [
        min((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in member_ids
    ]
    return Counter(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, sets),
            min_ids,
            map(len, member_ids),
        )
    )


def make_near_duplicates(count: int) -> list[tuple]:
    """Generate texts as small edits of earlier ones, so that many pairs score close to any similarity threshold."""
    rng = random.Random(5)
    texts = [random_words(seed, 20 + 25 * seed) for seed in range(4)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 3)] = random_words(
            rng.randrange(9), rng.randint(0, 3)
        )
        texts.append(words)
    rng.shuffle(texts)
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_hamming_bound_never_exceeds_true_distance(x, y):
    assert (
        abs(len(x) - len(y))
        <= hamming_bound(np.array(sorted(x)), np.array(sorted(y)))
        <= len(x ^ y)
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.93)])
def test_groups_match_brute_force(documents, all_keys_hot, width, threshold):
    rows = make_near_duplicates(300)
    result = find_near_duplicate_groups(documents(rows), width, threshold)
    assert Counter(map(tuple, result.collect())) == brute_force_groups(
        rows, width, threshold
    )


def test_finds_shared_shingles_when_bucket_spans_batches(documents, tiny_parts):
    rows = [
        (i, f"{random_text(i % 110, 12)} a passage that every text has")
        for i in range(150)
    ]
    sets = [shingles(text, 5) for _, text in rows]
    counts = Counter(shingle for shingle_set in sets for shingle in shingle_set)
    result = build_shingle_sets(documents(rows), 5).selectExpr(
        "key.doc_id", "size", "size(shared)"
    )
    assert_rows(
        result,
        [
            (i, len(shingle_set), sum(counts[s] > 1 for s in shingle_set))
            for i, shingle_set in enumerate(sets)
        ],
    )


def test_pairs_match_brute_force(documents):
    rows = make_near_duplicates(150)
    sets = [shingles(text, 5) for _, text in rows]
    pairs, members = similar_pairs(documents(rows))
    assert_rows(
        members, [(i, sets.index(shingle_set)) for i, shingle_set in enumerate(sets)]
    )
    canonical_ids = set(map(sets.index, sets))
    assert_rows(
        pairs,
        [
            (i, j, float(score))
            for i, j, score in find_similar_pairs(sets, 0.8)
            if {i, j} <= canonical_ids
        ],
    )


def test_handles_edge_cases_short_texts_and_similarity_at_threshold(documents):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "Two\tWORDS"),
        (4, " two words\n"),
    ]
    rows += [
        (5, "É"),
        (6, "é"),
        (7, "two words more"),
        (8, random_text(-1, 29_000)),
        (9, random_text(-4, 70)),
        *make_edge_case_rows(),
    ]
    assert Counter(
        map(tuple, find_near_duplicate_groups(documents(rows)).collect())
    ) == brute_force_groups(rows, 5, 0.8)


def test_deduplicates_large_group_with_few_comparisons_per_document(
    documents, monkeypatch
):
    pair_counts = []
    original_verified = jaccard_join._JaccardJoin.verified

    def verified_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verified", verified_spy)
    base = random_words(1, 200)
    rows = [
        (i, " ".join([*base[: i % 200], f"edit{i}", *base[i % 200 + 1 :]]))
        for i in range(600)
    ]
    unrelated_rows = [(700, None), (701, ""), (702, "unrelated")]
    deduped_df = drop_near_duplicates(documents([*rows, rows[0], *unrelated_rows]))
    assert (
        sorted(deduped_df.collect()) == documents([rows[0], *unrelated_rows]).collect()
    )
    assert sum(pair_counts) < 5 * len(rows)


def test_shared_template_alone_produces_no_candidate_pairs(documents):
    template = " ".join(f"word{i}" for i in range(170))
    rows = [
        (i, " ".join([template, *(f"own{i}-{j}" for j in range(30))]))
        for i in range(100)
    ]
    join = jaccard_join._JaccardJoin.of(documents(rows), 5, 0.8)
    assert join.ordered.count() == len(rows)
    assert join.cross_meetings(join.ordered.selectExpr("*", "node AS leader")).isEmpty()


def test_small_edge_list_is_not_coalesced_to_one_partition(documents, monkeypatch):
    stored_dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, path: stored_dfs.append(df) or original_store(df, path),
    )
    groups = find_near_duplicate_groups(
        documents([(i, random_text(1, 100 + i)) for i in range(3)])
    )
    assert [row.component_id for row in groups.collect()] == [0, 0, 0]
    assert not any(
        "Repartition 1," in df._jdf.queryExecution().analyzed().toString()
        for df in stored_dfs
    )


def test_two_long_chains_form_two_connected_components(table):
    labels = dict(
        connected_components(
            table("a bigint, b bigint", [(i, i + 2) for i in range(200)])
        ).collect()
    )
    assert len(labels) == 202
    assert (
        len({(node % 2, label) for node, label in labels.items()})
        == len(set(labels.values()))
        == 2
    )


def test_empty_input(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []
