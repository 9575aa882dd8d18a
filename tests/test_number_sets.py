"""Tests for integer bitmaps and the operators that use them to avoid shuffling rows."""

import pytest
from pyspark.sql.functions import col

from tidyward.operators import number_sets
from tidyward.operators.dedup import keep_first_stored_per_key
from tidyward.operators.joins import flag_key_membership
from tidyward.operators.number_sets import is_compact_key

BOUNDARY_VALUES = [
    -(2**63),
    -513,
    -512,
    -65,
    -64,
    -1,
    0,
    31,
    32,
    63,
    64,
    511,
    512,
    2**40,
    2**63 - 1,
]


@pytest.fixture(params=[number_sets.MAX_BLOCKS, 1], ids=["compact", "scattered"])
def either_spread(request, as_if_large, monkeypatch):
    monkeypatch.setattr(number_sets, "MAX_BLOCKS", request.param)


def test_membership_is_exact_at_word_and_block_boundaries(table, either_spread):
    keys = [None, *BOUNDARY_VALUES, *range(-600, 600)]
    df = table("fila bigint, id bigint", list(enumerate(keys)))
    members_df = table(
        "id bigint", [(key,) for key in [None, *BOUNDARY_VALUES, *BOUNDARY_VALUES]]
    )
    actual = sorted(
        flag_key_membership(df, "id", members_df, "known", "fila").collect()
    )
    assert actual == [
        (index, key, key in BOUNDARY_VALUES) for index, key in enumerate(keys)
    ]


def test_dedup_keeps_first_row_per_key(table, either_spread):
    df = table(
        "fila bigint, id string",
        [(900, "a"), (-3, "a"), (63, None), (64, ""), (2**62, "b"), (5, "")],
    )
    assert sorted(keep_first_stored_per_key(df, col("id"), "fila").collect()) == [
        (-3, "a"),
        (5, ""),
        (2**62, "b"),
    ]


@pytest.mark.parametrize("extra", [(1, "a"), (1, "c"), (None, "c")])
def test_dedup_keeps_one_row_per_key_with_duplicate_or_null_order_values(
    table, as_if_large, extra
):
    df = table("fila bigint, id string", [(1, "a"), (2, "b"), (3, "b"), extra])
    actual = keep_first_stored_per_key(df, col("id"), "fila").orderBy("id").collect()
    assert actual == list(dict.fromkeys([(1, "a"), (2, "b"), extra]))


def test_is_compact_key_accepts_distinct_integers(table):
    assert is_compact_key(
        table("fila bigint", [(key,) for key in BOUNDARY_VALUES]), "fila"
    )
