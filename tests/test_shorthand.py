"""Tests that dictionary encoding round-trips all labels, whether or not they are assigned a code."""

import pytest

from tidyward.operators.shorthand import MAX_CODE, MAX_COLUMNS, DictionaryCodec

# Synthetic edge-case labels.
EDGE_CASE_STRINGS = ["Niño", "niño", "", " ", 'a "b", \\c\n', "\x00", "null", "😀"]


@pytest.fixture
def whole_sample(as_if_large, monkeypatch):
    monkeypatch.setattr("tidyward.operators.shorthand.SAMPLE_FRACTION", 1.0)


def test_codec_skips_nulls_and_long_strings_and_round_trips_all_values(
    table, whole_sample
):
    df = table(
        "n int, `a.b` string", enumerate([*EDGE_CASE_STRINGS, None, "x" * 12_000] * 2)
    )
    codec = DictionaryCodec.fit(df, ["n", "a.b", "absent"], "_codes")
    encoded_df = codec.shorten(df)
    assert codec.texts == {"a.b": sorted(EDGE_CASE_STRINGS)}
    assert {row["a.b"] for row in encoded_df.collect()} == {None, "x" * 12_000}
    assert codec.restore(encoded_df).collect() == df.collect()


def test_values_and_columns_beyond_codec_limits_pass_through_unencoded(
    table, whole_sample
):
    columns = [f"c{index}" for index in range(MAX_COLUMNS + 1)]
    values = [*range(MAX_CODE + 5), MAX_CODE + 4]
    df = table(
        ", ".join(f"{col} string" for col in columns),
        [[f"{col}-{i:03}" for col in columns] for i in values],
    )
    codec = DictionaryCodec.fit(df, columns, "_codes")
    assert list(map(len, codec.texts.values())) == [MAX_CODE] * MAX_COLUMNS
    assert codec.texts["c0"][0] == f"c0-{MAX_CODE + 4}"
    assert codec.restore(codec.shorten(df)).collect() == df.collect()


def test_codec_is_noop_for_small_tables(table):
    df = table("label string", [("a",)])
    codec = DictionaryCodec.fit(df, ["label"], "_codes")
    assert codec.shorten(df) is df and codec.restore(df) is df
