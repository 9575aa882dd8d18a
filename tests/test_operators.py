"""Tests for deduplication, ordering, feature, summary and validation operators on handwritten data."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, desc

from tests.compare import assert_rows
from tidyward.functions.text import label
from tidyward.operators import casting, columns, dedup, features, spellings, summaries
from tidyward.operators.features import (
    LabelEncoding,
    OneHotEncoding,
    StandardScalerModel,
)
from tidyward.operators.ordering import with_row_number
from tidyward.plans import transform
from tidyward.plans.analysis import COST_PIVOT_TABLE, write_cost_pivot
from tidyward.plans.warehouse import Warehouse


def test_dedup_uses_order_column_and_exact_string_keys(table):
    df = table(
        "fila int, id string, v string",
        [(9, "1", "late"), (2, "1", None), (5, "1.0", "other"), (1, "x", "")],
    )
    assert_rows(
        dedup.keep_first_per_key(df, ["id"], "fila"),
        [(2, "1", None), (5, "1.0", "other"), (1, "x", "")],
    )
    assert_rows(
        dedup.keep_last_per_key(df, ["id"], "fila"),
        [(9, "1", "late"), (5, "1.0", "other"), (1, "x", "")],
    )
    assert_rows(
        dedup.keep_first_per_numeric_key(df, "id", "fila"), [(1, 2, None, 3, 2)]
    )


def test_dedup_treats_nulls_as_equal_but_distinct_from_empty_strings(table):
    df = table("fila int, v string", [(3, None), (1, None), (2, "")])
    assert_rows(dedup.deduplicate_rows(df, "fila"), [(1, None, 2), (2, "", 1)])


def test_count_duplicates_distinguishes_null_positions_and_column_boundaries(table):
    rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        (None, None),
    ]
    counts_df = dedup.count_duplicates(
        table("a string, b string", rows), ["a", "b"], {}
    )
    assert_rows(counts_df, [(1,)] * 6 + [(2,)])


def test_column_operators_handle_special_names_and_skip_missing_columns(table):
    df = table("`a.b` string, `c``d` string", [(" x-y ", "$5"), (None, None)])
    cleaned_df = (
        df.transform(columns.normalize_labels, ["a.b", "absent"])
        .transform(columns.parse_amounts, ["c`d"])
        .transform(columns.fill_constants, {"a.b": "none", "absent": "none"})
        .transform(columns.split_range, "absent", "low", "high")
        .transform(columns.split_quantity_unit, "absent", "quantity", "unit")
        .transform(columns.strip_control_chars)
    )
    assert_rows(cleaned_df, [("X-Y", 5.0), ("none", None)])
    assert_rows(
        columns.complete_cases(cleaned_df, ["c`d"], keep=["a.b"]), [("X-Y", 5.0)]
    )


def test_rewrite_spellings_handles_values_missing_from_lookup_table(
    table, as_if_large, monkeypatch
):
    monkeypatch.setattr(spellings, "MAX_SPELLINGS", 2)
    texts = [" often", "OFTEN", "less-often", "long " * 100] * 300 + ["rare", "", None]
    df = table("`a.b` string, c string", zip(texts, reversed(texts)))
    labels = [text and text.strip().title() for text in texts]
    assert_rows(
        spellings.rewrite_spellings(df, ["a.b", "c", "absent"], label, df),
        zip(labels, reversed(labels)),
    )


def test_type_inference_uses_all_values_and_keeps_dates_as_strings(table):
    column_names = ["whole", "decimal", "flag", "day", "mixed", "void"]
    df = table(
        ", ".join(f"{name} string" for name in column_names),
        [
            (" 1", "1", "True", "2024-01-01", "1", None),
            ("-2", "2.0", "FALSE", "2024-01-02", "3d", None),
            [None] * 6,
        ],
    )
    assert list(casting.infer_types(df, column_names).values()) == [
        "bigint",
        "double",
        "boolean",
        *["string"] * 3,
    ]
    typed_df = casting.apply_types(df, column_names).select(
        "whole", "decimal", "flag", "n_misfits"
    )
    assert_rows(
        typed_df, [(1, 1.0, True, 0), (-2, 2.0, False, 0), (None, None, None, 0)]
    )


def test_apply_types_counts_cast_failures(table):
    df = table(
        "x string, day string",
        [("inf", "31/4/2023"), (" 2e1 ", "1/4/2023"), (None, "")],
    )
    typed_df = casting.apply_types(df, ["x", "day"], {"x": "double", "day": "date"})
    assert_rows(
        typed_df, [(None, None, 2), (20.0, date(2023, 4, 1), 0), (None, None, 1)]
    )
    with pytest.raises(ValueError, match="money"):
        casting.apply_types(df, ["x"], {"x": "money"})


def test_row_numbers_are_consecutive_across_partitions(spark, set_option, either_size):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_row_number(
        spark.range(0, 7000, 7).repartition(5), [desc("id")], "place", start=1
    )
    assert_rows(
        numbered_df,
        [(7000 - 7 * row_number, row_number) for row_number in range(1, 1001)],
    )


def test_age_bands_include_lower_bound(table):
    cases = {
        -0.1: "Desconocido",
        0.0: "Pediátrico",
        18.0: "Joven",
        59.9: "Adulto",
        119.9: "Longevo",
    }
    cases |= {120.0: "Desconocido", None: "Desconocido"}
    ages_df = table("edad double", [(age,) for age in cases])
    assert_rows(
        ages_df.withColumn("band", transform.age_band(col("edad"))), cases.items()
    )


def test_scaler_treats_null_as_zero_after_save_and_load(spark, table, tmp_path):
    df = table(
        "v double, flat double, void double",
        [(2.0, 0.1, None), (4.0, 0.1, None), (None, 0.1, None)],
    )
    StandardScalerModel.fit(df, ["v", "flat", "void", "absent"]).save(
        spark, str(tmp_path)
    )
    scaled_df = (
        StandardScalerModel.load(spark, str(tmp_path)).transform(df).drop(*df.columns)
    )
    assert_rows(
        scaled_df, [(0.0, 0.0, None), (1.2247, 0.0, None), (-1.2247, 0.0, None)]
    )


@pytest.mark.parametrize("list_limit", [features.MAX_LISTED_CATEGORIES, 2])
def test_label_encoding_follows_code_point_order(table, monkeypatch, list_limit):
    monkeypatch.setattr(features, "MAX_LISTED_CATEGORIES", list_limit)
    df = table(
        "fila int, v string", list(enumerate(["b", "Z", "Á", None, "b", "unseen"]))
    )
    encoded_df = LabelEncoding.fit(
        df.filter("fila < 5"), ["v", "absent"], "Desconocido"
    ).transform(df, "fila")
    assert_rows(
        encoded_df.select("fila", "v_encoded"), enumerate([2, 1, 3, 0, 2, None])
    )


@pytest.mark.parametrize("n_values, n_flags", [(0, 0), (15, 15), (16, None)])
def test_one_hot_encoding_skips_high_cardinality_columns(table, n_values, n_flags):
    df = table("v string", [(None,), *((f"value {i}",) for i in range(n_values))])
    encoder = OneHotEncoding.fit(df, ["v"])
    assert len(encoder.as_columns(df).columns) == 1 + (n_flags or 0)
    assert encoder.as_arrays(df).first().v_onehot == (
        None if n_flags is None else [False] * n_flags
    )


def test_one_hot_column_names_avoid_case_insensitive_collisions(table):
    df = table("v string", [("a.B",), ("a.b",)])
    encoded_df = OneHotEncoding.fit(df, ["v"]).as_columns(df)
    assert encoded_df.columns == ["v", "v_a.B", "v_a.b_2"]
    assert_rows(encoded_df, [("a.B", True, False), ("a.b", False, True)])


def test_pivot_table_long_and_wide_formats(table):
    rows = [
        ("r2", "b", 1.0),
        ("r2", "b", 4.0),
        ("r1", "a.1", 3.5),
        (None, "c", 9.0),
        ("r3", None, 9.0),
    ]
    df = table("r string, c string, v double", rows)
    pivot = summaries.PivotTable.of_means(df, "r", "c", "v")
    assert_rows(
        pivot.long(),
        [
            ("r1", "a.1", 4.0, 1),
            ("r1", "b", 0.0, 0),
            ("r2", "a.1", 0.0, 0),
            ("r2", "b", 2.0, 2),
        ],
    )
    assert pivot.wide().columns == ["r", "a.1", "b"]
    assert pivot.wide().collect() == [("r1", 4.0, 0.0), ("r2", 0.0, 2.0)]


def test_wide_pivot_is_split_across_datasets_without_data_loss(
    spark, table, set_option, tmp_path, either_size
):
    set_option("spark.sql.pivotMaxValues", 3)
    rows = [("xy"[i % 2], insurer, float(i + 1)) for i, insurer in enumerate("abcde")]
    df = table("especialidad string, prevision string, costo_total double", rows)
    warehouse = Warehouse(spark, str(tmp_path))
    zero_filled_rows = [
        ("yx"[i % 2], insurer, 0.0, 0) for i, insurer in enumerate("abcde")
    ]
    assert_rows(
        write_cost_pivot(df, warehouse), [(*row, 1) for row in rows] + zero_filled_rows
    )
    second_dataset = replace(COST_PIVOT_TABLE, name=f"{COST_PIVOT_TABLE.name}_2")
    assert_rows(
        warehouse.read(COST_PIVOT_TABLE), [("x", 1.0, 0.0, 3.0), ("y", 0.0, 2.0, 0.0)]
    )
    assert_rows(warehouse.read(second_dataset), [("x", 0.0, 5.0), ("y", 4.0, 0.0)])
    write_cost_pivot(df.filter("prevision < 'c'"), warehouse)
    assert warehouse.read(second_dataset).columns == ["especialidad"]


def test_block_means_weights_partial_last_block_equally(table):
    df = table("fila int, v double", [(70, 10.0), (5, 1.0), (9, 3.0)])
    assert_rows(
        summaries.block_means(df, "v", ["fila"], 2),
        [(0, 2, 5, 2.0, 6.0), (1, 1, 70, 10.0, 6.0)],
    )


def test_zscore_is_null_for_constant_column(table):
    assert_rows(
        summaries.zscore_range(table("v double", [(0.1,)] * 50 + [(None,)]), "v"),
        [(50, 0.1, 0.0, None, None)],
    )
