"""Profile duplicate rows, duplicate ids and orphan foreign keys. ``keys`` maps each table to its primary key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tidyward.functions.names import as_column, quoted
from tidyward.functions.numbers import or_zero, percent, whole_number
from tidyward.operators.columns import data_columns, union_all
from tidyward.operators.dedup import drop_null_keys
from tidyward.operators.joins import find_duplicate_keys
from tidyward.operators.ordering import collect_ordered, top_per_group
from tidyward.operators.sketches import heavy_hitters
from tidyward.operators.skew import spread_join
from tidyward.profiling.cells import Cells, ColumnRef, weighted_count_if
from tidyward.profiling.structure import cells_of_row, table_profile
from tidyward.sources.scratch import create_inline_df

DUPLICATE_ID_EXAMPLES = 10
DUPLICATE_ROW_EXAMPLES = 6
ORPHAN_EXAMPLES = 8
HOT_KEY_SHARE = 0.01


def surplus_figures(cells: Cells) -> list[Column]:
    """Count non-null duplicates beyond the first occurrence. Expects one row per distinct string."""
    return [
        (weighted_count_if(isnotnull("text")) - count("text")).alias("duplicate_ids")
    ]


def duplicate_profile(cells: Cells, keys: Mapping[str, str]) -> DataFrame:
    """Report counts and percentages of duplicate rows and non-null ids per table, excluding first occurrences."""
    per_column = cells.only(keys.items()).figures(surplus_figures, distinct=True)
    duplicate_id_counts = cells.named(per_column).withColumnRenamed(
        "column_name", "id_column"
    )
    return (
        table_profile(cells.tables, cells.order)
        .join(broadcast(duplicate_id_counts), "table_name")
        .select(
            "table_name",
            "id_column",
            "n_rows",
            col("n_duplicates").alias("duplicate_rows"),
            "duplicate_ids",
        )
        .withColumns(
            {
                f"pct_{name}": percent(name, "n_rows")
                for name in ("duplicate_rows", "duplicate_ids")
            }
        )
    )


def duplicate_key_rows(
    cells: Cells,
    keys: Mapping[str, str],
    n_ids: int = DUPLICATE_ID_EXAMPLES,
    n_rows: int = DUPLICATE_ROW_EXAMPLES,
) -> DataFrame:
    """Return first rows of each table's earliest duplicate ids (kind ``key``) and its earliest such rows (``row``).

    The first k rows with a duplicate id can only contain the first k duplicate ids, so only those ids are
    broadcast for the join, and each table is read no further than the first occurrence of the k-th id.
    """
    order_col = cells.order
    limit = max(n_ids, n_rows)
    id_cells = cells.only(keys.items())
    duplicate_ids = top_per_group(
        id_cells.first_cells().filter("n > 1 AND text IS NOT NULL"),
        ["series"],
        ["first"],
        limit,
    )
    collected_ids = duplicate_ids.collect()
    tables = id_cells.up_to(
        {row.series: row["first"] for row in collected_ids if row.position == limit}
    ).tables
    rows = union_all(
        drop_null_keys(df, keys[table]).select(
            lit(table).alias("table_name"),
            quoted(order_col),
            as_column(keys[table]).cast("string").alias("id_text"),
            cells_of_row(df, order_col).alias("cells"),
        )
        for table, df in tables.items()
    )
    earliest_ids = cells.named(
        create_inline_df(cells.spark, collected_ids, duplicate_ids.schema)
    )
    earliest_ids = earliest_ids.selectExpr(
        "table_name", "text AS id_text", "n AS n_rows", "first"
    )
    kinds = when(as_column(order_col) == col("first"), lit(["key", "row"])).otherwise(
        lit(["row"])
    )
    candidates = rows.join(
        broadcast(earliest_ids), ["table_name", "id_text"]
    ).withColumn("kind", explode(kinds))
    return (
        top_per_group(candidates, ["table_name", "kind"], [order_col], limit)
        .filter(col("position") <= when(col("kind") == "key", n_ids).otherwise(n_rows))
        .select(
            "table_name",
            "kind",
            "position",
            quoted(order_col),
            "id_text",
            "n_rows",
            "cells",
        )
    )


def duplicate_key_conflicts(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str], order_col: str
) -> DataFrame:
    """Count, per column, duplicate ids with conflicting values and those that lose a value if the first row is kept."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        key = keys[table]
        is_first = as_column(order_col) == col("_first")
        value_columns = [name for name in data_columns(df, order_col) if name != key]

        def flag_issues(name: str) -> Column:
            first_is_null = bool_or(is_first & isnull(name))
            return array(
                F.min(name) != F.max(name), first_is_null & isnotnull(F.max(name))
            )

        def count_issues(index: int, name: str) -> Column:
            n_conflicts, n_lost_values = (
                count_if(get(get("findings", index), i)) for i in (0, 1)
            )
            return struct(lit(table), lit(name), count("*"), n_conflicts, n_lost_values)

        return (
            spread_join(
                df,
                find_duplicate_keys(df, key, order_col, "_first"),
                key,
                "inner",
                spread_by=order_col,
            )
            .groupBy(quoted(key))
            .agg(
                array(*(flag_issues(quoted(name)) for name in value_columns)).alias(
                    "findings"
                )
            )
            .agg(
                array(
                    *(
                        count_issues(index, name)
                        for index, name in enumerate(value_columns)
                    )
                ).alias("columns")
            )
        )

    return union_all(profile_table(table, df) for table, df in tables.items()).select(
        inline("columns").alias(
            "table_name", "column_name", "n_groups", "n_conflicts", "n_lost_values"
        )
    )


def orphan_report(
    cells: Cells,
    parents: Mapping[ColumnRef, ColumnRef],
    n_examples: int = ORPHAN_EXAMPLES,
) -> DataFrame:
    """Count parseable ids and orphan rows for each foreign key in ``parents``, and list the smallest orphan ids.

    Child and parent ids are matched in one aggregation instead of a join, so hot keys are reduced before the shuffle.
    """
    series_by_column = {ref: series for series, ref in cells.columns.items()}

    def tag_keys(child: ColumnRef, column: ColumnRef, is_parent: bool) -> DataFrame:
        weight = lit(0) if is_parent else col("n")
        tags = {
            "series": lit(series_by_column[child]),
            "n": weight,
            "is_parent": lit(is_parent),
        }
        return cells.only([column]).weighted().withColumns(tags)

    tagged = union_all(
        tag_keys(child, child, False).union(tag_keys(child, parent, True))
        for child, parent in parents.items()
    )
    ids = tagged.groupBy("series", whole_number("text").alias("id")).agg(
        F.sum("n").alias("n"), bool_or("is_parent").alias("has_parent")
    )
    n_orphan_rows = when(isnotnull("id") & ~col("has_parent"), col("n"))
    totals = ids.groupBy("series").agg(
        weighted_count_if(isnotnull("id")).alias("n_valid"),
        or_zero(F.sum(n_orphan_rows)).alias("n_orphans"),
    )
    smallest_orphan_ids = top_per_group(
        ids.filter(n_orphan_rows > 0), ["series"], ["id"], n_examples
    )
    examples = smallest_orphan_ids.groupBy("series").agg(
        collect_ordered("id").alias("examples")
    )
    report = totals.join(broadcast(examples), "series", "left").select(
        "series",
        "n_valid",
        "n_orphans",
        percent("n_orphans", greatest("n_valid", lit(1))).alias("pct_orphans"),
        coalesce("examples", array()).alias("examples"),
    )
    return cells.named(report)


def hot_key_profile(cells: Cells, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Return the integer ids with at least ``min_share`` of each column's parseable ids, with estimated row counts."""
    ids = cells.rows().select("series", whole_number("text").alias("item"))
    return cells.named(heavy_hitters(ids, min_share)).withColumnRenamed(
        "item", "id_value"
    )
