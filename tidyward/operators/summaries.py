"""Grouped summaries: ranked means, pivot tables, block means, z-score range and drift between two tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tidyward.functions.names import as_column, deduplicate_names, quoted
from tidyward.functions.numbers import or_zero, round_half_even
from tidyward.operators.group_quantiles import group_quantiles
from tidyward.operators.joins import rollup
from tidyward.operators.ordering import with_row_number, with_position
from tidyward.operators.outliers import population_sd
from tidyward.operators.skew import spread_join
from tidyward.sources.scratch import materialize

BLOCK_ROWS = 100

# Wide pivot output is split into blocks of this many columns, or ``spark.sql.pivotMaxValues`` if that is lower.
PIVOT_COLUMNS_PER_BLOCK = 1_000


def mean_by_category(df: DataFrame, category: str, column: str) -> DataFrame:
    """Return ``n_values``, ``mean_value`` and ``position`` (by ascending mean, nulls last) per non-null category."""
    means = rollup(
        df,
        category,
        {"n_values": count(quoted(column)), "mean_value": avg(quoted(column))},
    )
    return with_position(means, [asc_nulls_last("mean_value"), category])


@dataclass(frozen=True)
class PivotTable:
    """A pivot table of means over every combination of two dimensions of arbitrary cardinality.

    ``cells`` holds the non-empty cells. ``headings`` holds the sorted ``column`` labels, as one array per ``block``.
    """

    row: str
    column: str
    cells: DataFrame
    headings: DataFrame
    n_blocks: int

    @classmethod
    def of_means(
        cls, df: DataFrame, row: str, column: str, value: str, decimals: int = 0
    ) -> PivotTable:
        """Average ``value`` by ``row`` and ``column``, excluding rows where either dimension is null."""
        dimensions = [as_column(row).alias("label"), as_column(column).alias("heading")]
        aggregations = round_half_even(avg(quoted(value)), decimals).alias(
            "mean_value"
        ), count("*").alias("n_rows")
        cells = materialize(df.groupBy(*dimensions).agg(*aggregations)).na.drop(
            subset=["label", "heading"]
        )
        block_size = min(
            PIVOT_COLUMNS_PER_BLOCK,
            int(df.sparkSession.conf.get("spark.sql.pivotMaxValues")),
        )
        numbered = with_row_number(
            cells.select("heading").distinct(), ["heading"], "place"
        )
        blocks = numbered.groupBy(floor(col("place") / block_size).alias("block"))
        headings = materialize(
            blocks.agg(sort_array(collect_list("heading")).alias("headings"))
        )
        return cls(row, column, cells, headings, headings.count())

    def long(self) -> DataFrame:
        """Return the long format: one row per cell with ``mean_value`` and ``n_rows``, both 0 for empty cells."""
        block_ids = explode(sequence(lit(0), lit(self.n_blocks - 1))).alias("block")
        label_blocks = self.cells.select("label").distinct().select("label", block_ids)
        grid = spread_join(
            label_blocks, self.headings, "block", "inner", spread_by="label"
        )
        grid = grid.select("label", explode("headings").alias("heading"))
        return grid.join(self.cells, ["label", "heading"], "left").select(
            col("label").alias(self.row),
            col("heading").alias(self.column),
            *(or_zero(name).alias(name) for name in ("mean_value", "n_rows")),
        )

    def wide(self, block: int = 0) -> DataFrame:
        """Return a block of means in wide format: a row per label, a column per heading, both in code-point order."""
        block_row = self.headings.filter(col("block") == block).first()
        headings = block_row.headings if block_row else []
        entries = collect_list(
            when(col("heading").isin(headings), struct("heading", "mean_value"))
        )
        by_label = (
            self.cells.groupBy("label")
            .agg(map_from_entries(entries).alias("means"))
            .orderBy("label")
        )
        means = (or_zero(try_element_at("means", lit(heading))) for heading in headings)
        return by_label.select("label", *means).toDF(
            *deduplicate_names([self.row, *headings])
        )


def block_means(
    df: DataFrame, column: str, order_cols: Sequence[str], block_size: int = BLOCK_ROWS
) -> DataFrame:
    """Return the mean of each block of ``block_size`` consecutive rows, plus the unweighted mean of those means.

    ``first_order`` is the block's minimum value in the first of ``order_cols``.
    """
    numbered = with_row_number(
        df.select(*map(quoted, order_cols), quoted(column)), order_cols, "_ordinal"
    )
    blocks = materialize(
        numbered.groupBy(floor(col("_ordinal") / block_size).alias("block_no")).agg(
            count("*").alias("n_rows"),
            F.min(quoted(order_cols[0])).alias("first_order"),
            avg(quoted(column)).alias("mean_value"),
        )
    )
    return blocks.withColumn("mean_of_means", blocks.agg(avg("mean_value")).scalar())


def zscore_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the minimum and maximum population z-scores of the non-null values."""
    value = as_column(column)
    mean, stddev = avg(value), population_sd(value)
    return df.agg(
        count(value).alias("n_values"),
        mean.alias("mean_value"),
        stddev.alias("population_sd"),
        try_divide(F.min(value) - mean, stddev).alias("z_min"),
        try_divide(F.max(value) - mean, stddev).alias("z_max"),
    )


def category_drift(
    old_df: DataFrame, new_df: DataFrame, category: str, column: str
) -> DataFrame:
    """Compare the row count, row share and exact median of ``column`` per non-null category across two tables.

    ``status`` indicates whether the category was added (``new``), removed (``gone``) or appears in ``both``.
    """
    sides = {"old": old_df, "new": new_df}
    old_rows, new_rows = (
        df.select(category, lit(side).alias("side"), as_column(column).alias("value"))
        for side, df in sides.items()
    )
    keys = [category, "side"]
    counts = materialize(
        old_rows.unionByName(new_rows)
        .groupBy(*keys, "value")
        .agg(count("*").alias("n"))
    )

    def col_for_side(side: str, name: str) -> Column:
        return when(col("side") == side, col(name))

    row_counts = counts.groupBy(category).agg(
        *(or_zero(F.sum(col_for_side(side, "n"))).alias(f"n_{side}") for side in sides)
    )
    medians = (
        group_quantiles(counts, keys, {"median": 0.5})
        .groupBy(category)
        .agg(
            *(
                F.max(col_for_side(side, "median")).alias(f"median_{side}")
                for side in sides
            )
        )
    )
    shares = (
        try_divide(
            f"n_{side}", counts.agg(F.sum(col_for_side(side, "n"))).scalar()
        ).alias(f"share_{side}")
        for side in sides
    )
    status = (
        when(col("n_old") == 0, "new").when(col("n_new") == 0, "gone").otherwise("both")
    )
    return (
        row_counts.select("*", *shares)
        .join(medians, category, "left")
        .withColumn("status", status)
    )
