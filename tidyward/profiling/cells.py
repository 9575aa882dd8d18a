"""Unpivot tables to long format so that one aggregation can profile any number of columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from tidyward.functions.names import as_column, quoted
from tidyward.functions.numbers import or_zero
from tidyward.operators.columns import data_columns, union_all, text_columns
from tidyward.profiling.chunks import count_in_chunks
from tidyward.sources.scratch import is_small, materialize, create_inline_df

# A column reference: (table name, column name).
ColumnRef = tuple[str, str]

# Builds the named aggregate expressions that a report computes over each column's weighted cells.
MetricsBuilder = Callable[["Cells"], Sequence[Column]]

# Target number of cells per task, since each task holds the distinct strings it counts in memory.
CELLS_PER_TASK = 2_000_000


def weighted_count_if(condition: Column) -> Column:
    """Count the cells that satisfy ``condition`` by summing their weights."""
    return or_zero(F.sum(when(condition, col("n"))))


def lookup_by_series(constants: Mapping[int, str | float], data_type: str) -> Column:
    """Look up the constant for each row's ``series``."""
    values = [constants.get(series) for series in range(max(constants, default=0) + 1)]
    return get(lit(values).cast(f"array<{data_type}>"), "series")


def in_series(series_ids: Iterable[int]) -> Column:
    """Test whether ``series`` is in ``series_ids``. Unlike a long IN list, range predicates allow page skipping."""
    id_set = set(series_ids)
    starts, ends = (
        sorted(series for series in id_set if series + step not in id_set)
        for step in (-1, 1)
    )
    return reduce(
        or_,
        (col("series").between(*bounds) for bounds in zip(starts, ends)),
        lit(False),
    )


def with_series_names(report: DataFrame, columns: Mapping[int, ColumnRef]) -> DataFrame:
    """Replace the ``series`` id with leading ``table_name`` and ``column_name`` columns."""
    table, name = (
        lookup_by_series({series: ref[i] for series, ref in columns.items()}, "string")
        for i in (0, 1)
    )
    return report.select(
        table.alias("table_name"), name.alias("column_name"), "*"
    ).drop("series")


def _sum_counts(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("first").alias("first")
    )


def _with_value_totals(counts: DataFrame) -> DataFrame:
    """Add per-``value`` totals to one spelling of each value. Keep the value only where it differs from ``text``."""
    value_window = Window.partitionBy("series", "value")
    text = col("text")
    value = col("value")
    is_min_text = text.eqNullSafe(F.min(text).over(value_window))
    return counts.withColumns(
        {
            "other_value": when(value != text, value),
            "n_rows": when(is_min_text, F.sum("n").over(value_window)),
            "n_spellings": when(is_min_text, count(text).over(value_window)),
        }
    ).drop("value")


@dataclass(frozen=True)
class Cells:
    """Selected columns from a set of tables, each identified by an integer ``series`` id until the final report.

    ``order`` names the row order column in every table; it is never profiled. ``n_rows`` holds the row count of
    each table, if known.
    """

    tables: Mapping[str, DataFrame]
    order: str
    columns: Mapping[int, ColumnRef]
    stored_counts: DataFrame | None = None
    n_rows: Mapping[str, int] | None = None
    known_figures: Mapping[MetricsBuilder, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        tables: Mapping[str, DataFrame],
        order_col: str,
        row_counts: Mapping[str, int] | None = None,
    ) -> Cells:
        """Select all data columns of ``tables``."""
        columns = [
            (table, name)
            for table, df in tables.items()
            for name in data_columns(df, order_col)
        ]
        return cls(tables, order_col, dict(enumerate(columns)), n_rows=row_counts)

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return next(iter(self.tables.values())).sparkSession

    def only(self, columns: Iterable[ColumnRef]) -> Cells:
        """Restrict the selection to ``columns``. Missing columns are ignored, and unselected columns are not read."""
        requested = set(columns)
        return replace(
            self,
            columns={
                series: ref for series, ref in self.columns.items() if ref in requested
            },
        )

    def among(self, columns: Iterable[ColumnRef]) -> Column:
        """Test whether a cell belongs to one of ``columns``."""
        return col("series").isin(list(self.only(columns).columns))

    def with_stored_counts(self, value_expr: Column | None = None) -> Cells:
        """Materialize each column's value counts once, so that later reports read them instead of the tables.

        Counts are sorted by series, so a report on a few columns can skip the other pages. If given, ``value_expr``
        must derive from ``text`` and be null only for null input; the same shuffle then yields ``stored_values``.
        """
        if self.stored_counts is not None:
            return self
        counts = (
            self.first_cells()
            if value_expr is None
            else _with_value_totals(self.counts_by(value_expr))
        )
        return replace(
            self, stored_counts=materialize(counts.sortWithinPartitions("series"))
        )

    def stored_values(self) -> DataFrame | None:
        """Return ``series, value, n_rows, n_spellings`` per column and value, or None if values were not stored."""
        if (
            self.stored_counts is None
            or "n_spellings" not in self.stored_counts.columns
        ):
            return None
        values = self.stored_counts.filter(
            in_series(self.columns) & isnotnull("n_rows")
        )
        return values.select(
            "series",
            coalesce("other_value", "text").alias("value"),
            "n_rows",
            "n_spellings",
        )

    def with_figures(self, *builders: MetricsBuilder) -> Cells:
        """Compute and cache the metrics for several reports in one scan, collecting one row per column."""
        groups = {f"figures_{i}": builder for i, builder in enumerate(builders)}
        metrics = self.figures(
            lambda cells: [
                struct(*builder(cells)).alias(name) for name, builder in groups.items()
            ]
        )
        inline_df = create_inline_df(
            self.spark, metrics.collect(), metrics.schema
        ).coalesce(1)
        metrics_by_builder = {
            builder: inline_df.select("series", f"{name}.*")
            for name, builder in groups.items()
        }
        return replace(self, known_figures={**self.known_figures, **metrics_by_builder})

    def figures(self, builder: MetricsBuilder, distinct: bool = False) -> DataFrame:
        """Return ``builder``'s metrics per ``series``, over ``counts`` if ``distinct``, otherwise ``weighted``."""
        if builder in self.known_figures:
            return self.known_figures[builder].filter(in_series(self.columns))
        return (
            (self.counts() if distinct else self.weighted())
            .groupBy("series")
            .agg(*builder(self))
        )

    def _chosen_texts(self) -> Iterator[tuple[DataFrame, dict[int, Column]]]:
        """Yield each table that has selected columns, along with those columns as strings keyed by series."""
        for table, df in self.tables.items():
            selected = {
                series: name
                for series, (source_table, name) in self.columns.items()
                if source_table == table
            }
            if selected:
                string_columns = text_columns(df)
                yield df, {
                    series: (
                        as_column(name)
                        if name in string_columns
                        else as_column(name).cast("string")
                    )
                    for series, name in selected.items()
                }

    def rows(self) -> DataFrame:
        """Unpivot to one row per cell, with ``series``, ``text`` and the row order."""
        dfs = []
        for df, text_exprs in self._chosen_texts():
            cells = df.select(
                quoted(self.order),
                posexplode(array(*text_exprs.values())).alias("place", "text"),
            )
            series = get(lit(list(text_exprs)), "place").alias("series")
            dfs.append(cells.select(series, "text", quoted(self.order)))
        return union_all(
            dfs
            or [
                create_inline_df(
                    self.spark,
                    [],
                    f"series int, text string, {quoted(self.order)} bigint",
                )
            ]
        )

    def weighted(self) -> DataFrame:
        """Return ``series, text, n`` without a shuffle. ``n`` is a cell count; a string may appear in several rows.

        Every column has at least a zero-weight row, so that reports also include the columns of an empty table.
        """
        return (
            self._padded().drop("first")
            if self.stored_counts is None
            else self.counts()
        )

    def _padding(self) -> DataFrame:
        return self.spark.range(0, 1, 1, 1).select(
            explode(lit(list(self.columns)).cast("array<int>")),
            lit(None),
            lit(0),
            lit(None),
        )

    def _padded(self) -> DataFrame:
        cells = self.rows().select(
            "series", "text", lit(1).alias("n"), as_column(self.order).alias("first")
        )
        return cells.union(self._padding())

    def _is_small(self) -> bool:
        return all(is_small(df) for df, _ in self._chosen_texts())

    def _n_cells(self) -> int:
        if self.n_rows is not None:
            return sum(self.n_rows[table] for table, _ in self.columns.values())
        cells_per_row = union_all(
            df.select(lit(len(exprs)).alias("n")) for df, exprs in self._chosen_texts()
        )
        return cells_per_row.agg(or_zero(F.sum("n"))).first()[0]

    def _dealt(self, key: Column) -> DataFrame:
        """Return ``series, text, n, first, key`` repartitioned by series and ``key``, sized by the cell count."""
        selected = list(self._chosen_texts())
        n_partitions = max(
            math.ceil(self._n_cells() / CELLS_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        if self.stored_counts is None:
            counts = union_all(
                count_in_chunks(df, exprs, self.order) for df, exprs in selected
            ).union(self._padding())
        else:
            counts = self.first_cells()
        return counts.withColumn("key", key).repartition(n_partitions, "series", "key")

    def first_cells(self) -> DataFrame:
        """Return ``counts`` with a ``first`` column holding the row order of each string's first occurrence."""
        if self.stored_counts is not None:
            return self.stored_counts.filter(in_series(self.columns)).select(
                "series", "text", "n", "first"
            )
        cells = (
            self._padded()
            if self._is_small()
            else self._dealt(col("text")).withColumn("text", col("key"))
        )
        return _sum_counts(cells, "series", "text")

    def counts(self) -> DataFrame:
        """Return the same schema as ``weighted``, with exactly one row per column and distinct string."""
        return self.first_cells().drop("first")

    def counts_by(self, value_expr: Column) -> DataFrame:
        """Return ``first_cells`` with a ``value`` column derived from ``text``, for grouping by series and value.

        For large tables, both aggregations share one shuffle whose partition size does not grow with the input.
        """
        if self._is_small():
            return self.first_cells().withColumn("value", value_expr)
        counts = _sum_counts(self._dealt(value_expr), "series", "key", "text")
        return counts.select("series", "text", "n", "first", col("key").alias("value"))

    def up_to(self, last_rows: Mapping[int, int | None]) -> Cells:
        """Select the given series and filter each table up to the last row any of them needs. None means all rows."""
        tables = dict(self.tables)
        for table, df in self.tables.items():
            upper_bounds = [
                bound
                for series, bound in last_rows.items()
                if self.columns[series][0] == table
            ]
            if upper_bounds and None not in upper_bounds:
                tables[table] = df.filter(as_column(self.order) <= max(upper_bounds))
        return Cells(
            tables, self.order, {series: self.columns[series] for series in last_rows}
        )

    def texts(self) -> DataFrame:
        """Return the rows of ``counts`` where ``text`` is not null."""
        return self.counts().filter(isnotnull("text"))

    def named(self, report: DataFrame) -> DataFrame:
        """Replace the ``series`` id with leading ``table_name`` and ``column_name`` columns."""
        return with_series_names(report, self.columns)
