"""Shared helpers for loading query inputs and resolving output locations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyward.functions.text import label
from tidyward.operators.spellings import rewrite_spellings
from tidyward.plans import transform
from tidyward.plans.cleaning import CleaningState
from tidyward.plans.hospital import ORDER, TABLES, TableSpec, read_raw, read_table
from tidyward.plans.settings import DEFAULTS, Settings
from tidyward.plans.warehouse import Warehouse
from tidyward.profiling.cells import Cells, ColumnRef
from tidyward.sources.scratch import new_scratch_path

# Default reference date for ages and future-date checks, fixed to keep query results reproducible.
REPORT_DATE = date(2026, 1, 1)


def load_raw_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Load a single raw table."""
    return read_table(spark, data_dir, table.name)


def load_with_normalized_labels(
    spark: SparkSession, data_dir: str, table: TableSpec, label_columns: Sequence[str]
) -> DataFrame:
    """Load a raw table with ``label_columns`` trimmed and title-cased."""
    df = load_raw_table(spark, data_dir, table)
    return rewrite_spellings(df, label_columns, label, df)


def load_raw_cells(
    spark: SparkSession, data_dir: str, columns: Sequence[ColumnRef] | None = None
) -> Cells:
    """Load the raw cells of ``columns``, defaulting to all data columns of all tables."""
    if columns is None:
        return Cells.of(read_raw(spark, data_dir), ORDER)
    tables = [table for table in TABLES if table.name in dict(columns)]
    return Cells.of(read_raw(spark, data_dir, tables), ORDER).only(columns)


def load_cleaned_table(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    columns: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load and clean a table, optionally limited to the given raw ``columns``. Only ids are read from its ancestors."""
    return CleaningState.of(
        read_raw(spark, data_dir, table.lineage()), settings, [table], only=columns
    ).cleaned(table)


def load_visit_features(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Return the final table before scaling and encoding, optionally limited to ``columns``."""
    return transform.featurise_raw(read_raw(spark, data_dir), today, columns=columns)


def with_ascii_names(df: DataFrame) -> DataFrame:
    """Rename the visit year column to ``anio_consulta`` so SQL clients do not need to quote it."""
    return df.withColumnRenamed(transform.VISIT_YEAR, "anio_consulta")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")


def open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse in the directory returned by ``resolve_output_dir``."""
    return Warehouse(spark, resolve_output_dir(spark, output_dir))
