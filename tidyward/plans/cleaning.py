"""Cleaning pipeline for the four raw tables.

Step order affects the result. Rows are deduplicated on the raw id string. Medians and outlier bounds are computed
after deduplication but before orphans are dropped. Each child table is checked against its cleaned parent, so orphan
removal cascades. Control characters are removed last.

Steps that need no statistics run in one pass per table and are materialized, with orphans flagged but not dropped.
Statistics are then fitted on the materialized amounts, leaving only a filter and a projection to apply.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tidyward.functions.numbers import whole_number
from tidyward.functions.text import clean_label
from tidyward.operators import columns
from tidyward.operators.dedup import (
    drop_null_keys,
    keep_first_per_key,
    keep_first_stored_per_key,
)
from tidyward.operators.joins import flag_key_membership
from tidyward.operators.number_sets import TableStats, BitmapCache
from tidyward.operators.repair import FittedRepair, apply_repairs, fit_repairs
from tidyward.operators.skew import FrequentValues, HotKeys, find_hot_keys
from tidyward.operators.spellings import rewrite_spellings
from tidyward.plans.hospital import (
    EXAMS,
    ORDER,
    PATIENTS,
    PRESCRIPTIONS,
    TABLES,
    VISITS,
    TableSpec,
    Tables,
)
from tidyward.plans.settings import DEFAULTS, Settings
from tidyward.session import map_concurrently
from tidyward.sources.scratch import is_small, materialize

# Exam types that stay in upper case.
ACRONYMS = ("TAC", "PCR", "ECG")

# Tables in a stage are cleaned concurrently. Visits need not wait for patients, since cleaning keeps every patient id.
_CLEANING_STAGES = ((PATIENTS, VISITS), (EXAMS, PRESCRIPTIONS))

# Fitted repairs for one table, keyed by column name.
Repairs = Mapping[str, FittedRepair]


@dataclass(frozen=True)
class LazyTableProfile:
    """Statistics for a large raw table, shared across steps. Each property runs one scan on first access."""

    rows: DataFrame
    table: TableSpec
    settings: Settings = DEFAULTS

    @cached_property
    def census(self) -> TableStats | None:
        """Counts of rows, null ids and row numbers, or None if deduplication does not need them."""
        is_needed = not is_small(self.rows) and (ORDER, "bigint") in self.rows.dtypes
        return TableStats.of(self.rows, ORDER, self.table.key) if is_needed else None

    @cached_property
    def frequent(self) -> FrequentValues | None:
        """The most frequent labels and, for child tables, join key values. None for a small table."""
        if is_small(self.rows):
            return None
        join_keys = [
            child.parent.key
            for child in TABLES
            if self.table.parent and self.table in (child, child.parent)
        ]
        label_cols = columns.existing_columns(
            self.rows, self.settings.columnas_categoricas.get(self.table.name, ())
        )
        return FrequentValues.of(
            self.rows, {name: whole_number(name) for name in join_keys}, label_cols
        )


def deduplicate_by_id(df: DataFrame, table: TableSpec) -> DataFrame:
    """Drop rows with a null id and keep the first row for each raw id string."""
    return keep_first_per_key(drop_null_keys(df, table.key), [table.key], ORDER)


def normalize_values(
    df: DataFrame,
    table: TableSpec,
    settings: Settings = DEFAULTS,
    source: DataFrame | None = None,
    frequent: FrequentValues | None = None,
) -> DataFrame:
    """Parse, normalize and fill raw values in a batch or streaming DataFrame. Amounts are parsed but not repaired.

    Pass the stored ``source`` table to speed up label normalization, and its ``frequent`` values to avoid scanning it.
    """
    label_cols = settings.columnas_categoricas.get(table.name, ())
    df = (
        df.transform(columns.parse_dates, settings.columnas_fecha.get(table.name, ()))
        .transform(
            columns.parse_amounts, settings.columnas_numericas.get(table.name, ())
        )
        .transform(rewrite_spellings, label_cols, clean_label, source, frequent)
    )
    if table == EXAMS:
        df = (
            df.transform(columns.normalize_acronyms, ["tipo_examen"], ACRONYMS)
            .transform(columns.strip_whitespace, ["unidad"])
            .transform(
                columns.split_range, "valor_referencia", "val_ref_min", "val_ref_max"
            )
        )
    if table == PRESCRIPTIONS:
        df = columns.split_quantity_unit(df, "dosis", "dosis_valor", "dosis_unidad")
    return columns.strip_control_chars(
        columns.fill_constants(df, settings.imputacion_categorica), skip=label_cols
    )


def amount_columns(
    df: DataFrame, table: TableSpec, settings: Settings = DEFAULTS
) -> list[str]:
    """Return the configured amount columns present in ``df``."""
    return columns.existing_columns(df, settings.columnas_numericas.get(table.name, ()))


def fit_amounts(
    normalized: Mapping[TableSpec, DataFrame], settings: Settings = DEFAULTS
) -> dict[TableSpec, Repairs]:
    """Fit repairs for all amount columns in shared passes over deduplicated, normalized and materialized tables."""
    requests = [
        (
            df,
            {
                name: settings.repair_rule(name)
                for name in amount_columns(df, table, settings)
            },
        )
        for table, df in normalized.items()
    ]
    return dict(zip(normalized, fit_repairs(requests)))


def find_hot_parents(
    raw: Tables, table: TableSpec, frequent: FrequentValues | None = None
) -> HotKeys:
    """Find skewed foreign key values with too many rows for one task, using ``frequent`` if provided."""
    foreign_key = table.parent.key
    return find_hot_keys(
        raw[table.name],
        foreign_key if frequent else whole_number(foreign_key),
        frequent,
    )


def deduplicate_and_flag_orphans(
    raw: Tables,
    table: TableSpec,
    cleaned_parent: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
    profile: LazyTableProfile | None = None,
    bitmap_cache: BitmapCache | None = None,
) -> DataFrame:
    """Keep the first raw row per id and add ``has_parent``, which marks the rows that cleaning retains.

    If ``cleaned_parent`` is omitted, parent ids are derived from the raw tables. ``hot_keys`` is an optional
    precomputed result of ``find_hot_parents``.
    """
    df = keep_first_stored_per_key(
        raw[table.name], col(table.key), ORDER, profile and profile.census
    )
    if table.parent is None:
        return df.withColumn("has_parent", lit(True))
    parent_df = (
        get_retained_ids(raw, table.parent)
        if cleaned_parent is None
        else cleaned_parent
    )
    df, parent_df = (
        side.withColumn("_id", whole_number(table.parent.key))
        for side in (df, parent_df)
    )
    hot_keys = hot_keys or find_hot_parents(raw, table, profile and profile.frequent)
    return flag_key_membership(
        df, "_id", parent_df, "has_parent", ORDER, hot_keys, bitmap_cache
    ).drop("_id")


def get_retained_ids(raw: Tables, table: TableSpec) -> DataFrame:
    """Return the primary keys retained by cleaning, reading only id columns. May include duplicates and nulls."""
    df = (
        deduplicate_and_flag_orphans(raw, table).filter("has_parent")
        if table.parent
        else raw[table.name]
    )
    return columns.strip_control_chars(df.select(table.key))


@dataclass(frozen=True)
class CleaningState:
    """Intermediate cleaning results: the normalized, materialized tables (``screened``) and their fitted repairs.

    ``censuses`` holds the raw table statistics collected during cleaning.
    """

    screened: Mapping[TableSpec, DataFrame]
    repairs: Mapping[TableSpec, Repairs]
    censuses: Mapping[TableSpec, TableStats | None] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        raw: Tables,
        settings: Settings = DEFAULTS,
        tables: Collection[TableSpec] = TABLES,
        *,
        parents: Mapping[TableSpec, DataFrame] | None = None,
        only: Collection[str] | None = None,
        trace: Mapping[TableSpec, Column] | None = None,
        hot_parents: Mapping[TableSpec, HotKeys] | None = None,
        looks: Mapping[TableSpec, LazyTableProfile] | None = None,
        id_sets: BitmapCache | None = None,
    ) -> CleaningState:
        """Clean ``tables``.

        Args:
            parents: already cleaned tables. For any other ancestor, ``raw`` must contain at least the id columns.
            only: clean and materialize only these raw columns.
            trace: per table, a struct of raw columns to store with each row as ``trace``.
            hot_parents: precomputed skewed foreign key values per table, where available.
            looks: raw table profiles shared with other steps of the job.
            id_sets: job-level cache of parent id bitmaps, shared by child tables with the same parent.
        """
        staged: dict[TableSpec, DataFrame] = {}
        parent_dfs, looks = dict(parents or {}), looks or {}

        def stage_table(table: TableSpec) -> DataFrame:
            profile = looks.get(table)
            df = deduplicate_and_flag_orphans(
                raw,
                table,
                parent_dfs.get(table.parent),
                (hot_parents or {}).get(table),
                profile,
                id_sets,
            )
            df = df.withColumn("trace", trace[table]) if trace else df
            if only is not None:
                key_cols = (
                    [table.key]
                    if any(child.parent == table for child in tables)
                    else []
                )
                df = df.drop(*set(raw[table.name].columns).difference(only, key_cols))
            return materialize(
                normalize_values(
                    df, table, settings, raw[table.name], profile and profile.frequent
                ),
                dense=True,
            )

        spark = next(iter(raw.values())).sparkSession
        for stage in _CLEANING_STAGES:
            parent_dfs |= {
                table: df.filter("has_parent") for table, df in staged.items()
            }
            staged |= map_concurrently(
                spark, [table for table in stage if table in tables], stage_table
            )
        table_stats = {table: looks[table].census for table in staged if table in looks}
        return cls(staged, fit_amounts(staged, settings), table_stats)

    def cleaned(self, table: TableSpec) -> DataFrame:
        """Return the table with orphans dropped and repairs applied. Ids stay strings and row numbers are preserved."""
        return apply_repairs(
            self.screened[table].filter("has_parent").drop("has_parent", "trace"),
            self.repairs[table],
        )
