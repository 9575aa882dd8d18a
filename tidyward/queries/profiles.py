"""Data profiling queries for the raw tables: individual reports and a job that runs them all."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyward.plans import exploration
from tidyward.plans.exploration import NUMERIC_COLUMNS
from tidyward.plans.hospital import (
    DATE_COLUMNS,
    EXAMS,
    PRIMARY_KEYS,
    LABEL_COLUMNS,
    ORDER,
    FOREIGN_KEYS,
    read_raw,
)
from tidyward.plans.warehouse import ISSUE_REGISTER
from tidyward.profiling import dates, keys, numeric, structure, text, types
from tidyward.profiling.numeric import NumericProfile
from tidyward.queries.inputs import REPORT_DATE, load_raw_cells, open_warehouse

# Free-text label columns that contain encoding errors and inconsistent accents.
FREE_LABELS = (
    "comuna",
    "diagnostico_principal",
    "diagnostico_secundario",
    "laboratorio",
    "medicamento",
)


def exploration_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Write all profiling reports and the issue register, and return their sizes per raw table."""
    reports = exploration.explore(
        read_raw(spark, data_dir), open_warehouse(spark, output_dir), today
    )
    return exploration.report_sizes(reports)


def issue_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the data quality issues in each raw column, with suggested actions."""
    return open_warehouse(spark, output_dir).write(
        ISSUE_REGISTER, exploration.issue_register(load_raw_cells(spark, data_dir))
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, null count and duplicate row count of each raw table."""
    return structure.table_profile(read_raw(spark, data_dir), ORDER)


def structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of each raw table and the name, position and type of each column."""
    return structure.structure_profile(read_raw(spark, data_dir), ORDER)


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of each export to help detect corruption at either end."""
    return structure.head_tail(read_raw(spark, data_dir), ORDER)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blank strings in each raw column."""
    return structure.null_profile(load_raw_cells(spark, data_dir))


def missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-row missing-value mask showing which columns are missing together and where in the file."""
    return structure.missing_mask(read_raw(spark, data_dir), ORDER)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of missing columns."""
    return structure.missing_patterns(read_raw(spark, data_dir), ORDER)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate primary keys in each raw table."""
    return keys.duplicate_profile(load_raw_cells(spark, data_dir), PRIMARY_KEYS)


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's first duplicate keys and its first rows with a duplicate key."""
    return keys.duplicate_key_rows(load_raw_cells(spark, data_dir), PRIMARY_KEYS)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts and lost values per column when deduplication keeps only the first row for each key."""
    return keys.duplicate_key_conflicts(read_raw(spark, data_dir), PRIMARY_KEYS, ORDER)


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw child rows with no matching parent, listing the smallest orphaned ids as examples."""
    return keys.orphan_report(load_raw_cells(spark, data_dir), FOREIGN_KEYS)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts per raw column to detect values that differ only in case or padding."""
    return text.categorical_profile(load_raw_cells(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency table of normalized values for each low-cardinality raw column."""
    return text.value_distribution(load_raw_cells(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in each high-cardinality raw column."""
    return text.top_values(load_raw_cells(spark, data_dir))


def string_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile extra spaces, casing and unexpected characters in each raw column, with examples."""
    return text.string_quality(load_raw_cells(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw variants of each label to show which values normalization merges and which stay distinct."""
    return text.label_variants(load_raw_cells(spark, data_dir, LABEL_COLUMNS)).drop(
        "table_name"
    )


def merge_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from cleaned district, diagnosis, laboratory and drug labels to canonical spellings."""
    columns = [
        (table, column) for table, column in LABEL_COLUMNS if column in FREE_LABELS
    ]
    return text.merge_label_variants(load_raw_cells(spark, data_dir, columns)).drop(
        "table_name"
    )


def numeric_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse failures in each numeric column and the nulls that remain after fallback number extraction."""
    return numeric.numeric_parse_audit(load_raw_cells(spark, data_dir, NUMERIC_COLUMNS))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact range, mean, median and standard deviation of each numeric raw column."""
    return NumericProfile.of(load_raw_cells(spark, data_dir, NUMERIC_COLUMNS)).summary()


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count z-score and IQR outliers in each numeric raw column."""
    return NumericProfile.of(
        load_raw_cells(spark, data_dir, NUMERIC_COLUMNS)
    ).outlier_counts()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each numeric raw column."""
    return NumericProfile.of(
        load_raw_cells(spark, data_dir, NUMERIC_COLUMNS)
    ).box_stats()


def histogram(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return a histogram with 30 equal-width bins for each numeric raw column and for patient age."""
    return exploration.histogram(load_raw_cells(spark, data_dir), today)


def business_range_audit(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Count raw ages, costs, durations and results that are valid numbers but clinically implausible."""
    return exploration.business_range_audit(load_raw_cells(spark, data_dir), today)


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values by date format in each raw date column."""
    return dates.date_format_census(load_raw_cells(spark, data_dir, DATE_COLUMNS))


def date_profile(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the range of each raw date column, with counts of unparseable, future and implausibly old dates."""
    return dates.date_profile(load_raw_cells(spark, data_dir, DATE_COLUMNS), today)


def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits dated before the patient's birth and exams before their visit, a sign of misparsed dates."""
    return exploration.date_order_audit(read_raw(spark, data_dir, EXAMS.lineage()))


def year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count births, visits and exams per calendar year."""
    return dates.year_counts(load_raw_cells(spark, data_dir, DATE_COLUMNS))


def type_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each raw string column from all of its values."""
    return types.type_suggestions(load_raw_cells(spark, data_dir))
