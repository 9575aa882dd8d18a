"""Cleaning jobs for the four raw tables, and their audit reports."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidyward.plans import cleaning_reports
from tidyward.plans.hospital import (
    EXAMS,
    PATIENTS,
    PRESCRIPTIONS,
    VISITS,
    TableSpec,
    read_raw,
)
from tidyward.plans.settings import DEFAULTS, Settings
from tidyward.plans.warehouse import CLEANED
from tidyward.queries.inputs import load_cleaned_table, open_warehouse
from tidyward.sources.scratch import temporary_tables

# Lenient settings: impute costs with the mean, widen the IQR bounds and label missing specialties explicitly.
LENIENT_OVERRIDES = {
    "estrategia_nulos": "mean",
    "umbral_outliers_iqr": 3.0,
    "imputacion_categorica": {"especialidad": "Sin especialidad"},
}


def _clean(
    table: TableSpec,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
) -> DataFrame:
    cleaned = load_cleaned_table(spark, data_dir, table, settings=settings)
    open_warehouse(spark, output_dir).write(CLEANED[table], cleaned)
    return cleaned


def clean_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return cleaned patients: deduplicate by raw ID, parse birth dates and normalize labels."""
    return _clean(PATIENTS, spark, data_dir, output_dir, settings)


def clean_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return cleaned visits: drop duplicates and orphans, cast types, impute nulls and fix cost outliers."""
    return _clean(VISITS, spark, data_dir, output_dir, settings)


def clean_exams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return cleaned exams: drop duplicates and orphans, repair results and parse reference ranges."""
    return _clean(EXAMS, spark, data_dir, output_dir, settings)


def clean_prescriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return cleaned prescriptions: drop duplicates and orphans, impute missing amounts and parse doses."""
    return _clean(PRESCRIPTIONS, spark, data_dir, output_dir, settings)


def clean_with_overrides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overrides: Mapping[str, Any] = LENIENT_OVERRIDES,
) -> DataFrame:
    """Clean the visits with overrides applied to the default settings."""
    return clean_visits(spark, data_dir, output_dir, DEFAULTS.overlay(overrides))


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all four cleaned tables and count the rows affected by each step, per table and column."""
    return cleaning_reports.clean_with_audit(
        read_raw(spark, data_dir), open_warehouse(spark, output_dir)
    )


def cleaning_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning and list them with their rejection reasons."""
    return cleaning_reports.quarantine(
        read_raw(spark, data_dir), open_warehouse(spark, output_dir)
    )


def repair_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a log of every numeric value imputed or replaced during cleaning."""
    with temporary_tables(spark):
        log = cleaning_reports.repair_log(read_raw(spark, data_dir))
        return open_warehouse(spark, output_dir).write(cleaning_reports.REPAIR_LOG, log)


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summary statistics for each numeric measure before and after cleaning."""
    return cleaning_reports.cleaning_impact(read_raw(spark, data_dir))
