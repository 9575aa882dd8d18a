"""Raw table diagnostics, before/after cleaning comparisons, and data quality checks on the final table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyward.operators.checks import Check, Inspection
from tidyward.plans import transform, validation
from tidyward.plans.cleaning import CleaningState
from tidyward.plans.hospital import TABLES, VISITS, read_raw
from tidyward.plans.run import run
from tidyward.plans.transform import FinalTable
from tidyward.plans.warehouse import (
    BEFORE_AFTER,
    DIAGNOSTIC_REPORT,
    FINAL,
    ROW_KEY,
    RUN_LOG,
    VALIDATION_REPORT,
)
from tidyward.queries.inputs import (
    REPORT_DATE,
    load_visit_features,
    resolve_output_dir,
    open_warehouse,
)
from tidyward.session import run_concurrently
from tidyward.sources.scratch import materialize, temporary_tables


def diagnostic_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the size, null count and duplicate count of each raw table."""
    report = validation.diagnostic_report(read_raw(spark, data_dir))
    return open_warehouse(spark, output_dir).write(DIAGNOSTIC_REPORT, report)


def before_after(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each table's row, null and duplicate counts before and after cleaning."""
    with temporary_tables(spark):
        raw_tables = read_raw(spark, data_dir)
        cleaning_state, diagnostics = run_concurrently(
            spark,
            lambda: CleaningState.of(raw_tables),
            lambda: materialize(validation.diagnostic_report(raw_tables)),
        )
        report = validation.before_after(
            diagnostics, {table.name: cleaning_state.cleaned(table) for table in TABLES}
        )
        return open_warehouse(spark, output_dir).write(BEFORE_AFTER, report)


def validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Write the final table, validate the written data, then write and return the validation report."""
    warehouse = open_warehouse(spark, output_dir)
    with temporary_tables(spark):
        final_df = warehouse.write(
            FINAL,
            FinalTable.from_raw(read_raw(spark, data_dir), today).with_flag_columns(),
        )
    return warehouse.write(VALIDATION_REPORT, validation.validate(final_df, warehouse))


def schema_check(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Report which required model columns exist in the raw, integrated and featurised visits."""
    raw_tables = read_raw(spark, data_dir)
    features = transform.featurise_raw(
        raw_tables, today, columns=validation.REQUIRED_COLUMNS
    )
    return validation.schema_check(raw_tables[VISITS.name], features)


def _run_checks(
    spark: SparkSession, data_dir: str, checks: Sequence[Check]
) -> DataFrame:
    checked_columns = [check.column for check in checks]
    visits = load_visit_features(
        spark, data_dir, None if None in checked_columns else checked_columns
    ).drop(*ROW_KEY)
    return (
        Inspection.of(visits, checks)
        .check_report()
        .select("check_name", "n_offenders", "pct_offenders", "passed")
    )


def check_no_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the featurised visits for exact duplicates."""
    return _run_checks(spark, data_dir, validation.DUPLICATE_CHECKS)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the featurised visits for negative total costs and ages outside 0 to 120."""
    return _run_checks(spark, data_dir, validation.RANGE_CHECKS)


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that visit id, patient id and specialty each have a null rate below 10% in the featurised visits."""
    return _run_checks(spark, data_dir, validation.NULL_CHECKS)


def run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Run all stages and return the run log: what each step dropped, filled and replaced, and the final status."""
    return run(
        spark, data_dir, resolve_output_dir(spark, output_dir), today=today
    ).read(RUN_LOG)
