"""Approximate, lower-cost profiling and repair queries for very large exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from tidyward.functions.dates import mixed_date
from tidyward.functions.numbers import amount, whole_number
from tidyward.operators import sketches
from tidyward.operators.columns import union_all
from tidyward.plans.hospital import (
    AMOUNT_COLUMNS,
    EXAMS,
    ORDER,
    FOREIGN_KEYS,
    PATIENTS,
    PRESCRIPTIONS,
    VISITS,
    read_raw,
)
from tidyward.plans.warehouse import Dataset
from tidyward.profiling import keys, text
from tidyward.queries.inputs import (
    load_with_normalized_labels,
    load_raw_cells,
    load_raw_table,
    open_warehouse,
)

PERCENTS = (1, 25, 50, 75, 99)
REACH_SUMMARIES = Dataset("patient_reach_summaries")

# Sentinels for "all specialties" and "all years" in total rows. No label is all uppercase, and no year is 0.
TOTALS = {"especialidad": "ALL", "calendar_year": 0}


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and tail percentiles for each amount column."""
    cells = load_raw_cells(spark, data_dir, AMOUNT_COLUMNS)
    values = cells.rows().select("series", amount("text").alias("value"))
    return cells.named(sketches.approx_quantiles(values, PERCENTS)).drop("table_name")


def approx_outlier_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and outlier visit costs using an approximate median and outlier bounds."""
    amounts = load_raw_table(spark, data_dir, VISITS).select(
        ORDER, amount("costo").alias("amount")
    )
    return sketches.approx_repair(amounts, "amount", "costo")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column before and after normalization."""
    return text.approx_distinct_profile(load_raw_cells(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient and visit keys that account for at least 1% of child rows and would skew totals."""
    return keys.hot_key_profile(load_raw_cells(spark, data_dir, list(FOREIGN_KEYS)))


def approx_patient_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients by specialty and year, including totals, from persisted per-group sketches."""
    visits = load_with_normalized_labels(
        spark, data_dir, VISITS, ["especialidad"]
    ).select(
        "especialidad",
        year(mixed_date("fecha")).alias("calendar_year"),
        whole_number(PATIENTS.key).alias("patient"),
    )
    group_columns = list(TOTALS)
    sketches_df = open_warehouse(spark, output_dir).write(
        REACH_SUMMARIES, sketches.build_reach_sketches(visits, group_columns, "patient")
    )
    reach = sketches.merge_reach_sketches(sketches_df, group_columns).fillna(TOTALS)
    return reach.withColumnsRenamed({"n_rows": "n_visits", "n_members": "n_patients"})


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned visit ids in exams and prescriptions by probing a compact bitmap of raw visit ids."""
    raw_tables = read_raw(spark, data_dir, [VISITS, EXAMS, PRESCRIPTIONS])
    visit_bitmap = sketches.IdBitmap(raw_tables.pop(VISITS.name), VISITS.key)
    return union_all(
        visit_bitmap.orphans(df).select(lit(name).alias("table_name"), "*")
        for name, df in raw_tables.items()
    )
