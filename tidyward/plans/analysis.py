"""Standard reports on the final table, and the job that generates them from its stored files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tidyward.operators import columns, summaries
from tidyward.plans.analytics import specialty_summary
from tidyward.plans.hospital import PATIENTS
from tidyward.plans.warehouse import Dataset, Warehouse
from tidyward.session import map_concurrently
from tidyward.sources.datasets import dataset_exists, read_dataset
from tidyward.sources.scratch import materialize, temporary_tables

COST_PIVOT_TABLE = Dataset("costo_por_especialidad_y_prevision", file_format="csv")

# Columns of the final table used by the reports.
SUMMARY_COLUMNS = ("especialidad", PATIENTS.key, "costo_total", "edad", "n_examenes")
PIVOT_COLUMNS = ("especialidad", "prevision", "costo_total")
COMPLETE_CASE_COLUMNS = ("costo_scaled", "resultado_promedio", "edad")

# Key columns that uniquely identify a row in each report.
REPORT_KEYS = {
    "pivot_mean": ("especialidad", "prevision"),
    "block_means": ("block_no",),
    "group_summary": ("especialidad",),
}


def write_cost_pivot(final_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the mean total cost by specialty and insurer in wide format, and return it in long format.

    Insurers beyond the first block of columns go to datasets suffixed ``_2``, ``_3`` and so on. Stale datasets from a
    previous, wider pivot are overwritten with no insurer columns.
    """
    pivot = summaries.PivotTable.of_means(final_df, *PIVOT_COLUMNS)
    for block in count():
        dataset = (
            replace(COST_PIVOT_TABLE, name=f"{COST_PIVOT_TABLE.name}_{block + 1}")
            if block
            else COST_PIVOT_TABLE
        )
        if block >= max(pivot.n_blocks, 1) and not dataset_exists(
            warehouse.spark, warehouse.path(dataset)
        ):
            break
        warehouse.write(dataset, pivot.wide(block))
    return pivot.long().withColumnRenamed("mean_value", "mean_cost")


def cost_block_means(final_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the mean total cost per block of 100 consecutive rows, plus the mean of those means."""
    return summaries.block_means(final_df, "costo_total", order_cols).withColumnRenamed(
        "mean_value", "mean_cost"
    )


def analyse(final_path: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build and overwrite the five reports on the final table at ``final_path``, and return them by name.

    The table's files are the only input and are parsed once. File order determines the row blocks. Raises
    ``MissingDatasetError`` if the path does not contain a complete table.
    """
    final_df = read_dataset(warehouse.spark, final_path)
    order_cols = {
        "file": col("_metadata.file_path"),
        "split": col("_metadata.file_block_start"),
        "place": monotonically_increasing_id(),
    }
    required_cols = dict.fromkeys(
        [*order_cols, "costo", *SUMMARY_COLUMNS, *PIVOT_COLUMNS, *COMPLETE_CASE_COLUMNS]
    )
    missing_cols = dict.fromkeys(
        required_cols.keys() - {*order_cols, *final_df.columns},
        lit(None).cast("double"),
    )
    with temporary_tables(warehouse.spark):
        input_df = materialize(
            final_df.withColumns(order_cols | missing_cols).select(*required_cols),
            dense=True,
        )
        builders = {
            "zscore_range": lambda: summaries.zscore_range(input_df, "costo"),
            "pivot_mean": lambda: write_cost_pivot(input_df, warehouse),
            "block_means": lambda: cost_block_means(input_df, list(order_cols)).drop(
                "first_order"
            ),
            "group_summary": lambda: specialty_summary(input_df),
            "complete_cases": lambda: columns.complete_cases(
                input_df, COMPLETE_CASE_COLUMNS
            ),
        }
        return map_concurrently(
            warehouse.spark,
            builders,
            lambda name: warehouse.write(Dataset(name), builders[name]()),
        )


def combine_report_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into one ``report, item, subitem, measure, value`` table. Complete cases are only counted."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        report = (
            report.agg(F.count("*").alias("n_rows"))
            if name == "complete_cases"
            else report
        )
        keys = REPORT_KEYS.get(name, ())
        item, subitem, *_ = [
            *(col(key).cast("string") for key in keys),
            lit(""),
            lit(""),
        ]
        measures = [
            col(column).cast("double")
            for column in report.columns
            if column not in keys
        ]
        wide_df = report.select(
            lit(name).alias("report"),
            item.alias("item"),
            subitem.alias("subitem"),
            *measures,
        )
        return wide_df.unpivot(["report", "item", "subitem"], None, "measure", "value")

    return columns.union_all(
        unpivot_report(name, report) for name, report in reports.items()
    )
