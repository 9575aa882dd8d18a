"""Models trained on the final table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyward.plans import models
from tidyward.plans.transform import SCALED_COLUMNS
from tidyward.plans.warehouse import ROW_KEY
from tidyward.queries.inputs import load_visit_features, open_warehouse

# Visits on or after this date are held out for testing.
TEST_FROM = date(2025, 1, 1)


def visit_cost_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a cost model on specialty and patient attributes, save it with its metrics, and score every visit."""
    visits = load_visit_features(spark, data_dir, models.VISIT_COST.inputs)
    return models.visit_cost_model(visits, test_from, open_warehouse(spark, output_dir))


def abnormal_result_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a high-result classifier on visits with exams, save it with its metrics, and score all such visits."""
    visits = load_visit_features(spark, data_dir, models.ABNORMAL_RESULT.inputs)
    return models.abnormal_result_model(
        visits, test_from, open_warehouse(spark, output_dir)
    )


def visit_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster visits into five segments by cost, result and age, and write each segment's means and size."""
    visits = load_visit_features(spark, data_dir, [*ROW_KEY, *SCALED_COLUMNS])
    return models.visit_segments(visits, open_warehouse(spark, output_dir))
