"""Analytical queries over the raw, cleaned and final tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tidyward.functions.numbers import amount, first_number, whole_number
from tidyward.operators import columns, outliers, summaries
from tidyward.operators.correlation import correlate_joined
from tidyward.operators.features import StandardScalerModel
from tidyward.operators.joins import count_null_safe_matches
from tidyward.plans import analysis, analytics
from tidyward.plans.exploration import raw_age
from tidyward.plans.hospital import (
    EXAMS,
    FEED,
    ORDER,
    PATIENTS,
    PRESCRIPTIONS,
    UNKNOWN,
    VISITS,
    read_table,
)
from tidyward.plans.transform import VISIT_KEYS, VISIT_MONTH, VISIT_YEAR
from tidyward.plans.warehouse import ROW_KEY
from tidyward.queries.inputs import (
    REPORT_DATE,
    load_cleaned_table,
    load_visit_features,
    load_with_normalized_labels,
    load_raw_cells,
    load_raw_table,
    open_warehouse,
    with_ascii_names,
)
from tidyward.sources.scratch import materialize


def mean_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean raw visit cost per specialty, ranked in ascending order."""
    costs = load_with_normalized_labels(
        spark, data_dir, VISITS, ["especialidad"]
    ).withColumn("costo", first_number("costo"))
    means = summaries.mean_by_category(costs, "especialidad", "costo")
    return means.withColumnsRenamed({"n_values": "n_costs", "mean_value": "mean_cost"})


def null_safe_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching raw patient rows per raw visit and insurer, using a null-safe join on patient ID."""
    patient_id = whole_number(PATIENTS.key).alias(PATIENTS.key)
    insurer = coalesce("prevision", lit(UNKNOWN)).alias("prevision")
    visits = load_raw_table(spark, data_dir, VISITS).select(ORDER, patient_id)
    patients = load_with_normalized_labels(
        spark, data_dir, PATIENTS, ["prevision"]
    ).select(ORDER, patient_id, insurer)
    matches = count_null_safe_matches(
        visits, patients, PATIENTS.key, "prevision", ORDER
    )
    return matches.fillna({"prevision": UNKNOWN}).withColumnRenamed(
        "first_match", "first_fila_paciente"
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compute pairwise correlations of visit ID, patient ID, cost and age over raw visits joined to raw patients."""
    visits = columns.coerce_keys(load_raw_table(spark, data_dir, VISITS), VISIT_KEYS)
    patients = columns.coerce_keys(
        load_raw_table(spark, data_dir, PATIENTS), [PATIENTS.key]
    )
    return correlate_joined(
        visits.withColumn("costo", first_number("costo")),
        [*VISIT_KEYS, "costo"],
        patients.withColumn("edad", raw_age("fecha_nacimiento", today)),
        "edad",
        PATIENTS.key,
        ORDER,
    )


def group_summary(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Summarize the final table's patients, costs, mean age and exam rate by specialty, highest mean cost first."""
    return analytics.specialty_summary(
        load_visit_features(spark, data_dir, analysis.SUMMARY_COLUMNS, today)
    )


def pivot_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mean total cost by specialty and insurer in wide format, and return it in long format."""
    visits = load_visit_features(spark, data_dir, analysis.PIVOT_COLUMNS)
    return analysis.write_cost_pivot(visits, open_warehouse(spark, output_dir))


def block_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total cost per consecutive 100-row block of the final table, and the mean of those means."""
    costs = load_visit_features(spark, data_dir, [*ROW_KEY, "costo_total"])
    return analysis.cost_block_means(costs, ROW_KEY).withColumnRenamed(
        "first_order", "first_fila"
    )


def zscore_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-scores of the minimum and maximum cleaned visit costs."""
    return summaries.zscore_range(
        load_visit_features(spark, data_dir, ["costo"]), "costo"
    )


def complete_cases(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return scaled cost, mean result and age for the rows of the final table where all three are non-null."""
    values = materialize(
        load_visit_features(
            spark, data_dir, [*ROW_KEY, "costo", "resultado_promedio", "edad"], today
        )
    )
    scaled = StandardScalerModel.fit(values, ["costo"]).transform(values)
    return columns.complete_cases(
        scaled, ["costo_scaled", "resultado_promedio", "edad"], keep=ROW_KEY
    )


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, patients and cost by specialty and month, with a year-over-year comparison of visits."""
    required_cols = [
        "especialidad",
        VISIT_YEAR,
        VISIT_MONTH,
        PATIENTS.key,
        "costo_total",
    ]
    return with_ascii_names(
        analytics.monthly_seasonality(
            load_visit_features(spark, data_dir, required_cols)
        )
    )


def exams_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of cleaned results outside their reference range, per exam type and laboratory."""
    required_cols = ["tipo_examen", "laboratorio", "resultado", "valor_referencia"]
    return analytics.exams_out_of_range(
        load_cleaned_table(spark, data_dir, EXAMS, required_cols)
    )


def unit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units used for each exam type, to detect averages over mixed units."""
    return analytics.unit_consistency(
        load_cleaned_table(
            spark, data_dir, EXAMS, ["tipo_examen", "unidad", "resultado"]
        )
    )


def dose_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize doses, durations and prices per drug, converting grams to milligrams."""
    required_cols = ["medicamento", "dosis", "duracion_dias", "costo_unitario"]
    return analytics.dose_comparison(
        load_cleaned_table(spark, data_dir, PRESCRIPTIONS, required_cols)
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new and historical visits per specialty to detect drift from the fitted encodings and cost statistics."""
    return analytics.feed_drift(
        load_raw_table(spark, data_dir, VISITS), read_table(spark, data_dir, FEED)
    )


def patient_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw patient rows linked by a shared ID or phone, to find duplicates that exact ID matching misses."""
    return analytics.patient_record_groups(load_raw_table(spark, data_dir, PATIENTS))


def repair_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace IQR outliers in costs and results until convergence, to show what a single pass misses."""
    cells = load_raw_cells(
        spark, data_dir, [(VISITS.name, "costo"), (EXAMS.name, "resultado")]
    )
    values = cells.weighted().select("series", amount("text").alias("value"), "n")
    return cells.named(outliers.replace_outliers_iteratively(values)).drop("table_name")


def zscore_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each specialty's typical cost range by iteratively removing z-score outliers until none remain."""
    costs = load_with_normalized_labels(
        spark, data_dir, VISITS, ["especialidad"]
    ).withColumn("costo", amount("costo"))
    return outliers.clip_by_zscore(costs, "especialidad", "costo", ORDER)
