"""Feature engineering queries: end-to-end jobs for the model-ready table, plus individual joins and features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidyward.functions.dates import age_in_years
from tidyward.operators import joins
from tidyward.operators.columns import coerce_keys
from tidyward.plans import transform
from tidyward.plans.hospital import (
    EXAMS,
    ORDER,
    PATIENTS,
    PRESCRIPTIONS,
    VISITS,
    read_raw,
)
from tidyward.plans.run import run
from tidyward.plans.transform import JOINED_COLUMNS, PATIENT_TOTALS, FinalTable
from tidyward.plans.warehouse import FEATURES, FINAL, INTEGRATED, PATIENT_ORDER, ROW_KEY
from tidyward.queries.inputs import (
    REPORT_DATE,
    load_cleaned_table,
    load_visit_features,
    resolve_output_dir,
    load_raw_table,
    open_warehouse,
    with_ascii_names,
)
from tidyward.sources.scratch import materialize, temporary_tables


def integrate_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return cleaned visits joined with patient attributes and exam and prescription aggregates."""
    with temporary_tables(spark):
        return open_warehouse(spark, output_dir).write(
            INTEGRATED, transform.integrate_raw(read_raw(spark, data_dir))
        )


def derive_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Write and return the integrated visits with age, age band, total cost, high-result flag, year and month."""
    with temporary_tables(spark):
        features = load_visit_features(spark, data_dir, today=today)
        return with_ascii_names(
            open_warehouse(spark, output_dir).write(FEATURES, features)
        )


def final_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Write the model-ready table with one column per one-hot flag, and return it with the flags as arrays."""
    final_table = FinalTable.from_raw(read_raw(spark, data_dir), today)
    open_warehouse(spark, output_dir).write(FINAL, final_table.with_flag_columns())
    return with_ascii_names(final_table.with_flag_arrays())


def run_single_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Run cleaning, then transform from its persisted output only, and aggregate the final table by patient."""
    warehouse_dir = resolve_output_dir(spark, output_dir)
    run(spark, data_dir, warehouse_dir, stage="cleaning")
    final_df = run(spark, data_dir, warehouse_dir, today=today, stage="transform").read(
        FINAL
    )
    return final_df.groupBy(PATIENTS.key).agg(
        *(F.max(column).alias(column) for column in PATIENT_TOTALS),
        count("*").alias("n_rows"),
        F.min("fecha").alias("first_visit"),
        F.max("fecha").alias("last_visit"),
    )


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw visits to cleaned patient attributes on patient id; unmatched visits get nulls."""
    visits = coerce_keys(
        load_raw_table(spark, data_dir, VISITS).select(ORDER, PATIENTS.key),
        [PATIENTS.key],
    )
    patients = transform.select_patient_attributes(
        load_cleaned_table(spark, data_dir, PATIENTS, JOINED_COLUMNS[PATIENTS])
    )
    return joins.lookup_join(
        visits,
        patients,
        PATIENTS.key,
        [PATIENT_ORDER, *transform.PATIENT_TRAITS],
        ORDER,
    )


def child_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean result and exam count for each visit with cleaned exams."""
    return transform.exam_totals(
        load_cleaned_table(spark, data_dir, EXAMS, JOINED_COLUMNS[EXAMS])
    )


def child_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of unit prices and the prescription count for each visit with cleaned prescriptions."""
    return transform.prescription_totals(
        load_cleaned_table(
            spark, data_dir, PRESCRIPTIONS, JOINED_COLUMNS[PRESCRIPTIONS]
        )
    )


def _load_feature_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_visit_features(spark, data_dir, [*ROW_KEY, *columns])


def attach_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exam and prescription aggregates for each integrated visit, defaulting to 0 if it has none."""
    agg_columns = (
        "resultado_promedio",
        "n_examenes",
        "costo_medicamentos",
        "n_medicamentos",
    )
    return _load_feature_columns(spark, data_dir, VISITS.key, *agg_columns)


def age_years(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return each cleaned patient's age in years."""
    patients = load_cleaned_table(
        spark, data_dir, PATIENTS, [ORDER, "fecha_nacimiento"]
    )
    return patients.select(
        ORDER, "fecha_nacimiento", age_in_years("fecha_nacimiento", today).alias("edad")
    )


def bin_labels(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return each cleaned patient's age band."""
    ages = age_years(spark, data_dir, today)
    return ages.select(
        ORDER, "edad", transform.age_band(col("edad")).alias("grupo_etario")
    )


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit cost, prescription cost and their sum for each integrated visit."""
    return _load_feature_columns(
        spark, data_dir, "costo", "costo_medicamentos", "costo_total"
    )


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean exam result and high-result flag for each integrated visit."""
    return _load_feature_columns(
        spark, data_dir, "resultado_promedio", "resultado_fuera_rango"
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, year and month of each integrated visit."""
    return with_ascii_names(
        _load_feature_columns(
            spark, data_dir, "fecha", transform.VISIT_YEAR, transform.VISIT_MONTH
        )
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the amount and age columns across all integrated visits."""
    features = materialize(
        _load_feature_columns(spark, data_dir, *transform.SCALED_COLUMNS)
    )
    return transform.scale_features(features).drop(*transform.SCALED_COLUMNS)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode gender and insurer for each integrated visit."""
    labels = materialize(
        _load_feature_columns(spark, data_dir, *transform.CODED_COLUMNS)
    )
    return transform.fit_label_encoding(labels).transform(labels, ORDER)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode specialty and age band for each integrated visit."""
    labels = materialize(
        _load_feature_columns(spark, data_dir, *transform.FLAGGED_COLUMNS)
    )
    return transform.fit_one_hot_encoding(labels).as_arrays(labels)


def entity_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each integrated visit with its patient's total spending, visit count and mean cost."""
    visits = materialize(
        _load_feature_columns(spark, data_dir, *transform.VISIT_KEYS, "costo_total")
    )
    return transform.add_patient_totals(visits).select(
        *ROW_KEY, PATIENTS.key, *PATIENT_TOTALS
    )
