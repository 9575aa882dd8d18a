"""Individual cleaning steps, each applied in isolation to a full raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from tidyward.functions.dates import mixed_date
from tidyward.functions.numbers import amount, first_number
from tidyward.functions.phones import phone_number, phone_status
from tidyward.operators import columns, dedup, joins, repair
from tidyward.plans.cleaning import ACRONYMS, deduplicate_by_id
from tidyward.plans.hospital import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    EXAMS,
    ORDER,
    PATIENTS,
    PRESCRIPTIONS,
    UNKNOWN,
    VISITS,
)
from tidyward.plans.settings import DEFAULT_FILL_VALUES
from tidyward.queries.inputs import (
    load_with_normalized_labels,
    resolve_output_dir,
    load_raw_cells,
    load_raw_table,
)
from tidyward.sources.csv import read_csv, write_csv

VISIT_IDS = ("id_consulta", "id_paciente", "id_medico")
VISIT_LABELS = ("especialidad", "diagnostico_principal", "diagnostico_secundario")
PRESCRIPTION_AMOUNTS = ("duracion_dias", "costo_unitario")


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the visits to CSV, overwriting a previous export, and read them back losslessly."""
    visits = load_raw_table(spark, data_dir, VISITS)
    path = f"{resolve_output_dir(spark, output_dir)}/{VISITS.name}"
    write_csv(visits, path)
    write_csv(visits, path)
    return read_csv(spark, path, visits.schema)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop visits with a null id."""
    return dedup.drop_null_keys(load_raw_table(spark, data_dir, VISITS), VISITS.key)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate visits and count the copies of each. Rows that only share an id are kept."""
    return dedup.deduplicate_rows(load_raw_table(spark, data_dir, VISITS), ORDER)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first visit row for each non-null raw id string."""
    return deduplicate_by_id(load_raw_table(spark, data_dir, VISITS), VISITS)


def dedup_by_numeric_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first patient row per integer id, so differently formatted ids cannot duplicate visits in a join."""
    return dedup.keep_first_per_numeric_key(
        load_raw_table(spark, data_dir, PATIENTS), PATIENTS.key, ORDER
    )


def strip_control_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove control characters from all string columns of the visits."""
    return columns.strip_control_chars(load_raw_table(spark, data_dir, VISITS))


def normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case each visit's specialty and diagnoses."""
    return load_with_normalized_labels(spark, data_dir, VISITS, VISIT_LABELS).select(
        ORDER, *VISIT_LABELS
    )


def normalize_acronyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case each exam's type, keeping the acronyms TAC, PCR and ECG in uppercase."""
    exam_types = load_raw_table(spark, data_dir, EXAMS).select(ORDER, "tipo_examen")
    return columns.normalize_acronyms(exam_types, ["tipo_examen"], ACRONYMS)


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from each exam's unit, preserving case."""
    return columns.strip_whitespace(
        load_raw_table(spark, data_dir, EXAMS).select(ORDER, "unidad"), ["unidad"]
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw date cell, flagging non-null values that fail to parse as ``invalid``."""
    cells = load_raw_cells(spark, data_dir, DATE_COLUMNS)
    parsed = cells.named(cells.rows()).withColumn("parsed", mixed_date("text"))
    return parsed.select(
        "table_name",
        ORDER,
        "parsed",
        (isnotnull("text") & isnull("parsed")).alias("invalid"),
    )


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw amount cell, flagging non-null values that fail to parse as ``invalid``."""
    cells = load_raw_cells(spark, data_dir, AMOUNT_COLUMNS)
    parsed = cells.named(cells.rows()).withColumn("amount", amount("text"))
    return parsed.select(
        "column_name",
        ORDER,
        "amount",
        (isnotnull("text") & isnull("amount")).alias("invalid"),
    )


def extract_first_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first unsigned number from each visit's cost string."""
    return load_raw_table(spark, data_dir, VISITS).select(
        ORDER, first_number("costo").alias("first_number")
    )


def coerce_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each visit's three ids to integers."""
    return columns.coerce_keys(
        load_raw_table(spark, data_dir, VISITS).select(ORDER, *VISIT_IDS), VISIT_IDS
    )


def split_quantity_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each prescription's dose into a quantity and a unit."""
    doses = load_raw_table(spark, data_dir, PRESCRIPTIONS).select(ORDER, "dosis")
    return columns.split_quantity_unit(doses, "dosis", "dosis_valor", "dosis_unidad")


def split_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each exam's reference range into numeric lower and upper bounds."""
    ranges = load_raw_table(spark, data_dir, EXAMS).select(ORDER, "valor_referencia")
    return columns.split_range(ranges, "valor_referencia", "val_ref_min", "val_ref_max")


def repair_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each patient's phone number to +56 plus nine digits, with a status of ok, missing or invalid."""
    patients = load_raw_table(spark, data_dir, PATIENTS)
    return patients.select(
        ORDER,
        phone_number("telefono").alias("phone"),
        phone_status("telefono").alias("status"),
    )


def _load_prescription_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_amounts = load_raw_table(spark, data_dir, PRESCRIPTIONS).select(
        ORDER, *PRESCRIPTION_AMOUNTS
    )
    return columns.parse_amounts(raw_amounts, PRESCRIPTION_AMOUNTS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prescription durations and unit costs with each column's exact median."""
    return repair.impute_median(
        _load_prescription_amounts(spark, data_dir), PRESCRIPTION_AMOUNTS
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prescription durations and unit costs with the column mean, counting imputed values per row."""
    null_count = sum(isnull(name).cast("int") for name in PRESCRIPTION_AMOUNTS)
    amounts = _load_prescription_amounts(spark, data_dir).withColumn(
        "n_gaps", null_count
    )
    imputed = repair.impute_mean(amounts, PRESCRIPTION_AMOUNTS)
    return imputed.select(
        ORDER, *PRESCRIPTION_AMOUNTS, (col("n_gaps") - null_count).alias("n_filled")
    )


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in each visit's specialty and diagnoses with their default values."""
    return columns.fill_constants(
        load_raw_table(spark, data_dir, VISITS).select(ORDER, *VISIT_LABELS),
        DEFAULT_FILL_VALUES,
    )


def replace_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace visit costs outside the IQR bounds with the median. Nulls are preserved."""
    costs = load_raw_table(spark, data_dir, VISITS).select(
        ORDER, amount("costo").alias("costo")
    )
    return repair.replace_outliers(costs, ["costo"])


def repair_results_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing results and replace outliers within each exam type, recording the action taken per row."""
    results = load_with_normalized_labels(
        spark, data_dir, EXAMS, ["tipo_examen"]
    ).select(
        ORDER,
        coalesce("tipo_examen", lit(UNKNOWN)).alias("exam_type"),
        amount("resultado").alias("resultado"),
    )
    return repair.repair_within_groups(results, "exam_type", "resultado", ORDER)


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw exams that have no matching raw visit."""
    return joins.drop_orphans(
        load_raw_table(spark, data_dir, EXAMS),
        VISITS.key,
        load_raw_table(spark, data_dir, VISITS),
        ORDER,
    )
