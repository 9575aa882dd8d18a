"""Incremental updates that apply the feed of new and corrected visits to stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyward.plans.hospital import FEED, VISITS, read_raw, read_table
from tidyward.plans.incremental import (
    FinalTableStore,
    FittedFeatures,
    VisitStore,
    final_table_changes,
)
from tidyward.queries.inputs import (
    REPORT_DATE,
    load_cleaned_table,
    resolve_output_dir,
    load_raw_table,
)

# The columns of the final table that show the effects of a refresh.
REFRESH_COLUMNS = (
    "id_consulta",
    "fila_paciente",
    "id_paciente",
    "especialidad",
    "costo",
    "n_examenes",
    "n_medicamentos",
    "costo_total",
    "costo_total_scaled",
    "prevision_encoded",
    "especialidad_onehot",
    "gasto_total_paciente",
    "n_consultas_paciente",
)


def upsert_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the raw visits keyed by id, upsert the feed, and return the merged table."""
    store = VisitStore(spark, resolve_output_dir(spark, output_dir))
    store.load(load_raw_table(spark, data_dir, VISITS))
    store.merge(read_table(spark, data_dir, FEED))
    return store.visits.read()


def refresh_final_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Store the model-ready table, refresh it from the feed, and return its main columns."""
    store = FinalTableStore(spark, resolve_output_dir(spark, output_dir))
    store.build(read_raw(spark, data_dir), today)
    store.refresh(read_table(spark, data_dir, FEED), today)
    return store.final.read().select(*REFRESH_COLUMNS)


def diff_final_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Return the rows that the feed adds, removes or changes in the model-ready table, listing the changed columns."""
    store = FinalTableStore(spark, resolve_output_dir(spark, output_dir))
    store.build(read_raw(spark, data_dir), today)
    before = store.final.read()
    store.refresh(read_table(spark, data_dir, FEED), today)
    return final_table_changes(before, store.final.read())


def apply_fitted_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the cost scaler and specialty encoder on cleaned visits, then apply them unchanged to the feed."""
    fitted = FittedFeatures(spark, resolve_output_dir(spark, output_dir))
    fitted.fit(load_cleaned_table(spark, data_dir, VISITS, ["costo", "especialidad"]))
    return fitted.apply(read_table(spark, data_dir, FEED))
