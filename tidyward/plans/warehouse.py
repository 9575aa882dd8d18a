"""Storage for job outputs: named datasets in the intermediate, primary and reporting layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidyward.plans.hospital import ORDER, TABLES
from tidyward.sources.datasets import Format, read_dataset, write_dataset

# Row order of the patient record joined to a visit. Together with the visit's row order it forms a unique key.
PATIENT_ORDER = "fila_paciente"
ROW_KEY = (ORDER, PATIENT_ORDER)


@dataclass(frozen=True)
class Dataset:
    """An output dataset. User-facing outputs are CSV; those read only by downstream steps are Parquet."""

    name: str
    layer: str = "reporting"
    file_format: Format = "parquet"


CLEANED = {
    table: Dataset(f"{table.name}_cleaned", "intermediate", "csv") for table in TABLES
}

INTEGRATED = Dataset("dataset_integrado", "primary")
FEATURES = Dataset("dataset_con_features", "primary")
SCALED = Dataset("dataset_normalizado", "primary")
ENCODED = Dataset("dataset_encoded", "primary")
FINAL = Dataset("dataset_final", "primary", "csv")

DIAGNOSTIC_REPORT = Dataset("reporte_diagnostico", file_format="csv")
BEFORE_AFTER = Dataset("comparacion_antes_despues", file_format="csv")
VALIDATION_REPORT = Dataset("reporte_validacion", file_format="csv")
SCHEMA_RESULTS = Dataset("resultado_esquema")
INTEGRITY_RESULTS = Dataset("resultado_integridad")
RUN_LOG = Dataset("run_log")
ISSUE_REGISTER = Dataset("issue_register", file_format="csv")


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes datasets under one output directory, on any file system that Spark can access."""

    spark: SparkSession
    folder: str

    def path(self, dataset: Dataset) -> str:
        """Return the dataset's directory path."""
        return f"{self.folder.rstrip('/')}/{dataset.layer}/{dataset.name}"

    def write(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite the dataset and return a DataFrame that reads it back. CSV output omits the row order columns."""
        if dataset.file_format == "csv":
            df = df.drop(*ROW_KEY)
        return write_dataset(df, self.path(dataset), dataset.file_format)

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset with the schema it was written with. Raise ``MissingDatasetError`` if it does not exist."""
        return read_dataset(self.spark, self.path(dataset))
