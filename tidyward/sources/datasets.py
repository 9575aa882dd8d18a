"""Read and write datasets, each a directory of CSV or Parquet files plus a manifest.

The manifest records the format and schema, so CSV files are read back with their numeric and date types and
without schema inference. It is written last as a commit marker: a directory without one indicates a failed write.
"""

from __future__ import annotations

import json
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidyward.sources import files
from tidyward.sources.csv import read_csv, write_csv
from tidyward.sources.scratch import DENSE_PARQUET

Format = Literal["csv", "parquet"]

MANIFEST = "_dataset.json"


class MissingDatasetError(FileNotFoundError):
    """Raised when a required dataset does not exist or was only partially written."""


def write_dataset(
    df: DataFrame, path: str, file_format: Format = "parquet"
) -> DataFrame:
    """Overwrite the dataset at ``path`` and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    if file_format == "csv":
        write_csv(df, path)
    else:
        files.check_replaceable(spark, path)
        df.write.mode("overwrite").options(**DENSE_PARQUET).parquet(path)
    manifest = {"format": file_format, "schema": df.schema.jsonValue()}
    files.write_text_atomic(spark, f"{path}/{MANIFEST}", json.dumps(manifest))
    return _scan(spark, path, file_format, df.schema)


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a fully written dataset exists at ``path``."""
    return files.exists(spark, f"{path}/{MANIFEST}")


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset at ``path`` using the schema in its manifest."""
    if not dataset_exists(spark, path):
        raise MissingDatasetError(
            f"no complete dataset at {path}; run the step that writes it first"
        )
    manifest = json.loads(files.read_text(spark, f"{path}/{MANIFEST}"))
    return _scan(
        spark, path, manifest["format"], StructType.fromJson(manifest["schema"])
    )


def _scan(
    spark: SparkSession, path: str, file_format: Format, schema: StructType
) -> DataFrame:
    return (
        read_csv(spark, path, schema)
        if file_format == "csv"
        else spark.read.schema(schema).parquet(path)
    )
