"""Names, relationships, column types and readers for the raw hospital tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidyward.session import map_concurrently
from tidyward.sources import files
from tidyward.sources.csv import read_export
from tidyward.sources.datasets import MissingDatasetError
from tidyward.sources.scratch import materialize_with_cleanup

# Row number in the source export: unique and increasing in file order. It is not a data column.
ORDER = "fila"

UNKNOWN = "Desconocido"

# DataFrames keyed by table name.
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A raw table's name, primary key and parent. Its foreign key has the same name as the parent's primary key."""

    name: str
    key: str
    parent: TableSpec | None = None

    def lineage(self) -> tuple[TableSpec, ...]:
        """Return this table and all its ancestors, root first."""
        return (*self.parent.lineage(), self) if self.parent else (self,)


PATIENTS = TableSpec("pacientes", "id_paciente")
VISITS = TableSpec("consultas", "id_consulta", PATIENTS)
EXAMS = TableSpec("examenes", "id_examen", VISITS)
PRESCRIPTIONS = TableSpec("medicamentos", "id_prescripcion", VISITS)

TABLES = (PATIENTS, VISITS, EXAMS, PRESCRIPTIONS)
PRIMARY_KEYS = {table.name: table.key for table in TABLES}

# Columns grouped by type, as (table, column). FOREIGN_KEYS maps each foreign key to the primary key it references.
FOREIGN_KEYS = {
    (table.name, table.parent.key): (table.parent.name, table.parent.key)
    for table in TABLES
    if table.parent
}
ID_COLUMNS = (*PRIMARY_KEYS.items(), *FOREIGN_KEYS, ("consultas", "id_medico"))
DATE_COLUMNS = (
    ("pacientes", "fecha_nacimiento"),
    ("consultas", "fecha"),
    ("examenes", "fecha_examen"),
)
AMOUNT_COLUMNS = (
    ("consultas", "costo"),
    ("examenes", "resultado"),
    ("medicamentos", "duracion_dias"),
    ("medicamentos", "costo_unitario"),
)
LABEL_COLUMNS = (
    ("pacientes", "genero"),
    ("pacientes", "prevision"),
    ("pacientes", "comuna"),
    ("consultas", "especialidad"),
    ("consultas", "diagnostico_principal"),
    ("consultas", "diagnostico_secundario"),
    ("examenes", "laboratorio"),
    ("medicamentos", "medicamento"),
)

# Data columns of visits and exams, and the field names and declared types of incoming prescription records.
VISIT_COLUMNS = (
    "id_consulta",
    "id_paciente",
    "id_medico",
    "fecha",
    "especialidad",
    "diagnostico_principal",
    "diagnostico_secundario",
    "costo",
)
EXAM_COLUMNS = (
    "id_examen",
    "id_consulta",
    "fecha_examen",
    "tipo_examen",
    "resultado",
    "unidad",
    "valor_referencia",
    "laboratorio",
)
PRESCRIPTION_TYPES = {
    "id_prescripcion": "double",
    "id_consulta": "double",
    "medicamento": "string",
    "dosis": "string",
    "frecuencia": "string",
    "duracion_dias": "double",
    "costo_unitario": "double",
}
PRESCRIPTION_COLUMNS = tuple(PRESCRIPTION_TYPES)

# Streaming reads of raw visits and exams require an explicit schema.
VISIT_SCHEMA = ", ".join(
    [f"{ORDER} bigint", *(f"{name} string" for name in VISIT_COLUMNS)]
)
EXAM_SCHEMA = ", ".join(
    [f"{ORDER} bigint", *(f"{name} string" for name in EXAM_COLUMNS)]
)

# Feed of new and corrected visits. Here ORDER is the sender's sequence number and "recibido" is the first arrival time.
FEED = "consultas_nuevas"
FEED_SCHEMA = ", ".join(
    [
        f"{ORDER} bigint",
        "recibido timestamp",
        *(f"{name} string" for name in VISIT_COLUMNS),
    ]
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which must have the ``ORDER`` column, falling back to the raw export ``<name>.csv``.

    A CSV export is parsed once and materialized in the shared directory, which also keeps its row numbers stable.
    """
    if files.exists(spark, f"{input_dir}/{name}.parquet"):
        return spark.read.parquet(f"{input_dir}/{name}.parquet")
    if files.exists(spark, f"{input_dir}/{name}.csv"):
        return materialize_with_cleanup(
            spark,
            lambda: read_export(spark, f"{input_dir}/{name}.csv", ORDER),
            dense=True,
        )
    raise MissingDatasetError(f"{input_dir} has neither {name}.parquet nor {name}.csv")


def read_raw(
    spark: SparkSession, input_dir: str, tables: Sequence[TableSpec] = TABLES
) -> dict[str, DataFrame]:
    """Read the raw tables in ``input_dir``."""
    return map_concurrently(
        spark,
        (table.name for table in tables),
        lambda name: read_table(spark, input_dir, name),
    )
