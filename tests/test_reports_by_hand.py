"""Tests for reports against hand-calculated results on small tables. All records are synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tidyward.queries.catalog import QUERIES

# A row's list index is its ``fila``. Fields are pipe-delimited, and empty fields are null.
#
# Cleaning keeps patients 0, 1 and 5, visits 0 to 3, exams 0 to 3 and prescriptions 0 to 3. Parseable costs after dedup
# are 100, 200, 300 and 9000, so nulls are imputed as 250, the IQR bounds are 50 and 450, and 9000 also becomes 250.
TABLES = {
    "pacientes": [
        "1.0|1986-01-01|F|fondo|norte|",
        "2.0|01/07/2024| f ||Norte\x07|",
        "1.0|1899-12-31|M|otro|norte|555",
        "2.0|01/07/2024| f ||Norte\x07|",
        "|00/00/0000|\t|OTRO|sur  alto|",
        "3|2/1/2026|F|fondo||",
    ],
    "consultas": [
        "10|1|7|2024-03-05|cardio|tos||$100",
        "11|1.0|7|6/3/2025|CARDIO|tos||200",
        "12|2|7|2024-02-09|niños|tos||",
        "13|2|7|2025-05-01|cardio|tos||9000",
        "14|99|7| 2025-05-02|niños|tos||300",
        "|x|7|||||-5",
    ],
    "examenes": [
        "20|10|2024-03-04|tac|10|mg|10-20|uno",
        "21|10|2024-03-05|TAC|30| mg |10-20|uno",
        "22|11||tac|20|g|25-90|uno",
        "23|11||tac|alto||90-25|",
        "24|14||tac|20|||",
        "25|77||tac|20|||",
        "26|s/n||tac|20|||",
    ],
    "medicamentos": [
        "30|10|alfa|1.5 G||400|40",
        "31|10|ALFA|500mg|||~20",
        "32|12|alfa|5 ml||0|caro",
        "33|12|alfa|12 gotas||2|0",
    ],
}
FEED = [
    (0, "cardio", "50"),
    (0, "cardio", "50"),
    (1, "cardio", "70"),
    (2, "ojos", None),
    (3, " ", "1"),
]

VISITS = "table_name = 'consultas'"
GENDER = "column_name = 'genero'"
PATIENTS_FILTER = "table_name = 'pacientes'"

# Maps each query name to (row filter, columns to drop, expected rows).
EXPECTED = {
    "cleaning_audit": (
        "n_rows > 0 AND table_name = 'examenes'",
        ["table_name"],
        [
            ("bad_number", "resultado", 1),
            ("fill", "resultado", 1),
            ("outlier", "resultado", 2),
            ("fill", "laboratorio", 4),
            ("orphan", "id_consulta", 3),
        ],
    ),
    "cleaning_quarantine": (
        "true",
        [],
        [
            ("pacientes", 2, "repeated_key", 0),
            ("pacientes", 3, "repeated_row", 1),
            ("pacientes", 4, "null_key", None),
            ("consultas", 4, "parent_missing", None),
            ("consultas", 5, "null_key", None),
            ("examenes", 4, "parent_dropped", None),
            ("examenes", 5, "parent_missing", None),
            ("examenes", 6, "no_parent_id", None),
        ],
    ),
    "repair_log": (
        "column_name != 'resultado'",
        [],
        [
            ("costo", 2, "filled_null", None, 250.0),
            ("costo", 3, "outlier", "9000", 250.0),
            ("duracion_dias", 1, "filled_null", None, 2.0),
            ("costo_unitario", 2, "filled_unreadable", "caro", 20.0),
        ],
    ),
    "cleaning_impact": (
        "column_name = 'costo_unitario'",
        ["column_name"],
        [
            ("raw", 3, 0.0, 40.0, 20.0, 20.0, 20.0),
            ("cleaned", 4, 0.0, 40.0, 20.0, 20.0, math.sqrt(800 / 3)),
        ],
    ),
    "issue_register": (
        "tabla = 'pacientes' AND columna IN ('id_paciente', 'fecha_nacimiento', 'genero') OR columna = 'dosis'",
        ["tabla", "descripcion", "accion_sugerida"],
        [
            ("id_paciente", "Valor nulo", 1),
            ("id_paciente", "Float → Int", 4),
            ("fecha_nacimiento", "Fecha mixta", 2),
            ("genero", "Valor nulo", 1),
            ("genero", "Case + espacios", 1),
            ("dosis", "Valor mixto", 4),
        ],
    ),
    "structure_profile": (GENDER, [], [("pacientes", "genero", 3, "string", 6, 6)]),
    "head_tail": (
        "position IN (1, 5) AND table_name IN ('examenes', 'medicamentos')",
        ["cells"],
        [
            ("examenes", "head", 1, 0),
            ("examenes", "head", 5, 4),
            ("examenes", "tail", 1, 2),
            ("examenes", "tail", 5, 6),
            ("medicamentos", "head", 1, 0),
            ("medicamentos", "tail", 1, 0),
        ],
    ),
    "null_profile": (
        "column_name IN ('genero', 'telefono')",
        ["table_name"],
        [("genero", 0, 1, 1, 16.67), ("telefono", 5, 0, 5, 83.33)],
    ),
    "missing_patterns": (
        PATIENTS_FILTER,
        ["table_name"],
        [
            ("telefono", 1, 0, 0),
            ("prevision, telefono", 2, 1, 3),
            ("", 1, 2, 2),
            ("id_paciente, genero, telefono", 1, 4, 4),
            ("comuna, telefono", 1, 5, 5),
        ],
    ),
    "duplicate_profile": (
        PATIENTS_FILTER,
        ["table_name"],
        [("id_paciente", 6, 1, 2, 100 / 6, 200 / 6)],
    ),
    "duplicate_key_rows": (
        "true",
        ["table_name", "cells"],
        [("key", 1, 0, "1.0", 2), ("key", 2, 1, "2.0", 2)]
        + [
            ("row", 1, 0, "1.0", 2),
            ("row", 2, 1, "2.0", 2),
            ("row", 3, 2, "1.0", 2),
            ("row", 4, 3, "2.0", 2),
        ],
    ),
    "duplicate_key_conflicts": (
        "column_name IN ('genero', 'comuna', 'telefono', 'costo')",
        ["table_name"],
        [
            ("genero", 2, 1, 0),
            ("comuna", 2, 0, 0),
            ("telefono", 2, 0, 1),
            ("costo", 0, 0, 0),
        ],
    ),
    "orphan_report": (
        "true",
        ["column_name"],
        [
            ("consultas", 5, 1, 20.0, [99]),
            ("examenes", 6, 1, 100 / 6, [77]),
            ("medicamentos", 4, 0, 0.0, []),
        ],
    ),
    "categorical_profile": (
        "column_name IN ('genero', 'frecuencia')",
        ["table_name"],
        [("genero", 4, 3, True, True, True), ("frecuencia", 0, 0, False, False, True)],
    ),
    "string_quality": (
        "column_name IN ('genero', 'comuna', 'frecuencia')",
        ["table_name"],
        [
            ("genero", 6, 2, 2, 0, 3, 2, 0, True, ["F", " f ", "M", " f ", "F"]),
            ("comuna", 5, 0, 0, 1, 0, 3, 2, False, []),
        ],
    ),
    "label_variants": (
        "column_name = 'comuna'",
        ["column_name"],
        [
            ("norte", "Norte", 2, 2, 0.5),
            ("Norte\x07", "Norte", 2, 2, 0.5),
            ("sur  alto", "Sur  Alto", 1, 1, 1.0),
        ],
    ),
    "box_stats": (
        "column_name = 'costo'",
        ["table_name"],
        [("costo", 100.0, 200.0, 300.0, 5.0, 300.0, 0, 1)],
    ),
    "business_range_audit": (
        "measure IN ('costo', 'costo_unitario', 'duracion_dias')",
        ["table_name"],
        [
            ("costo", 5.0, 9000.0, 1921.0, 0, None, 1),
            ("costo_unitario", 0.0, 40.0, 20.0, 1, None, 2),
            ("duracion_dias", 0.0, 400.0, 134.0, 1, 1, 1),
        ],
    ),
    "date_format_census": (
        "true",
        ["column_name"],
        [
            ("pacientes", 2, 3, 1, 0),
            ("consultas", 4, 0, 1, 1),
            ("examenes", 2, 0, 0, 5),
        ],
    ),
    "date_profile": (
        "table_name != 'examenes'",
        ["table_name", "column_name"],
        [
            (5, 1, date(1899, 12, 31), date(2026, 1, 2), 1, 1),
            (4, 1, date(2024, 2, 9), date(2025, 5, 1), 0, 0),
        ],
    ),
    "date_order_audit": ("true", [], [("consultas", 4, 1, 1), ("examenes", 2, 1, 1)]),
    "year_counts": (VISITS, ["table_name", "column_name"], [(2024, 2), (2025, 2)]),
    "group_summary": (
        "true",
        [],
        [
            ("Niños", 1, 270.0, 270.0, 1.5, 0.0, 1),
            ("Cardio", 2, 203.33, 250.0, 27.17, 66.67, 2),
        ],
    ),
    "monthly_seasonality": (
        "especialidad = 'Cardio'",
        ["especialidad"],
        [
            (2024, 3, 1, 1, 160.0, 1.0, 0),
            (2025, 3, 1, 1, 200.0, 0.5, 1),
            (2025, 5, 1, 1, 250.0, 0.5, 0),
        ],
    ),
    # The exam results have an IQR of zero, so cleaning sets every result to 20.
    "exams_out_of_range": (
        "true",
        [],
        [("TAC", "Uno", 3, 3, 1, 0, 100 / 3), ("TAC", "Desconocido", 1, 0, 0, 0, None)],
    ),
    "unit_consistency": (
        "true",
        ["tipo_examen"],
        [("mg", 2, 20.0, 0.5), ("g", 1, 20.0, 0.25), (None, 1, 20.0, 0.25)],
    ),
    # "12 gotas" is parsed as 12 grams.
    "dose_comparison": (
        "true",
        [],
        [
            ("Alfa", "mg", 3, 500.0, 1500.0, 12000.0, 404 / 3, 20.0),
            ("Alfa", "ml", 1, 5.0, 5.0, 5.0, 0.0, 20.0),
        ],
    ),
    "feed_drift": (
        "true",
        [],
        [
            ("Cardio", 3, 2, 0.5, 0.5, 200.0, 60.0, "both"),
            ("Niños", 2, 0, 1 / 3, 0.0, 300.0, None, "gone"),
            ("Ojos", 0, 1, 0.0, 0.25, None, None, "new"),
            ("Desconocido", 1, 1, 1 / 6, 0.25, -5.0, 1.0, "both"),
        ],
    ),
    "null_safe_lookup_join": (
        "fila NOT IN (1, 3)",
        [],
        [
            (0, 1, "Fondo", 1, 0),
            (0, 1, "Otro", 1, 2),
            (2, 2, "Desconocido", 2, 1),
            (4, 99, "Desconocido", 0, None),
            (5, None, "Otro", 1, 4),
        ],
    ),
    "impute_mean": ("fila IN (1, 2)", [], [(1, 134.0, 20.0, 1), (2, 0.0, 20.0, 1)]),
}


@pytest.fixture(scope="module")
def results(spark, small_dir, tmp_path_factory):
    """Compute the selected rows and columns of each report concurrently, returning futures keyed by query name."""
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, lines in TABLES.items():
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        rows = (
            [index, *(field or None for field in line.split("|"))]
            for index, line in enumerate(lines)
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    messages = [
        dict(zip(("fila", "especialidad", "costo"), message)) for message in FEED
    ]
    feed_table = pa.Table.from_pylist(
        messages, pq.read_schema(f"{small_dir}/consultas_nuevas.parquet")
    )
    pq.write_table(feed_table, data_dir / "consultas_nuevas.parquet")

    def compute_report(name: str) -> pa.Table:
        condition, drop_columns, _ = EXPECTED[name]
        return (
            QUERIES[name](spark, str(data_dir))
            .filter(condition)
            .drop(*drop_columns)
            .toArrow()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compute_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name][-1])
