"""DuckDB SQL equivalents of the ``features`` queries."""

from tidyward.queries.sql_parts import (
    SCALED_COLUMNS,
    WITH_CLEANED,
    WITH_FINAL,
    age,
    key,
)

INTEGRATE_TABLES = f"{WITH_FINAL} SELECT * FROM integrated"
DERIVE_FEATURES = f"{WITH_FINAL} SELECT * FROM features"
FINAL_DATASET = f"{WITH_FINAL} SELECT * FROM final"

RUN_SINGLE_STAGE = f"""
{WITH_FINAL}
SELECT id_paciente, gasto_total_paciente, n_consultas_paciente, costo_promedio_consulta,
    count(*) AS n_rows, min(fecha) AS first_visit, max(fecha) AS last_visit
FROM final GROUP BY ALL
"""

LOOKUP_JOIN = f"""
{WITH_CLEANED}
SELECT v.fila, v.id_paciente, p.fila AS fila_paciente, fecha_nacimiento,
    nullif(genero, '') AS genero, nullif(prevision, '') AS prevision, nullif(comuna, '') AS comuna
FROM (SELECT fila, {key("id_paciente")} AS id_paciente FROM consultas) v
LEFT JOIN pacientes_cleaned p ON v.id_paciente = {key("p.id_paciente")}
"""

CHILD_MEAN_COUNT = f"""
{WITH_FINAL} SELECT visit AS id_consulta, mean AS resultado_promedio, n AS n_examenes FROM exam_totals
"""

CHILD_SUM_COUNT = f"""
{WITH_FINAL} SELECT visit AS id_consulta, coalesce(cost, 0) AS costo_medicamentos, n AS n_medicamentos FROM drug_totals
"""

AGE_YEARS = f"{WITH_CLEANED} SELECT fila, fecha_nacimiento, {age('fecha_nacimiento')} AS edad FROM pacientes_cleaned"

BIN_LABELS = f"""
SELECT fila, edad, coalesce(band, 'Desconocido') AS grupo_etario
FROM ({AGE_YEARS}) LEFT JOIN (
    VALUES (0, 18, 'Pediátrico'), (18, 35, 'Joven'), (35, 60, 'Adulto'), (60, 80, 'Adulto mayor'), (80, 120, 'Longevo')
) bands (low, high, band) ON edad >= low AND edad < high
"""


def _select_final_columns(columns: str) -> str:
    return f"{WITH_FINAL} SELECT fila, fila_paciente, {columns} FROM final"


ATTACH_ROLLUPS = _select_final_columns(
    "id_consulta, resultado_promedio, n_examenes, costo_medicamentos, n_medicamentos"
)
TOTAL_COST = _select_final_columns("costo, costo_medicamentos, costo_total")
THRESHOLD_FLAG = _select_final_columns("resultado_promedio, resultado_fuera_rango")
DATE_PARTS = _select_final_columns("fecha, anio_consulta, mes_consulta")
STANDARD_SCALE = _select_final_columns(
    ", ".join(f"{column}_scaled" for column in SCALED_COLUMNS)
)
LABEL_ENCODE = _select_final_columns(
    "genero, prevision, genero_encoded, prevision_encoded"
)
ONE_HOT_ENCODE = _select_final_columns(
    "especialidad, grupo_etario, especialidad_onehot, grupo_etario_onehot"
)
ENTITY_AGGREGATES = _select_final_columns(
    "id_paciente, gasto_total_paciente, n_consultas_paciente, costo_promedio_consulta"
)
