"""DuckDB SQL equivalents of the queries in ``steps``."""

from tidyward.queries import sql_parts as sql
from tidyward.queries.sql_parts import WITH_CELLS, amount, key, label

CSV_SINK = "SELECT fila, nullif(COLUMNS(* EXCLUDE fila), '') FROM consultas"

DROP_NULL_KEYS = "SELECT * FROM consultas WHERE id_consulta IS NOT NULL"

DEDUP_ROWS = "SELECT min(fila) AS fila, * EXCLUDE fila, count(*) AS n_copies FROM consultas GROUP BY ALL"

DEDUP_BY_KEY = f"{sql.WITH_CLEANED} SELECT * FROM consultas_unique"

DEDUP_BY_NUMERIC_KEY = f"""
SELECT id AS id_paciente, * EXCLUDE (id, id_paciente),
    count(*) OVER same AS n_rows, count(DISTINCT p.id_paciente) OVER same AS n_spellings
FROM (SELECT *, {key("id_paciente")} AS id FROM pacientes) p WHERE id IS NOT NULL
WINDOW same AS (PARTITION BY id) QUALIFY fila = min(fila) OVER same
"""

STRIP_CONTROL_CHARS = (
    f"SELECT fila, {sql.remove_control_chars('COLUMNS(* EXCLUDE fila)')} FROM consultas"
)

NORMALIZE_TITLE = f"""
SELECT fila, {label("especialidad")} AS especialidad, {label("diagnostico_principal")} AS diagnostico_principal,
    {label("diagnostico_secundario")} AS diagnostico_secundario
FROM consultas
"""

NORMALIZE_ACRONYMS = f"SELECT fila, {sql.EXAM_TYPE} AS tipo_examen FROM examenes"

STRIP_WHITESPACE = f"SELECT fila, {sql.strip('unidad')} AS unidad FROM examenes"

PARSE_MIXED_DATES = f"""
{WITH_CELLS}
SELECT table_name, fila, {sql.day("text")} AS parsed, text IS NOT NULL AND parsed IS NULL AS invalid
FROM cells WHERE {sql.IS_DATE}
"""

CLEAN_NUMERIC = f"""
{WITH_CELLS}
SELECT column_name, fila, {amount("text")} AS amount, text IS NOT NULL AND amount IS NULL AS invalid
FROM cells WHERE {sql.IS_AMOUNT}
"""

EXTRACT_FIRST_NUMBER = (
    f"SELECT fila, {sql.first_number('costo')} AS first_number FROM consultas"
)

COERCE_KEYS = f"""
SELECT fila, {key("id_consulta")} AS id_consulta, {key("id_paciente")} AS id_paciente, {key("id_medico")} AS id_medico
FROM consultas
"""

SPLIT_QUANTITY_UNIT = f"""
SELECT fila, dosis, {sql.DOSE_VALUE} AS dosis_valor, {sql.DOSE_UNIT} AS dosis_unidad FROM medicamentos
"""

SPLIT_RANGE = f"""
SELECT fila, valor_referencia, {sql.reference_range_bound(1)} AS val_ref_min, {sql.reference_range_bound(2)} AS val_ref_max FROM examenes
"""

REPAIR_PHONE_NUMBERS = f"""
SELECT fila, {sql.PHONE} AS phone,
    CASE WHEN phone IS NOT NULL THEN 'ok' WHEN {sql.missing("telefono")} THEN 'missing' ELSE 'invalid' END AS status
FROM pacientes
"""

_PARSED_AMOUNTS = f"(SELECT fila, {amount('duracion_dias')} AS days, {amount('costo_unitario')} AS price FROM medicamentos)"

IMPUTE_MEDIAN = f"""
SELECT fila, coalesce(days, median(days) OVER ()) AS duracion_dias,
    coalesce(price, median(price) OVER ()) AS costo_unitario
FROM {_PARSED_AMOUNTS}
"""

IMPUTE_MEAN = f"""
SELECT fila, coalesce(days, avg(days) OVER ()) AS duracion_dias, coalesce(price, avg(price) OVER ()) AS costo_unitario,
    (days IS DISTINCT FROM duracion_dias)::INT + (price IS DISTINCT FROM costo_unitario)::INT AS n_filled
FROM {_PARSED_AMOUNTS}
"""

FILL_CONSTANTS = """
SELECT fila, coalesce(especialidad, 'Desconocido') AS especialidad,
    coalesce(diagnostico_principal, 'Sin diagnóstico') AS diagnostico_principal,
    coalesce(diagnostico_secundario, 'Sin diagnóstico secundario') AS diagnostico_secundario
FROM consultas
"""

REPLACE_OUTLIERS_IQR = f"""
WITH costs AS (SELECT fila, {amount("costo")} AS cost FROM consultas)
SELECT fila, CASE WHEN {sql.is_iqr_outlier("cost")} THEN median_value ELSE cost END AS costo
FROM costs, (SELECT {sql.quartiles("cost")} FROM costs)
"""

REPAIR_RESULTS_BY_TYPE = f"""
WITH results AS (
    SELECT fila, coalesce({label("tipo_examen")}, 'Desconocido') AS exam_type, {amount("resultado")} AS measured
    FROM examenes
),
filled AS (SELECT *, coalesce(measured, median(measured) OVER (PARTITION BY exam_type)) AS value FROM results)
SELECT fila, exam_type, CASE WHEN {sql.is_iqr_outlier("value")} THEN median_value ELSE value END AS resultado,
    CASE WHEN value IS NULL THEN 'missing' WHEN measured IS NULL THEN 'filled'
        WHEN {sql.is_iqr_outlier("value")} THEN 'outlier' ELSE 'kept' END AS action
FROM filled JOIN (SELECT exam_type, {sql.quartiles("value")} FROM filled GROUP BY 1) USING (exam_type)
"""

DROP_ORPHANS = f"SELECT * FROM examenes WHERE {key('id_consulta')} IN (SELECT {key('id_consulta')} FROM consultas)"
