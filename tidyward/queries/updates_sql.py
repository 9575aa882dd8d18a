"""DuckDB SQL equivalents of the queries in ``updates``."""

from tidyward.queries import sql_parts as sql

UPSERT_VISITS = f"""
WITH rows AS (
    SELECT {sql.key("id_consulta")} AS id, * FROM (
        SELECT false AS fed, * FROM consultas UNION ALL SELECT true, * EXCLUDE recibido FROM consultas_nuevas
    )
)
SELECT id AS id_consulta,
    CASE WHEN NOT fed THEN 'kept' WHEN bool_and(fed) OVER (PARTITION BY id) THEN 'inserted'
        ELSE 'updated' END AS action,
    * EXCLUDE (id, fed, id_consulta)
FROM rows WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fed DESC, if(fed, -fila, fila)) = 1
"""

_WITH_REFRESHED = f"""
WITH merged AS (SELECT * EXCLUDE action REPLACE (id_consulta::VARCHAR AS id_consulta) FROM ({UPSERT_VISITS})),
{sql.cleaning(visits="merged")}, {sql.TRANSFORMATION_CTES}
"""

REFRESH_FINAL_DATASET = f"""
{_WITH_REFRESHED}
SELECT id_consulta, fila_paciente, id_paciente, especialidad, costo, n_examenes, n_medicamentos, costo_total,
    costo_total_scaled, prevision_encoded, especialidad_onehot, gasto_total_paciente, n_consultas_paciente
FROM final
"""

_EXACT_COLUMNS = (
    "id_paciente",
    "id_medico",
    "fecha",
    "especialidad",
    "diagnostico_principal",
    "diagnostico_secundario",
    "fecha_nacimiento",
    "genero",
    "prevision",
    "comuna",
    "n_examenes",
    "n_medicamentos",
)
_DIFFERENCES = [
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)" for name in _EXACT_COLUMNS
] + [
    f"""if(coalesce(abs(o.{name} - n.{name}) > 1e-9 * greatest(abs(o.{name}), abs(n.{name}), 1),
        o.{name} IS DISTINCT FROM n.{name}), '{name}', NULL)"""
    for name in ("costo", "resultado_promedio", "costo_medicamentos")
]

DIFF_FINAL_DATASET = f"""
WITH o AS (
    {sql.WITH_FINAL} SELECT *, row_number() OVER (PARTITION BY id_consulta, fila_paciente ORDER BY fila) AS nth
    FROM features
), n AS ({_WITH_REFRESHED} SELECT *, 1 AS nth FROM features)
SELECT CASE WHEN o.fila IS NULL THEN 'added' WHEN n.fila IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(o.fila, n.fila) AS fila, fila_paciente, id_consulta,
    if(change = 'changed', list_sort(list_distinct([{", ".join(_DIFFERENCES)}])), []) AS changed_columns,
    o.costo_total AS costo_total_old, n.costo_total AS costo_total_new
FROM o FULL JOIN n USING (id_consulta, fila_paciente, nth) WHERE change <> 'changed' OR len(changed_columns) > 0
"""

APPLY_FITTED_FEATURES = f"""
{sql.WITH_CLEANED},
fitted AS (
    SELECT avg(coalesce(costo, 0)) AS mean, coalesce(nullif(stddev_pop(coalesce(costo, 0)), 0), 1) AS sd,
        list_sort(list_distinct(list(nullif(especialidad, '')))) AS known
    FROM consultas_cleaned
),
messages AS (
    SELECT DISTINCT fila, coalesce({sql.amount("costo")}, 0) AS cost, {sql.KNOWN_SPECIALTY} AS especialidad
    FROM consultas_nuevas
)
SELECT fila, {sql.rounded("(cost - mean) / sd", 4)} AS costo_scaled, especialidad,
    list_position(known, especialidad) - 1 AS especialidad_encoded
FROM messages, fitted
"""
