"""DuckDB SQL reference queries for ``analytics``."""

from tidyward.queries import sql_parts as sql
from tidyward.queries.sql_parts import (
    WITH_CLEANED,
    WITH_FINAL,
    count_if,
    key,
    label,
    percent,
    rounded,
    union,
)

MEAN_BY_CATEGORY = f"""
SELECT *, row_number() OVER (ORDER BY mean_cost NULLS LAST, especialidad)::INT AS position
FROM (
    SELECT {label("especialidad")} AS especialidad, count({sql.first_number("costo")}) AS n_costs,
        avg({sql.first_number("costo")}) AS mean_cost
    FROM consultas WHERE especialidad IS NOT NULL GROUP BY 1
)
"""

NULL_SAFE_LOOKUP_JOIN = f"""
SELECT v.fila, v.id AS id_paciente, coalesce(insurer, 'Desconocido') AS prevision, count(p.fila) AS n_matches,
    min(p.fila) AS first_fila_paciente
FROM (SELECT fila, {key("id_paciente")} AS id FROM consultas) v
LEFT JOIN (SELECT fila, {key("id_paciente")} AS id, {label("prevision")} AS insurer FROM pacientes) p
    ON v.id IS NOT DISTINCT FROM p.id
GROUP BY ALL
"""

_VARIABLES = ("id_consulta", "id_paciente", "costo", "edad")

CORRELATION_MATRIX = f"""
WITH joined AS (
    SELECT {key("id_consulta")} AS id_consulta, {key("v.id_paciente")} AS id_paciente,
        {sql.first_number("costo")} AS costo, {sql.age(sql.day("fecha_nacimiento"))} AS edad
    FROM consultas v LEFT JOIN pacientes p ON {key("v.id_paciente")} = {key("p.id_paciente")}
)
""" + union(
    f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_pairs,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM joined WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a in _VARIABLES for b in _VARIABLES
)

GROUP_SUMMARY = f"""
{WITH_FINAL}
SELECT especialidad, count(DISTINCT id_paciente) AS n_pacientes, {rounded("avg(costo_total)", 2)} AS costo_medio,
    {rounded("max(costo_total)", 2)} AS costo_max, {rounded("avg(edad)", 2)} AS edad_media,
    {sql.rounded_percent(count_if("n_examenes > 0"), "count(*)")} AS pct_con_examenes,
    row_number() OVER (ORDER BY costo_medio DESC, especialidad)::INT AS position
FROM final WHERE especialidad IS NOT NULL GROUP BY 1
"""

PIVOT_MEAN = f"""
{WITH_FINAL},
labelled AS (FROM final WHERE especialidad IS NOT NULL AND prevision IS NOT NULL),
grid AS (FROM (SELECT DISTINCT especialidad FROM labelled), (SELECT DISTINCT prevision FROM labelled))
SELECT especialidad, prevision, coalesce({rounded("avg(costo_total)", 0)}, 0) AS mean_cost, count(fila) AS n_rows
FROM grid LEFT JOIN labelled USING (especialidad, prevision) GROUP BY 1, 2
"""

BLOCK_MEANS = f"""
{WITH_FINAL}
SELECT block_no, count(*) AS n_rows, min(fila) AS first_fila, avg(costo_total) AS mean_cost,
    avg(mean_cost) OVER () AS mean_of_means
FROM (SELECT *, (row_number() OVER (ORDER BY fila, fila_paciente) - 1) // 100 AS block_no FROM final) GROUP BY 1
"""

ZSCORE_RANGE = f"""
{WITH_FINAL}
SELECT count(costo) AS n_values, avg(costo) AS mean_value, stddev_pop(costo) AS population_sd,
    (min(costo) - mean_value) / nullif(population_sd, 0) AS z_min,
    (max(costo) - mean_value) / nullif(population_sd, 0) AS z_max
FROM final
"""

COMPLETE_CASES = f"""
{WITH_FINAL}
SELECT fila, fila_paciente, costo_scaled, resultado_promedio, edad FROM final
WHERE costo_scaled IS NOT NULL AND resultado_promedio IS NOT NULL AND edad IS NOT NULL
"""

MONTHLY_SEASONALITY = f"""
{WITH_FINAL},
months AS (
    SELECT especialidad, anio_consulta, mes_consulta, count(*) AS n_visits, count(DISTINCT id_paciente) AS n_patients,
        sum(costo_total) AS total_cost
    FROM features WHERE especialidad IS NOT NULL AND fecha IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.n_visits / sum(m.n_visits) OVER (PARTITION BY m.especialidad, m.anio_consulta) AS share_of_year,
    coalesce(b.n_visits, 0) AS n_visits_year_before
FROM months m LEFT JOIN months b
    ON b.especialidad = m.especialidad AND b.mes_consulta = m.mes_consulta AND b.anio_consulta = m.anio_consulta - 1
"""

EXAMS_OUT_OF_RANGE = f"""
{WITH_CLEANED}
SELECT tipo_examen, laboratorio, count(*) AS n_exams, {count_if("usable")} AS n_judged,
    {count_if("usable AND resultado < val_ref_min")} AS n_below,
    {count_if("usable AND resultado > val_ref_max")} AS n_above,
    {percent("n_below + n_above", "n_judged")} AS pct_outside
FROM (SELECT *, resultado IS NOT NULL AND val_ref_min <= val_ref_max AS usable FROM examenes_cleaned) GROUP BY 1, 2
"""

UNIT_CONSISTENCY = f"""
{WITH_CLEANED}
SELECT tipo_examen, unidad, count(*) AS n_exams, avg(resultado) AS mean_result,
    n_exams / sum(n_exams) OVER (PARTITION BY tipo_examen) AS share
FROM examenes_cleaned GROUP BY 1, 2
"""

DOSE_COMPARISON = f"""
{WITH_CLEANED}
SELECT medicamento, if(dosis_unidad = 'ml', 'ml', 'mg') AS unit, count(*) AS n_prescriptions, min(dose) AS dose_min,
    median(dose) AS dose_median, max(dose) AS dose_max, avg(duracion_dias) AS mean_days,
    avg(costo_unitario) AS mean_unit_cost
FROM (SELECT *, dosis_valor * if(dosis_unidad = 'g', 1000, 1) AS dose FROM medicamentos_cleaned)
WHERE dose IS NOT NULL GROUP BY 1, 2
"""

FEED_DRIFT = f"""
SELECT {sql.KNOWN_SPECIALTY} AS especialidad, {count_if("is_old")} AS n_old, {count_if("NOT is_old")} AS n_new,
    n_old / nullif(sum(n_old) OVER (), 0) AS share_old, n_new / nullif(sum(n_new) OVER (), 0) AS share_new,
    median({sql.amount("costo")}) FILTER (is_old) AS median_old,
    median({sql.amount("costo")}) FILTER (NOT is_old) AS median_new,
    CASE WHEN n_old = 0 THEN 'new' WHEN n_new = 0 THEN 'gone' ELSE 'both' END AS status
FROM (
    SELECT true AS is_old, especialidad, costo FROM consultas
    UNION ALL SELECT DISTINCT ON (fila) false, especialidad, costo FROM consultas_nuevas
)
GROUP BY 1
"""
