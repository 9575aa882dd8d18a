"""DuckDB SQL equivalents of the queries in ``validation``."""

from tidyward.plans.validation import INTEGRITY_CHECKS, REQUIRED_COLUMNS
from tidyward.queries.sql_parts import (
    COLUMNS,
    WITH_CLEANED,
    WITH_FINAL,
    count_if,
    percent,
    rounded_percent,
    union,
)


def _build_metrics_sql(table: str, select_expr: str = "COLUMNS(* EXCLUDE fila)") -> str:
    """Build a single-row subquery with n_rows, n_nulls and n_duplicates."""
    return f"""(
        SELECT count(*) AS n_rows, coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS n_nulls,
            count(*) - count(DISTINCT cells) AS n_duplicates
        FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT {select_expr} FROM {table}))
    )"""


DIAGNOSTIC_REPORT = union(f"""
    SELECT '{table}' AS tabla, n_rows AS filas, {len(names)} AS columnas, n_nulls AS nulos_totales,
        {rounded_percent("n_nulls", f"n_rows * {len(names)}")} AS pct_nulos, n_duplicates AS duplicados,
        {rounded_percent("n_duplicates", "n_rows")} AS pct_duplicados
    FROM {_build_metrics_sql(table)}
    """ for table, names in COLUMNS.items())

BEFORE_AFTER = WITH_CLEANED + union(f"""
    SELECT '{table}' AS tabla, b.n_rows AS filas_antes, a.n_rows AS filas_despues,
        b.n_rows - a.n_rows AS filas_eliminadas, {rounded_percent("filas_eliminadas", "b.n_rows")} AS pct_eliminadas,
        b.n_nulls AS nulos_antes, a.n_nulls AS nulos_despues, b.n_nulls - a.n_nulls AS nulos_reducidos,
        b.n_duplicates AS duplicados_antes, a.n_duplicates AS duplicados_despues
    FROM {_build_metrics_sql(table)} b, {_build_metrics_sql(f"{table}_cleaned", "nullif(COLUMNS(* EXCLUDE fila)::VARCHAR, '')")} a
    """ for table in COLUMNS)


def _build_column_check_sql(
    dataset: str, source: str, column: str, exists: bool
) -> str:
    select_prefix = (
        f"SELECT '{dataset}' AS dataset, '{column}' AS columna, {exists} AS existe"
    )
    if not exists:
        return f"{select_prefix}, 'AUSENTE' AS tipo, -1 AS nulos, -1 AS pct_nulos"
    return f"""
    {select_prefix}, replace(lower(typeof(any_value({column}))), 'varchar', 'string') AS tipo, count(*) - count({column}) AS nulos,
        {rounded_percent("nulos", "count(*)")} AS pct_nulos
    FROM {source}
    """


SCHEMA_CHECK = WITH_FINAL + union(
    _build_column_check_sql(dataset, source, name, exists)
    for name in REQUIRED_COLUMNS
    for dataset, source, exists in (
        ("consultas", "consultas", name in COLUMNS["consultas"]),
        (
            "dataset_integrado",
            "integrated",
            name not in ("edad", "costo_total", "grupo_etario"),
        ),
        ("dataset_con_features", "features", True),
    )
)


def _build_check_sql(
    name: str, violation_count: str, pass_condition: str = "n_offenders = 0"
) -> str:
    return f"""
    SELECT '{name}' AS check_name, n_offenders, {percent("n_offenders", "n_rows")} AS pct_offenders,
        coalesce({pass_condition}, false) AS passed
    FROM (SELECT count(*) AS n_rows, {violation_count} AS n_offenders FROM final)
    """


_DISTINCT_ROW_COUNT = "(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (fila, fila_paciente) FROM final))"
_DUPLICATE_CHECKS = [
    _build_check_sql("sin_duplicados", f"count(*) - {_DISTINCT_ROW_COUNT}")
]
_RANGE_CHECKS = [
    _build_check_sql("costo_total_positivo", count_if("costo_total < 0")),
    _build_check_sql("edad_valida", count_if("edad < 0 OR edad > 120")),
]
_NULL_RATE_CHECKS = [
    _build_check_sql(f"nulos_{name}", count_if(f"{name} IS NULL"), "pct_offenders < 10")
    for name in ("id_consulta", "id_paciente", "especialidad")
]

CHECK_NO_DUPLICATES = WITH_FINAL + union(_DUPLICATE_CHECKS)
CHECK_RANGES = WITH_FINAL + union(_RANGE_CHECKS)
CHECK_NULL_RATE = WITH_FINAL + union(_NULL_RATE_CHECKS)

_DESCRIPTIONS = ", ".join(
    f"('{check.name}', '{check.description}')" for check in INTEGRITY_CHECKS
)

VALIDATION_REPORT = f"""
{WITH_FINAL},
overview AS (
    SELECT count(*) AS n_rows, 32 + coalesce(max(n_flags), 0) AS n_columns,
        {rounded_percent("sum(32 - list_count(cells))", "n_rows * n_columns")} AS pct_nulls
    FROM (
        SELECT [UNPACK(COLUMNS(* EXCLUDE (fila, fila_paciente, especialidad_onehot, grupo_etario_onehot))::VARCHAR)]
            AS cells, coalesce(len(especialidad_onehot), 0) + len(grupo_etario_onehot) AS n_flags
        FROM final
    )
)
SELECT 'esquema' AS seccion, columna AS elemento, 'OK' AS estado, tipo AS valor, nulos || ' celdas nulas' AS detalle,
    pct_nulos
FROM ({union(_build_column_check_sql("final", "final", name, True) for name in REQUIRED_COLUMNS)})
UNION ALL
SELECT 'integridad', check_name, if(passed, 'OK', 'FALLO'),
    if(starts_with(check_name, 'nulos'), {rounded_percent("n_offenders", "n_rows")}::VARCHAR, n_offenders::VARCHAR),
    description, NULL
FROM ({union(_DUPLICATE_CHECKS + _RANGE_CHECKS + _NULL_RATE_CHECKS)})
JOIN (VALUES {_DESCRIPTIONS}) wording (check_name, description) USING (check_name), overview
UNION ALL
SELECT 'dataset_final', unnest(['total_filas', 'total_columnas', 'pct_nulos_global']), 'INFO',
    unnest([n_rows::VARCHAR, n_columns::VARCHAR, pct_nulls || '%']),
    unnest([
        'Filas de la tabla final', 'Columnas de la tabla final, una por cada indicador', 'Celdas nulas sobre el total'
    ]),
    NULL
FROM overview
"""
