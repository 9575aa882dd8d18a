"""DuckDB SQL equivalents of the ``cleaning`` queries."""

from collections.abc import Iterator

from tidyward.queries import sql_parts as sql
from tidyward.queries.sql_parts import (
    AMOUNTS,
    COLUMNS,
    PRIMARY_KEYS,
    PARENT_TABLES,
    WITH_CLEANED,
    amount,
    key,
    union,
)

CLEAN_PATIENTS = f"{WITH_CLEANED} SELECT * FROM pacientes_cleaned"
CLEAN_VISITS = f"{WITH_CLEANED} SELECT * FROM consultas_cleaned"
CLEAN_EXAMS = f"{WITH_CLEANED} SELECT * FROM examenes_cleaned"
CLEAN_PRESCRIPTIONS = f"{WITH_CLEANED} SELECT * FROM medicamentos_cleaned"

CLEAN_WITH_OVERRIDES = f"""
WITH {sql.cleaning(average="avg", multiplier=3.0, no_specialty="Sin especialidad")} SELECT * FROM consultas_cleaned
"""

_OUTLIER_COLUMNS = ("costo", "resultado")
_FILLED_TEXT_COLUMNS = (
    "genero prevision especialidad diagnostico_principal diagnostico_secundario "
    "tipo_examen laboratorio medicamento frecuencia"
).split()


def _affected_rows(table: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(step, column, from_clause)`` tuples that select the rows affected by each cleaning step."""
    primary_key = PRIMARY_KEYS[table]
    deduplicated = f"{table}_unique"
    yield "null_key", primary_key, f"{table} WHERE {primary_key} IS NULL"
    yield "duplicate", primary_key, f"{table} WHERE {primary_key} IS NOT NULL AND fila NOT IN (SELECT fila FROM {deduplicated})"
    if table in PARENT_TABLES:
        yield "orphan", PRIMARY_KEYS[
            PARENT_TABLES[table]
        ], f"{deduplicated} WHERE NOT {sql.has_parent(table)}"
    for column in COLUMNS[table]:
        if column.startswith("fecha"):
            yield "bad_date", column, f"{deduplicated} WHERE {column} IS NOT NULL AND {sql.day(column)} IS NULL"
        if column in AMOUNTS:
            yield "bad_number", column, f"{deduplicated} WHERE {column} IS NOT NULL AND {amount(column)} IS NULL"
            yield "fill", column, f"{deduplicated}, {column}_fill WHERE {amount(column)} IS NULL AND {column}_fill IS NOT NULL"
        if column in _OUTLIER_COLUMNS:
            yield "outlier", column, f"{deduplicated}, {column}_stats WHERE {sql.is_iqr_outlier(amount(column))}"
        if column in _FILLED_TEXT_COLUMNS:
            yield "fill", column, f"{deduplicated} WHERE {column} IS NULL"


CLEANING_AUDIT = WITH_CLEANED + union(
    f"SELECT '{table}' AS table_name, '{step}' AS step, '{column}' AS column_name, count(*) AS n_rows FROM {from_clause}"
    for table in COLUMNS
    for step, column, from_clause in _affected_rows(table)
)


def _dropped_rows(table: str) -> str:
    primary_key = PRIMARY_KEYS[table]
    parent = PARENT_TABLES.get(table, table)
    parent_id = key(PRIMARY_KEYS[parent])
    return f"""
    SELECT '{table}' AS table_name, fila,
        CASE WHEN {primary_key} IS NULL THEN 'null_key' WHEN fila > first_copy THEN 'repeated_row'
            WHEN fila > first_of_id THEN 'repeated_key' WHEN {parent_id} IS NULL THEN 'no_parent_id'
            WHEN {parent_id} IN (SELECT {parent_id} FROM {parent}) THEN 'parent_dropped'
            ELSE 'parent_missing' END AS reason,
        CASE WHEN {primary_key} IS NOT NULL AND fila > first_of_id THEN first_of_id END AS first_fila
    FROM (
        SELECT *, min(fila) OVER (PARTITION BY {", ".join(COLUMNS[table])}) AS first_copy,
            min(fila) OVER (PARTITION BY {primary_key}) AS first_of_id
        FROM {table}
    )
    WHERE fila NOT IN (SELECT fila FROM {table}_cleaned)
    """


CLEANING_QUARANTINE = WITH_CLEANED + union(map(_dropped_rows, COLUMNS))

REPAIR_LOG = WITH_CLEANED + union(f"""
    SELECT '{column}' AS column_name, fila,
        CASE WHEN r.{column} IS NULL THEN 'filled_null' WHEN {amount(f"r.{column}")} IS NULL THEN 'filled_unreadable'
            ELSE 'outlier' END AS action,
        r.{column} AS raw_text, c.{column} AS new_value
    FROM {table} r JOIN {table}_cleaned c USING (fila) WHERE c.{column} IS DISTINCT FROM {amount(f"r.{column}")}
    """ for column, table in AMOUNTS.items())

CLEANING_IMPACT = WITH_CLEANED + union(
    f"""
    SELECT '{column}' AS column_name, '{phase}' AS phase, count(v) AS n_values, min(v) AS min_value, max(v) AS max_value,
        avg(v) AS mean_value, median(v) AS median_value, stddev_samp(v) AS sample_sd
    FROM (SELECT {value} AS v FROM {source})
    """
    for column, table in AMOUNTS.items()
    for phase, value, source in (
        ("raw", amount(column), table),
        ("cleaned", column, f"{table}_cleaned"),
    )
)
