"""DuckDB expressions and CTEs shared by the SQL versions of the queries.

They implement each rule as directly as possible, without regard to scalability, and share no code with the
Spark implementation.
"""

from __future__ import annotations

from collections.abc import Iterable

TODAY = "DATE '2026-01-01'"

COLUMNS = {
    "pacientes": "id_paciente fecha_nacimiento genero prevision comuna telefono".split(),
    "consultas": (
        "id_consulta id_paciente id_medico fecha especialidad diagnostico_principal diagnostico_secundario costo"
    ).split(),
    "examenes": "id_examen id_consulta fecha_examen tipo_examen resultado unidad valor_referencia laboratorio".split(),
    "medicamentos": "id_prescripcion id_consulta medicamento dosis frecuencia duracion_dias costo_unitario".split(),
}
PRIMARY_KEYS = {table: names[0] for table, names in COLUMNS.items()}
PARENT_TABLES = {
    "consultas": "pacientes",
    "examenes": "consultas",
    "medicamentos": "consultas",
}
AMOUNTS = {
    "costo": "consultas",
    "resultado": "examenes",
    "duracion_dias": "medicamentos",
    "costo_unitario": "medicamentos",
}

IS_AMOUNT = f"column_name IN {tuple(AMOUNTS)}"
IS_ID = "starts_with(column_name, 'id_')"
IS_DATE = "starts_with(column_name, 'fecha')"

SPACE = r"[\t-\r\x{85}\p{Z}]"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
DOSE_PATTERN = rf"(?i)(\d+\.?\d*){SPACE}*(mg|g|ml)"


def union(selects: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({select})" for select in selects)


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def missing(text: str) -> str:
    return f"coalesce({strip(text)} = '', true)"


def label(text: str) -> str:
    tokens = rf"regexp_extract_all({strip(text)}, '\p{{L}}+|\P{{L}}+')"
    title_cased = (
        r"if(regexp_matches(run, '\p{L}'), upper(run[1]) || lower(run[2:]), run)"
    )
    joined = f"array_to_string(list_transform({tokens}, lambda run: {title_cased}), '')"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({joined}, '') END"


def remove_control_chars(text: str) -> str:
    return rf"regexp_replace({text}, '[^\P{{Cc}}\t\n\r]', '', 'g')"


def filled_label(text: str, fill_value: str = "Desconocido") -> str:
    return remove_control_chars(f"coalesce({label(text)}, '{fill_value}')")


def to_finite_double(text: str) -> str:
    return f"CASE WHEN isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({strip(text)}, '{NUMBER_PATTERN}') THEN {to_finite_double(strip(text))} END"


def amount(text: str) -> str:
    return number(
        f"regexp_replace(translate({text}, '$~', ''), '{SPACE}*aprox', '', 'gi')"
    )


def first_number(text: str) -> str:
    return to_finite_double(rf"regexp_extract({text}, '\d+\.?\d*')")


def key(text: str) -> str:
    decimal_value = f"try_cast({strip(text)} AS DECIMAL(38, 18))"
    is_integer = f"regexp_full_match({strip(text)}, '{NUMBER_PATTERN}') AND {decimal_value} % 1 = 0"
    return f"CASE WHEN {is_integer} THEN try_cast({decimal_value} AS BIGINT) END"


def day(text: str) -> str:
    return rf"""CASE
        WHEN contains({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({text}, '%d/%m/%Y')
    END::DATE"""


def rounded(value: str, decimals: int) -> str:
    return f"round_even(({value})::DOUBLE * 1e{decimals}, 0) / 1e{decimals}"


def age(birth_date: str) -> str:
    return rounded(f"({TODAY} - {birth_date}) / 365.25", 1)


def percent(numerator: str, denominator: str) -> str:
    return f"(100 * ({numerator}) / nullif({denominator}, 0))"


def rounded_percent(numerator: str, denominator: str) -> str:
    return f"(round_even(10000 * ({numerator}) / nullif({denominator}, 0), 0) / 100)"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def is_iqr_outlier(value: str, multiplier: float = 1.5) -> str:
    return f"({value} < q1 - {multiplier} * (q3 - q1) OR {value} > q3 + {multiplier} * (q3 - q1))"


def quartiles(value: str) -> str:
    return f"quantile_cont({value}, 0.25) AS q1, median({value}) AS median_value, quantile_cont({value}, 0.75) AS q3"


def reference_range_bound(part_index: int) -> str:
    return number(f"split_part(valor_referencia, '-', {part_index})")


DOSE_VALUE = to_finite_double(f"regexp_extract(dosis, '{DOSE_PATTERN}', 1)")
DOSE_UNIT = f"nullif(lower(regexp_extract(dosis, '{DOSE_PATTERN}', 2)), '')"
EXAM_TYPE = f"""CASE WHEN {label("tipo_examen")} IN ('Tac', 'Pcr', 'Ecg') THEN upper({label("tipo_examen")})
    ELSE {label("tipo_examen")} END"""
KNOWN_SPECIALTY = f"coalesce(nullif({remove_control_chars(label('especialidad'))}, ''), 'Desconocido')"

_PHONE_DIGITS = rf"regexp_replace(regexp_replace(telefono, '{SPACE}', '', 'g'), '^\+|\.0$', '', 'g')"
PHONE = rf"CASE WHEN regexp_full_match({_PHONE_DIGITS}, '(56)?\d{{9}}') THEN '+56' || right({_PHONE_DIGITS}, 9) END"

# The raw tables unpivoted to one row per cell: table_name, column_name, place, fila, text.
CELLS = "cells AS ({})".format(
    union(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS place, fila, {name} AS text FROM {table}"
        for table, names in COLUMNS.items()
        for position, name in enumerate(names, 1)
    )
)


def _repair_stats_ctes(column: str, average: str) -> str:
    source = f"{AMOUNTS[column]}_unique"
    return f"""
    {column}_fill AS (SELECT {average}({amount(column)}) AS {column}_fill FROM {source}),
    {column}_stats AS (
        SELECT any_value({column}_fill) AS {column}_fill, {quartiles(f"coalesce({amount(column)}, {column}_fill)")}
        FROM {source}, {column}_fill
    )"""


def repaired_amount(column: str, multiplier: float = 1.5) -> str:
    imputed = f"coalesce({amount(column)}, {column}_fill)"
    return f"CASE WHEN {is_iqr_outlier(imputed, multiplier)} THEN median_value ELSE {imputed} END"


def has_parent(table: str) -> str:
    parent = PARENT_TABLES[table]
    return f"coalesce({key(PRIMARY_KEYS[parent])} IN (SELECT {key(PRIMARY_KEYS[parent])} FROM {parent}_cleaned), false)"


def cleaned_visit_columns(
    multiplier: float = 1.5, no_specialty: str = "Desconocido"
) -> str:
    return f"""
        {remove_control_chars("id_consulta")} AS id_consulta, {remove_control_chars("id_paciente")} AS id_paciente,
        {remove_control_chars("id_medico")} AS id_medico, {day("fecha")} AS fecha,
        {filled_label("especialidad", no_specialty)} AS especialidad,
        {filled_label("diagnostico_principal", "Sin diagnóstico")} AS diagnostico_principal,
        {filled_label("diagnostico_secundario", "Sin diagnóstico secundario")} AS diagnostico_secundario,
        {repaired_amount("costo", multiplier)} AS costo"""


def cleaning(
    visits: str = "consultas",
    average: str = "median",
    multiplier: float = 1.5,
    no_specialty: str = "Desconocido",
) -> str:
    """Build the ``<table>_unique``, ``<amount>_stats`` and ``<table>_cleaned`` CTEs."""
    dedup_ctes = ", ".join(f"""{table}_unique AS (
            SELECT * FROM {visits if table == "consultas" else table} WHERE {primary_key} IS NOT NULL
            QUALIFY fila = min(fila) OVER (PARTITION BY {primary_key})
        )""" for table, primary_key in PRIMARY_KEYS.items())
    return f"""
    {dedup_ctes},
    {", ".join(_repair_stats_ctes(column, average) for column in AMOUNTS)},
    pacientes_cleaned AS (
        SELECT fila, {remove_control_chars("id_paciente")} AS id_paciente, {day("fecha_nacimiento")} AS fecha_nacimiento,
            {filled_label("genero")} AS genero, {filled_label("prevision")} AS prevision,
            {remove_control_chars(label("comuna"))} AS comuna, {remove_control_chars("telefono")} AS telefono
        FROM pacientes_unique
    ),
    consultas_cleaned AS (
        SELECT fila, {cleaned_visit_columns(multiplier, no_specialty)}
        FROM consultas_unique, costo_stats WHERE {has_parent("consultas")}
    ),
    examenes_cleaned AS (
        SELECT fila, {remove_control_chars("id_examen")} AS id_examen, {remove_control_chars("id_consulta")} AS id_consulta,
            {day("fecha_examen")} AS fecha_examen, {remove_control_chars(f"coalesce({EXAM_TYPE}, 'Desconocido')")} AS tipo_examen,
            {repaired_amount("resultado", multiplier)} AS resultado, {remove_control_chars(strip("unidad"))} AS unidad,
            {remove_control_chars("valor_referencia")} AS valor_referencia, {filled_label("laboratorio")} AS laboratorio,
            {reference_range_bound(1)} AS val_ref_min, {reference_range_bound(2)} AS val_ref_max
        FROM examenes_unique, resultado_stats WHERE {has_parent("examenes")}
    ),
    medicamentos_cleaned AS (
        SELECT fila, {remove_control_chars("id_prescripcion")} AS id_prescripcion, {remove_control_chars("id_consulta")} AS id_consulta,
            {filled_label("medicamento")} AS medicamento, {remove_control_chars("dosis")} AS dosis,
            {remove_control_chars("coalesce(frecuencia, 'Desconocido')")} AS frecuencia,
            coalesce({amount("duracion_dias")}, duracion_dias_fill) AS duracion_dias,
            coalesce({amount("costo_unitario")}, costo_unitario_fill) AS costo_unitario,
            {DOSE_VALUE} AS dosis_valor, {DOSE_UNIT} AS dosis_unidad
        FROM medicamentos_unique, duracion_dias_fill, costo_unitario_fill WHERE {has_parent("medicamentos")}
    )"""


def _scaled(column: str) -> str:
    value = f"coalesce({column}, 0)"
    z_score = f"({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER ()"
    return f"""CASE WHEN count({column}) OVER () = 0 THEN NULL WHEN min({value}) OVER () = max({value}) OVER () THEN 0
        ELSE {rounded(z_score, 4)} END AS {column}_scaled"""


def _encoded(column: str) -> str:
    return f"(dense_rank() OVER (ORDER BY coalesce({column}, 'Desconocido')) - 1)::INT AS {column}_encoded"


def _one_hot(column: str) -> str:
    return f"""CASE WHEN len({column}_values) <= 15 THEN
        list_transform({column}_values, lambda text: text IS NOT DISTINCT FROM {column}) END AS {column}_onehot"""


def _values(column: str) -> str:
    return f"coalesce(list_sort(list_distinct(list({column}))), []) AS {column}_values"


SCALED_COLUMNS = (
    "costo",
    "resultado_promedio",
    "costo_total",
    "edad",
    "costo_medicamentos",
)
ONE_HOT_COLUMNS = ("especialidad", "grupo_etario")

# The ``integrated``, ``features`` and ``final`` CTEs, which must follow the CTEs from ``cleaning``.
TRANSFORMATION_CTES = f"""
    exam_totals AS (
        SELECT {key("id_consulta")} AS visit, avg(resultado) AS mean, count(*) AS n FROM examenes_cleaned GROUP BY 1
    ),
    drug_totals AS (
        SELECT {key("id_consulta")} AS visit, sum(costo_unitario) AS cost, count(*) AS n
        FROM medicamentos_cleaned GROUP BY 1
    ),
    integrated AS (
        SELECT v.fila, p.fila AS fila_paciente, v.visit AS id_consulta, patient AS id_paciente,
            nullif(id_medico, '') AS id_medico, fecha, nullif(especialidad, '') AS especialidad,
            nullif(diagnostico_principal, '') AS diagnostico_principal,
            nullif(diagnostico_secundario, '') AS diagnostico_secundario, costo, fecha_nacimiento,
            nullif(genero, '') AS genero, nullif(prevision, '') AS prevision, nullif(comuna, '') AS comuna,
            coalesce(e.mean, 0) AS resultado_promedio, coalesce(e.n, 0) AS n_examenes,
            coalesce(d.cost, 0) AS costo_medicamentos, coalesce(d.n, 0) AS n_medicamentos
        FROM (SELECT *, {key("id_consulta")} AS visit, {key("id_paciente")} AS patient FROM consultas_cleaned) v
        JOIN (SELECT *, {key("id_paciente")} AS patient FROM pacientes_cleaned) p USING (patient)
        LEFT JOIN exam_totals e ON e.visit = v.visit
        LEFT JOIN drug_totals d ON d.visit = v.visit
    ),
    features AS (
        SELECT *, {age("fecha_nacimiento")} AS edad,
            CASE WHEN edad >= 120 THEN 'Desconocido' WHEN edad >= 80 THEN 'Longevo' WHEN edad >= 60 THEN 'Adulto mayor'
                WHEN edad >= 35 THEN 'Adulto' WHEN edad >= 18 THEN 'Joven' WHEN edad >= 0 THEN 'Pediátrico'
                ELSE 'Desconocido' END AS grupo_etario,
            coalesce(costo, 0) + costo_medicamentos AS costo_total,
            (resultado_promedio > 200)::INT AS resultado_fuera_rango,
            year(fecha)::INT AS anio_consulta, month(fecha)::INT AS mes_consulta
        FROM integrated
    ),
    final AS (
        SELECT features.*, {", ".join(map(_scaled, SCALED_COLUMNS))}, {_encoded("genero")}, {_encoded("prevision")},
            {", ".join(map(_one_hot, ONE_HOT_COLUMNS))},
            sum(costo_total) OVER patient AS gasto_total_paciente,
            count(id_consulta) OVER patient AS n_consultas_paciente,
            {rounded("avg(costo_total) OVER patient", 2)} AS costo_promedio_consulta
        FROM features, (SELECT {", ".join(map(_values, ONE_HOT_COLUMNS))} FROM features)
        WINDOW patient AS (PARTITION BY id_paciente)
    )"""

WITH_CELLS = f"WITH {CELLS}"
WITH_CLEANED = f"WITH {cleaning()}"
WITH_FINAL = f"{WITH_CLEANED}, {TRANSFORMATION_CTES}"
