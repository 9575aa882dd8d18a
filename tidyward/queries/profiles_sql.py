"""DuckDB SQL equivalents of the ``profiles`` queries."""

from tidyward.plans.exploration import ISSUE_CATALOG
from tidyward.queries import sql_parts as sql
from tidyward.queries.sql_parts import (
    COLUMNS,
    PRIMARY_KEYS,
    WITH_CELLS,
    count_if,
    key,
    label,
    number,
    percent,
    union,
)
from tidyward.queries.validation_sql import DIAGNOSTIC_REPORT

_COLUMN = "table_name, column_name"

TABLE_PROFILE = f"""
SELECT * FROM ({DIAGNOSTIC_REPORT}) t (table_name, n_rows, n_columns, n_nulls, pct_nulls, n_duplicates, pct_duplicates)
"""

STRUCTURE_PROFILE = union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position, 'string' AS data_type,
        count(*) AS n_rows, {len(columns)} AS n_columns
    FROM {table}
    """
    for table, columns in COLUMNS.items()
    for position, column in enumerate(columns, 1)
)

# Left join the cells so that each column of an empty table still gets one row of nulls.
_EVERY_COLUMN = (
    f"(SELECT {_COLUMN} FROM ({STRUCTURE_PROFILE})) LEFT JOIN cells USING ({_COLUMN})"
)

HEAD_TAIL = union(
    f"""
    SELECT '{table}' AS table_name, '{side}' AS side, row_number() OVER (ORDER BY fila)::INT AS position, fila,
        [{", ".join(columns)}] AS cells
    FROM (SELECT * FROM {table} ORDER BY fila {direction} LIMIT 5)
    """
    for table, columns in COLUMNS.items()
    for side, direction in (("head", "ASC"), ("tail", "DESC"))
)

NULL_PROFILE = f"""
{WITH_CELLS}
SELECT {_COLUMN}, count(fila) - count(text) AS n_null, {count_if(f"{sql.strip('text')} = ''")} AS n_blank,
    n_null + n_blank AS n_missing, {sql.rounded_percent("n_missing", "count(fila)")} AS pct_missing
FROM {_EVERY_COLUMN} GROUP BY 1, 2
"""

MISSING_MASK = f"""
{WITH_CELLS},
gaps AS (SELECT *, {sql.missing("text")} AS gap, bool_or(gap) OVER (PARTITION BY {_COLUMN}) AS shown FROM cells)
SELECT table_name, fila, coalesce(string_agg(gap::INT::VARCHAR, '' ORDER BY place) FILTER (shown), '') AS mask,
    {count_if("gap")}::INT AS n_missing
FROM gaps GROUP BY 1, 2
"""

MISSING_PATTERNS = f"""
{WITH_CELLS}
SELECT table_name, missing_columns, count(*) AS n_rows, min(fila) AS first_fila, max(fila) AS last_fila
FROM (
    SELECT table_name, fila,
        coalesce(string_agg(column_name, ', ' ORDER BY place) FILTER ({sql.missing("text")}), '') AS missing_columns
    FROM cells GROUP BY 1, 2
)
GROUP BY 1, 2
"""

DUPLICATE_PROFILE = union(f"""
    SELECT '{table}' AS table_name, '{columns[0]}' AS id_column, count(*) AS n_rows,
        count(*) - count(DISTINCT [{", ".join(columns)}]) AS duplicate_rows,
        count({columns[0]}) - count(DISTINCT {columns[0]}) AS duplicate_ids,
        {percent("duplicate_rows", "n_rows")} AS pct_duplicate_rows,
        {percent("duplicate_ids", "n_rows")} AS pct_duplicate_ids
    FROM {table}
    """ for table, columns in COLUMNS.items())

DUPLICATE_KEY_ROWS = union(
    f"""
    SELECT '{table}' AS table_name, '{kind}' AS kind, row_number() OVER (ORDER BY fila)::INT AS position, fila,
        {columns[0]} AS id_text, n_rows, [{", ".join(columns)}] AS cells
    FROM (
        SELECT *, count(*) OVER same AS n_rows, min(fila) OVER same AS first_fila
        FROM {table} WHERE {columns[0]} IS NOT NULL WINDOW same AS (PARTITION BY {columns[0]})
    )
    WHERE n_rows > 1 AND {condition} ORDER BY fila LIMIT {limit}
    """
    for table, columns in COLUMNS.items()
    for kind, condition, limit in (("key", "fila = first_fila", 10), ("row", "true", 6))
)

DUPLICATE_KEY_CONFLICTS = union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_groups,
        {count_if("n_texts > 1")} AS n_conflicts, {count_if("n_texts > 0 AND kept IS NULL")} AS n_lost_values
    FROM (
        SELECT count(DISTINCT {column}) AS n_texts, first({column} ORDER BY fila) AS kept
        FROM {table} WHERE {columns[0]} IS NOT NULL GROUP BY {columns[0]} HAVING count(*) > 1
    )
    """ for table, columns in COLUMNS.items() for column in columns[1:])

ORPHAN_REPORT = union(f"""
    SELECT '{table}' AS table_name, '{PRIMARY_KEYS[parent]}' AS column_name, count(*) AS n_valid,
        {count_if("known IS NULL")} AS n_orphans, {percent("n_orphans", "greatest(n_valid, 1)")} AS pct_orphans,
        coalesce(list_sort(list(DISTINCT id) FILTER (known IS NULL))[:8], []) AS examples
    FROM (SELECT {key(PRIMARY_KEYS[parent])} AS id FROM {table})
    LEFT JOIN (SELECT DISTINCT {key(PRIMARY_KEYS[parent])} AS known FROM {parent}) ON id = known
    WHERE id IS NOT NULL
    """ for table, parent in sql.PARENT_TABLES.items())

CATEGORICAL_PROFILE = f"""
{WITH_CELLS}
SELECT {_COLUMN}, count(DISTINCT text) AS n_raw, count(DISTINCT {label("text")}) AS n_normalized,
    {count_if("text LIKE ' %' OR text LIKE '% '")} > 0 AS has_edge_space,
    n_raw != n_normalized AS inconsistent, n_raw <= 30 AS low_cardinality
FROM {_EVERY_COLUMN} GROUP BY 1, 2
"""

_WITH_FREQUENCIES = f"""
{WITH_CELLS},
frequencies AS (
    SELECT {_COLUMN}, {label("text")} AS value, count(*) AS n_rows, n_raw, total
    FROM cells JOIN (
        SELECT {_COLUMN}, count(DISTINCT text) AS n_raw, count(*) AS total FROM cells GROUP BY ALL
    ) USING ({_COLUMN})
    WHERE text IS NOT NULL GROUP BY 1, 2, 3, 5, 6
)"""

VALUE_DISTRIBUTION = f"""
{_WITH_FREQUENCIES}
SELECT {_COLUMN}, value, n_rows, {percent("n_rows", "total")} AS pct FROM frequencies WHERE n_raw <= 30
"""

TOP_VALUES = f"""
{_WITH_FREQUENCIES}
SELECT {_COLUMN}, row_number() OVER (PARTITION BY {_COLUMN} ORDER BY n_rows DESC, value)::INT AS position, value, n_rows
FROM frequencies WHERE n_raw > 30 QUALIFY position <= 10
"""

STRING_QUALITY = rf"""
{WITH_CELLS},
traits AS (
    SELECT *, text LIKE ' %' AS leads, text LIKE '% ' AS trails,
        regexp_matches(text, '\p{{Lu}}') AS has_upper, regexp_matches(text, '\p{{Ll}}') AS has_lower,
        regexp_replace(text, '[\pL\pN_./,+()-]|{sql.SPACE}', '', 'g') != '' AS odd
    FROM cells WHERE text IS NOT NULL
)
SELECT {_COLUMN}, count(*) AS n_values, {count_if("leads")} AS n_leading, {count_if("trails")} AS n_trailing,
    {count_if("contains(text, '  ')")} AS n_double, {count_if("has_upper AND NOT has_lower")} AS n_upper,
    {count_if("has_lower AND NOT has_upper")} AS n_lower, {count_if("odd")} AS n_odd,
    n_upper > 0 AND n_upper < n_values AS mixed_case,
    coalesce((list(text ORDER BY fila) FILTER (leads OR trails OR has_upper AND NOT has_lower))[:5], []) AS examples
FROM traits GROUP BY 1, 2
"""

LABEL_VARIANTS = f"""
{WITH_CELLS}
SELECT *, count(*) OVER same AS n_variants, n_rows / sum(n_rows) OVER same AS share
FROM (
    SELECT column_name, text AS raw_text, {sql.remove_control_chars(label("text"))} AS label, count(*) AS n_rows
    FROM cells
    WHERE text IS NOT NULL AND column_name IN (
        'genero', 'prevision', 'comuna', 'especialidad', 'diagnostico_principal', 'diagnostico_secundario',
        'laboratorio', 'medicamento'
    )
    GROUP BY 1, 2
)
WINDOW same AS (PARTITION BY column_name, label)
"""


def _top_unparseable_texts(limit: int) -> str:
    return f"""(
        SELECT {_COLUMN}, list(text ORDER BY n DESC, text)[:{limit}] AS texts
        FROM (
            SELECT {_COLUMN}, text, count(*) AS n FROM cells
            WHERE text IS NOT NULL AND {number("text")} IS NULL GROUP BY ALL
        )
        GROUP BY ALL
    )"""


_WITH_NUMBERS = f"""
{WITH_CELLS},
readings AS (
    SELECT *, text IS NOT NULL AND {number("text")} IS NULL AS unparseable,
        if(bool_or(unparseable) OVER (PARTITION BY {_COLUMN}), {sql.first_number("text")}, {number("text")}) AS v
    FROM {_EVERY_COLUMN} WHERE {sql.IS_ID} OR {sql.IS_AMOUNT}
),
numbers AS (SELECT {_COLUMN}, v FROM readings WHERE v IS NOT NULL),
described AS (
    SELECT * FROM numbers JOIN (
        SELECT {_COLUMN}, avg(v) AS mean, stddev_pop(v) AS sd, {sql.quartiles("v")} FROM numbers GROUP BY ALL
    ) USING ({_COLUMN})
)"""

NUMERIC_PARSE_AUDIT = f"""
{_WITH_NUMBERS}
SELECT {_COLUMN}, {count_if("unparseable")} AS n_unparseable, coalesce(any_value(texts), []) AS examples,
    n_unparseable > 0 AS forced, count(fila) - count(v) AS n_null_after
FROM readings LEFT JOIN {_top_unparseable_texts(5)} USING ({_COLUMN}) GROUP BY 1, 2
"""

NUMERIC_SUMMARY = f"""
{_WITH_NUMBERS}
SELECT {_COLUMN}, count(*) AS n_values, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
    median(v) AS median_value, stddev_samp(v) AS sample_sd
FROM numbers GROUP BY ALL
"""

OUTLIER_COUNTS = f"""
{_WITH_NUMBERS}
SELECT {_COLUMN}, count(*) AS n_values, {count_if("sd > 0 AND abs(v - mean) > 3 * sd")} AS n_z_outliers,
    {count_if(sql.is_iqr_outlier("v"))} AS n_iqr_outliers
FROM described GROUP BY 1, 2
"""

BOX_STATS = f"""
{_WITH_NUMBERS}
SELECT {_COLUMN}, q1, median_value, q3,
    min(v) FILTER (NOT {sql.is_iqr_outlier("v")}) AS whisker_low, max(v) FILTER (NOT {sql.is_iqr_outlier("v")}) AS whisker_high,
    {count_if("v < q1 - 1.5 * (q3 - q1)")} AS n_below, {count_if("v > q3 + 1.5 * (q3 - q1)")} AS n_above
FROM described GROUP BY 1, 2, 3, 4, 5
"""

_RAW_AGE = sql.age(sql.day("fecha_nacimiento"))

HISTOGRAM = f"""
{_WITH_NUMBERS},
measures AS (FROM numbers UNION ALL SELECT 'pacientes', 'edad', {_RAW_AGE} AS v FROM pacientes WHERE v IS NOT NULL),
ranges AS (
    SELECT {_COLUMN}, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM measures GROUP BY ALL
),
counts AS (
    SELECT {_COLUMN}, least(30, 1 + floor(30 * (v - lo) / (hi - lo))) AS bin, count(*) AS n
    FROM measures JOIN ranges USING ({_COLUMN}) GROUP BY ALL
)
SELECT {_COLUMN}, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 30 AS lower_edge,
    lo + bin * (hi - lo) / 30 AS upper_edge, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(1, 31)) AS bin FROM ranges) LEFT JOIN counts USING ({_COLUMN}, bin)
"""

BUSINESS_RANGE_AUDIT = union(
    f"""
    SELECT '{measure}' AS measure, '{table}' AS table_name, min(v) AS min_value, max(v) AS max_value,
        avg(v) AS mean_value, {count_if(low_condition)} AS n_low, {count_if(high_condition) if high_condition else "NULL"} AS n_high,
        count(*) - count(v) AS n_null
    FROM (SELECT {value} AS v FROM {table})
    """
    for measure, table, value, low_condition, high_condition in (
        ("edad", "pacientes", _RAW_AGE, "v < 0", "v > 120"),
        ("costo", "consultas", sql.first_number("costo"), "v <= 0", None),
        ("costo_unitario", "medicamentos", number("costo_unitario"), "v <= 0", None),
        ("duracion_dias", "medicamentos", number("duracion_dias"), "v <= 0", "v > 365"),
        ("resultado", "examenes", number("resultado"), "v < 0", None),
    )
)

DATE_FORMAT_CENSUS = rf"""
{WITH_CELLS}
SELECT {_COLUMN}, {count_if("shape = '9999-99-99'")} AS n_iso, {count_if("shape = '99/99/9999'")} AS n_dmy,
    {count_if("shape NOT IN ('9999-99-99', '99/99/9999', '')")} AS n_other,
    count(fila) - {count_if("shape != ''")} AS n_missing
FROM (SELECT *, regexp_replace({sql.strip("text")}, '\d', '9', 'g') AS shape FROM {_EVERY_COLUMN} WHERE {sql.IS_DATE})
GROUP BY 1, 2
"""

_WITH_DAYS = f"{WITH_CELLS}, days AS (SELECT *, {sql.day('text')} AS d FROM {_EVERY_COLUMN} WHERE {sql.IS_DATE})"

DATE_PROFILE = f"""
{_WITH_DAYS}
SELECT {_COLUMN}, count(d) AS n_valid, count(text) - count(d) AS n_unparseable, min(d) AS min_date, max(d) AS max_date,
    {count_if(f"d > {sql.TODAY}")} AS n_future, {count_if("year(d) < 1900")} AS n_before_1900
FROM days GROUP BY 1, 2
"""

DATE_ORDER_AUDIT = union(
    f"""
    SELECT '{child}' AS table_name, count(*) AS n_compared, {count_if("own < earliest")} AS n_before_parent,
        {count_if("own < earliest AND try_strptime(strftime(own, '%Y-%d-%m'), '%Y-%m-%d') >= earliest")}
            AS n_fixed_by_swap
    FROM (SELECT {sql.key(join_key)} AS id, {sql.day(child_date)} AS own FROM {child})
    JOIN (SELECT {sql.key(join_key)} AS id, min({sql.day(parent_date)}) AS earliest FROM {parent} GROUP BY 1) USING (id)
    WHERE own IS NOT NULL AND earliest IS NOT NULL
    """
    for child, child_date, join_key, parent, parent_date in (
        ("consultas", "fecha", "id_paciente", "pacientes", "fecha_nacimiento"),
        ("examenes", "fecha_examen", "id_consulta", "consultas", "fecha"),
    )
)

YEAR_COUNTS = f"""
{_WITH_DAYS}
SELECT {_COLUMN}, year(d)::INT AS calendar_year, count(*) AS n_rows FROM days WHERE d IS NOT NULL GROUP BY ALL
"""

_BOOLEAN_PAIRS = (
    ("true", "false"),
    ("si", "no"),
    ("sí", "no"),
    ("1", "0"),
    ("yes", "no"),
    ("activo", "inactivo"),
)

TYPE_SUGGESTIONS = f"""
{WITH_CELLS},
shares AS (
    SELECT {_COLUMN}, count(*) AS n_values, count(v) AS n_numbers, count(v) * 10 >= count(*) * 9 AS is_numeric,
        bool_and(v = floor(v)) AS whole, count(d) * 100 >= count(*) * 85 AS mostly_dates,
        count(*) > 30 AND count(DISTINCT {label("text")}) <= 20 AS is_category,
        {" OR ".join(f"bool_and(word IN {pair})" for pair in _BOOLEAN_PAIRS)} AS is_boolean
    FROM (
        SELECT *, {number("text")} AS v, {sql.day("text")} AS d, lower({sql.strip("text")}) AS word
        FROM cells WHERE text IS NOT NULL
    )
    GROUP BY 1, 2
)
SELECT {_COLUMN}, n_values, CASE WHEN is_numeric THEN if(whole, 'INT', 'FLOAT') END AS numeric_type,
    CASE WHEN is_numeric THEN n_values - n_numbers END AS n_unconvertible,
    CASE WHEN is_numeric THEN coalesce(texts, []) END AS examples,
    NOT is_numeric AND mostly_dates AS is_datetime, is_category, is_boolean
FROM shares LEFT JOIN {_top_unparseable_texts(3)} USING ({_COLUMN})
"""

_WORDING = ", ".join(
    f"('{issue_type}', '{description}', '{action}')"
    for issue_type, (description, action) in ISSUE_CATALOG.items()
)

ISSUE_REGISTER = rf"""
{WITH_CELLS},
cases (tabla, columna, tipo_problema, n_casos) AS (
    SELECT {_COLUMN}, if(place = 2 AND {sql.IS_ID}, 'FK nula', 'Valor nulo'), count(*)
    FROM cells WHERE {sql.missing("text")} GROUP BY ALL
    UNION ALL
    SELECT {_COLUMN}, 'Float → Int', count(*)
    FROM cells WHERE {sql.IS_ID} AND regexp_full_match({sql.strip("text")}, '\d+\.0') GROUP BY ALL
    UNION ALL
    SELECT {_COLUMN}, 'Fecha mixta', least(n_iso, n_dmy) FROM ({DATE_FORMAT_CENSUS})
    UNION ALL
    SELECT {_COLUMN}, 'Case + espacios', n_raw - n_normalized FROM ({CATEGORICAL_PROFILE})
    UNION ALL
    SELECT {_COLUMN}, 'Tipo mixto', n_unparseable FROM ({NUMERIC_PARSE_AUDIT}) WHERE {sql.IS_AMOUNT}
    UNION ALL
    SELECT 'medicamentos', 'dosis', 'Valor mixto', count({sql.DOSE_UNIT}) FROM medicamentos
    UNION ALL
    SELECT 'examenes', 'valor_referencia', 'Tipo texto', count({sql.reference_range_bound(1)} < {sql.reference_range_bound(2)}) FROM examenes
)
SELECT * FROM cases JOIN (VALUES {_WORDING}) wording (tipo_problema, descripcion, accion_sugerida) USING (tipo_problema)
WHERE n_casos > 0
"""
