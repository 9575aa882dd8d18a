"""Exploratory profiling of the raw tables and the resulting register of data quality issues."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    day,
    isnotnull,
    least,
    lit,
    make_date,
    map_from_arrays,
    month,
    when,
    year,
)

from tidyward.functions.dates import age_in_years, mixed_date
from tidyward.functions.numbers import (
    first_number,
    plain_number,
    quantity_and_unit,
    range_bounds,
    whole_number,
)
from tidyward.functions.text import is_missing, strip
from tidyward.operators.columns import union_all
from tidyward.operators.joins import rollup
from tidyward.operators.skew import spread_join
from tidyward.plans.hospital import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    EXAMS,
    ID_COLUMNS,
    PRIMARY_KEYS,
    ORDER,
    FOREIGN_KEYS,
    VISITS,
    TableSpec,
    Tables,
)
from tidyward.plans.settings import DEFAULTS, Settings
from tidyward.plans.warehouse import ISSUE_REGISTER, Dataset, Warehouse
from tidyward.profiling import dates, keys, numeric, structure, text, types
from tidyward.profiling.cells import Cells, weighted_count_if
from tidyward.profiling.numeric import RangeCheck, NumericProfile
from tidyward.session import background
from tidyward.sources.scratch import create_inline_df, temporary_tables

# Report builders, keyed by report name.
Reports = Mapping[str, Callable[[], DataFrame]]

NUMERIC_COLUMNS = (*ID_COLUMNS, *AMOUNT_COLUMNS)
BIRTH_DATE = ("pacientes", "fecha_nacimiento")

# Maps each issue type to its description and suggested action.
ISSUE_CATALOG = {
    "FK nula": (
        "La fila no indica a qué registro padre pertenece",
        "Descartarla o recuperar el id en el origen",
    ),
    "Valor nulo": (
        "Celdas nulas o en blanco",
        "Rellenar con la mediana o una etiqueta fija; sin id propio, descartar",
    ),
    "Float → Int": (
        "Ids escritos con decimal, como 7.0",
        "Comparar los ids como números enteros",
    ),
    "Fecha mixta": (
        "Conviven año-mes-día y día/mes/año",
        "Leer ambas notaciones y guardar fechas",
    ),
    "Case + espacios": (
        "Grafías que solo difieren en mayúsculas o relleno",
        "Recortar y capitalizar cada palabra",
    ),
    "Tipo mixto": (
        "Montos con símbolos o palabras",
        "Quitar los adornos e imputar lo que siga ilegible",
    ),
    "Valor mixto": (
        "Cantidad y unidad comparten una celda",
        "Guardar cada una en su propia columna",
    ),
    "Tipo texto": (
        "Un intervalo está escrito como texto",
        "Guardar sus dos límites como números",
    ),
}


def raw_age(birth_date_col: str, today: date) -> Column:
    """Compute age in years from a raw birth date column."""
    return age_in_years(mixed_date(birth_date_col), today)


def histogram(
    cells: Cells, today: date, profile: NumericProfile | None = None
) -> DataFrame:
    """Build histograms of the numeric columns and patient age, reusing the numeric ``profile`` if provided."""
    numeric_cells = cells.only(NUMERIC_COLUMNS)
    birth_cells = cells.only([BIRTH_DATE])
    values = (
        numeric.numeric_values(numeric_cells) if profile is None else profile.values
    )
    ages = birth_cells.counts().select(
        "series", raw_age("text", today).alias("value"), "n"
    )
    names = {
        **numeric_cells.columns,
        **{
            series: (table, "edad")
            for series, (table, _) in birth_cells.columns.items()
        },
    }
    extremes = None if profile is None else profile.extremes().union(ages.drop("n"))
    return numeric.histogram(values.union(ages), names, extremes=extremes)


def business_range_audit(cells: Cells, today: date) -> DataFrame:
    """Count the ages, costs, durations and results that are valid numbers but clinically implausible."""
    checks = (
        RangeCheck(
            "edad",
            BIRTH_DATE,
            partial(raw_age, today=today),
            lambda v: v < 0,
            lambda v: v > 120,
        ),
        RangeCheck("costo", ("consultas", "costo"), first_number, lambda v: v <= 0),
        RangeCheck(
            "costo_unitario",
            ("medicamentos", "costo_unitario"),
            plain_number,
            lambda v: v <= 0,
        ),
        RangeCheck(
            "duracion_dias",
            ("medicamentos", "duracion_dias"),
            plain_number,
            lambda v: v <= 0,
            lambda v: v > 365,
        ),
        RangeCheck(
            "resultado", ("examenes", "resultado"), plain_number, lambda v: v < 0
        ),
    )
    return numeric.range_audit(cells, checks)


def date_order_audit(raw: Tables) -> DataFrame:
    """Count the visits dated before their patient's birth, and the exams dated before their visit.

    A month-first date often still parses as a valid date, so only this kind of comparison can detect it.
    ``n_fixed_by_swap`` counts the violations that swapping day and month would fix. If a parent id has
    duplicate rows, its earliest date is used.
    """
    date_columns = dict(DATE_COLUMNS)
    row_date = col("day")
    parent_date = col("earliest")
    swapped_date = when(
        day(row_date) <= 12, make_date(year(row_date), day(row_date), month(row_date))
    )

    def parse_key_and_date(table: TableSpec, join_key: str) -> DataFrame:
        parsed_cols = (
            whole_number(join_key).alias("id"),
            mixed_date(date_columns[table.name]).alias("day"),
        )
        return raw[table.name].select(ORDER, *parsed_cols)

    def count_violations(child: TableSpec) -> DataFrame:
        join_key = child.parent.key
        parent_df = rollup(
            parse_key_and_date(child.parent, join_key),
            "id",
            {"earliest": F.min(row_date)},
        )
        return spread_join(
            parse_key_and_date(child, join_key),
            parent_df,
            "id",
            "inner",
            spread_by=ORDER,
        ).agg(
            lit(child.name).alias("table_name"),
            count(row_date < parent_date).alias("n_compared"),
            count_if(row_date < parent_date).alias("n_before_parent"),
            count_if((row_date < parent_date) & (swapped_date >= parent_date)).alias(
                "n_fixed_by_swap"
            ),
        )

    return union_all(map(count_violations, (VISITS, EXAMS)))


def _issue_metrics(cells: Cells) -> list[Column]:
    is_foreign_key = cells.among(FOREIGN_KEYS)
    lower, upper = range_bounds("text")
    _, unit = quantity_and_unit("text")
    conditions = {
        "FK nula": is_foreign_key & is_missing("text"),
        "Valor nulo": ~is_foreign_key & is_missing("text"),
        "Float → Int": cells.among(ID_COLUMNS) & strip("text").rlike(r"^\d++\.0\z"),
        "Tipo mixto": cells.among(AMOUNT_COLUMNS)
        & isnotnull("text")
        & plain_number("text").isNull(),
        "Valor mixto": cells.among([("medicamentos", "dosis")]) & unit.isNotNull(),
        "Tipo texto": cells.among([("examenes", "valor_referencia")])
        & lower.isNotNull()
        & upper.isNotNull(),
    }
    return [
        weighted_count_if(condition).alias(kind)
        for kind, condition in conditions.items()
    ]


def _count_cell_issues(cells: Cells) -> DataFrame:
    """Count all cell-level issues in a single scan."""
    return cells.named(cells.figures(_issue_metrics)).unpivot(
        ["table_name", "column_name"], None, "kind", "n_cases"
    )


def issue_register(
    cells: Cells,
    categorical_profile: DataFrame | None = None,
    date_format_census: DataFrame | None = None,
) -> DataFrame:
    """Return one row per raw column and detected issue type, with the occurrence count and a suggested action.

    Pass ``categorical_profile`` and ``date_format_census`` if those reports are already stored.
    """
    label_stats = (
        text.categorical_profile(cells)
        if categorical_profile is None
        else categorical_profile
    )
    date_formats = (
        dates.date_format_census(cells.only(DATE_COLUMNS))
        if date_format_census is None
        else date_format_census
    )
    key_cols = ("table_name", "column_name")
    issue_counts = (
        _count_cell_issues(cells)
        .union(
            date_formats.select(*key_cols, lit("Fecha mixta"), least("n_iso", "n_dmy"))
        )
        .union(
            label_stats.select(
                *key_cols, lit("Case + espacios"), col("n_raw") - col("n_normalized")
            )
        )
    )
    kinds = lit(list(ISSUE_CATALOG))
    description, action = (
        map_from_arrays(kinds, lit(list(texts)))[col("kind")]
        for texts in zip(*ISSUE_CATALOG.values())
    )
    return (
        issue_counts.filter("n_cases > 0")
        .coalesce(1)
        .sortWithinPartitions(*key_cols, "kind")
        .select("*", description, action)
        .toDF(
            "tabla",
            "columna",
            "tipo_problema",
            "n_casos",
            "descripcion",
            "accion_sugerida",
        )
    )


def _row_reports(raw: Tables) -> Reports:
    return {
        "structure_profile": partial(structure.structure_profile, raw, ORDER),
        "head_tail": partial(structure.head_tail, raw, ORDER),
    }


def _build_cell_counts(raw: Tables, structure_profile: DataFrame) -> Cells:
    row_counts = dict(structure_profile.select("table_name", "n_rows").collect())
    return text.materialize_value_counts(Cells.of(raw, ORDER, row_counts)).with_figures(
        structure.null_figures,
        keys.surplus_figures,
        text.padding_figures,
        text.variety_figures,
        text.quality_figures,
        _issue_metrics,
    )


def _cell_reports(cells: Cells, today: date) -> Reports:
    date_cells = cells.only(DATE_COLUMNS)
    return {
        "numeric_parse_audit": partial(
            numeric.numeric_parse_audit, cells.only(NUMERIC_COLUMNS)
        ),
        "categorical_profile": partial(text.categorical_profile, cells),
        "duplicate_profile": partial(keys.duplicate_profile, cells, PRIMARY_KEYS),
        "duplicate_key_rows": partial(keys.duplicate_key_rows, cells, PRIMARY_KEYS),
        "type_suggestions": partial(types.type_suggestions, cells),
        "top_values": partial(text.top_values, cells),
        "value_distribution": partial(text.value_distribution, cells),
        "string_quality": partial(text.string_quality, cells),
        "orphan_report": partial(keys.orphan_report, cells, FOREIGN_KEYS),
        "null_profile": partial(structure.null_profile, cells),
        "business_range_audit": partial(business_range_audit, cells, today),
        "date_format_census": partial(dates.date_format_census, date_cells),
        "date_profile": partial(dates.date_profile, date_cells, today),
        "year_counts": partial(dates.year_counts, date_cells),
    }


def _distribution_reports(
    cells: Cells, parse_audit: DataFrame, today: date, settings: Settings
) -> Reports:
    profile = NumericProfile.of(cells.only(NUMERIC_COLUMNS), parse_audit).with_figures(
        settings.umbral_outliers_iqr
    )
    return {
        "histogram": partial(histogram, cells, today, profile),
        "numeric_summary": profile.summary,
        "outlier_counts": partial(
            profile.outlier_counts,
            settings.umbral_outliers_z,
            settings.umbral_outliers_iqr,
        ),
        "box_stats": partial(profile.box_stats, settings.umbral_outliers_iqr),
    }


def explore(
    raw: Tables, warehouse: Warehouse, today: date, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Profile the raw tables, overwrite the stored reports, and return them by name.

    Value counts are computed once per column. Most reports read those counts instead of the tables, and
    reports that only need per-column aggregates share a single scan of them.
    """
    futures: dict[str, Future] = {}

    def write_report(dataset: Dataset, build: Callable[[], DataFrame]) -> DataFrame:
        return warehouse.write(dataset, build())

    with temporary_tables(warehouse.spark), background(warehouse.spark) as submit:

        def submit_reports(reports: Reports) -> None:
            futures.update(
                {
                    name: submit(partial(write_report, Dataset(name), build))
                    for name, build in reports.items()
                }
            )

        submit_reports(_row_reports(raw))
        cells = _build_cell_counts(raw, futures["structure_profile"].result())
        submit_reports(_cell_reports(cells, today))
        submit_reports(
            _distribution_reports(
                cells, futures["numeric_parse_audit"].result(), today, settings
            )
        )
        stored_reports = (
            futures[name].result()
            for name in ("categorical_profile", "date_format_census")
        )
        issues = warehouse.write(ISSUE_REGISTER, issue_register(cells, *stored_reports))
    return {
        **{name: future.result() for name, future in futures.items()},
        ISSUE_REGISTER.name: issues,
    }


def report_sizes(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each report for each raw table, including pairs with no rows."""
    report_rows = union_all(
        df.withColumnRenamed("tabla", "table_name").select(
            lit(name).alias("report"), "table_name", lit(1).alias("n")
        )
        for name, df in reports.items()
    )
    zero_counts = create_inline_df(
        report_rows.sparkSession,
        [(name, table, 0) for name in reports for table in PRIMARY_KEYS],
        report_rows.schema,
    )
    return (
        report_rows.union(zero_counts)
        .groupBy("report", "table_name")
        .agg(F.sum("n").alias("n_rows"))
    )
