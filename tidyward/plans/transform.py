"""Build the model-ready table from cleaned tables: join, derive features, scale, encode and add patient totals."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, month, year

from tidyward.functions.dates import age_in_years
from tidyward.functions.names import ColumnLike, as_column, quoted
from tidyward.functions.numbers import or_zero, round_half_even
from tidyward.operators.columns import (
    coerce_keys,
    empty_text_to_null,
    existing_columns,
    transform_columns,
    text_columns,
)
from tidyward.operators.dedup import keep_first_stored_per_key
from tidyward.operators.features import (
    LabelEncoding,
    OneHotEncoding,
    StandardScalerModel,
    bin_labels,
    fit_encodings,
    threshold_flag,
)
from tidyward.operators.joins import (
    attach_rollups,
    rollup,
    materialize_with_group_totals,
    with_group_totals,
)
from tidyward.operators.number_sets import TableStats
from tidyward.operators.repair import apply_repairs
from tidyward.operators.shorthand import DictionaryCodec
from tidyward.operators.skew import FrequentValues, HotKeys, find_hot_keys, spread_join
from tidyward.plans.cleaning import fit_amounts, normalize_values
from tidyward.plans.hospital import (
    EXAMS,
    LABEL_COLUMNS,
    ORDER,
    PATIENTS,
    PRESCRIPTIONS,
    TABLES,
    UNKNOWN,
    VISITS,
    TableSpec,
    Tables,
)
from tidyward.plans.settings import DEFAULTS, Settings
from tidyward.plans.warehouse import PATIENT_ORDER, ROW_KEY
from tidyward.session import map_concurrently, run_concurrently
from tidyward.sources.scratch import drop_materialized, is_small, materialize

VISIT_KEYS = (VISITS.key, PATIENTS.key)
PATIENT_TRAITS = ("fecha_nacimiento", "genero", "prevision", "comuna")

# Columns that are dictionary-encoded during the joins.
LABELS = tuple(name for _, name in LABEL_COLUMNS)

# Columns read from the three tables that are joined to the visits.
JOINED_COLUMNS = {
    PATIENTS: (ORDER, PATIENTS.key, *PATIENT_TRAITS),
    EXAMS: (VISITS.key, "resultado"),
    PRESCRIPTIONS: (VISITS.key, "costo_unitario"),
}

# Age bands in years; lower bounds are inclusive.
AGE_EDGES = (0, 18, 35, 60, 80, 120)
AGE_BANDS = ("Pediátrico", "Joven", "Adulto", "Adulto mayor", "Longevo")

# A visit is flagged when its mean exam result exceeds this threshold, regardless of each exam's reference range.
HIGH_RESULT = 200

VISIT_YEAR = "año_consulta"
VISIT_MONTH = "mes_consulta"

# Columns added by ``derive_features`` and ``add_patient_totals``.
DERIVED_COLUMNS = (
    "edad",
    "grupo_etario",
    "costo_total",
    "resultado_fuera_rango",
    VISIT_YEAR,
    VISIT_MONTH,
)
PATIENT_TOTALS = (
    "gasto_total_paciente",
    "n_consultas_paciente",
    "costo_promedio_consulta",
)

# Temporary columns that hold the unrounded patient totals in intermediate datasets.
PENDING_TOTALS = tuple(f"_{name}" for name in PATIENT_TOTALS)

# Column lineage: maps each derived column to its raw source columns.
COMPUTED_FROM = {
    "edad": ("fecha_nacimiento",),
    "grupo_etario": ("fecha_nacimiento",),
    "resultado_promedio": ("resultado",),
    "resultado_fuera_rango": ("resultado",),
    "costo_medicamentos": ("costo_unitario",),
    "costo_total": ("costo", "costo_unitario"),
    VISIT_YEAR: ("fecha",),
    VISIT_MONTH: ("fecha",),
}

# Columns to standardize, label-encode and one-hot encode, respectively.
SCALED_COLUMNS = (
    "costo",
    "resultado_promedio",
    "costo_total",
    "edad",
    "costo_medicamentos",
)
CODED_COLUMNS = ("genero", "prevision")
FLAGGED_COLUMNS = ("especialidad", "grupo_etario")

# Hot keys (ids with too many visits for one task), by id column.
HotIds = Mapping[str, HotKeys]


def select_patient_attributes(patients: DataFrame) -> DataFrame:
    """Select the cleaned patient attributes to join to visits, keyed by integer patient id."""
    attributes = patients.select(
        PATIENTS.key,
        col(ORDER).alias(PATIENT_ORDER),
        *existing_columns(patients, PATIENT_TRAITS),
    )
    return empty_text_to_null(coerce_keys(attributes, [PATIENTS.key]))


def exam_totals(exams: DataFrame) -> DataFrame:
    """Aggregate cleaned exams per visit into the mean result across all exam types and the exam count."""
    measures = {"resultado_promedio": avg("resultado"), "n_examenes": count("*")}
    return rollup(coerce_keys(exams, [VISITS.key]), VISITS.key, measures)


def prescription_totals(prescriptions: DataFrame) -> DataFrame:
    """Aggregate cleaned prescriptions per visit into the sum of unit prices and the prescription count."""
    measures = {
        "costo_medicamentos": or_zero(F.sum("costo_unitario")),
        "n_medicamentos": count("*"),
    }
    return rollup(coerce_keys(prescriptions, [VISITS.key]), VISITS.key, measures)


def find_hot_ids(visits: DataFrame, frequent: FrequentValues | None = None) -> HotIds:
    """Find the hot visit and patient ids in materialized visits, using ``frequent`` as candidates if given."""
    keyed_df = coerce_keys(visits, VISIT_KEYS)
    return map_concurrently(
        visits.sparkSession,
        VISIT_KEYS,
        lambda key: find_hot_keys(keyed_df, key, frequent),
    )


@dataclass(frozen=True)
class VisitLookups:
    """Lookup tables that enrich visits. They do not depend on the visits, so they can be reused."""

    traits: DataFrame
    exam_totals: DataFrame
    prescription_totals: DataFrame

    @classmethod
    def of(cls, cleaned: Mapping[TableSpec, DataFrame]) -> VisitLookups:
        """Build the lookups from cleaned patients, exams and prescriptions."""
        return cls(
            select_patient_attributes(cleaned[PATIENTS]),
            exam_totals(cleaned[EXAMS]),
            prescription_totals(cleaned[PRESCRIPTIONS]),
        )

    def integrate(
        self, visits: DataFrame, hot: HotIds, frequent: FrequentValues | None = None
    ) -> DataFrame:
        """Return one row per visit and matching patient row, with the visit's exam and prescription totals.

        A cleaned visit always has a patient. The joins drop any orphan visits, exams and prescriptions.
        Pass the visits' ``frequent`` values if they are already computed.
        """
        visits = empty_text_to_null(coerce_keys(visits, VISIT_KEYS))
        visit_codec, patient_codec = run_concurrently(
            visits.sparkSession,
            partial(DictionaryCodec.fit, visits, LABELS, "_visit_labels", frequent),
            partial(DictionaryCodec.fit, self.traits, LABELS, "_patient_labels"),
        )
        totals = [self.exam_totals, self.prescription_totals]
        patients = patient_codec.shorten(self.traits)
        with_totals = attach_rollups(
            visit_codec.shorten(visits), VISITS.key, totals, ORDER, hot[VISITS.key]
        )
        joined = spread_join(
            with_totals,
            patients,
            PATIENTS.key,
            "inner",
            spread_by=ORDER,
            hot=hot[PATIENTS.key],
        )
        output_columns = dict.fromkeys(
            chain(ROW_KEY, *(df.columns for df in (visits, self.traits, *totals)))
        )
        return patient_codec.restore(visit_codec.restore(joined)).select(
            *map(as_column, output_columns)
        )


def normalize_for_join(
    df: DataFrame, table: TableSpec, settings: Settings, source: DataFrame
) -> DataFrame:
    """Normalize raw rows and cast ids to integers. The foreign key is parsed raw, matching the orphan check."""
    keyed_df = coerce_keys(df, [table.parent.key] if table.parent else [])
    return coerce_keys(normalize_values(keyed_df, table, settings, source), [table.key])


class JoinInputs(NamedTuple):
    """Join-ready tables, with the visit table's hot ids and, if it is large, its frequent values."""

    tables: dict[TableSpec, DataFrame]
    hot: HotIds
    frequent: FrequentValues | None


def _sample_frequent_values(visits: DataFrame) -> FrequentValues | None:
    if is_small(visits):
        return None
    label_columns = [name for name in text_columns(visits) if name in LABELS]
    return FrequentValues.of(
        visits, {key: col(key) for key in VISIT_KEYS}, label_columns
    )


def repair_for_join(
    normalized: Mapping[TableSpec, DataFrame], settings: Settings = DEFAULTS
) -> JoinInputs:
    """Repair the amounts in normalized, materialized tables, and sample the visits once for all their joins."""
    visits = normalized[VISITS]
    repairs, frequent = run_concurrently(
        visits.sparkSession,
        partial(fit_amounts, normalized, settings),
        partial(_sample_frequent_values, visits),
    )
    repaired = {
        table: apply_repairs(df, repairs[table]) for table, df in normalized.items()
    }
    return JoinInputs(repaired, find_hot_ids(visits, frequent), frequent)


def prepare_joins(
    raw: Tables,
    settings: Settings = DEFAULTS,
    only: Collection[str] | None = None,
    table_stats: Mapping[TableSpec, TableStats | None] | None = None,
) -> JoinInputs:
    """Clean the four tables, leaving orphan rows for the joins to drop. Pass ``table_stats`` if already computed.

    Each table is deduplicated and materialized once. If ``only`` is given, other patient and visit columns are pruned,
    and exams or prescriptions whose amount is not listed stay lazy and unrepaired, so Spark can prune them if unused.
    """

    def is_required(name: str) -> bool:
        return only is None or name in (*only, ORDER, *VISIT_KEYS)

    lazy_tables = [
        table
        for table in (EXAMS, PRESCRIPTIONS)
        if not all(map(is_required, JOINED_COLUMNS[table]))
    ]

    def prepare_table(table: TableSpec) -> DataFrame:
        source = raw[table.name]
        names = existing_columns(source, JOINED_COLUMNS.get(table, source.columns))
        projection = [
            quoted(name) for name in names if table in lazy_tables or is_required(name)
        ]
        deduplicated = keep_first_stored_per_key(
            source, col(table.key), ORDER, (table_stats or {}).get(table)
        )
        df = normalize_for_join(
            deduplicated.select(*projection), table, settings, source
        )
        return df if table in lazy_tables else materialize(df, dense=True)

    normalized = map_concurrently(raw[VISITS.name].sparkSession, TABLES, prepare_table)
    repaired = repair_for_join(
        {table: normalized[table] for table in TABLES if table not in lazy_tables},
        settings,
    )
    return repaired._replace(tables=normalized | repaired.tables)


def integrate_raw(
    raw: Tables, settings: Settings = DEFAULTS, only: Collection[str] | None = None
) -> DataFrame:
    """Clean and join the raw tables without writing the cleaned tables. See ``prepare_joins`` for ``only``."""
    tables, hot, frequent = prepare_joins(raw, settings, only)
    return VisitLookups.of(tables).integrate(tables[VISITS], hot, frequent)


def age_band(age: Column) -> Column:
    """Bin an age into its band. Null, negative and implausibly high ages map to ``UNKNOWN``."""
    return bin_labels(age, AGE_EDGES, AGE_BANDS, UNKNOWN)


def _total_cost(integrated: DataFrame) -> Column:
    return or_zero(
        col("costo") if "costo" in integrated.columns else lit(None)
    ) + or_zero("costo_medicamentos")


def derive_features(df: DataFrame, today: date) -> DataFrame:
    """Add age as of ``today``, age band, total cost, the high-result flag, and year and month of the visit.

    Missing columns are treated as null.
    """
    birth_date, visit_date = (
        col(name) if name in df.columns else lit(None)
        for name in ("fecha_nacimiento", "fecha")
    )
    return df.withColumn("edad", age_in_years(birth_date, today)).withColumns(
        {
            "grupo_etario": age_band(col("edad")),
            "costo_total": _total_cost(df),
            "resultado_fuera_rango": threshold_flag(
                col("resultado_promedio"), HIGH_RESULT
            ),
            VISIT_YEAR: year(visit_date),
            VISIT_MONTH: month(visit_date),
        }
    )


def featurise_raw(
    raw: Tables,
    today: date,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean, join and derive features. If ``columns`` is given, only their inputs are read, materialized and fitted."""
    if columns is None:
        return derive_features(integrate_raw(raw, settings), today)
    source_columns = {
        source for name in columns for source in COMPUTED_FROM.get(name, [name])
    }
    return derive_features(integrate_raw(raw, settings, source_columns), today).select(
        *columns
    )


def scale_features(features: DataFrame) -> DataFrame:
    """Add standardized amount and age columns."""
    return StandardScalerModel.fit(features, SCALED_COLUMNS).transform(features)


def fit_label_encoding(features: DataFrame) -> LabelEncoding:
    """Fit the label encoding for gender and insurer."""
    return LabelEncoding.fit(features, CODED_COLUMNS, UNKNOWN)


def fit_one_hot_encoding(features: DataFrame) -> OneHotEncoding:
    """Fit the one-hot encoding for specialty and age band."""
    return OneHotEncoding.fit(features, FLAGGED_COLUMNS)


def fit_codes_and_flags(features: DataFrame) -> tuple[LabelEncoding, OneHotEncoding]:
    """Fit the label and one-hot encodings in a single scan."""
    return fit_encodings(features, CODED_COLUMNS, FLAGGED_COLUMNS, UNKNOWN)


def _patient_measures(
    cost: ColumnLike = "costo_total", names: Sequence[str] = PATIENT_TOTALS
) -> dict[str, Column]:
    return dict(zip(names, (F.sum(cost), count(VISITS.key), avg(cost))))


def _round_mean_cost(visits: DataFrame) -> DataFrame:
    return transform_columns(
        visits, ["costo_promedio_consulta"], lambda name: round_half_even(col(name), 2)
    )


def materialize_with_pending_totals(integrated: DataFrame, hot: HotKeys) -> DataFrame:
    """Materialize newly joined visits with ``PENDING_TOTALS``, reusing the join's partitioning by patient."""
    measures = _patient_measures(_total_cost(integrated), PENDING_TOTALS)
    return materialize_with_group_totals(integrated, PATIENTS.key, measures, ORDER, hot)


def has_pending_totals(visits: DataFrame) -> bool:
    """Return whether ``visits`` has the columns added by ``materialize_with_pending_totals``."""
    return set(PENDING_TOTALS) <= set(visits.columns)


def add_patient_totals(features: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add the patient's total spending, visit count and mean cost to each visit."""
    if has_pending_totals(features):
        totals = dict(zip(PATIENT_TOTALS, map(col, PENDING_TOTALS)))
        return _round_mean_cost(features.withColumns(totals).drop(*PENDING_TOTALS))
    return _round_mean_cost(
        with_group_totals(features, PATIENTS.key, _patient_measures(), ORDER, hot)
    )


@dataclass(frozen=True)
class FinalTable:
    """The model-ready table: a projection over materialized rows, with one-hot features as columns or arrays."""

    coded: DataFrame
    one_hot: OneHotEncoding
    scaler: StandardScalerModel

    @classmethod
    def of(
        cls,
        lookups: VisitLookups,
        visits: DataFrame,
        hot: HotIds,
        today: date,
        frequent: FrequentValues | None = None,
    ) -> FinalTable:
        """Materialize the visit features with patient totals, then fit the scaler and encodings on them."""
        features = derive_features(lookups.integrate(visits, hot, frequent), today)
        if is_small(visits):
            # A small visit table uses broadcast joins, so there is no shuffle for a window to reuse.
            df = with_group_totals(
                materialize(features), PATIENTS.key, _patient_measures(), ORDER
            )
        else:
            df = materialize_with_group_totals(
                features, PATIENTS.key, _patient_measures(), ORDER, hot[PATIENTS.key]
            )
        fit_tasks = partial(StandardScalerModel.fit, df, SCALED_COLUMNS), partial(
            fit_codes_and_flags, df
        )
        scaler, (label_encoding, one_hot) = run_concurrently(
            visits.sparkSession, *fit_tasks
        )
        return cls(
            label_encoding.transform(_round_mean_cost(scaler.transform(df)), ORDER),
            one_hot,
            scaler,
        )

    @classmethod
    def from_raw(
        cls, raw: Tables, today: date, settings: Settings = DEFAULTS
    ) -> FinalTable:
        """Build the final table from the raw tables without writing the intermediate datasets."""
        tables, hot, frequent = prepare_joins(raw, settings)
        final = cls.of(VisitLookups.of(tables), tables[VISITS], hot, today, frequent)
        drop_materialized(*tables.values())
        return final

    def in_row_order(self) -> FinalTable:
        """Sort the table by ``ROW_KEY``. Scaled and one-hot columns are computed after the shuffle."""
        unscaled = self.coded.drop(*(f"{name}_scaled" for name in self.scaler.moments))
        scaled = self.scaler.transform(unscaled.orderBy(*ROW_KEY))
        return replace(self, coded=scaled.select(*map(quoted, self.coded.columns)))

    def with_flag_columns(self) -> DataFrame:
        """Return the table in its export format, with one-hot columns such as ``grupo_etario_Adulto mayor``."""
        return self._totals_last(self.one_hot.as_columns(self.coded))

    def with_flag_arrays(self) -> DataFrame:
        """Return the table with one-hot arrays, so that the schema does not depend on the data."""
        return self._totals_last(self.one_hot.as_arrays(self.coded))

    @staticmethod
    def _totals_last(df: DataFrame) -> DataFrame:
        return df.select(
            *map(as_column, sorted(df.columns, key=lambda name: name in PATIENT_TOTALS))
        )
