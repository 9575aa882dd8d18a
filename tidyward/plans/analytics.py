"""Analytical queries over the raw, cleaned and feature tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tidyward.functions.numbers import or_zero, percent, round_half_even, whole_number
from tidyward.functions.phones import phone_number
from tidyward.functions.text import clean_label, empty_to_null
from tidyward.operators.columns import parse_amounts
from tidyward.operators.components import link_rows
from tidyward.operators.group_quantiles import group_quantiles
from tidyward.operators.joins import rollup, with_group_totals
from tidyward.operators.ordering import with_position
from tidyward.operators.spellings import rewrite_spellings
from tidyward.operators.summaries import category_drift
from tidyward.plans.hospital import ORDER, PATIENTS, UNKNOWN
from tidyward.plans.transform import VISIT_MONTH, VISIT_YEAR
from tidyward.sources.scratch import materialize

MILLIGRAMS_PER_GRAM = 1000


def specialty_summary(features: DataFrame) -> DataFrame:
    """Summarize patient count, total cost, age and exam rate per specialty, ranked by descending mean cost."""
    aggregations = {
        "n_pacientes": count_distinct(PATIENTS.key),
        "costo_medio": round_half_even(avg("costo_total"), 2),
        "costo_max": round_half_even(F.max("costo_total"), 2),
        "edad_media": round_half_even(avg("edad"), 2),
        "pct_con_examenes": percent(count_if(col("n_examenes") > 0), count("*"), 2),
    }
    return with_position(
        rollup(features, "especialidad", aggregations),
        [desc("costo_medio"), "especialidad"],
    )


def monthly_seasonality(features: DataFrame) -> DataFrame:
    """Aggregate visits, patients and cost by specialty and month, with annual visit share and prior-year visits."""
    n_visits = col("n_visits")
    year_window = Window.partitionBy("especialidad", VISIT_YEAR)
    prior_year_window = (
        Window.partitionBy("especialidad", VISIT_MONTH)
        .orderBy(VISIT_YEAR)
        .rangeBetween(-1, -1)
    )
    return (
        features.na.drop(subset=["especialidad", VISIT_YEAR])
        .groupBy("especialidad", VISIT_YEAR, VISIT_MONTH)
        .agg(
            count("*").alias("n_visits"),
            count_distinct(PATIENTS.key).alias("n_patients"),
            F.sum("costo_total").alias("total_cost"),
        )
        .withColumn("share_of_year", n_visits / F.sum(n_visits).over(year_window))
        .withColumn(
            "n_visits_year_before", or_zero(F.sum(n_visits).over(prior_year_window))
        )
    )


def exams_out_of_range(exams: DataFrame) -> DataFrame:
    """Count cleaned results below and above their reference range, by exam type and laboratory."""
    result = col("resultado")
    lower = col("val_ref_min")
    upper = col("val_ref_max")
    is_comparable = result.isNotNull() & (lower <= upper)
    return (
        exams.groupBy("tipo_examen", "laboratorio")
        .agg(
            count("*").alias("n_exams"),
            count_if(is_comparable).alias("n_judged"),
            count_if(is_comparable & (result < lower)).alias("n_below"),
            count_if(is_comparable & (result > upper)).alias("n_above"),
        )
        .withColumn("pct_outside", percent(col("n_below") + col("n_above"), "n_judged"))
    )


def unit_consistency(exams: DataFrame) -> DataFrame:
    """Group cleaned exams by type and unit (including null) and return count, mean result and share of the type."""
    by_unit = exams.groupBy("tipo_examen", "unidad")
    unit_stats = materialize(
        by_unit.agg(count("*").alias("n_exams"), avg("resultado").alias("mean_result"))
    )
    with_totals = with_group_totals(
        unit_stats, "tipo_examen", {"n_of_type": F.sum("n_exams")}, "unidad"
    )
    return with_totals.withColumn("share", col("n_exams") / col("n_of_type")).drop(
        "n_of_type"
    )


def dose_comparison(prescriptions: DataFrame) -> DataFrame:
    """Return min, median and max dose, mean duration and mean unit cost by drug and unit, converting g to mg."""
    is_grams = col("dosis_unidad") == "g"
    dose = col("dosis_valor")
    group_keys = ["medicamento", "unit"]
    mean_cols = {"mean_days": "duracion_dias", "mean_unit_cost": "costo_unitario"}
    by_dose = prescriptions.groupBy(
        "medicamento",
        when(is_grams, "mg").otherwise(col("dosis_unidad")).alias("unit"),
        when(is_grams, dose * MILLIGRAMS_PER_GRAM).otherwise(dose).alias("value"),
    ).agg(
        count("*").alias("n"),
        *(F.sum(name).alias(f"sum_{name}") for name in mean_cols.values()),
        *(count(name).alias(f"n_{name}") for name in mean_cols.values()),
    )
    dose_counts = materialize(by_dose).filter(isnotnull("value"))
    totals = dose_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n_prescriptions"),
        F.min("value").alias("dose_min"),
        F.max("value").alias("dose_max"),
        *(
            try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(alias)
            for alias, name in mean_cols.items()
        ),
    )
    return totals.join(
        group_quantiles(dose_counts, group_keys, {"dose_median": 0.5}), group_keys
    ).select(
        *group_keys,
        "n_prescriptions",
        "dose_min",
        "dose_median",
        "dose_max",
        *mean_cols,
    )


def known_label(text: str) -> Column:
    """Normalize a raw label as the cleaning step does, mapping null and empty strings to ``UNKNOWN``."""
    return coalesce(empty_to_null(clean_label(text)), lit(UNKNOWN))


def feed_drift(visits: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each specialty's share and median cost between raw visits and the feed, deduplicating redeliveries."""
    messages = feed.select(ORDER, "especialidad", "costo").distinct()
    baseline_df, current_df = (
        rewrite_spellings(
            parse_amounts(df, ["costo"]), ["especialidad"], known_label, source
        )
        for df, source in ((visits, visits), (messages, feed))
    )
    return category_drift(baseline_df, current_df, "especialidad", "costo")


def patient_record_groups(patients: DataFrame) -> DataFrame:
    """Find candidate duplicate patients as connected components of raw rows that share an id or phone number.

    Each row gets its component's lowest row number (``group_fila``), row count and distinct id count.
    """
    match_keys = patients.select(
        ORDER,
        whole_number(PATIENTS.key).alias("id"),
        phone_number("telefono").alias("phone"),
    )
    components = materialize(
        link_rows(match_keys, ORDER, ["id", "phone"]).drop("phone")
    )
    aggregations = {
        "group_fila": F.min(ORDER),
        "n_rows": count("*"),
        "n_ids": count_distinct("id"),
    }
    return with_group_totals(components, "group", aggregations, ORDER).select(
        ORDER, *aggregations
    )
