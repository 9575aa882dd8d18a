"""Profile raw date formats, ranges and years. Dates repeat often, so each distinct string is parsed only once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, year

from tidyward.functions.dates import mixed_date
from tidyward.functions.text import is_missing, strip
from tidyward.profiling.cells import Cells, weighted_count_if

# Patterns for the two zero-padded date formats. They do not check that the date is valid.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
DMY_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"

MIN_PLAUSIBLE_DATE = date(1900, 1, 1)


def date_format_census(cells: Cells) -> DataFrame:
    """Count each column's values by date format, after stripping whitespace."""
    n_iso, n_dmy = (
        weighted_count_if(strip("text").rlike(pattern))
        for pattern in (ISO_DATE_PATTERN, DMY_DATE_PATTERN)
    )
    n_missing = weighted_count_if(is_missing("text"))
    per_column = cells.counts().groupBy("series")
    report = per_column.agg(
        n_iso.alias("n_iso"),
        n_dmy.alias("n_dmy"),
        (F.sum("n") - n_iso - n_dmy - n_missing).alias("n_other"),
        n_missing.alias("n_missing"),
    )
    return cells.named(report)


def date_profile(cells: Cells, today: date) -> DataFrame:
    """Report each column's date range and counts of valid, unparseable, future and implausibly old dates."""
    parsed_date = col("day")
    per_column = cells.counts().withColumn("day", mixed_date("text")).groupBy("series")
    report = per_column.agg(
        weighted_count_if(parsed_date.isNotNull()).alias("n_valid"),
        weighted_count_if(parsed_date.isNull() & isnotnull("text")).alias(
            "n_unparseable"
        ),
        F.min(parsed_date).alias("min_date"),
        F.max(parsed_date).alias("max_date"),
        weighted_count_if(parsed_date > today).alias("n_future"),
        weighted_count_if(parsed_date < MIN_PLAUSIBLE_DATE).alias("n_before_1900"),
    )
    return cells.named(report)


def year_counts(cells: Cells) -> DataFrame:
    """Count rows per column and calendar year present in the data."""
    per_year = (
        cells.counts()
        .withColumn("calendar_year", year(mixed_date("text")))
        .groupBy("series", "calendar_year")
    )
    return cells.named(
        per_year.agg(
            weighted_count_if(isnotnull("calendar_year")).alias("n_rows")
        ).filter("n_rows > 0")
    )
