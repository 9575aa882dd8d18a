"""Mixed-format date parsing and age calculation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, datediff, lit, substring_index, when

from tidyward.functions.names import ColumnLike, as_column, built_once
from tidyward.functions.numbers import round_half_even

# The two date formats used in the exports: year-month-day and day/month/year.
YEAR_FIRST_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"

DAYS_PER_YEAR = 365.25


@built_once
def mixed_date(text: ColumnLike) -> Column:
    """Parse the full, untrimmed string as a date in either supported format; return null if invalid."""
    text = as_column(text)
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    reordered = concat_ws("-", year, month, day)
    return (
        when(text.rlike(YEAR_FIRST_PATTERN), text)
        .when(text.rlike(DAY_FIRST_PATTERN), reordered)
        .try_cast("date")
    )


def age_in_years(birth_date: ColumnLike, today: date) -> Column:
    """Return the age in years as of ``today``, rounded to one decimal. Future birth dates give negative ages."""
    return round_half_even(
        datediff(lit(today), as_column(birth_date)) / DAYS_PER_YEAR, 1
    )
