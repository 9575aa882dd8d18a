"""Normalisation and validation of phone numbers that were exported as floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, when

from tidyward.functions.names import ColumnLike, as_column
from tidyward.functions.text import SPACE, first_match, is_missing

COUNTRY_CODE = "56"

# Nine-digit national number with an optional plus sign, country code and trailing ".0" from float conversion.
PHONE_PATTERN = rf"^\+?(?:{COUNTRY_CODE})?(\d{{9}})(?:\.0)?\z"


def phone_number(text: ColumnLike) -> Column:
    """Normalise a phone number to ``+56`` followed by nine digits; return null if invalid."""
    compact = regexp_replace(as_column(text), SPACE, "")
    return concat(lit(f"+{COUNTRY_CODE}"), first_match(compact, PHONE_PATTERN))


def phone_status(text: ColumnLike) -> Column:
    """Classify a phone number as ``missing`` (null or blank), ``ok`` (parseable) or ``invalid``."""
    return (
        when(is_missing(text), "missing")
        .when(phone_number(text).isNotNull(), "ok")
        .otherwise("invalid")
    )
