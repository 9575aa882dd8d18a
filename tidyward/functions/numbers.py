"""Numeric parsing and the rounding rules used in reports.

Every parser validates its input against a regex before casting, because Spark's cast also accepts ``3d``, ``inf`` and
``nan``. Common formats take a fast path. The fallback expression tree is kept small, since the JVM does not
JIT-compile a generated method that grows too long.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    nanvl,
    regexp_replace,
    replace,
    rint,
    split_part,
    substring_index,
    try_divide,
    when,
)

from tidyward.functions.names import ColumnLike, as_column, built_once
from tidyward.functions.text import SPACE, first_match, strip

# Numeric literal: optional sign, ASCII digits with at most one decimal point, optional exponent.
MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
EXPONENT = r"(?:[eE][+-]?\d++)?"

# Currency and approximation markers found in exported amounts.
AMOUNT_SYMBOLS = "$~"
AMOUNT_WORD = rf"(?i)(?<!{SPACE}){SPACE}*+aprox"

# Match the first unsigned decimal in a string, and the first one followed by a dose unit.
FIRST_NUMBER = r"(\d++\.?+\d*+)"
QUANTITY_AND_UNIT = rf"(?i)(?<!\d){FIRST_NUMBER}{SPACE}*+(mg|g|ml)"

_SIMPLE_DECIMAL_PATTERN = r"^\d{1,18}+(?:\.\d*+)?\z"
_SIMPLE_INTEGER_PATTERN = r"^\d{1,18}+(?:\.0*+)?\z"
_ONLY_ZEROS = r"(?![\d.]*[1-9])"
_AT_MOST_19_SIGNIFICANT_DIGITS = r"(?=[0.]*+(?:\d\.?+){1,19}+[0.]*+(?!\d))"


def _padded_number_pattern(lookahead: str = "") -> str:
    """Build an anchored regex capturing an optionally padded number as group 1, with a lookahead on its mantissa."""
    return rf"^{SPACE}*+([+-]?{lookahead}{MANTISSA}{EXPONENT}){SPACE}*+\z"


def _to_finite_double(numeric_text: Column) -> Column:
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return nanvl(numeric_text.try_cast("double") % math.inf, lit(None))


def is_simple_decimal(text: ColumnLike) -> Column:
    """Check whether the text is only digits with an optional fraction, a format all parsers interpret identically."""
    return as_column(text).rlike(_SIMPLE_DECIMAL_PATTERN)


def _parse_with_fast_path(text: Column, fallback: Column) -> Column:
    return _to_finite_double(when(is_simple_decimal(text), text).otherwise(fallback))


def _strip_if_numeric(text: Column) -> Column:
    return when(text.rlike(_padded_number_pattern()), strip(text))


@built_once
def plain_number(text: ColumnLike) -> Column:
    """Parse trimmed text (sign, ASCII digits, decimal point, exponent) as a finite double; return null if invalid."""
    return _parse_with_fast_path(as_column(text), _strip_if_numeric(as_column(text)))


@built_once
def amount(text: ColumnLike) -> Column:
    """Parse an amount as a double after removing ``$``, ``~`` and ``aprox``; return null if invalid."""
    cleaned = as_column(text)
    for symbol in AMOUNT_SYMBOLS:
        cleaned = replace(cleaned, lit(symbol))
    return _parse_with_fast_path(
        as_column(text),
        first_match(regexp_replace(cleaned, AMOUNT_WORD, ""), _padded_number_pattern()),
    )


@built_once
def first_number(text: ColumnLike) -> Column:
    """Extract the first unsigned decimal in the text, so ``-5`` gives 5 and ``1,5`` gives 1."""
    return _parse_with_fast_path(as_column(text), first_match(text, FIRST_NUMBER))


@built_once
def whole_number(text: ColumnLike) -> Column:
    """Parse text as a bigint, so ``7``, ``7.0``, `` 007 `` and ``70e-1`` all give 7; return null if invalid.

    A nonzero bigint has a magnitude of at least 1 and at most 19 significant digits. ``decimal(38, 19)`` represents
    every such candidate exactly, so IDs are never rounded and fractional values are never accepted as integers.
    """
    text = as_column(text).cast("string")
    is_candidate = text.rlike(_padded_number_pattern(_AT_MOST_19_SIGNIFICANT_DIGITS))
    # Even ``try_cast`` to decimal fails on a huge exponent, so check the magnitude as a double first.
    is_in_range = F.abs(strip(text).try_cast("double")).between(1, 1e19)
    fixed_point = strip(text).try_cast("decimal(38, 19)").cast("string")
    # The final cast returns null for candidates that still have a fractional part.
    digits = (
        when(text.rlike(_SIMPLE_INTEGER_PATTERN), substring_index(text, ".", 1))
        .when(
            is_candidate & is_in_range, substring_index(fixed_point, "." + "0" * 19, 1)
        )
        .when(text.rlike(_padded_number_pattern(_ONLY_ZEROS)), "0")
    )
    return digits.try_cast("bigint")


@built_once
def quantity_and_unit(text: ColumnLike) -> tuple[Column, Column]:
    """Extract the first number followed by mg, g or ml, and its lowercased unit; return nulls if there is no match."""
    quantity, unit = (first_match(text, QUANTITY_AND_UNIT, group) for group in (1, 2))
    return _to_finite_double(quantity), F.lower(unit)


@built_once
def range_bounds(text: ColumnLike) -> tuple[Column, Column]:
    """Parse the first two hyphen-separated parts as doubles: ``70-140`` gives (70, 140), ``-4-4`` gives (null, 4)."""
    parts = (
        split_part(as_column(text), lit("-"), lit(position)) for position in (1, 2)
    )
    lower, upper = (_to_finite_double(_strip_if_numeric(part)) for part in parts)
    return lower, upper


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even and scaling back. Never returns negative zero."""
    scale = float(10**decimals)
    return rint(value * scale) / scale + 0.0


def percent(part: ColumnLike, total: ColumnLike, decimals: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total`` (null if that is 0), rounded half to even if ``decimals`` is set."""
    percentage = try_divide(as_column(part) * 100.0, as_column(total))
    return percentage if decimals is None else bround(percentage, decimals)


def or_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(value), lit(0))
