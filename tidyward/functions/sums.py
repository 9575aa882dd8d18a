"""Sums of doubles that support retracting any term without rounding error.

Each value is bucketed into a magnitude ``band`` and stored as a fixed-point number of that band's ``units``. Sums of
these units are exact, have more precision than a double, and support up to 10^12 terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, greatest, lit, log10

DIGITS_PER_BAND = 8
UNITS_TYPE = "decimal(38, 18)"

# The unit of any lower band would underflow to 0 as a double.
MIN_BAND = -40


def _band_unit(band: Column) -> Column:
    return F.pow(lit(10.0), band * DIGITS_PER_BAND)


def magnitude_band(value: Column) -> Column:
    """Return the magnitude band of a finite value, or 0 for zero and null."""
    band = coalesce(floor(log10(F.abs(value)) / DIGITS_PER_BAND), lit(0))
    return greatest(band, lit(MIN_BAND)).cast("int")


def to_units(value: Column) -> Column:
    """Convert a value to fixed-point units of its band. Negating the input negates the result exactly."""
    return (value / _band_unit(magnitude_band(value))).cast(UNITS_TYPE)


def from_units(units: Column, band: Column) -> Column:
    """Convert fixed-point units of a band back to a double."""
    return units.cast("double") * _band_unit(band)
