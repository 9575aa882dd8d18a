"""Row-level cleaning of named columns.

Each operator is a single projection, supports batch and streaming DataFrames, and skips missing columns.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StringType

from tidyward.functions import dates, numbers, text
from tidyward.functions.names import as_column, quoted


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that exist in the DataFrame."""
    return [name for name in columns if name in df.columns]


def data_columns(df: DataFrame, order_col: str) -> list[str]:
    """Return all column names except the ordering column."""
    return [name for name in df.columns if name != order_col]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    """Replace each listed column with ``transform(name)``, skipping missing columns."""
    exprs = {name: transform(name) for name in existing_columns(df, columns)}
    return df.withColumns(exprs) if exprs else df


def strip_control_chars(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Remove control characters from all string columns except those in ``skip``."""
    return transform_columns(
        df,
        [name for name in text_columns(df) if name not in skip],
        text.without_controls,
    )


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, as a CSV round trip would."""
    return transform_columns(df, text_columns(df), text.empty_to_null)


def strip_whitespace(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing whitespace. Case is preserved, as units such as ``mg/dL`` require."""
    return transform_columns(df, columns, text.strip)


def normalize_labels(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim and title-case labels, so that values differing only in case or padding match."""
    return transform_columns(df, columns, text.label)


def normalize_acronyms(
    df: DataFrame, columns: Sequence[str], acronyms: Sequence[str]
) -> DataFrame:
    """Normalise labels, but use upper case where the entire value matches one of the upper-case ``acronyms``."""

    def restore_acronym(name: str) -> Column:
        upper = F.upper(quoted(name))
        return when(upper.isin(*acronyms), upper).otherwise(as_column(name))

    return transform_columns(normalize_labels(df, columns), columns, restore_acronym)


def parse_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse year-month-day or day/month/year strings as dates. Unparseable values become null."""
    return transform_columns(df, columns, dates.mixed_date)


def parse_amounts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse formatted amounts as doubles. Unparseable values become null."""
    return transform_columns(df, columns, numbers.amount)


def coerce_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ids to bigint, so that different representations match. Unparseable ids become null."""
    types = dict(df.dtypes)
    columns_to_cast = [name for name in columns if types.get(name) != "bigint"]
    return transform_columns(df, columns_to_cast, numbers.whole_number)


def fill_constants(df: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Fill nulls with a constant per column. Empty strings are left unchanged."""
    return transform_columns(
        df, fill_values, lambda name: coalesce(quoted(name), lit(fill_values[name]))
    )


def split_quantity_unit(
    df: DataFrame, column: str, quantity: str, unit: str
) -> DataFrame:
    """Add quantity and lower-case unit columns parsed from a dose such as ``1.5 G``."""
    if column not in df.columns:
        return df
    return df.withColumns(
        dict(zip((quantity, unit), numbers.quantity_and_unit(column)))
    )


def split_range(
    df: DataFrame, column: str, lower_col: str, upper_col: str
) -> DataFrame:
    """Add lower and upper bound columns parsed from a range such as ``70-140``."""
    if column not in df.columns:
        return df
    return df.withColumns(
        dict(zip((lower_col, upper_col), numbers.range_bounds(column)))
    )


def complete_cases(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and ``columns``, and drop rows with a null in any of ``columns``."""
    required_cols = [quoted(name) for name in columns]
    return df.select(*map(quoted, keep), *required_cols).na.drop(subset=required_cols)
