"""Safe casting of string columns to declared or inferred types, without failing on invalid values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, isnotnull, lit, lower, when

from tidyward.functions.dates import mixed_date
from tidyward.functions.names import as_column, quoted
from tidyward.functions.numbers import plain_number, whole_number
from tidyward.functions.text import strip


def _parse_boolean(name: str) -> Column:
    normalized = lower(strip(name))
    return when(normalized.isin("true", "false"), normalized == "true")


def _parse_integer_literal(name: str) -> Column:
    return when(strip(name).rlike(r"^[+-]?\d++\z"), whole_number(name))


TYPE_PARSERS: Mapping[str, Callable[[str], Column]] = {
    "string": as_column,
    "double": plain_number,
    "bigint": whole_number,
    "boolean": _parse_boolean,
    "date": mixed_date,
}

# Candidate types for inference, narrowest first. Dates are never inferred because their format is ambiguous.
_INFERENCE_PARSERS = {
    "boolean": _parse_boolean,
    "bigint": _parse_integer_literal,
    "double": plain_number,
}


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all non-null values of each string column, in a single scan."""

    def infer_column_type(name: str) -> Column:
        n_non_null = count(quoted(name))
        inferred_type = when(n_non_null == 0, "string")
        for data_type, parse in _INFERENCE_PARSERS.items():
            inferred_type = inferred_type.when(
                count(parse(name)) == n_non_null, data_type
            )
        return inferred_type.otherwise("string")

    return dict(zip(columns, df.agg(*map(infer_column_type, columns)).first()))


def apply_types(
    df: DataFrame, columns: Sequence[str], types: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast string ``columns`` to their declared ``types``, or to inferred types if ``types`` is None.

    Values that fail to cast become null and the row is kept; ``n_misfits`` counts the cast failures per row.
    """
    types = infer_types(df, columns) if types is None else types
    if unknown := sorted(set(types.values()) - set(TYPE_PARSERS)):
        raise ValueError(f"unknown types {unknown}; choose from {sorted(TYPE_PARSERS)}")
    parsed = {
        name: TYPE_PARSERS[types[name]](name)
        for name in columns
        if types.get(name, "string") != "string"
    }
    cast_failures = [
        (isnotnull(quoted(name)) > isnotnull(value)).cast("int")
        for name, value in parsed.items()
    ]
    return df.withColumns({**parsed, "n_misfits": sum(cast_failures, lit(0))})
