"""Helpers for column names that come from headers or data and may therefore contain any character."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str
Built = TypeVar("Built")


def built_once(
    build_expr: Callable[[ColumnLike], Built],
) -> Callable[[ColumnLike], Built]:
    """Cache built expressions by column name. Each expression node requires JVM calls, which add up in wide plans."""

    @lru_cache(maxsize=1024)
    def build_cached(name: str, spark_context: SparkContext) -> Built:
        return build_expr(name)

    @wraps(build_expr)
    def wrapper(column: ColumnLike) -> Built:
        return (
            build_cached(column, SparkContext._active_spark_context)
            if isinstance(column, str)
            else build_expr(column)
        )

    return wrapper


def quoted(name: str) -> str:
    """Quote a name with backticks so that Spark does not interpret dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


@built_once
def as_column(column: ColumnLike) -> Column:
    """Convert a literal column name to a Column; return Column expressions unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def deduplicate_names(
    candidates: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Append ``_2``, ``_3``, etc. to duplicate or already taken names. Comparison is case-insensitive, as in Spark."""
    seen = {name.lower() for name in taken}
    names = []
    for base in candidates:
        name, suffix = base, 1
        while name.lower() in seen:
            suffix += 1
            name = f"{base}_{suffix}"
        seen.add(name.lower())
        names.append(name)
    return names
