"""Identify the files a block of code scans by inspecting the physical plans of its actions."""

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

ACTIONS = (
    (DataFrame, "collect"),
    (DataFrame, "toArrow"),
    (DataFrameWriter, "parquet"),
    (DataFrameWriter, "csv"),
)


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Yield a list that records the physical plan of each DataFrame collected or written within the context."""
    plans = []

    def wrap_action(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans.append(
                df._sc._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                )
            )
            return action(instance, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, name in ACTIONS:
            patches.enter_context(
                patch.object(cls, name, wrap_action(getattr(cls, name)))
            )
        yield plans


def get_scan_columns(plans: list[str], path: str = "") -> list[set[str]]:
    """Return the columns read by each scan whose location contains ``path``."""
    scans = re.findall(r"Location: (.*)\n(?:.+\n)*?ReadSchema: (.*)", "\n".join(plans))
    return [
        set(re.findall(r"(\w+):", schema))
        for location, schema in scans
        if path in location
    ]
