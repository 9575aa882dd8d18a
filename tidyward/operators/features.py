"""Feature binning, scaling and encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    equal_null,
    lit,
    posexplode,
    when,
)

from tidyward.functions.names import as_column, deduplicate_names, quoted
from tidyward.functions.numbers import or_zero, round_half_even
from tidyward.operators.columns import existing_columns
from tidyward.operators.ordering import top_per_group, with_row_number
from tidyward.operators.outliers import population_sd
from tidyward.operators.skew import spread_join
from tidyward.sources.datasets import read_dataset, write_dataset
from tidyward.sources.scratch import create_inline_df

SCALED_DECIMALS = 4

# Columns with more distinct values than this are not one-hot encoded.
MAX_ONE_HOT = 15

# Up to this cardinality, label codes are inlined in the query plan; above it, they are joined from a lookup table.
MAX_LISTED_CATEGORIES = 24


def bin_labels(
    value: Column, edges: Sequence[float], labels: Sequence[str], unknown: str | None
) -> Column:
    """Return the label of the value's bin (lower edge inclusive), or ``unknown`` if null or out of range."""
    if len(edges) != len(labels) + 1:
        raise ValueError("there must be one more edge than labels")
    label_expr = when(value < edges[0], lit(unknown))
    for upper, label in zip(edges[1:], labels):
        label_expr = label_expr.when(value < upper, label)
    return label_expr.otherwise(lit(unknown))


def threshold_flag(value: Column, threshold: float) -> Column:
    """Return 1 if the value exceeds ``threshold``, otherwise 0. Null values are treated as 0."""
    return (or_zero(value) > threshold).cast("int")


@dataclass(frozen=True)
class StandardScalerModel:
    """Per-column mean and population standard deviation, treating nulls as 0. Both are None for all-null columns."""

    moments: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> StandardScalerModel:
        """Fit the ``columns`` present in ``df`` in one scan. Constant columns get a standard deviation of 1."""

        def moments_expr(name: str) -> Column:
            value = or_zero(name)
            stddev = population_sd(value)
            return (
                when(count(quoted(name)) == 0, array(lit(None), lit(None)))
                .when(stddev == 0, array(F.min(value), lit(1.0)))
                .otherwise(array(avg(value), stddev))
            )

        columns = existing_columns(df, columns)
        return cls(
            dict(zip(columns, map(tuple, df.agg(*map(moments_expr, columns)).first())))
            if columns
            else {}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_scaled`` for every fitted column."""
        return df.select(
            "*",
            *(
                round_half_even(
                    (or_zero(name) - lit(mean)) / lit(stddev), SCALED_DECIMALS
                ).alias(f"{name}_scaled")
                for name, (mean, stddev) in self.moments.items()
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted statistics to ``path``, overwriting any existing ones."""
        rows = [
            (position, name, *moments)
            for position, (name, moments) in enumerate(self.moments.items())
        ]
        write_dataset(
            create_inline_df(
                spark, rows, "position int, name string, mean double, deviation double"
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StandardScalerModel:
        """Load a model written by ``save``."""
        return cls(
            {
                row.name: (row.mean, row.deviation)
                for row in sorted(read_dataset(spark, path).collect())
            }
        )


def collect_categories(
    df: DataFrame, exprs: Mapping[str, Column], limit: int
) -> dict[str, list[str] | None]:
    """Return each expression's distinct non-null strings in code-point order, or None if it has more than ``limit``.

    All expressions share one scan, and at most ``limit + 1`` values per expression are collected to the driver.
    """
    if not exprs:
        return {}
    distinct_df = (
        df.select(posexplode(array(*exprs.values())).alias("slot", "value"))
        .na.drop()
        .distinct()
    )
    rows = sorted(top_per_group(distinct_df, ["slot"], ["value"], limit + 1).collect())
    categories = {
        name: [row.value for row in rows if row.slot == index]
        for index, name in enumerate(exprs)
    }
    return {
        name: labels if len(labels) <= limit else None
        for name, labels in categories.items()
    }


def build_dictionary(df: DataFrame, value: Column) -> DataFrame:
    """Build a ``value, code`` lookup table of all distinct non-null strings, indexed from 0 in code-point order."""
    indexed_df = with_row_number(
        df.select(value.alias("value")).distinct().na.drop(), ["value"], "code"
    )
    return indexed_df.withColumn("code", col("code").cast("int"))


def apply_dictionary(
    df: DataFrame, value: Column, dictionary_df: DataFrame, name: str, order_col: str
) -> DataFrame:
    """Add the code for ``value`` as column ``name``, or null if the value is not in the dictionary."""
    codes_df = dictionary_df.select(
        col("value").alias("_value"), col("code").alias(name)
    )
    return spread_join(
        df.withColumn("_value", value), codes_df, "_value", "left", spread_by=order_col
    ).drop("_value")


@dataclass(frozen=True)
class LabelEncoding:
    """Per-column categories in code-point order, as a short list or a lookup table. Nulls map to ``unknown``."""

    categories: Mapping[str, list[str] | DataFrame]
    unknown: str

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], unknown: str) -> LabelEncoding:
        """Find the categories of the ``columns`` present in ``df``."""
        return fit_encodings(df, columns, [], unknown)[0]

    def transform(self, df: DataFrame, order_col: str) -> DataFrame:
        """Add ``<column>_encoded`` with the zero-based category index, or null for an unseen category."""
        for name, labels in self.categories.items():
            value = coalesce(quoted(name), lit(self.unknown))
            if isinstance(labels, DataFrame):
                df = apply_dictionary(df, value, labels, f"{name}_encoded", order_col)
            else:
                code = when(value.isNull(), lit(None).cast("int"))
                for index, label in enumerate(labels):
                    code = code.when(value == label, index)
                df = df.withColumn(f"{name}_encoded", code)
        return df


@dataclass(frozen=True)
class OneHotEncoding:
    """Sorted categories to one-hot encode per column, or None for columns above the cardinality limit."""

    categories: Mapping[str, Sequence[str] | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], limit: int = MAX_ONE_HOT
    ) -> OneHotEncoding:
        """Find the categories of the ``columns`` present in ``df`` in one scan."""
        return cls(
            collect_categories(
                df,
                {name: as_column(name) for name in existing_columns(df, columns)},
                limit,
            )
        )

    def as_arrays(self, df: DataFrame) -> DataFrame:
        """Add one boolean array ``<column>_onehot`` per column, which keeps the schema independent of the data."""

        def encode_column(name: str, labels: Sequence[str] | None) -> Column:
            # A higher-order function over the labels would disable whole-stage codegen for the projection.
            indicators = (
                lit(None)
                if labels is None
                else array(*map(as_column(name).eqNullSafe, labels))
            )
            return indicators.cast("array<boolean>")

        return df.withColumns(
            {
                f"{name}_onehot": encode_column(name, labels)
                for name, labels in self.categories.items()
            }
        )

    def as_columns(self, df: DataFrame) -> DataFrame:
        """Add one boolean column ``<column>_<value>`` per category."""
        pairs = [
            (name, label)
            for name, labels in self.categories.items()
            for label in labels or ()
        ]
        indicators = (equal_null(quoted(name), lit(label)) for name, label in pairs)
        output_cols = deduplicate_names(
            (f"{name}_{label}" for name, label in pairs), taken=df.columns
        )
        return df.select(
            "*",
            *(
                indicator.alias(name)
                for indicator, name in zip(indicators, output_cols)
            ),
        )


def fit_encodings(
    df: DataFrame, coded: Sequence[str], one_hot_cols: Sequence[str], unknown: str
) -> tuple[LabelEncoding, OneHotEncoding]:
    """Fit a label encoding for the ``coded`` columns and a one-hot encoding for ``one_hot_cols`` in one scan."""
    label_exprs = {
        name: coalesce(quoted(name), lit(unknown))
        for name in existing_columns(df, coded)
    }
    one_hot_exprs = {
        name: as_column(name) for name in existing_columns(df, one_hot_cols)
    }
    categories = collect_categories(
        df, label_exprs | one_hot_exprs, max(MAX_LISTED_CATEGORIES, MAX_ONE_HOT)
    )

    def is_within_limit(name: str, limit: int) -> bool:
        return categories[name] is not None and len(categories[name]) <= limit

    label_categories = {
        name: (
            categories[name]
            if is_within_limit(name, MAX_LISTED_CATEGORIES)
            else build_dictionary(df, value)
        )
        for name, value in label_exprs.items()
    }
    one_hot_categories = {
        name: categories[name] if is_within_limit(name, MAX_ONE_HOT) else None
        for name in one_hot_exprs
    }
    return LabelEncoding(label_categories, unknown), OneHotEncoding(one_hot_categories)
