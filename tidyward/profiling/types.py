"""Type inference for text columns, based on all values rather than a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    coalesce,
    col,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    lower,
    rint,
    unix_date,
    when,
)

from tidyward.functions.dates import mixed_date
from tidyward.functions.numbers import plain_number
from tidyward.functions.text import SPACE, label, strip
from tidyward.operators.sketches import distinct_count_lower_bound
from tidyward.profiling.cells import Cells, weighted_count_if
from tidyward.profiling.numeric import unparseable_texts
from tidyward.profiling.text import most_frequent_texts
from tidyward.sources.scratch import create_inline_df

# Minimum percentage of non-null values that must parse to infer a numeric or date type.
NUMERIC_PERCENT = 90
DATE_PERCENT = 85

# A categorical column has at most CATEGORY_VALUES distinct labels and more than CATEGORY_CELLS non-null values.
CATEGORY_VALUES = 20
CATEGORY_CELLS = 30

# Lowercase spellings of true and false.
BOOLEAN_PAIRS = (
    ("true", "false"),
    ("si", "no"),
    ("sí", "no"),
    ("1", "0"),
    ("yes", "no"),
    ("activo", "inactivo"),
)

UNCONVERTIBLE_EXAMPLES = 3


def _scan_type_stats(cells: Cells) -> DataFrame:
    """Compute one row of type statistics per non-empty column, without shuffling the raw strings."""
    number = col("number")
    n_values = F.sum("n")
    n_numbers = weighted_count_if(number.isNotNull())
    is_numeric = n_numbers * 100 >= n_values * NUMERIC_PERCENT
    numeric_type = when(bool_and(number == rint(number)), "INT").otherwise("FLOAT")
    mostly_dates = weighted_count_if(isnotnull("day")) * 100 >= n_values * DATE_PERCENT
    # Distinct numbers or dates imply distinct labels, so a column with many of either cannot be categorical.
    min_distinct = distinct_count_lower_bound(coalesce(number, unix_date("day")))
    bool_pattern = "|".join(token for pair in BOOLEAN_PAIRS for token in pair)
    is_bool = col("text").rlike(rf"(?iu)^{SPACE}*+(?:{bool_pattern}){SPACE}*+\z")
    parsed = (
        cells.weighted()
        .filter(isnotnull("text"))
        .withColumns(
            {
                "number": plain_number("text"),
                "word": when(is_bool, lower(strip("text"))).otherwise(""),
            }
        )
        .withColumn("day", when(number.isNull(), mixed_date("text")))
    )
    return parsed.groupBy("series").agg(
        n_values.alias("n_values"),
        when(is_numeric, numeric_type).alias("numeric_type"),
        when(is_numeric, n_values - n_numbers).alias("n_unconvertible"),
        (~is_numeric & mostly_dates).alias("is_datetime"),
        ((n_values > CATEGORY_CELLS) & (min_distinct <= CATEGORY_VALUES)).alias(
            "may_be_category"
        ),
        greatest(*(bool_and(col("word").isin(*pair)) for pair in BOOLEAN_PAIRS)).alias(
            "is_boolean"
        ),
    )


def type_suggestions(cells: Cells) -> DataFrame:
    """Infer whether each non-empty column is numeric, date, categorical or boolean. Multiple types may apply.

    A second scan collects parse failures only for numeric columns and counts labels only for categorical candidates.
    """
    stats_df = _scan_type_stats(cells)
    stats_rows = stats_df.collect()
    numeric_cells = cells.only(
        cells.columns[row.series] for row in stats_rows if row.n_unconvertible
    )
    category_candidates = cells.only(
        cells.columns[row.series] for row in stats_rows if row.may_be_category
    )
    examples = most_frequent_texts(
        unparseable_texts(numeric_cells), UNCONVERTIBLE_EXAMPLES
    )
    label_counts = (
        category_candidates.texts()
        .groupBy("series")
        .agg(count_distinct(label("text")).alias("n_labels"))
    )
    report = (
        create_inline_df(cells.spark, stats_rows, stats_df.schema)
        .join(broadcast(examples), "series", "left")
        .join(broadcast(label_counts), "series", "left")
        .select(
            "series",
            "n_values",
            "numeric_type",
            "n_unconvertible",
            when(isnotnull("numeric_type"), coalesce("examples", array())).alias(
                "examples"
            ),
            "is_datetime",
            coalesce(col("n_labels") <= CATEGORY_VALUES, lit(False)).alias(
                "is_category"
            ),
            "is_boolean",
        )
    )
    return cells.named(report)
