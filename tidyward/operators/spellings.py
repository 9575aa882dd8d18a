"""Broadcast lookups that evaluate an expensive string transformation once per frequent value instead of per row."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    octet_length,
)

from tidyward.functions.names import as_column, quoted
from tidyward.operators.columns import existing_columns, transform_columns
from tidyward.operators.skew import FrequentValues
from tidyward.sources.scratch import is_small, create_inline_df

# The lookup table is broadcast, so cap both its row count and the size of each string.
MAX_SPELLINGS = 10_000
MAX_SPELLING_BYTES = 200

SAMPLE_FRACTION = 0.01


def _most_frequent_spellings(
    source: DataFrame, columns: Sequence[str], frequent: FrequentValues | None
) -> DataFrame:
    if frequent:
        totals = sum((Counter(frequent.texts[name]) for name in columns), Counter())
        return create_inline_df(
            source.sparkSession,
            totals.most_common(MAX_SPELLINGS),
            "_text string, count double",
        )
    sampled = source.sample(SAMPLE_FRACTION, seed=0).select(
        explode(array(*map(quoted, columns))).alias("_text")
    )
    counts = (
        sampled.filter(octet_length("_text") <= MAX_SPELLING_BYTES)
        .groupBy("_text")
        .count()
    )
    return counts.orderBy(desc("count")).limit(MAX_SPELLINGS)


def rewrite_spellings(
    df: DataFrame,
    columns: Iterable[str],
    rule: Callable[[str], Column],
    source: DataFrame | None,
    frequent: FrequentValues | None = None,
) -> DataFrame:
    """Apply ``rule`` like ``transform_columns``, optimized for string columns dominated by a few values.

    ``source`` is the materialized table that ``df`` derives from. The most frequent values in a sample of it are
    transformed once and broadcast as a lookup table. Other values fall back to evaluating ``rule`` per row, as all
    values do if ``source`` is None or small. Pass its ``frequent`` values, if known, to avoid scanning it.
    """
    columns = existing_columns(df, columns)
    if not columns or source is None or is_small(source):
        return transform_columns(df, columns, rule)
    lookup = _most_frequent_spellings(source, columns, frequent).select(
        "_text", rule("_text").alias("_rewritten")
    )
    for name in columns:
        joined = df.join(broadcast(lookup), as_column(name) == col("_text"), "left")
        df = joined.withColumn(name, coalesce("_rewritten", rule(name))).drop(
            "_text", "_rewritten"
        )
    return df
