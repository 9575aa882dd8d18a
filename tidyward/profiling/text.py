"""Text column profiling: cardinality, frequencies, spelling variants and unexpected characters.

Strings are aggregated before normalization, so title-casing runs once per aggregated row rather than per input row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    hll_sketch_estimate,
    isnotnull,
    lower,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tidyward.functions.numbers import or_zero, percent
from tidyward.functions.text import (
    CONTROL,
    SPACE,
    clean_label,
    fingerprint,
    label,
    repair_encoding,
    strip,
)
from tidyward.operators.joins import with_group_totals
from tidyward.operators.ordering import collect_ordered, top_per_group
from tidyward.operators.sketches import distinct_count_lower_bound, distinct_sketch
from tidyward.profiling.cells import Cells, weighted_count_if
from tidyward.sources.scratch import materialize

# Maximum number of distinct raw values in a low-cardinality column.
LOW_CARDINALITY_THRESHOLD = 30

TOP_VALUES = 10
DIRTY_TEXT_EXAMPLES = 5

# Matches anything except letters, numbers, whitespace and common punctuation.
SPECIAL_CHAR_PATTERN = rf"[^\p{{L}}\p{{N}}{SPACE}_\-./,+()]"


def _normalized() -> Column:
    """Normalize ``text`` to a label. Most distinct values are IDs, dates and amounts, which pass through unchanged."""
    return when(col("text").rlike(r"^[!-@]*\z"), col("text")).otherwise(label("text"))


def _has_space_padding(text: Column) -> Column:
    return text.startswith(" ") | text.endswith(" ")


def _is_single_case(text: Column, required: str, excluded: str) -> Column:
    """Check that the text has a letter in the Unicode category ``required`` and none in ``excluded``."""
    return ~text.rlike(rf"\p{{{excluded}}}") & text.rlike(rf"\p{{{required}}}")


def most_frequent_texts(counts: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent strings as ``series, examples``, breaking ties in code-point order."""
    top = top_per_group(counts, ["series"], [desc("n"), "text"], limit)
    return top.groupBy("series").agg(collect_ordered("text").alias("examples"))


def materialize_value_counts(cells: Cells) -> Cells:
    """Materialize the counts and the totals per normalized value, so reports avoid reshuffling the strings."""
    return cells.with_stored_counts(_normalized())


def _value_totals(cells: Cells, *extra_aggs: Column) -> DataFrame:
    per_value = cells.counts_by(_normalized()).groupBy("series", "value")
    return per_value.agg(
        F.sum("n").alias("n_rows"), count("text").alias("n_spellings"), *extra_aggs
    )


def _values(cells: Cells) -> DataFrame:
    """Return ``series, value, n_rows, n_spellings`` for each normalized value."""
    materialized = cells.stored_values()
    return _value_totals(cells) if materialized is None else materialized


def padding_figures(cells: Cells) -> list[Column]:
    """Build an aggregate that flags columns where any value has a leading or trailing space."""
    return [(count_if(_has_space_padding(col("text"))) > 0).alias("has_edge_space")]


def categorical_profile(
    cells: Cells, threshold: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Report exact distinct counts per column before and after normalization, flagging mismatches as inconsistent."""
    distinct = or_zero(F.sum("n_spellings")).alias("n_raw"), count("value").alias(
        "n_normalized"
    )
    if (values := cells.stored_values()) is None:
        values = _value_totals(cells, *padding_figures(cells))
        stats = values.groupBy("series").agg(
            *distinct, (count_if("has_edge_space") > 0).alias("has_edge_space")
        )
    else:
        stats = (
            values.groupBy("series")
            .agg(*distinct)
            .join(broadcast(cells.figures(padding_figures)), "series")
        )
    n_raw = col("n_raw")
    flags = {
        "inconsistent": n_raw != col("n_normalized"),
        "low_cardinality": n_raw <= threshold,
    }
    return cells.named(stats.withColumns(flags))


def approx_distinct_profile(cells: Cells) -> DataFrame:
    """Estimate distinct counts per column before and after normalization, in one scan that shuffles only sketches."""

    def estimate_distinct(text: Column) -> Column:
        # Hash the values first, because the HLL sketch ignores empty strings.
        return hll_sketch_estimate(
            distinct_sketch(when(isnotnull("text"), xxhash64(text)))
        )

    per_column = cells.weighted().groupBy("series")
    report = per_column.agg(
        weighted_count_if(isnotnull("text")).alias("n_values"),
        estimate_distinct(col("text")).alias("n_raw"),
        # Strings that match after trimming and lowercasing share a label, and this is cheaper than computing the label.
        estimate_distinct(lower(strip("text"))).alias("n_normalized"),
    )
    return cells.named(report)


def _most_frequent_values(values: DataFrame, threshold: int, limit: int) -> DataFrame:
    """Return at least the top ``limit`` normalized values per column, with a ``low_cardinality`` flag.

    Every non-null value has at least one raw spelling, so the top ``threshold + 2`` values determine the flag.
    They cover all values of a low-cardinality column, so its ``n_listed_rows`` equals its total row count.
    """
    ranked = top_per_group(
        values, ["series"], [desc("n_rows"), "value"], max(threshold + 2, limit)
    )
    n_spellings, n_rows = (
        F.sum(name).over(Window.partitionBy("series"))
        for name in ("n_spellings", "n_rows")
    )
    return ranked.withColumns(
        {"low_cardinality": n_spellings <= threshold, "n_listed_rows": n_rows}
    )


def variety_figures(cells: Cells) -> list[Column]:
    """Build an aggregate for a lower bound on a column's distinct count."""
    return [distinct_count_lower_bound(col("text")).alias("at_least")]


def value_distribution(
    cells: Cells, threshold: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Return the row count and percentage of all rows for each normalized value of the low-cardinality columns.

    An initial scan prunes columns that are guaranteed to exceed the threshold, so their values are never shuffled.
    """
    lower_bounds = cells.figures(variety_figures).collect()
    candidates = cells.only(
        cells.columns[series]
        for series, lower_bound in lower_bounds
        if lower_bound <= threshold
    )
    ranked = _most_frequent_values(_values(candidates), threshold, 0).filter(
        col("low_cardinality") & isnotnull("value")
    )
    return cells.named(
        ranked.select(
            "series", "value", "n_rows", percent("n_rows", "n_listed_rows").alias("pct")
        )
    )


def top_values(
    cells: Cells, threshold: int = LOW_CARDINALITY_THRESHOLD, limit: int = TOP_VALUES
) -> DataFrame:
    """Return the most frequent normalized values per high-cardinality column, breaking ties in code-point order."""
    ranked = _most_frequent_values(
        _values(cells).filter(col("n_spellings") > 0), threshold, limit
    )
    top = ranked.filter(~col("low_cardinality") & (col("position") <= limit))
    return cells.named(top.select("series", "position", "value", "n_rows"))


def _first_cells_where(cells: Cells, condition: Column, limit: int) -> DataFrame:
    """Return the first ``limit`` cells in each column whose text matches ``condition``.

    None comes after the first occurrence of the ``limit``-th distinct match, so materialized counts can bound the scan.
    """
    if cells.stored_counts is not None:
        earliest = top_per_group(
            cells.first_cells().filter(condition), ["series"], ["first"], limit
        )
        cutoffs = earliest.groupBy("series").agg(
            F.max(when(col("position") == limit, col("first")))
        )
        cells = cells.up_to(dict(cutoffs.collect()))
    return top_per_group(
        cells.rows().filter(condition), ["series"], [cells.order], limit
    )


def quality_figures(cells: Cells) -> list[Column]:
    """Build aggregates counting non-null values and those with extra spaces, uniform case or special characters."""
    text = col("text")
    return [
        weighted_count_if(text.isNotNull()).alias("n_values"),
        weighted_count_if(text.startswith(" ")).alias("n_leading"),
        weighted_count_if(text.endswith(" ")).alias("n_trailing"),
        weighted_count_if(text.contains("  ")).alias("n_double"),
        weighted_count_if(_is_single_case(text, "Lu", "Ll")).alias("n_upper"),
        weighted_count_if(_is_single_case(text, "Ll", "Lu")).alias("n_lower"),
        weighted_count_if(text.rlike(SPECIAL_CHAR_PATTERN)).alias("n_odd"),
    ]


def string_quality(cells: Cells, n_examples: int = DIRTY_TEXT_EXAMPLES) -> DataFrame:
    """Report spacing, casing and special-character issues per non-empty column, with the first dirty values."""
    text = col("text")
    counts = cells.figures(quality_figures).filter(col("n_values") > 0)
    dirty_cells = _first_cells_where(
        cells, _has_space_padding(text) | _is_single_case(text, "Lu", "Ll"), n_examples
    )
    examples = dirty_cells.groupBy("series").agg(
        collect_ordered("text").alias("examples")
    )
    report = (
        counts.withColumn(
            "mixed_case", (col("n_upper") > 0) & (col("n_upper") < col("n_values"))
        )
        .join(broadcast(examples), "series", "left")
        .withColumn("examples", coalesce("examples", array()))
    )
    return cells.named(report)


def _with_totals_by_text(
    df: DataFrame, text_col: str, aggs: Mapping[str, Column], spread_by: str
) -> DataFrame:
    """Add aggregates grouped by ``series`` and ``text_col`` to each row, supporting arbitrarily large groups."""
    return with_group_totals(
        df.withColumn("_group", concat_ws(":", "series", text_col)),
        "_group",
        aggs,
        spread_by,
    )


def label_variants(cells: Cells) -> DataFrame:
    """Return the cleaned label, row count and share of that label's rows for each raw spelling in each column."""
    spellings = materialize(cells.texts().withColumn("label", clean_label("text")))
    report = _with_totals_by_text(
        spellings, "label", {"n_variants": count("*"), "total": F.sum("n")}, "text"
    ).select(
        "series",
        col("text").alias("raw_text"),
        "label",
        col("n").alias("n_rows"),
        "n_variants",
        (col("n") / col("total")).alias("share"),
    )
    return cells.named(report)


def merge_label_variants(cells: Cells) -> DataFrame:
    """Map each column's cleaned labels to the ``canonical`` labels they should be merged into.

    Labels are grouped if they differ only in accents, spacing, control characters or mojibake. Fingerprints are
    computed from the raw spelling, because cleaning discards bytes needed to repair the encoding. The canonical label
    is the most frequent well-formed one. No pairwise comparison is needed.
    """
    text = col("text")
    malformed = (strip(repair_encoding(text)) != strip(text)) | strip(text).rlike(
        rf"{CONTROL}|\p{{M}}|{SPACE}{{2}}"
    )
    labels = materialize(
        cells.texts()
        .groupBy("series", clean_label(text).alias("label"))
        .agg(
            max_by(fingerprint(text), struct("n", text)).alias("fingerprint"),
            F.sum("n").alias("n_rows"),
            bool_and(malformed).alias("damaged"),
        )
    )
    aggs = {
        "canonical": min_by("label", struct("damaged", -col("n_rows"), "label")),
        "n_labels_merged": count("*"),
        "n_rows_merged": F.sum("n_rows"),
    }
    report = _with_totals_by_text(labels, "fingerprint", aggs, "label")
    return cells.named(
        report.select(
            "series", "label", "canonical", "n_rows", "n_labels_merged", "n_rows_merged"
        )
    )
