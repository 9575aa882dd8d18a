"""Numeric profiling of raw text columns: parse failures, distributions, outliers and range checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tidyward.functions.numbers import (
    first_number,
    is_simple_decimal,
    or_zero,
    plain_number,
)
from tidyward.operators.columns import union_all
from tidyward.operators.distributions import Distributions
from tidyward.operators.outliers import Z_LIMIT
from tidyward.operators.repair import IQR_MULTIPLIER, QUARTILES, iqr_bounds
from tidyward.profiling.cells import (
    Cells,
    ColumnRef,
    in_series,
    lookup_by_series,
    weighted_count_if,
    with_series_names,
)
from tidyward.profiling.text import most_frequent_texts
from tidyward.sources.scratch import materialize, create_inline_df

UNPARSEABLE_EXAMPLES = 5
HISTOGRAM_BINS = 30


def _non_numeric_counts(cells: Cells) -> DataFrame:
    """Return ``series, text, n`` for nulls and distinct non-numeric strings. Simple decimals skip parsing."""
    is_non_numeric = isnull("text") | (
        ~is_simple_decimal("text") & isnull(plain_number("text"))
    )
    return (
        cells.weighted()
        .filter(is_non_numeric)
        .groupBy("series", "text")
        .agg(F.sum("n").alias("n"))
    )


def unparseable_texts(cells: Cells) -> DataFrame:
    """Return ``series, text, n`` for the distinct non-null strings that cannot be parsed as numbers."""
    return _non_numeric_counts(cells).filter(isnotnull("text"))


def numeric_parse_audit(
    cells: Cells, n_examples: int = UNPARSEABLE_EXAMPLES
) -> DataFrame:
    """Report each column's parse failure count, most frequent failures and null count after parsing.

    A single failure marks the column as ``forced``: every value is then parsed by extracting its first unsigned number.
    """
    non_numeric = materialize(_non_numeric_counts(cells))
    n_unparseable = weighted_count_if(isnotnull("text"))
    # first_number succeeds wherever plain_number does, so only these rows can produce nulls in either parsing mode.
    totals = non_numeric.groupBy("series").agg(
        n_unparseable.alias("n_unparseable"),
        (n_unparseable > 0).alias("forced"),
        weighted_count_if(isnull(first_number("text"))).alias("n_null_after"),
    )
    examples = most_frequent_texts(non_numeric.filter(isnotnull("text")), n_examples)
    report = totals.join(broadcast(examples), "series", "left").select(
        "series",
        "n_unparseable",
        coalesce("examples", array()).alias("examples"),
        "forced",
        "n_null_after",
    )
    return cells.named(report)


def numeric_values(cells: Cells, parse_audit: DataFrame | None = None) -> DataFrame:
    """Return materialized ``series, value, n`` rows, using each column's parsing mode from ``numeric_parse_audit``.

    Pass ``parse_audit`` if that report is already materialized. Otherwise the mode is known only after a full scan,
    so that scan materializes the results of both modes wherever they may differ.
    """
    if parse_audit is not None:
        is_forced = cells.among(
            (row.table_name, row.column_name)
            for row in parse_audit.collect()
            if row.forced
        )
        value = when(is_forced, first_number("text")).otherwise(plain_number("text"))
        return materialize(cells.weighted().select("series", value.alias("value"), "n"))
    extracted = when(
        ~is_simple_decimal("text"), struct(first_number("text").alias("value"))
    )
    candidates = cells.weighted().select(
        "series", "n", plain_number("text").alias("plain"), extracted.alias("extracted")
    )
    parsed = materialize(candidates)
    has_extracted = isnotnull("extracted")
    forced_rows = (
        parsed.filter(has_extracted & isnull("plain"))
        .select("series")
        .distinct()
        .collect()
    )
    is_forced = col("series").isin([row.series for row in forced_rows])
    value = when(has_extracted & is_forced, col("extracted.value")).otherwise(
        col("plain")
    )
    return parsed.select("series", value.alias("value"), "n")


@dataclass(frozen=True)
class NumericProfile:
    """Materialized numeric series with their mean and exact quartiles, shared across reports.

    The mean and quartiles are column expressions keyed on ``series``. Empty series are omitted from all reports.
    ``known_figures`` holds the statistics cached by ``with_figures``, using the IQR bounds for ``multiplier``.
    """

    columns: Mapping[int, ColumnRef]
    values: DataFrame
    mean: Column
    q1: Column
    median: Column
    q3: Column
    multiplier: float = IQR_MULTIPLIER
    known_figures: DataFrame | None = None

    @classmethod
    def of(cls, cells: Cells, parse_audit: DataFrame | None = None) -> NumericProfile:
        """Profile raw text columns. Pass their ``parse_audit`` if that report is already materialized."""
        return cls.of_values(numeric_values(cells, parse_audit), cells.columns)

    @classmethod
    def of_values(
        cls, values: DataFrame, columns: Mapping[int, ColumnRef]
    ) -> NumericProfile:
        """Profile a materialized DataFrame with columns ``series, value, n``."""
        values = values.filter(isnotnull("value"))
        dists = Distributions(values)
        stats_by_series = {
            i: (dists.mean(i), *qs)
            for i, qs in dists.quantiles(list(QUARTILES.values())).items()
        }
        stat_cols = (
            lookup_by_series(
                {i: stats[j] for i, stats in stats_by_series.items()}, "double"
            )
            for j in range(4)
        )
        return cls(columns, values, *stat_cols)

    def _deviation(self, ddof: int) -> Column:
        delta = col("value") - self.mean
        sum_squares = when(F.min("value") == F.max("value"), 0.0).otherwise(
            F.sum(delta * delta * col("n"))
        )
        return sqrt(try_divide(sum_squares, F.sum("n") - ddof))

    def _figures(self, multiplier: float) -> DataFrame:
        """Return per-series statistics from a single scan. Spark prunes the aggregates a report does not select."""
        if self.known_figures is not None and multiplier == self.multiplier:
            return self.known_figures
        value = col("value")
        low, high = iqr_bounds(self.q1, self.q3, multiplier)
        inlier = when(value.between(low, high), value)
        return self.values.groupBy("series").agg(
            F.sum("n").alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            self.mean.alias("mean_value"),
            self._deviation(0).alias("population_sd"),
            self._deviation(1).alias("sample_sd"),
            self.q1.alias("q1"),
            self.median.alias("median_value"),
            self.q3.alias("q3"),
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            weighted_count_if(value < low).alias("n_below"),
            weighted_count_if(value > high).alias("n_above"),
            weighted_count_if(~value.between(low, high)).alias("n_iqr_outliers"),
        )

    def with_figures(self, multiplier: float = IQR_MULTIPLIER) -> NumericProfile:
        """Return a profile with eagerly computed statistics, so multiple reports can share one scan."""
        if self.known_figures is not None and multiplier == self.multiplier:
            return self
        stats = self._figures(multiplier)
        cached_stats = create_inline_df(
            stats.sparkSession, stats.collect(), stats.schema
        )
        return replace(self, multiplier=multiplier, known_figures=cached_stats)

    def _report(self, stats: DataFrame, *stat_names: str) -> DataFrame:
        return with_series_names(
            stats.select("series", *stat_names), self.columns
        ).coalesce(1)

    def extremes(self) -> DataFrame:
        """Return ``series, value`` rows for the minimum and maximum of each series."""
        min_max = explode(array("min_value", "max_value"))
        return self._figures(self.multiplier).select("series", min_max.alias("value"))

    def summary(self) -> DataFrame:
        """Return each column's count, range, mean, exact median and sample standard deviation."""
        stats = self._figures(self.multiplier)
        return self._report(
            stats,
            "n_values",
            "min_value",
            "max_value",
            "mean_value",
            "median_value",
            "sample_sd",
        )

    def outlier_counts(
        self, z_limit: float = Z_LIMIT, multiplier: float = IQR_MULTIPLIER
    ) -> DataFrame:
        """Count z-score and IQR outliers per column. Z-scores use the population standard deviation.

        A series is rescanned only if the absolute z-score of its minimum or maximum exceeds ``z_limit``.
        """
        stats = self.with_figures(multiplier).known_figures
        stddev = lookup_by_series(
            dict(stats.select("series", "population_sd").collect()), "double"
        )

        def is_z_outlier(col_name: str) -> Column:
            return (stddev > 0) & (F.abs(col(col_name) - self.mean) > stddev * z_limit)

        outlier_series = stats.filter(
            is_z_outlier("min_value") | is_z_outlier("max_value")
        ).collect()
        per_column = self.values.filter(
            in_series(row.series for row in outlier_series)
        ).groupBy("series")
        z_counts = per_column.agg(
            weighted_count_if(is_z_outlier("value")).alias("n_z_outliers")
        )
        counts = stats.join(broadcast(z_counts), "series", "left").fillna(
            {"n_z_outliers": 0}
        )
        return self._report(counts, "n_values", "n_z_outliers", "n_iqr_outliers")

    def box_stats(self, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
        """Return each column's quartiles, whiskers (min and max within the IQR bounds) and outlier counts."""
        stats = self._figures(multiplier)
        return self._report(
            stats,
            "q1",
            "median_value",
            "q3",
            "whisker_low",
            "whisker_high",
            "n_below",
            "n_above",
        )


def histogram(
    values: DataFrame,
    columns: Mapping[int, ColumnRef],
    n_bins: int = HISTOGRAM_BINS,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width histogram over the range of each series, including empty bins.

    The last bin includes its upper edge, and a constant series gets a range of width 1. ``values`` is scanned twice
    unless ``extremes`` supplies a subset of its rows containing the minimum and maximum of each series.
    """
    values = values.filter(isnotnull("value"))
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    source = values if extremes is None else extremes
    ranges = source.groupBy("series").agg(
        (F.min("value") - margin).alias("lo"), (F.max("value") + margin).alias("hi")
    )
    start = col("lo")
    width = col("hi") - col("lo")
    bin_offset = least(
        or_zero(try_divide(n_bins * (col("value") - start), width)), lit(n_bins - 1)
    )
    bin_number = col("bin")
    report = (
        values.join(broadcast(ranges), "series")
        .groupBy("series", "lo", "hi", (floor(bin_offset) + 1).cast("int").alias("bin"))
        .agg(F.sum("n").alias("n"))
        .groupBy("series", "lo", "hi")
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1), lit(n_bins))))
        .select(
            "series",
            bin_number,
            (start + (bin_number - 1) * width / n_bins).alias("lower_edge"),
            (start + bin_number * width / n_bins).alias("upper_edge"),
            or_zero(try_element_at("counts", bin_number)).alias("n_values"),
        )
    )
    return with_series_names(report, columns)


@dataclass(frozen=True)
class RangeCheck:
    """A measure parsed from a text column by ``read``, with predicates that flag out-of-range values."""

    name: str
    column: ColumnRef
    read: Callable[[str], Column]
    too_low: Callable[[Column], Column]
    too_high: Callable[[Column], Column] | None = None


def range_audit(cells: Cells, checks: Sequence[RangeCheck]) -> DataFrame:
    """Report the range, mean, out-of-range counts and null count for each check."""
    value = col("value")

    def run_check(check: RangeCheck) -> DataFrame:
        n_high = (
            weighted_count_if(check.too_high(value))
            if check.too_high
            else lit(None).cast("bigint")
        )
        values = (
            cells.only([check.column])
            .weighted()
            .withColumn("value", check.read("text"))
        )
        return values.agg(
            lit(check.name).alias("measure"),
            lit(check.column[0]).alias("table_name"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(
                F.sum(value * col("n")), weighted_count_if(value.isNotNull())
            ).alias("mean_value"),
            weighted_count_if(check.too_low(value)).alias("n_low"),
            n_high.alias("n_high"),
            weighted_count_if(value.isNull()).alias("n_null"),
        )

    return union_all(map(run_check, checks))
