"""Streaming jobs for visit messages: cleaning, daily null-rate checks and running totals per patient.

A message may be redelivered at any time, so no job uses a watermark. The two jobs that use streaming deduplication keep
one small state entry per sequence number. At scale they need the RocksDB state store, which ``build_session`` configures.
"""

from __future__ import annotations

import logging
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    floor,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidyward.functions import sums
from tidyward.functions.numbers import amount, or_zero, percent, whole_number
from tidyward.operators.checks import FAILED, NULL_PERCENT_LIMIT, in_words
from tidyward.operators.dedup import drop_null_keys, keep_last_per_key
from tidyward.operators.joins import distinct_ids, flag_has_parent, filter_by_batch_keys
from tidyward.operators.repair import FittedRepair, apply_repairs
from tidyward.operators.skew import HotKeys
from tidyward.plans.cleaning import (
    amount_columns,
    find_hot_parents,
    deduplicate_by_id,
    fit_amounts,
    get_retained_ids,
    normalize_values,
)
from tidyward.plans.hospital import (
    FEED_SCHEMA,
    ORDER,
    PATIENTS,
    VISIT_COLUMNS,
    VISITS,
    Tables,
)
from tidyward.plans.settings import DEFAULTS, Settings
from tidyward.plans.validation import ESSENTIAL_COLUMNS
from tidyward.session import run_concurrently
from tidyward.sources.datasets import read_dataset, write_dataset
from tidyward.sources.scratch import materialize, create_inline_df, temporary_tables
from tidyward.sources.versions import VersionedTable
from tidyward.streaming import feeds

log = logging.getLogger(__name__)

SECONDS_PER_DAY = 86_400

DAILY_QUALITY_SCHEMA = "arrival_day date, column_name string, n_messages bigint, n_null bigint, pct_null double, estado string"
CURRENT_VISIT_SCHEMA = (
    f"{ORDER} bigint, {VISITS.key} bigint, {PATIENTS.key} bigint, costo double"
)
TOTALS_SCHEMA = (
    f"{PATIENTS.key} bigint, n_visits bigint, total_cost double, mean_cost double, "
    f"ledger array<struct<band: int, n_visits: bigint, n_costs: bigint, units: {sums.UNITS_TYPE}>>"
)


class VisitCleaner:
    """Cleans incoming messages using a snapshot of cost statistics and patient ids from the historical export.

    Accepted and rejected messages share one file sink, so both are committed atomically for each micro-batch.
    """

    _STATISTICS_SCHEMA = (
        "repairs map<string, array<double>>, hot_patients array<bigint>, slices int"
    )

    def __init__(
        self, spark: SparkSession, base_path: str, settings: Settings = DEFAULTS
    ):
        self._spark = spark
        self._folder = base_path
        self._settings = settings

    def freeze(self, raw_tables: Tables) -> None:
        """Compute statistics and patient ids from the raw patients and visits, and save them for later stream runs."""
        visits_df = deduplicate_by_id(raw_tables[VISITS.name], VISITS)
        amounts_df = normalize_values(
            visits_df.select(*amount_columns(visits_df, VISITS, self._settings)),
            VISITS,
            self._settings,
        )
        patient_ids_df = distinct_ids(
            get_retained_ids(raw_tables, PATIENTS), PATIENTS.key
        )
        with temporary_tables(self._spark):
            fitted_repairs, hot_keys, _ = run_concurrently(
                self._spark,
                lambda: fit_amounts({VISITS: materialize(amounts_df)}, self._settings),
                partial(find_hot_parents, raw_tables, VISITS),
                partial(write_dataset, patient_ids_df, f"{self._folder}/patient_ids"),
            )
        repairs = {
            name: astuple(repair) for name, repair in fitted_repairs[VISITS].items()
        }
        statistics_df = create_inline_df(
            self._spark,
            [(repairs, hot_keys.values, hot_keys.slices)],
            self._STATISTICS_SCHEMA,
        )
        write_dataset(statistics_df, f"{self._folder}/statistics")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume cleaning ``stream_df``, deduplicating messages by sequence number."""
        writer = (
            self._clean(stream_df).writeStream.format("parquet").partitionBy("outcome")
        )
        return feeds.start(
            writer.option("path", f"{self._folder}/messages"),
            self._folder,
            trigger_interval,
        )

    def cleaned(self) -> DataFrame:
        """Return the cleaned messages written so far. Corrections appear as separate rows."""
        return self._stored().filter("outcome = 'accepted'").drop("outcome", "raw")

    def rejected(self) -> DataFrame:
        """Return the messages rejected so far, with their raw values and rejection ``reason``."""
        rejected_df = self._stored().filter("outcome != 'accepted'")
        return rejected_df.select(
            ORDER, "recibido", "raw.*", col("outcome").alias("reason")
        )

    def _clean(self, messages_df: DataFrame) -> DataFrame:
        statistics = read_dataset(self._spark, f"{self._folder}/statistics").first()
        patient_ids_df = read_dataset(self._spark, f"{self._folder}/patient_ids")
        repairs = {
            name: FittedRepair(*params) for name, params in statistics.repairs.items()
        }
        outcome = (
            when(isnull(VISITS.key), "null_key")
            .when(col("has_parent"), "accepted")
            .when(whole_number(PATIENTS.key).isNull(), "no_parent_id")
            .otherwise("parent_missing")
        )
        classified_df = (
            flag_has_parent(
                messages_df,
                PATIENTS.key,
                patient_ids_df,
                ORDER,
                HotKeys(tuple(statistics.hot_patients), statistics.slices),
            )
            .withColumn("outcome", outcome)
            .withColumn(
                "raw", when(col("outcome") != "accepted", struct(*VISIT_COLUMNS))
            )
            .drop("has_parent")
            .dropDuplicates([ORDER])
        )
        return apply_repairs(
            normalize_values(classified_df, VISITS, self._settings), repairs
        )

    def _stored(self) -> DataFrame:
        # Use an explicit schema: the sink has no files to infer it from until the first message arrives.
        schema = self._clean(create_inline_df(self._spark, [], FEED_SCHEMA)).schema
        return self._spark.read.schema(schema).parquet(f"{self._folder}/messages")


class QualityMonitor:
    """Checks the null rate of the essential columns per UTC arrival day, to detect upstream outages."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        percent_limit: float = NULL_PERCENT_LIMIT,
    ):
        self._folder = base_path
        self._percent_limit = percent_limit
        self._results = VersionedTable(
            spark,
            f"{base_path}/daily_checks",
            ["arrival_day", "column_name"],
            DAILY_QUALITY_SCHEMA,
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume monitoring ``stream_df``, deduplicating messages by sequence number."""
        arrival_day = date_from_unix_date(
            floor(unix_seconds("recibido") / SECONDS_PER_DAY).cast("int")
        )
        null_flags_df = stream_df.select(
            ORDER,
            arrival_day.alias("arrival_day"),
            *(isnull(name).alias(name) for name in ESSENTIAL_COLUMNS),
        )
        daily_counts_df = (
            null_flags_df.dropDuplicates([ORDER])
            .groupBy("arrival_day")
            .agg(
                count("*").alias("n_messages"),
                *(count_if(name).alias(name) for name in ESSENTIAL_COLUMNS),
            )
        )
        return feeds.start(
            feeds.build_foreach_batch_writer(daily_counts_df, self._store).outputMode(
                "update"
            ),
            self._folder,
            trigger_interval,
        )

    def results(self) -> DataFrame:
        """Return the latest check result per day and column."""
        return self._results.read()

    def _store(self, updated_counts_df: DataFrame, batch_id: int) -> None:
        checks_df = (
            updated_counts_df.unpivot(
                ["arrival_day", "n_messages"],
                list(ESSENTIAL_COLUMNS),
                "column_name",
                "n_null",
            )
            .select("arrival_day", "column_name", "n_messages", "n_null")
            .withColumn("pct_null", percent("n_null", "n_messages"))
            .withColumn("estado", in_words(col("pct_null") < self._percent_limit))
        )
        # Materialize first: streaming state is committed only if the batch is evaluated, and ``add`` skips replayed batches.
        n_failed = (
            self._results.add(materialize(checks_df), batch_id)
            .filter(col("estado") == FAILED)
            .count()
        )
        if n_failed:
            log.warning("batch %d: %d daily null-rate checks fail", batch_id, n_failed)


class PatientTotals:
    """Maintains running visit counts and costs per patient. A correction may reassign a visit to another patient.

    Each micro-batch reads and writes only the affected visits and patients, however many visits those patients have.
    Each patient's ``ledger`` holds exact sums, so retracting an amount introduces no rounding error.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = base_path
        self._visits = VersionedTable(
            spark,
            f"{base_path}/current_visits",
            [VISITS.key],
            CURRENT_VISIT_SCHEMA,
            VISITS.key,
        )
        self._totals = VersionedTable(
            spark,
            f"{base_path}/patient_totals",
            [PATIENTS.key],
            TOTALS_SCHEMA,
            PATIENTS.key,
            exists_if="n_visits > 0",
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume aggregating ``stream_df``, using each visit's highest-sequence message regardless of arrival order."""
        id_columns = (
            whole_number(key).alias(key) for key in (VISITS.key, PATIENTS.key)
        )
        messages_df = stream_df.select(
            ORDER, *id_columns, amount("costo").alias("costo")
        )
        return feeds.start(
            feeds.build_foreach_batch_writer(messages_df, self._apply),
            self._folder,
            trigger_interval,
        )

    def totals(self) -> DataFrame:
        """Return one row of totals per patient with at least one current visit."""
        return self._totals.read().drop("ledger")

    def _changed_visits(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's new and updated visits, each with its previous version, if any, in ``former``."""
        latest_df = keep_last_per_key(
            drop_null_keys(messages_df, VISITS.key), [VISITS.key], ORDER
        )
        previous_df = filter_by_batch_keys(
            self._visits.read(before=batch_id), messages_df, VISITS.key
        )
        previous_df = previous_df.select(
            VISITS.key, struct(ORDER, PATIENTS.key, "costo").alias("former")
        )
        is_newer = isnull("former") | (col(ORDER) > col("former")[ORDER])
        return (
            latest_df.join(previous_df, VISITS.key, "left")
            .filter(is_newer)
            .select(*latest_df.columns, "former")
        )

    @staticmethod
    def _entries(visits_df: DataFrame, sign: int) -> DataFrame:
        """Return the ledger deltas for adding (``sign=1``) or retracting (``sign=-1``) the visits."""
        signed_cost = col("costo") * sign
        return drop_null_keys(visits_df, PATIENTS.key).select(
            PATIENTS.key,
            sums.magnitude_band(signed_cost).alias("band"),
            lit(sign).alias("n_visits"),
            when(signed_cost.isNotNull(), sign).alias("n_costs"),
            sums.to_units(signed_cost).alias("units"),
        )

    def _apply(self, messages_df: DataFrame, batch_id: int) -> None:
        changed_df = self._visits.add(
            self._changed_visits(messages_df, batch_id), batch_id
        )
        deltas_df = self._entries(changed_df, 1).unionByName(
            self._entries(changed_df.select("former.*"), -1)
        )
        previous_totals_df = filter_by_batch_keys(
            self._totals.read(before=batch_id), deltas_df, PATIENTS.key
        )
        sum_columns = ("n_visits", "n_costs", "units")
        grouped_by_band = deltas_df.unionByName(
            previous_totals_df.select(PATIENTS.key, inline("ledger"))
        ).groupBy(PATIENTS.key, "band")
        ledgers_df = grouped_by_band.agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
        total_cost = or_zero(F.sum(sums.from_units(col("units"), col("band"))))
        totals_df = ledgers_df.groupBy(PATIENTS.key).agg(
            F.sum("n_visits").alias("n_visits"),
            total_cost.alias("total_cost"),
            try_divide(total_cost, F.sum("n_costs")).alias("mean_cost"),
            collect_list(struct("band", *sum_columns)).alias("ledger"),
        )
        self._totals.add(totals_df, batch_id)
