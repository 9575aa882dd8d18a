"""Buffer orphan exams until their parent visit arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tidyward.functions.numbers import whole_number
from tidyward.operators.joins import (
    distinct_ids,
    drop_orphans,
    flag_has_parent,
    filter_by_batch_keys,
    prefilter_by_key_ranges,
)
from tidyward.plans.hospital import ORDER, VISITS
from tidyward.sources.scratch import materialize
from tidyward.sources.versions import VersionedTable
from tidyward.streaming import feeds


class OrphanExamBuffer:
    """Releases each exam once its visit has been seen, regardless of arrival order. Buffered exams never expire.

    A stream-stream join would keep every exam in state indefinitely, with all exams of a standing order skewed into one
    partition. Instead, state is kept in three tables: seen visit IDs, waiting exams and settled exams. The first two
    are sorted by visit ID, so each micro-batch reads only the key ranges that contain its IDs.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._visit_ids = VersionedTable(
            spark,
            f"{output_dir}/visit_ids",
            schema="visit_id bigint",
            sorted_by="visit_id",
        )
        self._waiting = VersionedTable(
            spark,
            f"{output_dir}/waiting_exams",
            ["visit_id", ORDER],
            sorted_by="visit_id",
            exists_if="status = 'waiting'",
        )
        self._settled = VersionedTable(spark, f"{output_dir}/settled_exams")

    def start(
        self,
        exams_df: DataFrame,
        visits_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query over the raw exam and visit streams."""
        visit_id = whole_number(VISITS.key).alias("visit_id")
        events_df = exams_df.select(visit_id, struct("*").alias("exam")).unionByName(
            visits_df.select(visit_id), allowMissingColumns=True
        )
        return feeds.start(
            feeds.build_foreach_batch_writer(events_df, self._apply),
            self._folder,
            trigger_interval,
        )

    def released(self) -> DataFrame:
        """Return each exam whose visit has arrived exactly once, with its integer ``visit_id``."""
        return self._settled.read().filter("status = 'released'")

    def exams(self) -> DataFrame:
        """Return all exams received so far with their current ``status``: ``released``, ``waiting`` or ``no_id``."""
        return self._settled.read().unionByName(self._waiting.read())

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        known_ids_df = materialize(
            filter_by_batch_keys(
                self._visit_ids.read(before=batch_id), batch_df, "visit_id"
            )
        )
        new_ids_df = distinct_ids(batch_df.filter(isnull("exam")), "visit_id").join(
            known_ids_df, "visit_id", "left_anti"
        )
        new_ids_df = self._visit_ids.add(new_ids_df, batch_id)

        exams_df = batch_df.filter(isnotnull("exam")).select("exam.*", "visit_id")
        flagged_df = flag_has_parent(
            exams_df, "visit_id", new_ids_df.union(known_ids_df), ORDER
        )
        status = (
            when(isnull("visit_id"), "no_id")
            .when(col("has_parent"), "released")
            .otherwise("waiting")
        )
        exams_df = materialize(
            flagged_df.withColumn("status", status).drop("has_parent")
        )

        waiting_df = (
            self._waiting.read(before=batch_id)
            if self._waiting.exists(before=batch_id)
            else exams_df.limit(0)
        )
        released_df = drop_orphans(
            prefilter_by_key_ranges(waiting_df, new_ids_df, "visit_id"),
            "visit_id",
            new_ids_df,
            ORDER,
        )
        released_df = materialize(released_df.withColumn("status", lit("released")))
        self._waiting.add(
            exams_df.filter("status = 'waiting'").unionByName(released_df), batch_id
        )
        self._settled.add(
            exams_df.filter("status != 'waiting'").unionByName(released_df), batch_id
        )
