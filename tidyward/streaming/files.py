"""Streaming ingestion of prescription files from a landing directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidyward.plans.hospital import PRESCRIPTION_COLUMNS, PRESCRIPTIONS
from tidyward.session import run_concurrently
from tidyward.sources.deliveries import ParsedFileBatch
from tidyward.sources.lines import relative_file_path, number_lines, scan_lines
from tidyward.sources.versions import VersionedTable
from tidyward.streaming import feeds

RECORD_SCHEMA = "archivo string, line_no bigint, " + ", ".join(
    f"{name} string" for name in PRESCRIPTION_COLUMNS
)
REJECTED_SCHEMA = "archivo string, line_no bigint, linea string"
LOAD_REPORT_SCHEMA = "archivo string, n_lines bigint, n_empty bigint, n_rejected bigint, n_accepted bigint, n_null_ids bigint"


class FileIngestor:
    """Ingests each landing file exactly once into the ``records``, ``rejected`` and per-file ``load_report`` tables."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._folder = spark, output_dir
        self.records = VersionedTable(
            spark, f"{output_dir}/records", schema=RECORD_SCHEMA
        )
        self.rejected = VersionedTable(
            spark, f"{output_dir}/rejected_lines", schema=REJECTED_SCHEMA
        )
        self.load_report = VersionedTable(
            spark, f"{output_dir}/load_report", schema=LOAD_REPORT_SCHEMA
        )

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        line_separator: str = "\n",
    ) -> StreamingQuery:
        """Start or resume ingesting from ``landing_dir``. Files must be placed there atomically, e.g. by a move."""
        file_name = relative_file_path(self._spark, landing_dir)
        lines_df = scan_lines(
            feeds.build_landing_reader(self._spark),
            landing_dir,
            file_name,
            line_separator,
        )
        return feeds.start(
            feeds.build_foreach_batch_writer(lines_df, self._load),
            self._folder,
            trigger_interval,
        )

    def _load(self, lines_df: DataFrame, batch_id: int) -> None:
        parsed_batch = ParsedFileBatch.parse(
            number_lines(lines_df), PRESCRIPTION_COLUMNS
        )
        run_concurrently(
            self._spark,
            partial(self.records.add, parsed_batch.records(), batch_id),
            partial(self.rejected.add, parsed_batch.rejected(), batch_id),
            partial(
                self.load_report.add,
                parsed_batch.load_report(PRESCRIPTIONS.key),
                batch_id,
            ),
        )
