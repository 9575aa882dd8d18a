"""A table updated by writing immutable versions, so partial writes never affect readers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidyward.operators.dedup import keep_last_per_key
from tidyward.operators.number_sets import BitmapSet
from tidyward.sources import files
from tidyward.sources.datasets import (
    MissingDatasetError,
    dataset_exists,
    read_dataset,
    write_dataset,
)
from tidyward.sources.scratch import is_small, create_inline_df

# Compaction thresholds: the most versions a reader has to merge (keyed tables) or list (append-only tables).
MAX_LIVE_VERSIONS = 32
MAX_APPENDED_VERSIONS = 1024

_FOLDER_NAME = re.compile(r"(\d+)-(snapshot|changes)")


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of numbered Parquet datasets under ``path``, each a full snapshot or a change set.

    Changes are upserted by ``key``, or appended if there is no key. In both cases write cost scales with the new
    rows rather than the table size. A version is committed once its write finishes and is immutable from then on,
    so a streaming job that passes its batch ID as ``version`` can replay a batch idempotently.
    Concurrent writers are not supported. If ``schema`` is set, the table reads as empty until its first write.

    Rows are sorted by ``sorted_by`` on write, which enables data skipping for filters on that column. If the SQL
    predicate ``exists_if`` is set, a row that fails it acts as a tombstone and deletes its key.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    schema: str | None = None
    sorted_by: str | None = None
    exists_if: str | None = None

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed version exists, considering only versions below ``before`` if given."""
        return bool(self._live(before))

    def read(self, before: int | None = None, *, in_place: bool = False) -> DataFrame:
        """Read the table as of the latest version, or the latest version below ``before``.

        Use ``in_place`` for full scans of a table with a single bigint key. It stores the changed keys in a scratch
        table as a ``BitmapSet``, so superseded rows can be filtered out of a large snapshot without a shuffle.
        """
        version_dirs = list(self._live(before).values())
        if not version_dirs and self.schema:
            return create_inline_df(self.spark, [], self.schema)
        if not version_dirs:
            raise MissingDatasetError(f"no complete version at {self.path}")
        snapshot_df = (
            read_dataset(self.spark, version_dirs.pop())
            if version_dirs[-1].endswith("snapshot")
            else None
        )
        if not version_dirs:
            return snapshot_df
        changes_df = self.spark.read.schema(
            read_dataset(self.spark, version_dirs[0]).schema
        ).parquet(*version_dirs)
        if self.key and len(version_dirs) > 1:
            changes_df = keep_last_per_key(changes_df, self.key, "_version")
        changes_df = changes_df.drop("_version")
        upserts_df = changes_df.filter(self.exists_if) if self.exists_if else changes_df
        if snapshot_df is None:
            return upserts_df
        if self.key:
            snapshot_df = self._unchanged(snapshot_df, changes_df, in_place)
        return upserts_df.unionByName(snapshot_df)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with a snapshot of ``df`` and return the written rows."""
        return self._write(df, self._next() if version is None else version, "snapshot")

    def add(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df`` (or append it if there is no key) and return the written rows. Keys must be unique and non-null."""
        version = self._next() if version is None else version
        written_df = self._write(
            df.withColumn("_version", lit(version).cast("bigint")), version, "changes"
        )
        if len(self._live()) > (
            MAX_LIVE_VERSIONS if self.key else MAX_APPENDED_VERSIONS
        ):
            self.compact()
        return written_df.drop("_version")

    def compact(self) -> None:
        """Write a snapshot of the latest version so readers no longer need to merge changes."""
        self.replace(self.read(), version=max(self._live()))

    def superseded(self) -> list[str]:
        """Return the directories a retention job can delete: those not needed to read or replay the latest version."""
        latest_version = max(self._live(), default=0)
        required_dirs = {
            *self._live().values(),
            *self._live(before=latest_version).values(),
        }
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, files.list_names(self.spark, self.path))
        )
        return sorted(
            {
                f"{self.path}/{match[0]}"
                for match in matches
                if int(match[1]) < latest_version
            }
            - required_dirs
        )

    def _unchanged(
        self, snapshot_df: DataFrame, changes_df: DataFrame, in_place: bool
    ) -> DataFrame:
        if (
            in_place
            and not is_small(snapshot_df)
            and (changed_keys := BitmapSet.stored(changes_df, *self.key))
        ):
            return (
                changed_keys.flag(snapshot_df, *self.key, "_is_changed")
                .filter("NOT _is_changed")
                .drop("_is_changed")
            )
        return snapshot_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> DataFrame:
        version_dir = f"{self.path}/{version:010d}-{kind}"
        if self.sorted_by:
            # A global sort evaluates its input twice, which is only worthwhile for a snapshot.
            sort = df.orderBy if kind == "snapshot" else df.sortWithinPartitions
            df = sort(self.sorted_by, *self.key)
        return (
            read_dataset(self.spark, version_dir)
            if dataset_exists(self.spark, version_dir)
            else write_dataset(df, version_dir)
        )

    def _next(self) -> int:
        return max(self._live(), default=-1) + 1

    def _live(self, before: int | None = None) -> dict[int, str]:
        """Map committed versions to their directories, from the latest back to the most recent snapshot."""
        live_versions = {}
        for name in reversed(files.list_names(self.spark, self.path)):
            match = _FOLDER_NAME.fullmatch(name)
            if (
                match
                and (before is None or int(match[1]) < before)
                and dataset_exists(self.spark, f"{self.path}/{name}")
            ):
                live_versions[int(match[1])] = f"{self.path}/{name}"
                if match[2] == "snapshot":
                    break
        return live_versions
