"""Force small test tables through the large-table code paths."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tidyward.sources import scratch

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Temporarily treat all tables as large and disable automatic broadcast joins."""
    original_threshold = spark.conf.get(BROADCAST_LIMIT)
    spark.conf.set(BROADCAST_LIMIT, "-1")
    try:
        with patch.object(scratch, "SMALL_TABLE_BYTES", -1):
            yield
    finally:
        spark.conf.set(BROADCAST_LIMIT, original_threshold)
