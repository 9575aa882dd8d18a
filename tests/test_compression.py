"""Test the compression codec used for stored tables."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from tidyward.sources.datasets import write_dataset
from tidyward.sources.scratch import materialize


def test_dense_scratch_tables_and_parquet_datasets_use_zstd(spark, tmp_path):
    df = spark.range(1000)
    for stored_df in (
        materialize(df, dense=True),
        write_dataset(df, str(tmp_path / "numbers")),
    ):
        footers = [
            pq.read_metadata(urlparse(file).path) for file in stored_df.inputFiles()
        ]
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }
        assert sorted(stored_df.collect()) == df.collect()
