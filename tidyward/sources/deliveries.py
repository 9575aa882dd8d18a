"""Parse incoming CSV files that have one record per line and may contain malformed records.

Spark's CSV reader silently repairs or ignores malformed quoting and does not report line numbers. These files are
therefore read as lines and validated with a regex, which also lets large files be split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from tidyward.functions.names import quoted
from tidyward.sources.csv import nullify_markers
from tidyward.sources.datasets import write_dataset
from tidyward.sources.lines import (
    INSIDE_QUOTES,
    relative_file_path,
    number_lines,
    scan_lines,
)

# A valid field is either fully quoted, or does not start with a quote and extends to the next comma.
FIELD_PATTERN = rf'(?:"{INSIDE_QUOTES}"|(?!")[^,]*+)'


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


@dataclass(frozen=True)
class ParsedFileBatch:
    """Parsed and validated lines from a batch of files.

    ``lines`` has ``archivo, line_no, linea, status`` and the data ``columns``, which are null unless the line is
    accepted. The status is ``header``, ``empty``, ``accepted`` or ``rejected``.
    """

    lines: DataFrame
    columns: Sequence[str]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        directory: str,
        columns: Sequence[str],
        line_separator: str = "\n",
    ) -> ParsedFileBatch:
        """Read and parse the files in ``directory``, mapping fields to ``columns`` by position."""
        lines_df = scan_lines(
            spark.read, directory, relative_file_path(spark, directory), line_separator
        )
        return cls.parse(number_lines(lines_df), columns)

    @classmethod
    def parse(cls, numbered_df: DataFrame, columns: Sequence[str]) -> ParsedFileBatch:
        """Parse numbered lines, rejecting malformed quoting and extra fields. Missing trailing fields are null."""
        line = col("linea")
        status = (
            when(col("line_no") == 1, "header")
            .when(line == "", "empty")
            .when(
                line.rlike(
                    rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,{len(columns) - 1}}}\z"
                ),
                "accepted",
            )
            .otherwise("rejected")
        )
        fields = regexp_extract_all(
            concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
        )
        parsed_df = (
            numbered_df.withColumn("status", status)
            .withColumn("fields", when(col("status") == "accepted", fields))
            .withColumns(
                {
                    name: nullify_markers(_unquote(get("fields", i)))
                    for i, name in enumerate(columns)
                }
            )
            .drop("fields")
        )
        return cls(parsed_df, tuple(columns))

    def records(self) -> DataFrame:
        """Return accepted lines as string columns, with whitespace preserved and null markers converted to null."""
        return self.lines.filter(col("status") == "accepted").select(
            "archivo", "line_no", *map(quoted, self.columns)
        )

    def rejected(self) -> DataFrame:
        """Return the malformed lines with their file name and line number."""
        return self.lines.filter(col("status") == "rejected").select(
            "archivo", "line_no", "linea"
        )

    def set_aside(self, path: str) -> DataFrame:
        """Quarantine the rejected lines at ``path`` and return the accepted records."""
        write_dataset(self.rejected(), path)
        return self.records()

    def load_report(self, key_col: str) -> DataFrame:
        """Return per-file counts of non-header lines by status, and of accepted records with a null ``key_col``."""
        status = col("status")
        return self.lines.groupBy("archivo").agg(
            count_if(status != "header").alias("n_lines"),
            *(
                count_if(status == name).alias(f"n_{name}")
                for name in ("empty", "rejected", "accepted")
            ),
            count_if((status == "accepted") & isnull(quoted(key_col))).alias(
                "n_null_ids"
            ),
        )
