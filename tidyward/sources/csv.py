"""UTF-8 CSV files with headers: a lossless writer and reader, and an order-preserving reader for raw exports."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substr,
    when,
)
from pyspark.sql.types import StructType

from tidyward.functions.names import deduplicate_names
from tidyward.operators.skew import hot_keys_from_counts, spread_join
from tidyward.sources.files import check_replaceable, read_bytes
from tidyward.sources.lines import (
    INSIDE_QUOTES,
    merge_multiline_records,
    number_lines,
    scan_lines,
)
from tidyward.sources.scratch import materialize, create_inline_df

# Strings treated as null in raw files.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Cap rows per output file so a single task can read it back. Raw files larger than LARGE_FILE_BYTES are split.
ROWS_PER_FILE = 1_000_000
LARGE_FILE_BYTES = 2**25

# Suffixes that Spark decompresses automatically, and the estimated ratio of uncompressed to compressed size.
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")
COMPRESSION_RATIO = 10

# How much of an export's first file to sample when detecting the header.
HEAD_LINES = 1_000
HEAD_BYTES = 2**16

# Broadcast an export's file listing only if it has at most this many files.
MAX_BROADCAST_FILES = 1_000_000

# In a raw export, an opening quote is only recognized at the start of a field, and text after the closing quote is
# kept verbatim. Any unquoted line break ends the record.
_RAW_FIELD = rf'(?:"{INSIDE_QUOTES}"?+)?+[^,\r\n]*+'
_RAW_RECORD = rf"(?=[^\r\n]){_RAW_FIELD}(?:,{_RAW_FIELD})*+"
_QUOTED_PARTS = rf'(?s)^"({INSIDE_QUOTES})"?(.*)'

# Quotes are escaped by doubling. The default charToEscapeQuoteEscaping would drop a NUL character next to a quote.
_QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", **_QUOTING}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with CSV files. Nulls and empty strings are both written as empty fields."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` losslessly. Null markers such as ``NA`` are kept as strings."""
    return (
        spark.read.options(
            **_CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
        )
        .schema(schema)
        .csv(path)
    )


def nullify_markers(text: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def _build_export_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _is_large(file: str, size_bytes: int) -> bool:
    return (
        size_bytes * (COMPRESSION_RATIO if file.endswith(COMPRESSED_SUFFIXES) else 1)
        > LARGE_FILE_BYTES
    )


def _read_header(spark: SparkSession, files: Sequence[str]) -> tuple[list[str], str]:
    """Return the column names and detected line separator of the first file that has a header."""
    for file in files:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
        lines = spark.read.text(escaped_path).take(HEAD_LINES)
        if names := next(
            filter(None, csv.reader(f"{line.value}\n" for line in lines)), None
        ):
            head = read_bytes(spark, file, HEAD_BYTES)
            line_separator = "\r" if head.count(b"\r") > 2 * head.count(b"\n") else "\n"
            return (
                deduplicate_names(name or f"_c{i}" for i, name in enumerate(names)),
                line_separator,
            )
    return [], "\n"


def _read_whole_file_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a single task and return ``archivo, place, record`` for the records after its header."""
    files_df = _build_export_reader(spark).text(path, wholetext=True)
    text = when(col("value").startswith("\ufeff"), substr("value", lit(2))).otherwise(
        col("value")
    )
    records = regexp_extract_all(text, lit(_RAW_RECORD), 0)
    records_df = files_df.select(
        col("_metadata.file_path").alias("archivo"),
        posexplode(records).alias("place", "record"),
    )
    return records_df.filter("place > 0")


def _read_split_records(
    spark: SparkSession, path: str, line_separator: str
) -> DataFrame:
    """Like ``_read_whole_file_records``, but split files on ``line_separator``. Original line endings are preserved."""
    chunks_df = scan_lines(
        _build_export_reader(spark), path, col("_metadata.file_path"), line_separator
    )
    lines = regexp_extract_all(
        concat("linea", lit(line_separator)), lit(r"[^\r\n]*+(?:\r\n|[\r\n])"), 0
    )
    numbered_df = number_lines(chunks_df.withColumn("linea", explode(lines)))
    is_non_empty = ~col("linea").isin("\n", "\r", "\r\n")
    by_file = numbered_df.filter(is_non_empty).groupBy("archivo")
    headers_df = materialize(
        by_file.agg(F.min("line_no").alias("header"), F.count("*").alias("n_rows"))
    )
    hot_keys = hot_keys_from_counts(headers_df, "archivo")
    records_df = spread_join(
        merge_multiline_records(numbered_df),
        headers_df,
        "archivo",
        "inner",
        spread_by="line_no",
        hot=hot_keys,
    )
    return records_df.filter(is_non_empty & (col("line_no") > col("header"))).select(
        "archivo", col("line_no").alias("place"), col("linea").alias("record")
    )


def _fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes. Strip trailing line breaks (unquoted or in an unclosed quote)."""
    trimmed = rtrim(record, lit("\r\n"))
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), trimmed), lit(f",({_RAW_FIELD})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(trimmed, ","))


def _parse_field(field: Column) -> Column:
    quoted_text, trailing_text = (
        regexp_extract(field, _QUOTED_PARTS, group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
    return when(field.startswith('"'), nullify_markers(unquoted)).otherwise(
        nullify_markers(field)
    )


def read_export(spark: SparkSession, path: str, order_col: str) -> DataFrame:
    """Read a raw export (a file or a directory tree) as string columns, converting null markers to null.

    The first record of each file is its header, and empty lines are skipped. Missing fields are null and extra fields
    are ignored. Quoted line breaks are preserved. The added bigint column ``order_col`` orders rows by file path, then
    by position within the file.

    If any file is too large for a single task, the export is materialized as lines and reassembled into records.
    Both read paths return the same rows.
    """
    listing_df = _build_export_reader(spark).format("binaryFile").load(path)
    files = sorted(listing_df.select("path", "_metadata.file_path", "length").collect())
    names, line_separator = _read_header(spark, [file.path for file in files])
    if any(_is_large(file.path, file.length) for file in files):
        records_df = _read_split_records(spark, path, line_separator)
    else:
        records_df = _read_whole_file_records(spark, path)
    offsets = zip(
        (file.file_path for file in files), count(0, 2**62 // max(len(files), 1))
    )
    offsets = create_inline_df(spark, offsets, "archivo string, start bigint")
    joined_df = records_df.join(
        broadcast(offsets) if len(files) <= MAX_BROADCAST_FILES else offsets,
        "archivo",
        "left",
    )
    data_cols = (
        _parse_field(get("fields", i)).alias(name) for i, name in enumerate(names)
    )
    fields_df = joined_df.withColumn("fields", _fields(col("record")))
    return fields_df.select((col("start") + col("place")).alias(order_col), *data_cols)
