"""Read CSV files as numbered lines so that files of any size can be split across tasks."""

from __future__ import annotations

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tidyward.operators.ordering import collect_ordered, with_row_number
from tidyward.sources.files import get_fs_and_path
from tidyward.sources.scratch import is_small, materialize

# Matches the contents of a quoted field, where embedded quotes are escaped by doubling.
INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'

# Matches a line ending inside a quoted field. Only a quote at the start of a field opens one; others are literal.
_ENDS_INSIDE_QUOTES = rf'^(?:(?:"{INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{INSIDE_QUOTES}\z'

# A single task tracks quote state over this many lines; only the per-block summaries are combined per file.
LINES_PER_BLOCK = 100_000


def relative_file_path(spark: SparkSession, directory: str) -> Column:
    """Return each row's source file path relative to ``directory`` (just the file name for top-level files)."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    prefix_pattern = (
        rf"^[^/]*(?://[^/]*)?/(?:[^/]*/){{0,{fs.makeQualified(hadoop_path).depth()}}}"
    )
    relative_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    directory: str,
    file_name: Column,
    line_separator: str = "\n",
) -> DataFrame:
    """Read the files in ``directory`` as lines, tagged with a unique ``file_name`` and the input split's offset."""
    return reader.text(directory, lineSep=line_separator).select(
        file_name.alias("archivo"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("linea"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Convert the output of ``scan_lines`` to ``archivo, line_no, linea``, with 1-based line numbers per file.

    Each task numbers its input split independently. Only the per-split line counts are combined per file, to compute
    each split's offset.
    """
    lines_df = materialize(
        lines_df.withColumn("serial", monotonically_increasing_id()), dense=True
    )
    file_window = Window.partitionBy("archivo").orderBy("split")
    offsets_df = (
        lines_df.groupBy("archivo", "split")
        .agg(count("*").alias("n"), F.max("serial").alias("last"))
        .select(
            "archivo",
            "split",
            (F.sum("n").over(file_window) - col("last")).alias("offset"),
        )
    )
    # Materializing the offsets gives Spark accurate size statistics, which avoids shuffling a large input.
    return lines_df.join(
        offsets_df if is_small(lines_df) else materialize(offsets_df),
        ["archivo", "split"],
    ).select("archivo", (col("serial") + col("offset")).alias("line_no"), "linea")


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window``.

    ``from_outside`` and ``from_inside`` indicate whether a row ends inside quotes for each initial state. A transition
    preserves, toggles or sets the state, so a sequence reduces to the last set and the toggles that follow it.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    parity_df = transitions_df.withColumn(
        "flipped", count_if(outside & ~inside).over(window) % 2 == 1
    )
    last_set = last(
        when(outside == inside, outside != col("flipped")), ignorenulls=True
    ).over(window)
    initial_states = {"from_outside": lit(False), "from_inside": lit(True)}
    return parity_df.withColumns(
        {
            name: coalesce(last_set, state) != col("flipped")
            for name, state in initial_states.items()
        }
    )


def _find_quote_transitions(numbered_df: DataFrame) -> DataFrame:
    """Return the lines that start (``close`` is false) or end (``close`` is true) a multiline record."""
    line = col("linea")
    transitions_df = numbered_df.filter(line.contains('"')).select(
        "archivo",
        "line_no",
        floor(col("line_no") / LINES_PER_BLOCK).alias("block"),
        line.rlike(_ENDS_INSIDE_QUOTES).alias("from_outside"),
        concat(lit('"'), line).rlike(_ENDS_INSIDE_QUOTES).alias("from_inside"),
    )
    block_window = Window.partitionBy("archivo", "block").orderBy("line_no")
    file_window = Window.partitionBy("archivo").orderBy("block")
    lines_df = materialize(_accumulate_quote_state(transitions_df, block_window))
    end_states = (
        max_by(name, "line_no").alias(name) for name in ("from_outside", "from_inside")
    )
    blocks_df = _accumulate_quote_state(
        lines_df.groupBy("archivo", "block").agg(*end_states), file_window
    )
    start_states_df = blocks_df.select(
        "archivo",
        "block",
        lag("from_outside", 1, False).over(file_window).alias("starts_inside"),
    )

    ends_in_quotes = when(col("starts_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    starts_in_quotes = coalesce(lag(ends_in_quotes).over(block_window), "starts_inside")
    states_df = lines_df.join(start_states_df, ["archivo", "block"]).withColumns(
        {"close": starts_in_quotes, "open": ends_in_quotes}
    )
    return states_df.filter(col("close") != col("open")).select(
        "archivo", "line_no", "close"
    )


def merge_multiline_records(numbered_df: DataFrame) -> DataFrame:
    """Merge each multiline record into a single ``linea``, keeping the number of its first line.

    Input lines must include their line endings. An unclosed quote extends to the end of its file.
    """
    line_no = col("line_no")
    is_closing = col("close")
    transitions_df = with_row_number(
        _find_quote_transitions(numbered_df), ["archivo", line_no], "place"
    )
    spans_df = transitions_df.groupBy(
        "archivo", (col("place") - is_closing.cast("int")).alias("pair")
    ).agg(F.min(line_no).alias("first"), F.max(when(is_closing, line_no)).alias("last"))
    spans_df = materialize(
        spans_df.join(
            numbered_df.groupBy("archivo").agg(F.max(line_no).alias("n_lines")),
            "archivo",
        )
    )
    span_line_no = explode(sequence("first", coalesce("last", "n_lines"))).alias(
        "line_no"
    )
    span_lines_df = spans_df.select("archivo", "first", span_line_no)
    by_record = numbered_df.join(span_lines_df, ["archivo", "line_no"]).groupBy(
        "archivo", "first"
    )
    merged_df = by_record.agg(array_join(collect_ordered("linea", "line_no"), ""))
    return numbered_df.join(span_lines_df, ["archivo", "line_no"], "left_anti").union(
        merged_df
    )
