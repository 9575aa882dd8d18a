"""Deleting runs of lines that stood earlier in the corpus, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) picks the least line hash of every window of two or more lines.
Equal windows pick the same line, so every repeated run has a fingerprint in common with its first occurrence, and
only the positions of repeated fingerprints need a closer look. A run of one line fills no window, so each line is also
looked up by its own digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidyward.llm.documents import select_keyed_rows, select_keyed_texts, unpack_row
from tidyward.operators.skew import hot_keys_from_counts, spread_join
from tidyward.sources.scratch import materialize, materialize_with_cleanup

MIN_LINES = 1
PADDING = " \t\r"


def _trimmed_lines() -> Column:
    """The lines of ``text`` without their padding."""
    return transform(split("text", "\n"), lambda line: btrim(line, lit(PADDING)))


def _window_starts(hashes: Column, width: int) -> Column:
    """Where a window fits into an array, counting from 1."""
    last = size(hashes) - width + 1
    return when(last >= 1, sequence(lit(1), last))


def _compute_fingerprints(texts: DataFrame, width: int) -> DataFrame:
    """One row per window minimum, with the ``hashes`` and ``numbers`` of the lines that a window around it reaches."""
    lines = _trimmed_lines()
    hashed = transform(
        lines,
        lambda line, i: when(
            line != "", struct(xxhash64(line).alias("hash"), i.alias("number"))
        ),
    )
    filled = texts.select("key", array_compact(hashed).alias("lines"))
    filled = filled.select(
        "key", col("lines.hash").alias("hashes"), col("lines.number").alias("numbers")
    )
    hashes = col("hashes")

    def place_of_minimum(start: Column) -> Column:
        window = F.slice(hashes, start, width)
        return start + array_position(window, array_min(window)).cast("int") - 1

    def surroundings(place: Column) -> Column:
        first = greatest(place - width + 1, lit(1))
        around = [
            F.slice(name, first, place + width - first).alias(name)
            for name in ("hashes", "numbers")
        ]
        return struct(element_at(hashes, place).alias("fingerprint"), *around)

    minima = array_distinct(transform(_window_starts(hashes, width), place_of_minimum))
    return filled.select("key", inline(transform(minima, surroundings)))


def _join_duplicate_groups(rows: DataFrame, key: str, *facts: Column) -> DataFrame:
    """The rows whose ``key`` occurs more than once, each with the aggregates ``facts`` of its group."""
    rows = materialize(rows)
    groups = materialize(
        rows.groupBy(key).agg(count("*").alias("n_rows"), *facts).filter("n_rows > 1")
    )
    return spread_join(
        rows,
        groups,
        key,
        "inner",
        spread_by=F.hash(*rows.columns),
        hot=hot_keys_from_counts(groups, key),
    )


def _extend_matches(matches: DataFrame, width: int) -> DataFrame:
    """Extend each match to the left and right, in every way that makes a window with this minimum.

    Longer runs are the unions of such windows. Comparing extensions by digest instead of pair by pair keeps the work
    linear, and also finds a run whose fingerprint first stood in other surroundings.
    """
    start = col("start")
    window = F.slice("hashes", start, width)
    windows = matches.withColumn("start", explode(_window_starts(col("hashes"), width)))
    return windows.filter(array_min(window) == col("fingerprint")).select(
        md5(window.cast("string")).alias("run"),
        struct("key", element_at("numbers", start).alias("line")).alias("place"),
        element_at("numbers", start + width - 1).alias("last_line"),
    )


def _single_line_runs(texts: DataFrame) -> DataFrame:
    """Every non-blank line as a run by itself. The line feed keeps its digest apart from those of windows."""
    lines = texts.select(
        "key", posexplode(_trimmed_lines()).alias("line", "bare")
    ).filter(col("bare") != "")
    return lines.select(
        md5(concat("bare", lit("\n"))).alias("run"),
        struct("key", "line").alias("place"),
        col("line").alias("last_line"),
    )


def _find_repeated_lines(docs: DataFrame, min_lines: int) -> DataFrame:
    """``key, removed``: the sorted numbers of the lines to delete, for the documents that have any."""
    # Only a window of two or more lines tells whether the blank lines between them lie inside a repeated run.
    texts = select_keyed_texts(docs)
    width = max(min_lines, 2)
    candidates = _extend_matches(
        _join_duplicate_groups(_compute_fingerprints(texts, width), "fingerprint"),
        width,
    )
    if min_lines == 1:
        candidates = candidates.unionByName(_single_line_runs(texts))
    runs = _join_duplicate_groups(
        candidates, "run", F.min("place").alias("first_place")
    )
    later = runs.filter(col("place") != col("first_place"))
    lines = later.select(
        "place.key", explode(sequence("place.line", "last_line")).alias("line")
    )
    return lines.groupBy("key").agg(sort_array(collect_set("line")).alias("removed"))


def _remove_lines(text: Column, numbers: Column) -> Column:
    """The text less some lines. They are bound to a lambda's variable, so that no plan splits it once per line."""

    def rejoin(lines: Column) -> Column:
        staying = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(staying, lambda number: get(lines, number)), "\n")

    return transform(array(split(text, "\n")), rejoin)[0]


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Every row with its later repeated runs deleted from ``text``, and their line numbers as ``removed_lines``.

    A line goes if it lies in ``min_lines`` or more consecutive lines that also start earlier: in the same document or
    in one with a smaller id. So the first occurrence of a line always stays, and by default no other does. Lines end at
    line feeds and count from 0. They are compared without padding: alone by 128-bit digest, in longer runs by a 64-bit
    hash each. Blank lines do not count, and go only from the inside of a run.

    Null and empty texts stay as they are, and a text that is deleted entirely becomes empty. Null ids come first, equal
    ids are ordered by a hash of the text, and repeated rows are one document and are edited alike. Other columns pass
    through; no documents give no rows.
    """
    if min_lines < 1:
        raise ValueError(f"a run has at least one line, not {min_lines}")
    deletions = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_repeated_lines(docs, min_lines)
    )
    removed = col("removed")
    text = col("row.text")
    # Line numbers compress so well that their stored size cannot vouch for a broadcast. A hash join sorts no texts.
    return unpack_row(
        select_keyed_rows(docs).join(deletions.hint("shuffle_hash"), "key", "left"),
        text=when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
        removed_lines=coalesce(removed, array().cast("array<int>")),
    )
