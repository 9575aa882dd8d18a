"""Exact document deduplication: group texts by a 128-bit hash, then verify matches byte by byte."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
)

from tidyward.llm.documents import (
    ascii_lower,
    filter_documents_by_key,
    select_keyed_texts,
)
from tidyward.operators.skew import HotKeys, hot_keys_from_counts, spread_join
from tidyward.sources.scratch import materialize, materialize_with_cleanup

KeepStrategy = Literal["smallest", "largest"]

# Number of leading SHA-256 hex digits (128 bits) used to group texts.
HASH_DIGITS = 32


def _resolve_hash_collisions(
    candidates: DataFrame, keep: KeepStrategy, hot: HotKeys
) -> DataFrame:
    """Group rows that share a hash by their exact content, and mark one row per group as kept."""
    # The materialised serial number breaks ties between duplicate rows. Bitwise NOT reverses id order without overflow.
    candidates = materialize(
        candidates.withColumn("serial", monotonically_increasing_id())
    )
    doc_id = col("key.doc_id")
    sort_key = struct(
        doc_id.isNull(),
        doc_id if keep == "smallest" else bitwise_not(doc_id),
        "key",
        "serial",
    )
    groups = candidates.groupBy("hash", col("content").alias("group_content")).agg(
        count("*").alias("group_size"), F.min(sort_key).alias("keeper")
    )
    members = spread_join(
        candidates, groups, "hash", "inner", spread_by="serial", hot=hot
    )
    return members.filter(col("content") == col("group_content")).select(
        "key",
        col("keeper.key.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("keeper.serial")).alias("kept"),
        "text_sha256",
    )


def _mark_duplicates(
    docs: DataFrame, keep: KeepStrategy, ignore_case: bool
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(
            f"the id to keep is the 'smallest' or the 'largest', not {keep!r}"
        )
    texts = select_keyed_texts(docs)
    content = (
        (ascii_lower(col("text")) if ignore_case else col("text"))
        .cast("binary")
        .alias("content")
    )

    def build() -> DataFrame:
        hashed = materialize(
            texts.select("key", sha2(content, 256).alias("text_sha256"))
        )
        hashed = hashed.withColumn("hash", substring("text_sha256", 1, HASH_DIGITS))
        duplicate_hashes = materialize(
            hashed.groupBy("hash").agg(count("*").alias("n_rows")).filter("n_rows > 1")
        )
        hot_keys = hot_keys_from_counts(duplicate_hashes, "hash")
        with_counts = spread_join(
            hashed, duplicate_hashes, "hash", "left", spread_by="key", hot=hot_keys
        )
        singletons = with_counts.filter("n_rows IS NULL").selectExpr(
            "key",
            "key.doc_id AS keep_id",
            "1L AS group_size",
            "true AS kept",
            "text_sha256",
        )
        candidates = texts.join(
            with_counts.filter("n_rows > 1")
            .select("key", "hash", "text_sha256")
            .distinct(),
            "key",
        )
        return singletons.unionByName(
            _resolve_hash_collisions(
                candidates.select("key", "hash", "text_sha256", content), keep, hot_keys
            )
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", ignore_case: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Rows with the same text form a group, and exactly one is marked as kept: the one with the smallest or largest id.
    Null ids rank last, and ties resolve to a single row. Null text is treated as empty. ``ignore_case`` lowercases
    ASCII letters before hashing and comparing. Other columns are ignored, and empty input gives an empty result.

    Texts are compared only when their hashes match. Groups are aggregated map-side, and large groups are salted.
    """
    marked = _mark_duplicates(docs, keep, ignore_case)
    return marked.select("key.doc_id", *marked.columns[1:])


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", ignore_case: bool = False
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all input columns."""
    return filter_documents_by_key(
        docs, _mark_duplicates(docs, keep, ignore_case).filter("kept")
    )
