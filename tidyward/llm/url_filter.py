"""URL filtering with host and path allow/block rules, for rule lists of any size."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
)

from tidyward.llm.documents import ascii_lower, unpack_row, row_struct
from tidyward.llm.prefix_join import prefix_join
from tidyward.operators.skew import hot_keys_from_counts, spread_join
from tidyward.sources.scratch import materialize, materialize_with_cleanup

Verdict = Literal["allow", "block"]

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def parse_url(url: Column) -> Column:
    """Parse a URL into a struct of lower-case ``host`` and ``path``. Both are empty if it is null or has no ``://``."""
    host, path = (
        regexp_extract(
            coalesce(url.cast("string"), lit("")), _HOST_AND_PATH_PATTERN, group
        )
        for group in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def _reversed_host(host_col: str) -> Column:
    """``www.example.org`` as ``org.example.www.``, so that a domain begins the keys of exactly its subdomains."""
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by host and path, with block taking precedence over allow."""
    rules = rules.withColumns(
        {"host": ascii_lower(col("host")), "path": coalesce("path", lit(""))}
    )
    is_valid = (
        ~col("host").rlike("[/?#]")
        & ~col("path").rlike("[?#]")
        & col("verdict").isin("allow", "block")
    )
    return (
        rules.filter(is_valid)
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )


def _find_best_matching_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best rule (``winner``) and row count (``n_rows``) for each distinct ``address`` with a match.

    A rule covers a range of reversed hosts and a range of paths. The first prefix join finds the rule hosts matching
    each address, and the second finds the longest matching path for each of those hosts. Join keys are suffixed with
    the rest of the address, so a host with many pages is split across range partitions instead of causing skew.
    """
    rules = materialize(_deduplicate_rules(rules))
    addresses = materialize(
        pages.select(parse_url(col("url")).alias("url"))
        .groupBy("url.host", "url.path")
        .count()
    )
    host_matches = prefix_join(
        addresses.select(
            concat_ws("/", _reversed_host("host"), "path").alias("key"),
            struct("*").alias("item"),
        ),
        rules.select(
            _reversed_host("host").alias("key"), col("host").alias("match")
        ).distinct(),
    )
    rule = concat("host", "path")
    candidate = struct(
        length(rule).alias("size"),
        length("host").alias("depth"),
        rule.alias("rule"),
        "verdict",
    )
    path_matches = prefix_join(
        materialize(
            host_matches.selectExpr(
                "concat(match, '/', item.path, '?', item.host) AS key", "item"
            )
        ),
        rules.select(
            concat_ws("/", "host", "path").alias("key"), candidate.alias("match")
        ),
        longest_only=True,
    )
    return path_matches.groupBy(concat("item.host", "item.path").alias("address")).agg(
        F.max("item.count").alias("n_rows"), F.max("match").alias("winner")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: Verdict = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to ``pages`` (page_id, url).

    Each row of ``rules`` (host, path, verdict) matches URLs on that host or its subdomains by path prefix. Precedence
    goes to the longest rule, then the longest host, then block. Unmatched URLs get a null rule and the ``default``
    verdict. A null rule path matches every path; rules with a null host or an unknown verdict are ignored.

    Null ids and duplicate rows are classified normally, other columns pass through, and empty input returns no rows.
    """
    best_rules = materialize_with_cleanup(
        pages.sparkSession, lambda: _find_best_matching_rules(pages, rules)
    )
    parsed = pages.select(row_struct(pages), parse_url(col("url")).alias("url"))
    parsed = parsed.withColumn("address", concat("url.host", "url.path"))
    hot_keys = hot_keys_from_counts(best_rules, "address")
    return unpack_row(
        spread_join(
            parsed,
            best_rules,
            "address",
            "left",
            spread_by=col("row.page_id"),
            hot=hot_keys,
        ),
        host=col("url.host"),
        path=col("url.path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )
