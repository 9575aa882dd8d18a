"""Connected components for grouping rows linked directly or transitively by shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tidyward.operators.columns import union_all
from tidyward.operators.joins import find_duplicate_keys
from tidyward.operators.skew import HotKeys, find_hot_keys, spread_join
from tidyward.sources.scratch import materialize, materialize_with_cleanup


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str, hot: HotKeys | None
) -> DataFrame:
    """Replace each node in ``column`` with its ``leader`` from ``mapping``. Unmapped nodes are unchanged."""
    targets = mapping.select(col("node").alias(column), col("leader").alias("_target"))
    joined = spread_join(df, targets, column, "left", spread_by=spread_by, hot=hot)
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, leader`` for the bigint edge list ``a, b``. Nodes in the same component share a leader.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then drops self-loops.
    Reseeding the hash each time shrinks any graph by a constant fraction in expectation, so even a long chain needs
    only O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Nodes that only have self-loops are omitted.
    """
    return materialize_with_cleanup(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    a, b = col("a"), col("b")
    symmetric_edges = inline(array(struct(a, b), struct(b.alias("a"), a.alias("b"))))
    edges = materialize(edges.filter(a != b).select(symmetric_edges).distinct())
    iterations = []
    while edges.count() > 0:
        hot_keys = find_hot_keys(edges, "a")
        candidates = edges.select(a.alias("node"), explode(array(a, b)).alias("choice"))
        min_hash_node = min_by("choice", xxhash64(lit(len(iterations)), "choice"))
        mapping = materialize(
            candidates.groupBy("node").agg(min_hash_node.alias("leader"))
        )
        iterations.append((mapping, hot_keys))
        relabelled = edges.withColumn("_edge", F.hash(a, b))
        for endpoint in ("a", "b"):
            relabelled = _relabel_nodes(
                relabelled, endpoint, mapping, "_edge", hot_keys
            )
        edges = materialize(relabelled.filter(a != b).select(a, b).distinct())

    # A label assigned in one iteration but absent from the next identifies a fully contracted component.
    leaders = edges.select(a.alias("node"), b.alias("leader"))
    for mapping, hot_keys in reversed(iterations):
        leaders = _relabel_nodes(mapping, "leader", leaders, "node", hot_keys)
    return leaders


def link_rows(df: DataFrame, order_col: str, link_cols: Sequence[str]) -> DataFrame:
    """Add a ``group`` id shared by rows that are connected through equal non-null values in any of ``link_cols``.

    ``order_col`` must be a unique bigint. Each row is linked only to the first row with the same value, so a value
    shared by n rows produces at most n edges. Rows that match on the first link column enter the graph as one node.
    """
    return materialize_with_cleanup(
        df.sparkSession, lambda: _link_rows(df, order_col, link_cols)
    )


def _link_rows(df: DataFrame, order_col: str, link_cols: Sequence[str]) -> DataFrame:
    source = linked = materialize(df)
    anchors = [f"_first_{position}" for position in range(len(link_cols))]
    for key, anchor in zip(link_cols, anchors):
        duplicate_keys = find_duplicate_keys(source, key, order_col, anchor)
        linked = spread_join(
            linked,
            duplicate_keys,
            key,
            "left",
            spread_by=order_col,
            hot=find_hot_keys(source, key),
        )
    linked = materialize(linked.withColumn("group", coalesce(anchors[0], order_col)))
    edges = union_all(
        linked.select(col("group").alias("a"), col(anchor).alias("b"))
        for anchor in anchors
    )
    return _relabel_nodes(
        linked, "group", connected_components(edges), order_col, None
    ).drop(*anchors)
