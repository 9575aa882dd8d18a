"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Implements PPJoin+ (Xiao, Wang, Lin and Yu, 2008). With shingles sorted by ascending frequency, two similar sets must
share a shingle in their short prefixes. Candidate pairs pass length, positional and suffix filters before verification.

Identical sets are deduplicated before the join. Near-duplicate groups are found without enumerating all their pairs:
the first pass compares each set with one pivot per prefix shingle, and the second checks only pairs not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    md5,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidyward.llm.arrays import RaggedArray
from tidyward.llm.documents import filter_documents_by_key
from tidyward.llm.shingles import SHINGLE_BITS, build_shingle_sets
from tidyward.llm.workers import Columns, map_batches, release_shuffles
from tidyward.operators import skew
from tidyward.operators.components import connected_components
from tidyward.operators.skew import hot_keys_from_counts, spread_join
from tidyward.sources.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# A token is a shingle with its frequency bucket in the high bits, so tokens sort from rare to frequent.
CLASSES_PER_DOUBLING = 32

# Size of the parity bitmap in 64-bit words. Each bit records whether its bucket holds an odd number of a set's tokens.
PARITY_WORDS = 4


def hamming_bound(x: np.ndarray, y: np.ndarray, depth: int = 2) -> int:
    """Return a lower bound on the Hamming distance of two sorted sets by recursively splitting both at a pivot."""
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    mid = len(y) // 2
    split_index = int(x.searchsorted(y[mid]))
    found = int(split_index < len(x) and x[split_index] == y[mid])
    left_bound = hamming_bound(x[:split_index], y[:mid], depth - 1)
    return (
        left_bound
        + 1
        - found
        + hamming_bound(x[split_index + found :], y[mid + 1 :], depth - 1)
    )


def _verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Apply the suffix filter after each pair's matching token, then check the exact overlap of the pairs that pass."""
    for batch in batches:
        sides = [RaggedArray.of_lists(batch[name]) for name in ("tokens_a", "tokens_b")]
        tokens = [np.split(side.values, side.offsets[1:-1]) for side in sides]
        filter_inputs = [
            batch[name].to_pylist() for name in ("place_a", "place_b", "needed")
        ]
        overlaps = np.zeros(len(batch), np.int64)
        for row, (x, y, i, j, min_overlap) in enumerate(zip(*tokens, *filter_inputs)):
            suffix_x, suffix_y = x[i + 1 :], y[j + 1 :]
            if (
                min(i, j)
                + 1
                + (len(suffix_x) + len(suffix_y) - hamming_bound(suffix_x, suffix_y))
                // 2
                >= min_overlap
            ):
                overlaps[row] = len(np.intersect1d(x, y, assume_unique=True))
        is_match = overlaps >= np.asarray(batch["needed"])
        yield {name: batch[name].filter(is_match) for name in ("a", "b", "sizes")} | {
            "overlap": overlaps[is_match]
        }


def _count_rows() -> Column:
    return F.count("*").alias("n_rows")


def _join_groups(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to materialised ``groups`` that include row counts, salting hot keys by ``node``."""
    return spread_join(
        df,
        groups,
        join_key,
        "inner",
        spread_by="node",
        hot=hot_keys_from_counts(groups, join_key),
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """The stages of the similarity join, each materialised on first use."""

    docs: DataFrame
    width: int
    threshold: Fraction

    @classmethod
    def of(cls, docs: DataFrame, width: int, threshold: float) -> _JaccardJoin:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                f"need at least one word and a threshold in (0, 1], not {width} and {threshold}"
            )
        return cls(docs, width, Fraction(threshold).limit_denominator())

    def _reaches(self, count: Column, total: Column) -> Column:
        return count * self.threshold.denominator >= total * self.threshold.numerator

    def _needed(self, total_size: Column) -> Column:
        """Return the minimum overlap for two sets with a combined size of ``total_size`` to meet the threshold."""
        numerator = self.threshold.numerator
        scale = sum(self.threshold.as_integer_ratio())
        return call_function("div", total_size * numerator + scale - 1, lit(scale))

    @cached_property
    def rows(self) -> DataFrame:
        """Each row's shingle set. Sets with enough shared shingles to match get a ``set_id``, equal for equal sets."""
        n_shared = size("shared").cast("bigint")
        can_match = (n_shared > 0) & self._reaches(n_shared, col("size"))
        digest = when(n_shared == col("size"), md5(col("shared").cast("string")))
        columns = {
            "set_id": coalesce(digest, col("node").cast("string")),
            "shared": col("shared"),
        }
        sets = build_shingle_sets(self.docs, self.width)
        result = materialize(
            sets.withColumns(
                {name: when(can_match, value) for name, value in columns.items()}
            )
        )
        release_shuffles(self.docs.sparkSession)
        return result

    @cached_property
    def sets(self) -> DataFrame:
        """One row per distinct set that could have a match, identified by its smallest node id."""
        first_values = [first(name).alias(name) for name in ("size", "shared")]
        eligible = self.rows.filter(col("set_id").isNotNull())
        return materialize(
            eligible.groupBy("set_id").agg(
                _count_rows(), F.min("node").alias("node"), *first_values
            )
        )

    @cached_property
    def ordered(self) -> DataFrame:
        """Each set with the sorted ``tokens`` it shares with other distinct sets, and their ``parity`` bitmap."""
        shingles = self.sets.select("node", "size", explode("shared").alias("shingle"))
        counts = materialize(
            shingles.groupBy("shingle").agg(_count_rows()).filter("n_rows > 1")
        )
        token = shiftleft(
            floor(log2("n_rows") * CLASSES_PER_DOUBLING), SHINGLE_BITS
        ) + col("shingle")
        parity = [
            expr(
                f"bit_xor(if(shingle div 64 % {PARITY_WORDS} = {word}, shiftleft(1L, int(shingle % 64)), 0L))"
            )
            for word in range(PARITY_WORDS)
        ]
        ordered = (
            _join_groups(shingles, counts, "shingle")
            .groupBy("node", "size")
            .agg(
                sort_array(collect_list(token)).alias("tokens"),
                array(*parity).alias("parity"),
            )
        )
        return materialize(
            ordered.filter(self._reaches(size("tokens").cast("bigint"), col("size")))
        )

    def prefixes(self, sets: DataFrame, *extra_columns: str) -> DataFrame:
        """Explode each prefix into one row per ``token``. Unshared shingles, the rarest, occupy its first positions."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice("tokens", 1, (size("tokens") - min_overlap + 1).cast("int"))
        set_columns = [*extra_columns, "node", "size", "parity"]
        with_prefix = sets.select(
            *set_columns, size("tokens").alias("n_tokens"), prefix.alias("prefix")
        )
        exploded = with_prefix.select(
            *set_columns, "n_tokens", posexplode("prefix").alias("place", "token")
        )
        entry = struct("node", "size", "n_tokens", "place", "parity")
        return exploded.select(*extra_columns, "node", "token", entry.alias("entry"))

    def candidates(self, prefix_matches: DataFrame) -> DataFrame:
        """Filter ``entry``/``other`` matches by length, position and parity, and return distinct pairs ``a < b``."""
        x, y = col("entry"), col("other")
        total_size = x["size"] + y["size"]
        min_overlap = self._needed(total_size)
        length_filter = self._reaches(
            least(x["size"], y["size"]), greatest(x["size"], y["size"])
        )
        position_filter = (
            least(x["n_tokens"] - x["place"], y["n_tokens"] - y["place"]) >= min_overlap
        )
        n_diff_bits = sum(
            bit_count(x["parity"][word].bitwiseXOR(y["parity"][word]))
            for word in range(PARITY_WORDS)
        )
        parity_filter = x["n_tokens"] + y["n_tokens"] - n_diff_bits >= 2 * min_overlap

        a, b = least(x, y), greatest(x, y)
        return (
            prefix_matches.filter(
                (x["node"] != y["node"])
                & length_filter
                & position_filter
                & parity_filter
            )
            .groupBy(
                a["node"].alias("a"),
                b["node"].alias("b"),
                total_size.alias("sizes"),
                min_overlap.alias("needed"),
            )
            .agg(F.min(a["place"]).alias("place_a"), F.min(b["place"]).alias("place_b"))
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Filter materialised candidate ``pairs`` to those that meet the threshold, and add their ``overlap``."""
        joined = pairs
        for side, other_side in ("ab", "ba"):
            tokens = self.ordered.select(
                col("node").alias(side), col("tokens").alias(f"tokens_{side}")
            )
            joined = spread_join(
                joined,
                tokens,
                side,
                "inner",
                spread_by=other_side,
                hot=skew.find_hot_keys(pairs, side),
            )
        return map_batches(
            joined, _verify_pairs, "a bigint, b bigint, sizes bigint, overlap bigint"
        )

    def pivot_meetings(self) -> DataFrame:
        """Pair each prefix entry with its token's pivot: the set with the lowest fraction of unshared shingles."""
        entries = self.prefixes(self.ordered)
        centrality = struct(col("entry.n_tokens") / col("entry.size"), xxhash64("node"))
        pivots = entries.groupBy("token").agg(
            _count_rows(), max_by("entry", centrality).alias("other")
        )
        return _join_groups(entries, materialize(pivots.filter("n_rows > 1")), "token")

    def cross_meetings(self, labeled_sets: DataFrame) -> DataFrame:
        """Pair potentially similar prefix entries that share a token but are in different components (``leader``).

        Entries that would fail the positional filter even against the token's smallest set are pruned, which avoids
        pairing texts that only share a template. Only entries outside a token's largest component probe for
        matches, and long posting lists are salted.
        """
        entries = self.prefixes(labeled_sets, "leader")
        entry = col("entry")
        groups = entries.groupBy("token", "leader").agg(
            _count_rows(), F.min(entry["size"]).alias("smallest")
        )
        token_stats = groups.groupBy("token").agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_groups"),
            max_by("leader", "n_rows").alias("main"),
            F.min("smallest").alias("smallest"),
        )
        can_match = entry["n_tokens"] - entry["place"] >= self._needed(
            entry["size"] + col("smallest")
        )
        entries = _join_groups(
            entries, materialize(token_stats.filter("n_groups > 1")), "token"
        ).filter(can_match)
        n_salts = ceil(col("n_rows") / skew.ROWS_PER_SLICE)
        in_largest_group = col("leader") == col("main")
        probes = entries.filter(~in_largest_group).select(
            "token",
            col("entry").alias("other"),
            col("leader").alias("other_leader"),
            explode(sequence(lit(0), n_salts - 1)).alias("slice"),
        )
        salted = entries.withColumn("slice", pmod(xxhash64("node"), n_salts))
        return salted.join(probes, ["token", "slice"]).filter(
            in_largest_group | (col("leader") < col("other_leader"))
        )

    def leaders(self) -> DataFrame:
        """Return the ``node`` and connected component label (``leader``) of each set that has a match."""
        pivot_pairs = materialize(self.candidates(self.pivot_meetings()))
        edges = materialize(self.verified(pivot_pairs))
        components = connected_components(edges)
        labeled_sets = self.ordered.join(components, "node", "left").withColumn(
            "leader", coalesce("leader", "node")
        )
        new_pairs = materialize(
            self.candidates(self.cross_meetings(labeled_sets)).join(
                pivot_pairs, ["a", "b"], "left_anti"
            )
        )
        return (
            components
            if new_pairs.isEmpty()
            else connected_components(edges.unionByName(self.verified(new_pairs)))
        )

    def members(self, groups: DataFrame) -> DataFrame:
        """Return ``key, size, first, group_size`` for every row, given the ``group`` of each ``set_id``."""
        rows = self.rows.drop("shared")
        singletons = rows.filter("set_id IS NULL").selectExpr(
            "key", "size", "key AS first", "1L AS group_size"
        )
        grouped = materialize(
            _join_groups(rows, groups, "set_id").select("node", "key", "size", "group")
        )
        first_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"].alias(
            "first"
        )
        group_stats = materialize(
            grouped.groupBy("group").agg(_count_rows(), first_key)
        )
        with_stats = _join_groups(grouped, group_stats, "group").withColumnRenamed(
            "n_rows", "group_size"
        )
        return with_stats.unionByName(singletons, allowMissingColumns=True)

    def component_members(self) -> DataFrame:
        """Return ``members`` using the connected components as groups."""
        sets = self.sets.join(self.leaders(), "node", "left")
        return self.members(
            sets.select("set_id", "n_rows", coalesce("leader", "node").alias("group"))
        )


def _compute_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    return materialize_with_cleanup(
        docs.sparkSession, _JaccardJoin.of(docs, width, threshold).component_members
    )


def find_near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every input row.

    Two documents match if their sets from ``build_shingle_sets`` have a Jaccard similarity of at least ``threshold``,
    evaluated with integer arithmetic. Matches form connected components, each identified by its smallest id, which is
    null only if all its ids are null. Null, empty and blank texts have no shingles and never match. Duplicate rows each
    get an output row and match like any other copies. Other columns are ignored, and empty input gives an empty result.
    """
    return _compute_components(docs, width, threshold).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "group_size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all columns. Duplicate rows appear once."""
    return filter_documents_by_key(
        docs, _compute_components(docs, width, threshold).filter("key = first")
    )


def similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return matching pairs of distinct sets (``left_id, right_id, similarity``) and each row's ``doc_id, set_id``.

    A set is identified by its smallest document id. The pair count is quadratic in the size of a near-duplicate group,
    so prefer ``find_near_duplicate_groups`` unless you need the pairs. See that function for edge cases.
    """
    join = _JaccardJoin.of(docs, width, threshold)
    members = join.members(join.sets.selectExpr("set_id", "n_rows", "node AS group"))
    representatives = members.filter("node = group")
    prefix_matches = join.cross_meetings(join.ordered.withColumn("leader", col("node")))
    edges = join.verified(materialize(join.candidates(prefix_matches)))
    for side, other_side in ("ab", "ba"):
        ids = representatives.selectExpr(
            f"node AS {side}", f"first.doc_id AS id_{side}"
        )
        edges = spread_join(
            materialize(edges), ids, side, "inner", spread_by=other_side
        )
    ids = sort_array(array("id_a", "id_b"))
    similarity = col("overlap") / (col("sizes") - col("overlap"))
    pairs = edges.select(
        ids[0].alias("left_id"),
        ids[1].alias("right_id"),
        similarity.alias("similarity"),
    )
    return pairs, members.selectExpr("key.doc_id", "first.doc_id AS set_id")
