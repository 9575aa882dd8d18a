"""Exact integer sets stored as bitmaps and broadcast to check membership without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftright,
    when,
)

from tidyward.functions.names import as_column
from tidyward.functions.numbers import or_zero
from tidyward.sources.scratch import drop_materialized, materialize

# Each block covers 2 ** BLOCK_BITS consecutive integers, stored in 64-bit words.
BLOCK_BITS = 9
WORDS = tuple(f"_word_{index}" for index in range(2**BLOCK_BITS // 64))

# Maximum number of blocks (72 bytes each) to broadcast. Callers fall back to a join for larger or sparser sets.
MAX_BLOCKS = 500_000

_ALL_TASKS = 2**24


def _block(number: Column) -> Column:
    return shiftright(number, BLOCK_BITS)


def _word(number: Column) -> Column:
    return shiftright(number, 6).bitwiseAND(len(WORDS) - 1)


def _bit(number: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )


@dataclass(frozen=True)
class BitmapSet:
    """Integer set with one row per non-empty block, holding its bitmap words and source row count."""

    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str, *measures: Column) -> BitmapSet:
        """Lazily build the set of a bigint column's non-null values. The caller must ensure it fits ``MAX_BLOCKS``.

        ``measures`` are additional aggregates to compute per block.
        """
        number = as_column(column)
        words = (
            bit_or(when(_word(number) == index, _bit(number)).otherwise(0)).alias(
                word_col
            )
            for index, word_col in enumerate(WORDS)
        )
        return cls(
            df.groupBy(_block(number).alias("_block")).agg(
                *words, count("*").alias("_n_rows"), *measures
            )
        )

    @classmethod
    def stored(cls, df: DataFrame, column: str) -> BitmapSet | None:
        """Build and materialize the set, or return None if it exceeds ``MAX_BLOCKS``."""
        blocks_df = materialize(cls.of(df, column).blocks)
        if blocks_df.count() <= MAX_BLOCKS:
            return cls(blocks_df)
        drop_materialized(blocks_df)
        return None

    def flag(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether the bigint ``column`` is in the set. Nulls yield false."""
        number = as_column(column)
        word = coalesce(
            *(
                when(_word(number) == index, col(word_col))
                for index, word_col in enumerate(WORDS)
            ),
            lit(0),
        )
        joined_df = df.join(
            broadcast(self.blocks.drop("_n_rows")),
            _block(number) == col("_block"),
            "left",
        )
        is_member = number.isNotNull() & (word.bitwiseAND(_bit(number)) != 0)
        # This coalesce merges no partitions. It adds a whole-stage codegen boundary so that downstream operators
        # do not make the generated method too large to compile.
        return (
            joined_df.withColumn(name, is_member)
            .drop("_block", *WORDS)
            .coalesce(_ALL_TASKS)
        )


class BitmapCache:
    """Thread-safe cache that materializes each ``BitmapSet`` once per job."""

    def __init__(self):
        self._lock = Lock()
        self._known: list[tuple[DataFrame, BitmapSet | None]] = []

    def stored(self, df: DataFrame, column: str) -> BitmapSet | None:
        """Return ``BitmapSet.stored``, reusing the cached result for semantically equal query plans."""
        keys_df = df.select(as_column(column))
        with self._lock:
            for cached_df, bitmap in self._known:
                if cached_df.sameSemantics(keys_df):
                    return bitmap
            bitmap = BitmapSet.stored(keys_df, column)
            self._known.append((keys_df, bitmap))
            return bitmap


@dataclass(frozen=True)
class TableStats:
    """Row and null-key counts, plus the cardinality and block count of a ``BitmapSet`` of the bigint order column."""

    n_rows: int
    n_null_keys: int
    n_numbers: int
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, order_col: str, key: str | None = None) -> TableStats:
        """Compute all four counts in one scan. ``key`` defaults to ``order_col``."""
        blocks_df = BitmapSet.of(
            df,
            order_col,
            count_if(as_column(key or order_col).isNull()).alias("_n_null_keys"),
        ).blocks
        totals = (
            or_zero(F.sum(n))
            for n in ("_n_rows", "_n_null_keys", sum(map(bit_count, WORDS)))
        )
        return cls(*blocks_df.agg(*totals, count("*")).first())


def is_compact_key(df: DataFrame, column: str, stats: TableStats | None = None) -> bool:
    """Return whether ``column`` is a unique, non-null bigint key whose ``BitmapSet`` fits within ``MAX_BLOCKS``."""
    if dict(df.dtypes)[column] != "bigint":
        return False
    stats = stats or TableStats.of(df, column)
    return stats.n_blocks <= MAX_BLOCKS and stats.n_numbers == stats.n_rows
