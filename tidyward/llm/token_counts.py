"""Exact corpus token statistics, computed from a single histogram of document lengths."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, floor, lit, try_divide, when

from tidyward.llm.arrays import iter_text_slices
from tidyward.llm.documents import doc_id, text_or_empty
from tidyward.llm.tokenizer import BatchTokenizer
from tidyward.llm.workers import Columns, map_batches
from tidyward.sources.scratch import materialize

# Suffix sums are computed within blocks of this many lengths, then across blocks. A text has fewer than 2**31 tokens,
# so no window partition exceeds 65,536 rows.
LENGTHS_PER_BLOCK = 2**15


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, n_tokens`` for every row, including duplicates. Null and empty texts have zero tokens."""
    tokenizer = BatchTokenizer.broadcast(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, texts in iter_text_slices(batches):
            yield {"doc_id": rows["doc_id"], "n_tokens": tokenizer.value.count(texts)}

    return map_batches(
        docs.select(doc_id(), text_or_empty()),
        count_batch_tokens,
        "doc_id bigint, n_tokens bigint",
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    metrics = {"docs": col("n_docs"), "tokens": col("n_docs") * col("n_tokens")}
    counts = counts.withColumn("block", floor(col("n_tokens") / LENGTHS_PER_BLOCK))
    block_totals = counts.groupBy("block").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    across_blocks = Window.orderBy(desc("block"))
    block_offsets = block_totals.withColumns(
        {name: F.sum(name).over(across_blocks) - col(name) for name in metrics}
    )
    within_block = Window.partitionBy("block").orderBy(desc("n_tokens"))
    sums = [
        (F.sum(metric).over(within_block) + col(name)).alias(f"{name}_at_least")
        for name, metric in metrics.items()
    ]
    return counts.join(block_offsets, "block").select("n_tokens", "n_docs", *sums)


@dataclass(frozen=True)
class LengthHistogram:
    """Document counts by length, used to compute length statistics without rescanning the texts.

    ``table`` has one row per distinct length: ``n_tokens``, ``n_docs``, and the suffix sums ``docs_at_least`` and
    ``tokens_at_least`` over documents of at least that length. A corpus of T tokens yields at most sqrt(2 T) + 1 rows.
    For an empty corpus, the table is empty, the totals are 0 and the quantiles are None.
    """

    table: DataFrame
    total_docs: int
    total_tokens: int

    @classmethod
    def of(cls, lengths: DataFrame) -> LengthHistogram:
        """Build a histogram from the output of ``count_tokens``. Each task shuffles one row per distinct length."""
        counts = materialize(
            lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))
        )
        n_docs, n_tokens = counts.agg(
            F.sum("n_docs"), F.sum(col("n_docs") * col("n_tokens"))
        ).first()
        return cls(_with_suffix_sums(counts), n_docs or 0, n_tokens or 0)

    def quantiles(self, probabilities: Sequence[float]) -> list[int | None]:
        """Return the exact document length quantile for each probability, using the nearest-rank method."""
        ranks = [
            math.ceil(Fraction(str(probability)) * self.total_docs)
            for probability in probabilities
        ]
        lengths = [
            F.min(when(self._docs_at_most() >= rank, col("n_tokens"))) for rank in ranks
        ]
        return self.table.agg(array(*lengths)).first()[0]

    def truncated_totals(self, limits: Sequence[int]) -> list[int]:
        """For each context limit, return the total token count after truncating every document to that limit."""
        dropped_counts = [
            F.max(when(col("n_tokens") >= limit, self._tokens_beyond(lit(limit))))
            for limit in limits
        ]
        return [
            self.total_tokens - (dropped or 0)
            for dropped in self.table.agg(array(*dropped_counts)).first()[0]
        ]

    def report(self) -> DataFrame:
        """Return the histogram with per-length statistics and corpus totals.

        ``quantile`` is the fraction of documents of at most that length, and ``truncated_tokens`` is the token total
        with that length as the context limit. Between two rows, lowering the limit by one token reduces the total by
        ``docs_at_least`` of the row with the greater length.
        """
        return self.table.withColumns(
            {
                "quantile": try_divide(self._docs_at_most(), lit(self.total_docs)),
                "truncated_tokens": self.total_tokens
                - self._tokens_beyond(col("n_tokens")),
                "total_docs": lit(self.total_docs).cast("bigint"),
                "total_tokens": lit(self.total_tokens).cast("bigint"),
            }
        )

    def _docs_at_most(self) -> Column:
        return self.total_docs - col("docs_at_least") + col("n_docs")

    @staticmethod
    def _tokens_beyond(limit: Column) -> Column:
        return col("tokens_at_least") - limit * col("docs_at_least")
