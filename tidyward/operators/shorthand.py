"""Dictionary encoding that packs frequent strings into one bigint per row to reduce shuffle size."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    desc,
    from_json,
    get,
    lit,
    octet_length,
    posexplode,
    shiftleft,
    shiftright,
    when,
)

from tidyward.functions.names import as_column, quoted
from tidyward.functions.numbers import or_zero
from tidyward.operators.ordering import collect_ordered, top_per_group
from tidyward.operators.skew import FrequentValues
from tidyward.operators.spellings import MAX_SPELLING_BYTES, SAMPLE_FRACTION
from tidyward.sources.scratch import is_small

# Each column uses one byte of a bigint. Code 0 means the value is not encoded.
CODE_BITS = 8
MAX_CODE = 2**CODE_BITS - 1
MAX_COLUMNS = 64 // CODE_BITS


def _string_array_literal(values: Sequence[str]) -> Column:
    # A single JSON literal is much faster to build and plan than one literal per string.
    return from_json(lit(json.dumps(list(values))), "array<string>")


@dataclass(frozen=True)
class DictionaryCodec:
    """Encodes each column's most frequent strings (``texts``) as codes packed into the column ``name``.

    All other strings pass through unchanged, so the round trip is lossless for any dictionary.
    """

    name: str
    texts: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Collection[str],
        name: str,
        frequent: FrequentValues | None = None,
    ) -> DictionaryCodec:
        """Build dictionaries for the string columns in ``columns`` from a sample of a materialized table.

        Small tables get an empty codec. The table is not scanned if its ``frequent`` values are provided.
        """
        string_cols = [
            column
            for column, dtype in df.dtypes
            if column in columns and dtype == "string"
        ][:MAX_COLUMNS]
        if not string_cols or is_small(df):
            return cls(name, {})
        if frequent:
            dictionaries = {
                column: list(frequent.texts[column])[:MAX_CODE]
                for column in string_cols
            }
            return cls(
                name, {column: texts for column, texts in dictionaries.items() if texts}
            )
        sample = df.sample(SAMPLE_FRACTION, seed=0)
        exploded = sample.select(
            posexplode(array(*map(quoted, string_cols))).alias("slot", "text")
        )
        counts = (
            exploded.filter(octet_length("text") <= MAX_SPELLING_BYTES)
            .groupBy("slot", "text")
            .count()
        )
        top_values = top_per_group(counts, ["slot"], [desc("count"), "text"], MAX_CODE)
        dictionary_rows = (
            top_values.groupBy("slot").agg(collect_ordered("text")).collect()
        )
        return cls(
            name, {string_cols[slot]: texts for slot, texts in sorted(dictionary_rows)}
        )

    def shorten(self, df: DataFrame) -> DataFrame:
        """Add the packed code column and set the encoded strings to null."""
        if not self.texts:
            return df
        codes = (
            shiftleft(
                or_zero(
                    array_position(_string_array_literal(texts), as_column(column))
                ),
                CODE_BITS * slot,
            )
            for slot, (column, texts) in enumerate(self.texts.items())
        )
        unencoded = {
            column: when(self._code(column) == 0, as_column(column))
            for column in self.texts
        }
        return df.withColumn(self.name, sum(codes)).withColumns(unencoded)

    def restore(self, df: DataFrame) -> DataFrame:
        """Decode the strings encoded by ``shorten`` and drop the packed code column."""
        if not self.texts:
            return df
        decoded = {
            column: coalesce(
                as_column(column),
                get(_string_array_literal(texts), self._code(column) - 1),
            )
            for column, texts in self.texts.items()
        }
        return df.withColumns(decoded).drop(self.name)

    def _code(self, column: str) -> Column:
        shift = CODE_BITS * list(self.texts).index(column)
        return shiftright(as_column(self.name), shift).bitwiseAND(MAX_CODE).cast("int")
