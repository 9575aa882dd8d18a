"""Helpers for the document schema used by corpus operators: a bigint ``doc_id``, ``text`` and any other columns.

Ids may be null or duplicated, so documents are identified by a composite key of the id and a hash of the text. Rows
with the same key are *duplicate rows*. The key also defines the corpus order: by id, nulls first.

Passthrough columns are nested in a struct to avoid name collisions with intermediate columns. An operator's output
column replaces any input column of the same name.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from tidyward.functions.names import as_column

KEY_TYPE = "struct<doc_id:bigint,variant:bigint>"


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build the composite document key. It is a struct, so equality holds even when the id is null."""
    return struct(doc_id(), xxhash64("text").alias("variant")).alias("key")


def row_struct(df: DataFrame) -> Column:
    """Pack all columns of ``df`` into a struct named ``row``."""
    return struct(*map(as_column, df.columns)).alias("row")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of every document."""
    return docs.select(document_key(), text_or_empty())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``row`` struct of every document."""
    return docs.select(document_key(), row_struct(docs))


def unpack_row(df: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``outputs`` replaces the column of the same name or is appended."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row").getField(name).alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in outputs.items()}
    return df.select(*columns.values())


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is in ``keys``, deduplicated by key."""
    return unpack_row(
        select_keyed_rows(docs).dropDuplicates(["key"]).join(keys, "key", "left_semi")
    )


def edit_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that deletes parts of ``text``, returning only the columns of ``docs``.

    Rows that become blank are dropped. If there is an ``n_chars`` column, it is updated for the shortened texts.
    """
    passthrough = row_struct(docs).withField("text", lit("")).alias("row")
    edited = transform(
        docs.select(
            "doc_id", "text", octet_length("text").alias("n_bytes"), passthrough
        )
    )
    is_shortened = coalesce(octet_length("text") < col("n_bytes"), lit(False))
    outputs = {"text": col("text")}
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        outputs["n_chars"] = when(is_shortened, n_chars).otherwise(col("row.n_chars"))
    return unpack_row(
        edited.filter(~is_shortened | col("text").rlike(r"\S")), **outputs
    )
