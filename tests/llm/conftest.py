"""Vocabulary and DataFrame fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from tidyward.llm import queries


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return queries.vocabulary_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a function that encodes a text to token ids with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def documents(table):
    """Build multi-partition DataFrames from (id, text) rows, adding columns that collide with internal column names."""
    colliding_cols = [
        "key",
        "row",
        "node",
        "start",
        "length",
        "hash",
        "lines",
        "spans",
        "score",
        "ids",
        "a.b",
    ]
    schema = "doc_id bigint, text string, " + ", ".join(
        f"`{name}` string" for name in colliding_cols
    )
    return lambda rows: table(schema, [(*row, *colliding_cols) for row in rows])


@pytest.fixture
def all_keys_hot(monkeypatch, as_if_large):
    """Force salting for keys with only a few rows and disable size-based broadcast joins."""
    monkeypatch.setattr("tidyward.operators.skew.ROWS_PER_SLICE", 3)


@pytest.fixture
def tiny_parts(monkeypatch, set_option):
    """Limit Arrow batches to seven rows and stream each group one batch at a time."""
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr("tidyward.llm.workers.PART_BYTES", 1)
