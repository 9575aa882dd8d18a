"""Queries that run each corpus operator with its production parameters over a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
)

from tidyward.llm.documents import text_or_empty
from tidyward.llm.exact_dedup import find_exact_duplicates
from tidyward.llm.jaccard_join import find_near_duplicate_groups
from tidyward.llm.line_dedup import remove_repeated_lines
from tidyward.llm.packing import pack_documents
from tidyward.llm.piece_coding import SentencePieceCodec
from tidyward.llm.substring_dedup import mark_repeated_spans, text_outside_spans
from tidyward.llm.token_counts import LengthHistogram, count_tokens
from tidyward.llm.top_k import quantize, top_k
from tidyward.llm.toxicity import ToxicityModel
from tidyward.llm.url_filter import classify_urls
from tidyward.sources.scratch import create_inline_df

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

N_FOLDS = 5

VECTOR_SCALE = 256
QUERY_STRIDE = 50
N_NEIGHBOURS = 5

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % N_FOLDS == 0, lit(False))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``, holding out one fold."""
    return ToxicityModel.fit(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines and line sequences that appear earlier in the corpus."""
    deduplicated = remove_repeated_lines(_read_texts(spark, data_dir))
    return deduplicated.withColumn(
        "n_removed_lines", size("removed_lines").cast("bigint")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a histogram of document token counts, with quantiles and the tokens retained at each length limit."""
    lengths = count_tokens(
        _read_texts(spark, data_dir), vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return LengthHistogram.of(lengths).report()


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining text."""
    return mark_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(text_outside_spans(text_or_empty(), col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_exact_duplicates(
        _read_texts(spark, data_dir), keep="largest", ignore_case=True
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = fit_toxicity_model(spark, data_dir).score(_read_texts(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def sentencepiece_coding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = SentencePieceCodec(
        spark, vocabulary_path(PIECE_MODEL, tokenizer_dir)
    ).encode(_read_texts(spark, data_dir))
    return encoded.withColumn("n_pieces", size("ids").cast("bigint"))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens and return the position of each document chunk."""
    vocab_path = vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    return pack_documents(
        _read_texts(spark, data_dir),
        vocab_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        with_ids=False,
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product after quantisation."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_inline_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")
