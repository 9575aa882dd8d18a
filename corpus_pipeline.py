"""Build packed training sequences from raw documents: toxicity filtering, three deduplication stages, and packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve the input columns and update ``n_chars`` when they modify the text.

Documents that become blank after an edit are dropped. Documents that were already null, empty or blank are never
treated as duplicates and are packed as the end-of-document token. Null ids and extra columns of any name pass
through, duplicate rows are collapsed in the near-duplicate stage, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidyward.llm import queries
from tidyward.llm.documents import edit_texts, unpack_row, row_struct
from tidyward.llm.jaccard_join import drop_near_duplicates
from tidyward.llm.line_dedup import remove_repeated_lines
from tidyward.llm.packing import assemble_sequences, pack_documents
from tidyward.llm.substring_dedup import remove_repeated_spans
from tidyward.session import build_session
from tidyward.sources.scratch import materialize_with_cleanup, temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    scored_df = queries.fit_toxicity_model(spark, sf_dir).score(
        docs.select("text", row_struct(docs))
    )
    return unpack_row(scored_df.filter(col("predicted") == 0))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and line sequences that appear earlier in the corpus."""
    return edit_texts(docs, remove_repeated_lines)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of any remaining duplicate substring of at least 200 bytes."""
    return edit_texts(docs, remove_repeated_spans)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a sequence of at most 1024 tokens."""
    vocabulary = queries.vocabulary_path(queries.BYTE_VOCABULARY)
    return pack_documents(
        docs, vocabulary, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_spans),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``. Each result is materialized as Parquet and deleted after the next stage."""

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return queries.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_tables(spark):
        assemble_sequences(run(spark, args.input_dir)).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
