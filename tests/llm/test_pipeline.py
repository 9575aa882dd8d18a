"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from tests.llm.texts import make_edge_case_rows, random_text
from tidyward.llm import queries
from tidyward.sources.scratch import materialize, temporary_tables

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, spans int, score int"


def make_documents_df(table, rows):
    return table(
        SCHEMA,
        [
            (doc_id, text, None, "web", text and len(text) or None, 1, 2, 3)
            for doc_id, text in rows
        ],
    )


def test_each_stage_removes_only_its_target_content(spark, table, medium_dir, encode):
    header = "Home\nAbout us\nContact"
    passage = random_text(20, 60)
    rows = {
        # Synthetic toxic text to trigger the toxicity filter.
        1: "you stupid idiot, you pathetic loser, you worthless clown",
        2: f"{header}\n{random_text(12, 40)}",
        3: f"{header}\n{random_text(13, 40)}",
        4: random_text(14, 200),
        5: random_text(14, 195),
        6: f"{random_text(16, 40)} <{passage}>",
        7: f"[{passage}] {random_text(17, 40)}",
        8: passage * 2,
    }
    edge_cases = make_edge_case_rows()
    docs = make_documents_df(table, [*rows.items(), *edge_cases])
    changes = [
        {1: None},
        {3: random_text(13, 40)},
        {5: None},
        {6: f"{random_text(16, 40)} <>", 7: f"[] {random_text(17, 40)}", 8: None},
    ]
    with temporary_tables(spark):
        for (name, stage), change in zip(corpus_pipeline.STAGES, changes):
            rows = {doc_id: text for doc_id, text in (rows | change).items() if text}
            edge_cases = (
                list(dict.fromkeys(edge_cases))
                if name == "jaccard_join"
                else edge_cases
            )
            docs, expected = materialize(
                stage(spark, docs, medium_dir)
            ), make_documents_df(table, [*rows.items(), *edge_cases])
            assert docs.dtypes == expected.dtypes
            assert Counter(docs.collect()) == Counter(expected.collect()), name
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, medium_dir).collect()
        assert sum(len(chunk.ids) for chunk in packed) == sum(
            len(encode(row.text)) + 1 for row in docs.collect()
        )


def test_line_dedup_stage_removes_duplicates_of_one_or_two_lines(
    spark, table, small_dir
):
    rows = [
        (1, random_text(1, 80)),
        (2, "a\n\nb"),
        (3, random_text(1, 80)),
        (4, "a\n\nb"),
        (5, "own\nb"),
    ]
    deduped_df = corpus_pipeline.cut_repeated_lines(
        spark, make_documents_df(table, rows), small_dir
    )
    assert Counter(deduped_df.collect()) == Counter(
        make_documents_df(table, [*rows[:2], (5, "own")]).collect()
    )


def test_every_stage_handles_empty_input(spark, table, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(table, []), small_dir).collect() == []


def test_cli_packs_most_documents_densely_and_cleans_up_scratch_tables(
    spark, small_dir, tmp_path, scratch_files
):
    files_before = scratch_files()
    corpus_pipeline.main([small_dir, str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    retained_ids = {doc_id for sequence in sequences for doc_id in sequence.doc_ids}
    assert (
        0.7
        < len(retained_ids) / queries.read_table(spark, small_dir, "documents").count()
        < 1
    )
    lengths = [len(sequence.ids) for sequence in sequences]
    assert max(lengths) <= 1024 and sum(lengths) > 0.98 * 1024 * len(lengths)
    assert not any(path.is_dir() for path in scratch_files() - files_before)
