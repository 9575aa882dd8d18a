"""Test the subword toxicity classifier on unseen documents. The insults are synthetic test data."""

import random
import zlib

import pytest
from pyspark.sql.functions import col, when

from tests.llm.texts import make_edge_case_rows, random_text, random_words
from tidyward.llm import queries
from tidyward.llm.toxicity import ToxicityModel

INSULTS = ["blockhead", "nincompoop", "dunderpate"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed: int, insults: list[str], n_words: int = 100) -> str:
    rng = random.Random(seed)
    words = random_words(seed, n_words)
    for index in rng.sample(range(n_words), n_words // 30):
        words[index] = rng.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(documents, table):
    rows = [
        (i, random_text(i, 100) if i % 4 else make_toxic_text(i, INSULTS))
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (1, None),
        (None, 1),
        (2, 0),
        (3, 7),
        (5_000, 1),
        (1_000, 0),
    ]
    return ToxicityModel.fit(
        documents(rows + make_edge_case_rows()),
        table(LABEL_SCHEMA, labels),
        max_examples=200,
    )


def test_flags_unseen_misspellings_but_not_clean_texts(documents, model):
    misspelt = [
        make_toxic_text(900 + i, [word])
        for i, word in enumerate(["BLOCKHEADS", "nincompooop", "dunderpates!"])
    ]
    toxic_suffix_text = random_text(7, 10_000) + " blockhead" * 400
    texts = [
        *misspelt,
        toxic_suffix_text,
        *(random_text(seed, 100) for seed in range(950, 990)),
    ]
    predicted = [
        row.predicted for row in model.score(documents(enumerate(texts))).collect()
    ]
    assert predicted == [1] * 4 + [0] * 40


def test_scores_edge_case_rows_and_preserves_columns(documents, model):
    docs = documents(make_edge_case_rows())
    scored = model.score(docs)
    assert scored.drop("score", "predicted").collect() == docs.drop("score").collect()
    assert all(0 <= row.score < 0.5 for row in scored.collect())
    assert model.score(documents([])).collect() == []


def test_predicts_non_toxic_without_training_labels(documents, table):
    untrained = ToxicityModel.fit(documents([]), table(LABEL_SCHEMA, []))
    assert untrained.score(documents([(1, "blockhead")])).first().predicted == 0


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = queries.read_table(spark, medium_dir, "labels")
    scored = sorted(queries.toxicity(spark, medium_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    true_labels = dict(labels.select("doc_id", "toxic").collect())
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(label == predicted for label, predicted in outcomes) >= 0.95 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))

    is_held_out = col("doc_id").isin([row.doc_id for row in scored if row.held_out])
    flipped_labels = labels.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_table(spark, medium_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rescored = sorted(queries.toxicity(spark, str(tmp_path)).collect())
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in scored]
    )
