"""A toxicity classifier over bags of subwords (Joulin et al., "Bag of tricks for efficient text classification").

Each text is represented as a bag of words and character n-grams. Their embeddings are averaged and fed to a linear
softmax layer, and both are trained jointly. Misspelt words retain most of their n-grams, so the model tolerates typos.

A few insults make a long text toxic, but noise from the other n-grams would dilute them in the average. Only n-grams
strongly associated with the label therefore get their own embedding; all others share an out-of-vocabulary embedding.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, log, when, xxhash64

from tidyward.llm.arrays import RaggedArray, iter_text_slices
from tidyward.llm.documents import doc_id, text_or_empty
from tidyward.llm.subwords import Vocabulary, count_grams
from tidyward.llm.workers import Columns, map_batches, prepare_workers
from tidyward.session import get_shuffle_partitions
from tidyward.sources.scratch import materialize, temporary_tables

# Training limits: labelled examples per class, and vocabulary size.
MAX_EXAMPLES = 4_000
MAX_NGRAMS = 2_048

EXAMPLES_PER_TASK = 500

# Feature selection thresholds: the G statistic of an n-gram's document counts (one degree of freedom, p < 0.001),
# and the ratio of its mean relative frequency in toxic texts to that in clean texts.
MIN_EVIDENCE = 10.8
MIN_LIFT = 10

EMBEDDING_DIM = 8
TRAINING_STEPS = 600
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4

# Relative frequency at which an n-gram starts to matter. Scales the embedding updates, not the model.
TYPICAL_SHARE = 1e-3


def _select_predictive_ngrams(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> np.ndarray:
    """Return the n-grams most predictive of toxicity, ranked by G statistic."""
    if not (n_toxic and n_clean):
        return np.zeros(0, np.int32)
    counts = map_batches(
        examples, count_grams, "gram int, label int, n_texts bigint, share double"
    )
    counts = counts.groupBy("gram").agg(
        expr("sum(n_texts * label) AS toxic"),
        expr("sum(n_texts * (1 - label)) AS clean"),
        expr("sum(share * label) AS toxic_share"),
        expr("sum(share * (1 - label)) AS clean_share"),
    )
    toxic, clean = col("toxic"), col("clean")
    doc_freq = (toxic + clean) / (n_toxic + n_clean)
    cells = [(toxic, n_toxic * doc_freq), (clean, n_clean * doc_freq)]
    cells += [
        (n_toxic - toxic, n_toxic * (1 - doc_freq)),
        (n_clean - clean, n_clean * (1 - doc_freq)),
    ]
    g_stat = 2 * sum(
        when(actual > 0, actual * log(actual / expected)).otherwise(0)
        for actual, expected in cells
    )
    has_min_lift = (
        col("toxic_share") / n_toxic >= MIN_LIFT * col("clean_share") / n_clean
    )
    predictive = counts.filter(
        has_min_lift & (toxic / n_toxic > clean / n_clean) & (g_stat >= MIN_EVIDENCE)
    )
    return np.array(
        [
            row.gram
            for row in predictive.orderBy(g_stat.desc(), "gram").take(MAX_NGRAMS)
        ],
        np.int32,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _train(
    bags: RaggedArray, freqs: np.ndarray, labels: np.ndarray, n_vectors: int
) -> tuple[np.ndarray, ...]:
    """Jointly fit the embedding vectors, weights and bias by minimising cross-entropy with Adam.

    Averaging commutes with the linear layer, and a two-class softmax depends only on the logit margin. Each step
    therefore averages one scalar per vector and backpropagates one scalar per text.
    """
    scale = np.full((n_vectors, 1), 1 / TYPICAL_SHARE)
    contrast = np.array([-1.0, 1.0])
    bag_indices = bags.owners
    scale[0] = 1
    vectors = np.zeros((n_vectors, EMBEDDING_DIM))
    bias = np.zeros(2)
    weights = np.random.default_rng(0).normal(0, 0.1, (EMBEDDING_DIM, 2))
    moments = [
        (np.zeros_like(param), np.zeros_like(param))
        for param in (vectors, weights, bias)
    ]
    for step in range(1, TRAINING_STEPS + 1):
        margin_per_vector = scale * vectors @ weights @ contrast
        margins = (
            RaggedArray(margin_per_vector[bags.values] * freqs, bags.offsets).sums()
            + bias @ contrast
        )
        errors = (_softmax(np.outer(margins, [0, 1]))[:, 1] - labels) / len(labels)
        logit_grads = np.outer(
            np.bincount(bags.values, errors[bag_indices] * freqs, n_vectors), contrast
        )
        gradients = (
            scale * logit_grads @ weights.T + WEIGHT_DECAY * vectors,
            (scale * vectors).T @ logit_grads + WEIGHT_DECAY * weights,
            errors.sum() * contrast,
        )
        for param, gradient, (mean, mean_sq) in zip(
            (vectors, weights, bias), gradients, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= (
                LEARNING_RATE
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return scale * vectors, weights, bias


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, label, text`` for at most ``max_examples`` documents per class, sampled by id hash."""
    texts = docs.select(doc_id(), text_or_empty())
    valid = labels.select(doc_id(), col("toxic").cast("int").alias("label")).filter(
        col("label").isin(0, 1)
    )
    valid = (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    clean, toxic = (
        valid.filter(col("label") == label).orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled = clean.limit(max_examples).unionByName(toxic.limit(max_examples))
    examples = (
        texts.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    n_tasks = math.ceil(2 * max_examples / EXAMPLES_PER_TASK)
    return examples.repartition(min(n_tasks, get_shuffle_partitions(docs.sparkSession)))


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        bags, freqs = vocabulary.bags(texts)
        features = {"vector": bags.values, "share": freqs}
        yield features | {
            name: rows[name].take(bags.owners) for name in ("doc_id", "label")
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A clean/toxic classifier with n-gram embedding ``vectors`` and softmax ``weights`` and ``bias``."""

    vocabulary: Vocabulary
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Train on the full text of at most ``max_examples`` documents per class in ``labels`` (doc_id, toxic).

        Labels that are null, not 0 or 1, or match no document are ignored. Ids are deduplicated, with toxic taking
        precedence. An empty text is always added as a clean example, so without labels nothing is predicted toxic.
        """
        with temporary_tables(docs.sparkSession):
            examples = materialize(
                _sample_labelled_documents(docs, labels, max_examples)
            )
            class_counts = dict(examples.groupBy("label").count().collect())
            vocabulary = Vocabulary(
                _select_predictive_ngrams(
                    examples, class_counts.get(1, 0), class_counts.get(0, 0)
                )
            )
            schema = "doc_id bigint, label int, vector bigint, share double"
            features = map_batches(
                examples, partial(_featurize_batches, vocabulary=vocabulary), schema
            ).toArrow()
        empty_text = pa.Table.from_pylist(
            [{"label": 0, "vector": 0, "share": 1.0}], features.schema
        )
        features = pa.concat_tables(
            [
                features.sort_by([("doc_id", "ascending"), ("vector", "ascending")]),
                empty_text,
            ]
        )
        targets, vector_ids, freqs = (
            features[name].to_numpy() for name in ("label", "vector", "share")
        )
        starts = np.flatnonzero(vector_ids == 0)
        bags = RaggedArray(vector_ids, np.append(starts, len(vector_ids)))
        return cls(
            vocabulary, *_train(bags, freqs, targets[starts], len(vocabulary.grams) + 1)
        )

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bags, freqs = self.vocabulary.bags(texts)
        hidden = RaggedArray(
            self.vectors[bags.values] * freqs[:, None], bags.offsets
        ).sums()
        return _softmax(hidden @ self.weights + self.bias)[:, 1]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 for the full text, and ``predicted``, which is 1 if the score is >= 0.5.

        The score depends only on the text, and null text is treated as empty. Other columns pass through.
        """
        prepare_workers(docs.sparkSession)

        @arrow_udf("double")
        def predict_probability(column: pa.Array) -> pa.Array:
            slices = iter_text_slices([pa.record_batch({"text": column})])
            return pa.array(
                np.concatenate([self.probabilities(texts) for _, texts in slices])
            )

        scored = docs.withColumn(
            "score", predict_probability.asNondeterministic()(text_or_empty())
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
