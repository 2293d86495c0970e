"""Document quality from supervised subword embeddings.

Words and their character n-grams are hashed to learned vectors.  A document is the
mean of its vectors, and a softmax layer on it gives the probability of good
quality.  Vectors and layer are trained together by stochastic gradient descent.
Two word n-grams are features too: a word that repeats the one before it, and one
that repeats the word before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import wordhash
from tallyframe.llm.learning import Words, labelled_sample, part_of_ids
from tallyframe.tables import read_table

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 1500
BUCKETS = 1 << 16
DIMENSIONS = 8


def _document_features(data: np.ndarray, offsets: np.ndarray):
    """For a block of texts: the words with their features, and each text's share of repeated words."""
    words = Words(data, offsets, BUCKETS)
    n = np.diff(words.texts)
    text = np.repeat(np.arange(len(n)), n)
    repeats = []
    for back in (1, 2):
        same = (words.word[back:] == words.word[:-back]) & (text[back:] == text[:-back])
        repeats.append(np.bincount(text[back:][same], minlength=len(n)) / np.maximum(n, 1))
    return words, text, np.stack(repeats, axis=1)


def train(texts: pa.ChunkedArray, labels: list[int], epochs: int = 12, rate: float = 0.5) -> dict[str, np.ndarray]:
    """Fit vectors and the softmax layer; ``labels`` are 0 or 1."""
    rows, shares, repeats = [], [], []
    for _, _, data, offsets in wordhash.blocks(texts, 1 << 20):
        words, text, repeated = _document_features(data, offsets)
        for i in range(len(offsets) - 1):
            distinct, times = np.unique(words.word[words.texts[i]:words.texts[i + 1]], return_counts=True)
            size = np.diff(words.offsets)[distinct]
            at = np.repeat(words.offsets[distinct] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            weight = np.repeat(times / size, size) / max(1, times.sum())
            features, where = np.unique(words.features[at], return_inverse=True)
            rows.append(features)
            shares.append(np.bincount(where, weight, len(features)).astype(np.float32))
        repeats.append(repeated)
    repeats = np.concatenate(repeats) if repeats else np.zeros((0, 2))
    random = np.random.default_rng(5)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    repeat_vectors, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    target = np.eye(2, dtype=np.float32)[np.array(labels, int)]
    weight = (0.5 / np.maximum(target.mean(axis=0), 1e-9))[np.array(labels, int)] if len(labels) else []
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(rows)):
            document = shares[i] @ vectors[rows[i]] + repeats[i].astype(np.float32) @ repeat_vectors
            chance = np.exp(document @ layer + bias)
            error = (chance / chance.sum() - target[i]) * np.float32(min(weight[i], 5.0))
            back = layer @ error
            layer -= 0.1 * step * np.outer(document, error)
            bias -= 0.1 * step * error
            repeat_vectors -= step * np.outer(repeats[i], back).astype(np.float32)
            if len(rows[i]):  # scaled so that a step moves every document equally far
                vectors[rows[i]] -= step / (shares[i] @ shares[i]) * shares[i][:, None] * back
    margin = layer[:, 1] - layer[:, 0]
    # the layer is linear, so for scoring it is applied to the vectors once
    return {"vectors": vectors @ margin, "repeats": repeat_vectors @ margin, "bias": bias[1] - bias[0]}


def score(model: dict[str, np.ndarray], texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The probability of label 1 for each text."""
    scores = []
    for _, _, data, offsets in wordhash.blocks(texts):
        words, text, repeats = _document_features(data, offsets)
        total = np.bincount(text, words.mean(model["vectors"])[words.word], len(offsets) - 1)
        margin = total / np.maximum(np.diff(words.texts), 1) + repeats @ model["repeats"] + model["bias"]
        scores.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
    return np.concatenate(scores) if scores else np.zeros(0)


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> DataFrame:
    """Score every document; ``labels`` (``doc_id``, ``label`` of 0 or 1) are those to learn from.

    Returns ``doc_id`` and ``score`` (0 to 1) for each row of ``docs``.  The text alone
    is scored: a NULL or blank one by the model's bias, repeated rows alike.  Without
    labels of both kinds, scores say nothing but are still given.  Other columns are
    ignored.  The model is fitted on at most ``per_label`` documents of each label.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(*labelled_sample(docs, labels, per_label)))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(score(model.value, batch["text"]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id bigint, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the documents table, learning from the labels of two thirds of the documents."""
    labels = read_table(spark, tables_dir, "labels").where(part_of_ids(3) != 1).select("doc_id", F.col("quality").alias("label"))
    return score_quality(read_table(spark, tables_dir, "documents"), labels).select(
        "doc_id", (part_of_ids(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
