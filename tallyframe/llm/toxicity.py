"""Toxicity scores from a bidirectional gated recurrent network with attention.

A text is read in overlapping windows of words.  Each word enters as the mean of learned
vectors for the word and its character n-grams, so a new ending does not hide a known
stem.  Two gated recurrent layers read a window forwards and backwards, attention pools
their states, and a logistic unit scores the pool.  A document scores as its worst window.

Labels are given per document, but an insult fills few of its words.  So after some passes over
random windows, the network is trained on that window of each document which it finds
worst itself.  Nothing but the labelled texts tells it which words matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import wordhash
from tallyframe.llm.learning import Words, part_of_ids, sampled_texts, sigmoid, trained_in_task
from tallyframe.tables import read_table

#: Labelled documents of each class that the network is trained on, at most.
SAMPLE = 2000
BUCKETS = 1 << 17
VECTOR, HIDDEN = 12, 12
#: Words in a window, and from the start of one window to the next.
WINDOW, STRIDE = 48, 36
#: Passes over the sample and steps of training, at least.  In the first quarter windows are chosen at random.
EPOCHS, STEPS = 10, 250
#: Step size of the vectors.
RATE = 0.1


def windows(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and end word of every window; each text has one at least, and its last ends with it."""
    n = np.diff(texts)
    count = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(n)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = texts[text] + place * STRIDE
    return text, start, np.minimum(start + WINDOW, texts[text + 1])


def _padded(words: np.ndarray, start: np.ndarray, end: np.ndarray, blank: int) -> np.ndarray:
    """The windows' words as rows; shorter ones end in ``blank``."""
    at = start[:, None] + np.arange(WINDOW)
    rows = np.full(at.shape, blank)
    inside = at < end[:, None]
    rows[inside] = words[at[inside]]
    return rows


class Network:
    """The network's weights, with forward and backward passes over (window, word) batches."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        wide = 3 * HIDDEN
        self.weights = {
            "in": random.normal(0, 0.4, (2, VECTOR, wide)), "state": random.normal(0, 0.3, (2, HIDDEN, wide)),
            "bias": np.zeros((2, wide)), "look": random.normal(0, 0.3, 2 * HIDDEN),
            "out": random.normal(0, 0.5, 2 * HIDDEN), "level": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What a word adds to the gates of both layers: (direction, word, gate)."""
        return np.matmul(vectors, self.weights["in"]) + self.weights["bias"][:, None]

    def run(self, inputs: np.ndarray, real: np.ndarray, keep: bool = False):
        """Scores before the logistic function; ``inputs`` is (direction, word, window, gate), ``real`` (word, window)."""
        steps, size = real.shape
        states = np.empty((steps, size, 2 * HIDDEN), np.float32)
        memory = []
        for d in range(2):
            h = np.zeros((size, HIDDEN), np.float32)
            weights = self.weights["state"][d]
            part = slice(d * HIDDEN, (d + 1) * HIDDEN)
            for t in (range(steps) if d == 0 else range(steps - 1, -1, -1)):
                x = inputs[d, t]
                fed = h @ weights
                gates = 0.5 + 0.5 * np.tanh(0.5 * (x[:, :2 * HIDDEN] + fed[:, :2 * HIDDEN]))
                update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN:] + reset * fed[:, 2 * HIDDEN:])
                after = h + (update * real[t][:, None]) * (new - h)
                if keep:
                    memory.append((d, t, h, fed, update, reset, new))
                h = after
                states[t, :, part] = h
        look = states @ self.weights["look"]
        look = np.exp(look - look.max(axis=0)) * real
        look /= np.maximum(look.sum(axis=0), 1e-9)
        pool = np.einsum("tw,tws->ws", look, states)
        score = pool @ self.weights["out"] + self.weights["level"][0]
        return (score, (states, look, pool, memory)) if keep else score

    def gradients(self, inputs, real, error):
        """Gradients of the weights and of ``inputs``, for a given error of each window's score."""
        _, (states, look, pool, memory) = self.run(inputs, real, keep=True)
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grads["out"], grads["level"][0] = error @ pool, error.sum()
        from_pool = error[:, None] * self.weights["out"]
        tilt = np.einsum("tws,ws->tw", states, from_pool)
        tilt = look * (tilt - (look * tilt).sum(axis=0))
        grads["look"] = np.einsum("tw,tws->s", tilt, states)
        to_states = look[:, :, None] * from_pool + tilt[:, :, None] * self.weights["look"]
        to_inputs = np.zeros_like(inputs)
        carried = np.zeros((real.shape[1], HIDDEN), np.float32)
        for i, (d, t, h, fed, update, reset, new) in enumerate(reversed(memory)):
            if i == real.shape[0]:
                carried = np.zeros_like(carried)
            carried = carried + to_states[t, :, d * HIDDEN:(d + 1) * HIDDEN]
            live = real[t][:, None]
            to_new = carried * update * live * (1 - new * new)
            to_update = carried * (new - h) * live * update * (1 - update)
            to_reset = to_new * fed[:, 2 * HIDDEN:] * reset * (1 - reset)
            to_fed = np.concatenate((to_update, to_reset, to_new * reset), axis=1)
            to_inputs[d, t] = np.concatenate((to_update, to_reset, to_new), axis=1)
            grads["state"][d] += h.T @ to_fed
            carried = carried * (1 - update * live) + to_fed @ self.weights["state"][d].T
        grads["bias"] = to_inputs.sum(axis=(1, 2))
        return grads, to_inputs


class Sample:
    """The words of the texts to learn from, in flat arrays, and their windows."""

    def __init__(self, texts: pa.ChunkedArray):
        word, starts, ends, owners = [], [], [], []
        features, sizes = [], []  # of words that no earlier block has
        known: dict[int, int] = {}
        words_before = 0
        for row, _, data, offsets in wordhash.blocks(texts):
            words = Words(data, offsets, BUCKETS)
            text, start, end = windows(words.texts)
            before = len(known)
            numbers = np.array([known.setdefault(name, len(known)) for name in words.names.tolist()], np.int32)
            new, size = numbers >= before, np.diff(words.offsets)
            word.append(numbers[words.word])
            features.append(words.features[np.repeat(new, size)].astype(np.int32))
            sizes.append(size[new])
            for parts, part in ((starts, start + words_before), (ends, end + words_before), (owners, text + row)):
                parts.append(part)
            words_before += len(words.word)
        self.word, self.features, self.sizes, self.start, self.end, self.text = (
            np.concatenate(x) if x else np.zeros(0, np.int64) for x in (word, features, sizes, starts, ends, owners))
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes)))

    def batch(self, chosen: np.ndarray):
        """The distinct words of some windows, their features with the first of each word, and where each word stands in the windows."""
        rows = _padded(self.word, self.start[chosen], self.end[chosen], -1).T
        known, place = np.unique(rows, return_inverse=True)
        blank = int(len(known) > 0 and known[0] < 0)
        known, place = known[blank:], place.reshape(rows.shape) - blank
        size = self.sizes[known]
        heads = np.cumsum(size) - size
        at = np.repeat(self.offsets[known] - heads, size) + np.arange(size.sum())
        return self.features[at], heads, size, place


def train(texts: pa.ChunkedArray, labels: list[int], batch: int = 128) -> dict:
    """Train the network on windows of labelled texts; ``labels`` are 0 or 1."""
    labels = np.array(labels, np.float32)
    random = np.random.default_rng(4)
    vectors = random.normal(0, 0.1, (BUCKETS, VECTOR)).astype(np.float32)
    network, sample = Network(), Sample(texts)
    squares = np.full(BUCKETS, 1e-4, np.float32)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    step = 0
    epochs = max(EPOCHS, -(-STEPS * batch // len(labels))) if len(labels) else 0
    warm_up = epochs // 4
    for epoch in range(epochs):
        # each text by its worst window so far, at first by any
        draw = random.random(len(sample.text))
        if epoch >= warm_up and (epoch - warm_up) % 2 == 0:
            scores = _window_scores(network, sample, vectors)
        chosen = random.permutation(_first_of(sample.text, scores if epoch >= warm_up else draw))
        for a in range(0, len(chosen), batch):
            part = chosen[a:a + batch]
            features, heads, size, place = sample.batch(part)
            if not len(size):
                continue
            real = (place >= 0).astype(np.float32)
            entered = np.add.reduceat(vectors[features], heads, axis=0) / size[:, None].astype(np.float32)
            inputs = network.project(entered)[:, place]
            error = ((sigmoid(network.run(inputs, real)) - labels[sample.text[part]]) / len(part)).astype(np.float32)
            grads, to_inputs = network.gradients(inputs, real, error)
            received = np.zeros((2, len(size), 3 * HIDDEN), np.float32)
            for d in range(2):
                np.add.at(received[d], place[place >= 0], to_inputs[d][place >= 0])
            grads["in"] = np.einsum("wv,dwg->dvg", entered, received)
            step += 1
            for k, g in grads.items():
                one, two = moments[k]
                one += 0.1 * (g - one)
                two += 0.01 * (g * g - two)
                network.weights[k] -= (0.01 * one / (1 - 0.9 ** step) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
            # features take steps by their own past gradients, so that rare ones learn as fast as common ones
            to_words = np.repeat(np.einsum("dwg,dvg->wv", received, network.weights["in"]) / size[:, None].astype(np.float32), size, axis=0)
            np.add.at(squares, features, (to_words ** 2).mean(axis=1))
            np.subtract.at(vectors, features, RATE * to_words / np.sqrt(squares[features])[:, None])
    return {"weights": network.weights, "vectors": vectors}


def _first_of(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each text, its window with the highest value."""
    ranked = np.lexsort((-order, text))
    return ranked[np.concatenate(([True], text[ranked][1:] != text[ranked][:-1]))]


def _window_scores(network: Network, sample: Sample, vectors: np.ndarray) -> np.ndarray:
    """The network's present score of every window of the sample."""
    means = np.zeros((len(sample.sizes) + 1, VECTOR), np.float32)
    for a in range(0, len(sample.sizes), 1 << 13):  # small parts stay in the processor's cache
        heads = sample.offsets[a:a + (1 << 13) + 1]
        size = np.diff(heads)
        means[a:a + len(size)] = np.add.reduceat(vectors[sample.features[heads[0]:heads[-1]]], heads[:-1] - heads[0], axis=0) / size[:, None]
    gates = network.project(means)
    return _scored(network, gates, sample.word, sample.start, sample.end)


def _scored(network: Network, gates: np.ndarray, word: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Scores of windows over words whose share in the gates is known; the last row of ``gates`` is blank."""
    scores = [np.zeros(0, np.float32)]
    for a in range(0, len(start), 2048):
        part = slice(a, a + 2048)
        rows = _padded(word, start[part], end[part], gates.shape[1] - 1).T
        real = (np.arange(WINDOW)[:, None] < (end - start)[part]).astype(np.float32)
        scores.append(network.run(gates[:, rows], real))
    return np.concatenate(scores)


def score(model: dict, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The probability of label 1 for each text: that of its worst window."""
    network = Network()
    network.weights = model["weights"]
    scores = []
    for _, _, data, offsets in wordhash.blocks(texts, 1 << 20):
        words = Words(data, offsets, BUCKETS)
        gates = network.project(np.concatenate((words.mean(model["vectors"]), np.zeros((1, VECTOR), np.float32))))
        text, start, end = windows(words.texts)
        worst = np.full(len(offsets) - 1, -np.inf)
        np.maximum.at(worst, text, _scored(network, gates, words.word, start, end))
        scores.append(sigmoid(worst))
    return np.concatenate(scores) if scores else np.zeros(0)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> dict:
    """Train the network on at most ``per_label`` documents of each label.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).
    """
    return trained_in_task(sampled_texts(docs, labels, per_label), train)


def apply(docs: DataFrame, model: dict) -> DataFrame:
    """Score every document with a trained network.

    Returns ``doc_id`` and ``score`` (0 to 1) for each row of ``docs``.  The text alone is scored,
    all of it: a NULL or blank one as an empty window, repeated rows alike.  A model
    trained without labels gives scores that say nothing.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(score(shared.value, batch["text"]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the documents table, learning from the labels of four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    return apply(docs, fit(docs, training_labels(spark, tables_dir))).select(
        "doc_id", (part_of_ids(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity labels to learn from."""
    return read_table(spark, tables_dir, "labels").where(part_of_ids(5) != 0).select("doc_id", F.col("toxic").alias("label"))
