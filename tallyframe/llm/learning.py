"""What the text classifiers share: a bounded sample of labelled texts, and subword features."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm import wordhash

_START, _END = ord("<"), ord(">")


def sampled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``per_label`` documents of each label, chosen by a hash of their id.

    ``labels`` has the columns ``doc_id`` and ``label``; rows with a NULL are ignored.
    """
    known = labels.where("doc_id is not null and label is not null").withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30))
    # of a label with many rows, only those with low draws (about twice per_label) are sorted
    counts = known.groupBy("label").agg(F.count("*").alias("rows"))  # one row per class
    low = known.join(F.broadcast(counts), "label").where(F.col("draw") * F.col("rows") <= 2 * per_label)
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    chosen = low.withColumn("place", place).where(F.col("place") <= per_label).select("doc_id", "label")
    # per_label bounds this side
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[pa.ChunkedArray, list]:
    """The texts and labels of ``sampled_texts``, in order of their ids."""
    rows = sampled_texts(docs, labels, per_label).orderBy("doc_id", "label").select("text", "label").toArrow()
    return rows["text"], rows["label"].to_pylist()


def trained_in_task(sample: DataFrame, train: Callable[[pa.ChunkedArray, list], object]) -> object:
    """Train a model on ``sampled_texts`` in a task, so that the driver holds the finished model only."""
    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        return pa.table({"model": pa.array([pickle.dumps(train(table["text"], table["label"].to_pylist()))], pa.binary())})

    # the sample is bounded, so one task can hold it
    model = sample.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(fit, "model binary").first()
    return pickle.loads(bytes(model[0])) if model else train(pa.chunked_array([], pa.string()), [])


def part_of_ids(modulus: int) -> Column:
    """The remainder of a checksum of ``doc_id`` as text, which deals documents into stable parts."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % modulus


class Words:
    """The words of a block of texts and the features of each distinct word.

    ``word`` gives, for every word in order, its row among the distinct words;
    ``texts`` the offset of each text's first word, ``names`` the hash of each distinct word.  The features of distinct word i
    are ``features[offsets[i]:offsets[i + 1]]``: the hash of the whole word, then those of
    its character n-grams, all as places in a table of ``buckets``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, buckets: int, sizes: tuple[int, ...] = (4, 5)):
        starts, lengths, self.texts = wordhash.word_spans(data, offsets)
        hashes, _ = wordhash.hash_words(data, offsets, lower=False)
        names, first, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        self.names = names
        lengths = lengths[first] + 2
        heads = np.cumsum(lengths) - lengths
        total = int(lengths.sum())
        owner = np.repeat(np.arange(len(names)), lengths)
        inner = np.arange(total) - heads[owner]
        source = np.minimum(np.maximum(starts[first][owner] + inner - 1, 0), max(0, len(data) - 1))
        letters = data[source].astype(np.uint64) if total else np.zeros(0, np.uint64)
        letters[heads] = _START
        letters[heads + lengths - 1] = _END
        owners, grams = [np.arange(len(names))], [names]
        for size in sizes:
            code = np.zeros(max(0, total - size + 1), np.uint64)
            for k in range(size):
                code = code * np.uint64(257) + letters[k:k + len(code)]
            inside = inner[:len(code)] + size <= lengths[owner[:len(code)]]
            owners.append(owner[:len(code)][inside])
            grams.append(wordhash.mix(code[inside] + np.uint64(size << 56)))
        owners = np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        self.features = (np.concatenate(grams)[order] % np.uint64(buckets)).astype(np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=len(names)))))

    def mean(self, table: np.ndarray) -> np.ndarray:
        """The mean of the features' rows in ``table``, for each distinct word."""
        if len(self.offsets) == 1:
            return np.zeros((0, *table.shape[1:]), table.dtype)
        sums = np.add.reduceat(table[self.features], self.offsets[:-1], axis=0)
        return sums / np.diff(self.offsets).reshape(-1, *[1] * (table.ndim - 1)).astype(table.dtype)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
