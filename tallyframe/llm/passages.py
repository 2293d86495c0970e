"""Removing passages that repeat across documents.

Every run of ``WINDOW`` words that already starts in a document with a smaller id is
removed.  The runs of a corpus are as many as its words, so they are looked at
through a compacted de Bruijn graph:

1. The k-mers (``KMER`` words) of a text are edges.  Each window is filed under its
   smallest k-mer hash, so equal windows share their edge, and neighbouring windows
   mostly do too.  A stretch of neighbouring windows under one edge is a path.
2. Paths with the same words are merged by a grouped join.  Where an edge has one
   path only, the graph does not branch, and the first document of the path is the first
   of all its windows.  This settles long repeated passages with one row for every
   twenty words or so.
3. Where an edge branches (at the ends of passages, and around single changed
   words), the windows of its distinct paths are read back from their source
   coordinates and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import wordhash
from tallyframe.llm.components import stored
from tallyframe.tables import read_table

WINDOW = 50
KMER = 10

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


class Spans:
    """Hashes of any runs of words, from sums over the words before them."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, _BASE)
        powers[0] = 1
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers[1:] = _INVERSE
        self.back = np.cumprod(powers)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return wordhash.mix((self.sums[end] - self.sums[start]) * self.back[start])


def window_edges(spans: Spans, n: int, window: int, kmer: int) -> np.ndarray:
    """The smallest k-mer hash of each window that starts at one of the first ``n`` words."""
    at = np.arange(n + window - kmer)
    smallest = spans(at, at + kmer)
    width, reach = window - kmer + 1, 1
    while reach < width:  # the minimum of `reach` neighbours, doubled until it covers a window
        step = min(reach, width - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    return smallest


def paths(words: np.ndarray, texts: np.ndarray, window: int = WINDOW, kmer: int = KMER):
    """The paths of a block of texts: text, first word in it, number of windows, edge and content."""
    n = len(words) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    spans = Spans(words)
    edge = window_edges(spans, n, window, kmer)
    text = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    inside = text[:n] == text[window - 1:]
    head = inside.copy()
    head[1:] &= (edge[1:] != edge[:-1]) | (text[1:n] != text[:n - 1])
    start = np.flatnonzero(head)
    last = inside.copy()
    last[:-1] &= head[1:] | ~inside[1:]
    end = np.flatnonzero(last) + 1
    return text[start], start - texts[text[start]], end - start, edge[start], spans(start, end + window - 1)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths of every text."""
    for batch in batches:
        ids = batch["doc_id"]
        for row, _, data, offsets in wordhash.blocks(batch["text"]):
            text, at, windows, edge, content = paths(*wordhash.hash_words(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row + text)), pa.array(at, pa.int32()), pa.array(windows, pa.int32()),
                 pa.array(edge.view(np.int64)), pa.array(content.view(np.int64))],
                ["doc_id", "at", "windows", "edge", "content"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every window of the paths asked for, if they lie where they should."""
    for batch in batches:
        for row, end, data, offsets in wordhash.blocks(batch["text"]):
            words, starts = wordhash.hash_words(data, offsets)
            spans, found = _asked(batch["paths"].slice(row, end - row), words, starts)
            if len(found["at"]):
                size = found["windows"]
                place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                at = np.repeat(found["at"], size) + place
                columns = [np.repeat(batch["doc_id"].to_numpy()[row + found["text"]], size),
                           np.repeat(found["content"], size), place.astype(np.int32), spans(at, at + WINDOW).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "content", "place", "words"])


def _asked(lists: pa.ListArray, words: np.ndarray, starts: np.ndarray) -> tuple[Spans, dict[str, np.ndarray]]:
    """The paths listed with each text whose words are found at their coordinates in it.

    ``at`` becomes the first word in the block, ``item`` is the place in the flat list.
    """
    flat = lists.flatten()
    text = lists.value_parent_indices().to_numpy() if hasattr(lists, "value_parent_indices") else np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    at = flat.field("at").to_numpy() + starts[text]
    windows, content = flat.field("windows").to_numpy(), flat.field("content").to_numpy()
    spans = Spans(words)
    end = at + windows + WINDOW - 1
    good = end <= starts[text + 1]
    good[good] = spans(at[good], end[good]).view(np.int64) == content[good]
    return spans, {"text": text[good], "at": at[good], "windows": windows[good], "content": content[good],
                   "item": np.flatnonzero(good)}


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its repeated windows cover."""
    for batch in batches:
        for row, end, data, offsets in wordhash.blocks(batch["text"]):
            first, lengths, starts = wordhash.word_spans(data, offsets)
            lists = batch["paths"].slice(row, end - row)
            change = np.zeros(len(first) + 1, np.int64)
            if len(flat := lists.flatten()):
                _, found = _asked(lists, wordhash.hash_words(data, offsets)[0], starts)
                whole = flat.field("whole").to_numpy(zero_copy_only=False)[found["item"]]
                np.add.at(change, found["at"][whole], 1)
                np.add.at(change, (found["at"] + found["windows"] + WINDOW - 1)[whole], -1)
                places = flat.field("places").take(pa.array(found["item"]))
                at = np.repeat(found["at"], places.value_lengths().to_numpy()) + places.flatten().to_numpy()
                np.add.at(change, at, 1)
                np.add.at(change, at + WINDOW, -1)
            keep = np.cumsum(change[:-1]) == 0
            body = data.tobytes()
            begin, stop = first.tolist(), (first + lengths).tolist()
            texts = [b" ".join([body[begin[i]:stop[i]] for i in np.flatnonzero(keep[a:b]) + a])
                     for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            kept = np.concatenate(([0], np.cumsum(keep)))[starts]
            n_words = np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, end - row), pa.array(n_words, pa.int64()), pa.array(n_words - np.diff(kept), pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every run of 50 words that also starts in a document with a smaller ``doc_id``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the
    words that stay with one space between them.

    * Words are compared as they are.  Runs are judged on the input, not on what is left.
    * A text of fewer than 50 words, or NULL, keeps all its words.
    * Rows repeated under one ``doc_id`` do not remove each other's words.  A NULL
      ``doc_id`` neither removes words nor loses any.
    * Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    occurrences = stored(texts.where("doc_id is not null").mapInArrow(
        _paths, "doc_id bigint, at int, windows int, edge bigint, content bigint"), "paths")
    merged = occurrences.groupBy("edge", "content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
        F.min(F.struct("doc_id", "at", "windows")).alias("source"))
    branching = merged.groupBy("edge").agg(F.count("*").alias("n"), F.min("first").alias("low"), F.max("last").alias("high"))
    branching = branching.where("n > 1 and low < high").select("edge")

    sources = merged.join(branching, "edge").select("source.doc_id", F.struct("source.at", "source.windows", "content").alias("path"))
    by_text = sources.groupBy("doc_id").agg(F.collect_list("path").alias("paths"))  # no more than a text has words
    windows = stored(texts.join(by_text, "doc_id").mapInArrow(
        _windows, "first bigint, content bigint, place int, words bigint"), "windows")
    shared = windows.groupBy("words").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    places = (windows.join(shared.select("words", "low"), "words")
              .groupBy("content").agg(F.collect_list(F.struct("place", "low")).alias("places")))

    repeats = merged.where("first < last").select("content", "edge", "first")
    known = occurrences.join(repeats, ["edge", "content"], "left").join(places, "content", "left")
    known = known.select("doc_id", F.struct(
        "at", "windows", "content", F.coalesce(F.expr("first < doc_id"), F.lit(False)).alias("whole"),
        F.expr("coalesce(transform(filter(places, p -> p.low < doc_id), p -> p.place), array())").alias("places")).alias("path"))
    known = known.where("path.whole or size(path.places) > 0").groupBy("doc_id").agg(F.collect_list("path").alias("paths"))
    return texts.join(known, "doc_id", "left").mapInArrow(
        _without_repeats, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``remove_repeated_passages`` of the documents table, with a checksum in place of each text."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
