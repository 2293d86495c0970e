"""Packing tokenized documents into fixed windows with almost no padding.

A document fills as many whole windows as it can.  What remains, its tail, is
shorter than a window, so the tails of any collection are described by one count per
length.  Combinations of two or three lengths that fill a window exactly are
enumerated, and non-negative least squares finds how often to repeat each so that
together they use up the counts.  The rounded repeats are packed as they are;
the tails that they leave over are laid end to end and cut where a window is full.

Only the counts per length (fewer than ``window`` numbers) reach the driver.  Each
document finds its place by its rank among the tails of its length.
"""

from __future__ import annotations

import functools
import os
import re
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.components import stored
from tallyframe.tables import read_table

WINDOW = 1024
#: Id that ends every document.
END_ID = 0
#: Words whose ids a task remembers: the first that it meets, which hold the frequent ones.
REMEMBERED = 800_000

# The split pattern that the vocabulary's byte-pair merges were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DOUBLE_BLANK = re.compile(r" \s|\s ")


class _WordIds(dict):
    """The ids, as little-endian 32-bit integers, of words that follow a single space."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(" " + word), "<u4").tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with the byte-pair vocabulary ``<name>.json`` / ``<name>.tiktoken`` of a folder.

    No merge crosses a single space between two words, so the ids of a text are
    those of its words, which are remembered.  Texts with other white space
    beside a space are encoded whole, and texts that hold one of the vocabulary's
    special strings by the full tokenizer.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.full = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        self.special = [token.content for token in self.full.get_added_tokens_decoder().values()]
        self.words = _WordIds(self.encode)

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if any(s in text for s in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _DOUBLE_BLANK.search(text):
            return np.array(self.encode(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return np.array(self.encode(first), "<u4").tobytes() + b"".join(map(self.words.__getitem__, rest))


@functools.lru_cache(maxsize=1)
def _encoder(folder: str) -> TextEncoder:
    return TextEncoder(folder)


def tokenize(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW) -> DataFrame:
    """Token ids of every document, and its place in the order of its task.

    ``full_before`` counts the whole windows, and ``tail_before`` the tails of the
    same length, of the documents before it in task ``task``.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer_dir), TaskContext.get().partitionId()
        full, tails = 0, np.zeros(window, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [encoder(text or "") + end for text in part["text"].to_pylist()]
                places = []
                for tokens in ids:
                    whole, tail = divmod(len(tokens) // 4, window)
                    places.append((whole, tail, full, tails[tail]))
                    full += whole
                    tails[tail] += 1
                columns = [pa.array(x, pa.int64()) for x in zip(*places)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array([task] * len(ids), pa.int32()), *columns, pa.array(ids, pa.binary())],
                    ["doc_id", "task", "whole", "tail", "full_before", "tail_before", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, task int, whole bigint, tail bigint, full_before bigint, tail_before bigint, ids binary")


def combinations(window: int) -> np.ndarray:
    """All pairs and triples of lengths that add up to ``window``; a pair has a third length of 0."""
    a, b = np.meshgrid(np.arange(window), np.arange(1, window), indexing="ij")
    c = window - a - b
    keep = (a <= b) & (b <= c)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def repeat_counts(counts: np.ndarray, parts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative x that minimises the squares of (lengths used by x) - counts.

    Accelerated projected gradient descent.  Each column of the problem has at
    most three entries, so a step costs a few passes over ``parts``.
    """
    target = counts.astype(float)
    target[0] = 0.0
    used = np.bincount(parts.ravel(), minlength=len(counts))
    rate = 1.0 / (3.0 * max(1, used[1:].max()))
    x = np.zeros(len(parts))
    ahead, pace = x, 1.0
    for _ in range(steps):
        miss = np.bincount(parts.ravel(), np.repeat(ahead, 3), len(counts)) - target
        miss[0] = 0.0
        new = np.maximum(0.0, ahead - rate * miss[parts].sum(axis=1))
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def plan_tails(counts: np.ndarray) -> tuple[list[tuple[int, int, int, int, int]], np.ndarray, int]:
    """Where the tails of each length go.

    ``counts[n]`` tails have length n.  Returns the slots (length, first rank, end
    rank, first sequence, offset), the number of tails of each length that they take,
    and the number of sequences that they fill.
    """
    window = len(counts)
    parts = combinations(window)
    parts = parts[((counts[parts] > 0) | (parts == 0)).all(axis=1)]
    slots, taken, sequences = [], np.zeros(window, np.int64), 0
    if len(parts):
        repeats = repeat_counts(counts, parts)
        for k in np.argsort(-repeats, kind="stable"):
            lengths, times = np.unique(parts[k][parts[k] > 0], return_counts=True)
            n = int(min(np.ceil(repeats[k] - 1e-3), ((counts[lengths] - taken[lengths]) // times).min()))
            if repeats[k] <= 1e-3:
                break
            if n <= 0:
                continue
            offset = 0
            for length in parts[k][parts[k] > 0].tolist():
                slots.append((length, int(taken[length]), int(taken[length]) + n, sequences, offset))
                taken[length] += n
                offset += length
            sequences += n
    return slots, taken, sequences


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the
    document before the piece), ``length``, ``ids`` (little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  All sequences
    are full, except for one at most.

    * A document is its token ids and one end id, so a NULL or empty text is one token.
    * Rows repeated under one ``doc_id`` are packed one by one.
    * An empty table gives no pieces.  Other columns are ignored.

    ``tokenizer_dir`` holds the vocabulary; it defaults to the environment's TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    tokens = tokenize(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], window)
    tokens = stored(tokens, "tokens", compression="zstd")

    by_task = tokens.groupBy("task", "tail").agg(F.count("*").alias("n"), F.sum("whole").alias("whole"))
    counts = np.zeros(window, np.int64)
    for row in by_task.groupBy("tail").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["tail"]] = row["n"]
    slots, taken, combined = plan_tails(counts)
    left = counts - taken
    left[0] = 0
    left_before = np.cumsum(left * np.arange(window)) - left * np.arange(window)

    lengths = spark.createDataFrame(
        [(n, int(taken[n]), int(left_before[n]), [s[1:] for s in slots if s[0] == n]) for n in range(window)],
        "tail bigint, taken bigint, left_before bigint, slots array<struct<low:bigint,high:bigint,sequence:bigint,offset:bigint>>")
    tail_starts = by_task.select("task", "tail", (F.sum("n").over(
        Window.partitionBy("tail").orderBy("task")) - F.col("n")).alias("tail_start"))
    whole = by_task.groupBy("task").agg(F.sum("whole").alias("whole"))
    # one row per task
    whole_starts = whole.select("task", (F.sum("whole").over(Window.orderBy("task")) - F.col("whole")).alias("whole_start"))
    total = whole.agg(F.coalesce(F.sum("whole"), F.lit(0))).first()[0]

    placed = (tokens.join(tail_starts, ["task", "tail"]).join(whole_starts, "task").join(F.broadcast(lengths), "tail")
              .withColumn("rank", F.col("tail_start") + F.col("tail_before"))
              .withColumn("slot", F.expr("get(filter(slots, s -> rank >= s.low and rank < s.high), 0)"))
              .withColumn("at", F.expr("left_before + (rank - taken) * tail"))
              .withColumn("first", F.expr(f"least(tail, {window} - at % {window})")))
    pieces = F.expr(f"""
        concat(
          transform(if(whole > 0, sequence(0L, whole - 1), array()), k -> struct(
            k * {window} as start, {window}L as length, whole_start + full_before + k as sequence_id, 0L as offset)),
          filter(if(slot is not null,
            array(struct(whole * {window} as start, tail as length,
                         {total} + slot.sequence + rank - slot.low as sequence_id, slot.offset as offset)),
            array(struct(whole * {window} as start, first as length,
                         {total + combined} + at div {window} as sequence_id, at % {window} as offset),
                  struct(whole * {window} + first as start, tail - first as length,
                         {total + combined} + at div {window} + 1 as sequence_id, 0L as offset))),
            p -> p.length > 0))""")
    cut = F.expr("""transform(pieces, p -> struct(p.start, p.length, p.sequence_id, p.offset,
                    substring(ids, cast(p.start * 4 + 1 as int), cast(p.length * 4 as int)) as ids))""")
    return (placed.withColumn("pieces", pieces)
            .select("doc_id", (F.length("ids") / 4).cast("bigint").alias("doc_tokens"), F.explode(cut).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pack`` of the documents table, with a checksum in place of each piece's ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
