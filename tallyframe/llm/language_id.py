"""Language identification with bit-sliced Bloom filters of character n-grams.

The filters of all languages share one array of bit masks, one bit per language.  The
AND of an n-gram's ``PROBES`` masks tells at once which languages contain it.  For each
text the hits per language are counted, corrected for the share of n-grams that a
language's filter accepts by chance, and the language with most of them wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import wordhash
from tallyframe.llm.learning import Words, labelled_sample, part_of_ids
from tallyframe.tables import read_table

#: Documents of each language that the filters are filled from, at most.
SAMPLE = 1500
SLOTS = 1 << 20
PROBES = 3
#: N-grams are told apart by this many hash values before they meet the filters.
GRAMS = 1 << 40
#: A language contains an n-gram if its share there is at least this part of the largest share in any language.
LEAST_SHARE = 0.3
NO_LANGUAGE = "und"


def _grams(data: np.ndarray, offsets: np.ndarray) -> Words:
    return Words(data, offsets, GRAMS, sizes=(3, 4))


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(wordhash.mix(grams.astype(np.uint64) + np.uint64(k << 48)) % np.uint64(SLOTS)).astype(np.int64) for k in range(PROBES)]


def fill_filters(texts: pa.ChunkedArray, labels: list[str]) -> dict:
    """Fill the filters from texts with known languages; each 64 of them share a row of masks."""
    names = sorted(set(labels))
    language = np.array([names.index(x) for x in labels], np.int64)
    grams, counts = [], []
    for row, end, data, offsets in wordhash.blocks(texts):
        words = _grams(data, offsets)
        of_word = np.repeat(language[row:end], np.diff(words.texts))
        for k in range(len(names)):
            times = np.bincount(words.word[of_word == k], minlength=len(words.offsets) - 1)
            size = np.diff(words.offsets)
            known, where = np.unique(words.features[np.repeat(times > 0, size)], return_inverse=True)
            grams.append(known)
            counts.append((k, np.bincount(where, np.repeat(times, size)[np.repeat(times > 0, size)], len(known))))
    known, where = np.unique(np.concatenate(grams) if grams else np.zeros(0, np.int64), return_inverse=True)
    shares = np.zeros((len(names), len(known)))
    at = 0
    for k, n in counts:
        shares[k] += np.bincount(where[at:at + len(n)], n, len(known))
        at += len(n)
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
    masks = np.zeros((max(1, -(-len(names) // 64)), SLOTS), np.uint64)
    for k in range(len(names)):
        inside = known[(shares[k] > 0) & (shares[k] >= LEAST_SHARE * shares.max(axis=0))]
        for slots in _slots(inside):
            masks[k // 64, slots] |= np.uint64(1 << k % 64)
    full = np.array([np.count_nonzero(masks[k // 64] & np.uint64(1 << k % 64)) / SLOTS for k in range(len(names))])
    return {"names": names, "masks": masks, "by_chance": full ** PROBES}


def identify(filters: dict, texts: pa.Array | pa.ChunkedArray) -> tuple[list[str], np.ndarray]:
    """Language and score (share of the text's n-grams that the language contains) of each text."""
    names, scores = [], []
    for row, end, data, offsets in wordhash.blocks(texts):
        words = _grams(data, offsets)
        n = np.diff(words.texts)
        text = np.repeat(np.arange(end - row), n)
        # the first feature of a word is the word itself
        held = np.full((len(filters["masks"]), len(words.features)), ~np.uint64(0))
        for slots in _slots(words.features):
            held &= filters["masks"][:, slots]
        size = np.diff(words.offsets)
        total = np.bincount(text, size[words.word], end - row)
        hits = np.zeros((len(filters["names"]), end - row))
        for k, chance in enumerate(filters["by_chance"]):
            per_word = np.add.reduceat(((held[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).astype(np.int64), words.offsets[:-1]) if len(size) else size
            hits[k] = (np.bincount(text, per_word[words.word], end - row) - total * chance) / max(1e-9, 1 - chance)
        hits = np.clip(hits / np.maximum(total, 1), 0, 1)
        best = hits.argmax(axis=0) if len(hits) else np.zeros(end - row, int)
        letters = has_letter(texts.slice(row, end - row))
        for i in range(end - row):
            known = letters[i] and len(hits)
            names.append(filters["names"][best[i]] if known else NO_LANGUAGE)
            scores.append(float(hits[best[i], i]) if known else 0.0)
    return names, np.array(scores, float)


def has_letter(texts: pa.Array | pa.ChunkedArray) -> list[bool]:
    """Whether each text holds a letter of any script."""
    return [bool(x) for x in pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()]


def identify_languages(docs: DataFrame, known: DataFrame, per_language: int = SAMPLE) -> DataFrame:
    """Predict the language of every document from its text.

    ``known`` (``doc_id``, ``label``) names the languages of the documents to learn from; the
    filters are filled from at most ``per_language`` of each.  Returns ``doc_id``, ``lang_pred``
    and ``score`` for each row of ``docs``.  A NULL text, and one without a letter, is ``und``
    with a score of 0; so is every text if no language is known.  Of languages with equal
    scores the first in alphabetical order wins.  Other columns are ignored.
    """
    filters = docs.sparkSession.sparkContext.broadcast(fill_filters(*labelled_sample(docs, known, per_language)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = identify(filters.value, batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the languages of the documents table, learning from four fifths of it."""
    docs = read_table(spark, tables_dir, "documents")
    known = docs.where(part_of_ids(5) != 0).select("doc_id", F.col("lang").alias("label"))
    return identify_languages(docs, known).select("doc_id", (part_of_ids(5) == 0).alias("held_out"), "lang_pred", "score")
