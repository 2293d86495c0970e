"""Phrases whose words occur together more often than by chance, per language.

Phrases are counted length by length: words, then pairs, then triples.  A phrase is
frequent only if its parts are, so each pass leaves out what cannot become frequent, by a
bitmap of the frequent parts.  The bitmap has a fixed size and may let too much through, never
too little.

Within a task, phrases are counted in a trie over word ids.  It is shallow: a container (a
hash table of counts) holds the phrases of a range of words and is burst in two when it
grows too large, first between words and at last, inside one frequent word, between the words
that follow.  When the trie outgrows its memory, its largest subtrees leave it as sorted
runs.  The runs of all tasks meet by the hash of their words and are merged there.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import wordhash
from tallyframe.llm.components import stored
from tallyframe.tables import read_table

#: Least occurrences of a phrase, and the share of them inside a longer phrase (in percent) that makes it a fragment.
LEAST_COUNT, FRAGMENT_PERCENT = 10, 50
#: Phrases reported per language.
TOP = 2000
#: Entries of a container that is burst, and of a task's tries before subtrees are spilled.
CONTAINER, ENTRIES = 1 << 15, 1 << 20
#: Bits of a word's number within a task; three of them fit a BIGINT.
ID_BITS = 20
#: The bitmap of frequent parts has 64 bits in each of these words.
BITMAP_WORDS = 1 << 19

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANK = _BREAK.copy()
_BLANK[[0x20, 0x09]] = True
_RUN = "lang string, first bigint, second bigint, third bigint, word string, n bigint"


class Trie:
    """Counts of phrases, given as numbers that hold one word id after the other."""

    def __init__(self):
        self.starts, self.containers, self.size = [0], [Counter()], 0

    def add(self, phrases: np.ndarray) -> None:
        phrases, counts = np.unique(phrases, return_counts=True)
        cuts = np.searchsorted(phrases, self.starts)
        for k, (a, b) in reversed(list(enumerate(zip(cuts, [*cuts[1:], len(phrases)])))):
            if a < b:
                container, mine, often = self.containers[k], phrases[a:b], counts[a:b] > 1
                self.size -= len(container)
                container.update(mine[~often].tolist())
                for phrase, n in zip(mine[often].tolist(), counts[a:b][often].tolist()):
                    container[phrase] = container.get(phrase, 0) + n
                self.size += len(container)
                self._burst(k)

    def _burst(self, k: int) -> None:
        """Split a full container where its phrases first differ: between leading words if it has several."""
        full = self.containers[k]
        if len(full) <= CONTAINER:
            return
        keys = np.sort(np.fromiter(full, np.int64, len(full)))
        shift = next(s for s in range(2 * ID_BITS, -1, -ID_BITS) if keys[0] >> s != keys[-1] >> s)
        middle = int(keys[len(keys) // 2] >> shift << shift)
        if middle <= keys[0]:  # the first word fills more than half
            middle = int((keys[0] >> shift) + 1 << shift)
        self.starts.insert(k + 1, middle)
        self.containers[k:k + 1] = [Counter({p: n for p, n in full.items() if p < middle}), Counter({p: n for p, n in full.items() if p >= middle})]
        self._burst(k + 1)
        self._burst(k)

    def spill(self, entries: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest subtrees, each as a sorted run of phrases and counts, until ``entries`` or fewer are left."""
        for k in sorted(range(len(self.containers)), key=lambda k: -len(self.containers[k])):
            if self.size <= entries:
                break
            full, self.containers[k] = self.containers[k], Counter()
            self.size -= len(full)
            phrases = np.fromiter(full, np.int64, len(full))
            counts = np.fromiter(full.values(), np.int64, len(full))
            order = np.argsort(phrases)
            if len(full):
                yield phrases[order], counts[order]


def _inside(bitmap: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Whether the bitmap may hold each of the hashes."""
    place = parts % np.uint64(64 * BITMAP_WORDS)
    return bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def _runs(batches: Iterator[pa.RecordBatch], length: int, bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the phrases of ``length`` words whose parts of one word less are all in the bitmap."""
    numbers: dict[int, int] = defaultdict(count().__next__)
    texts: list[str] = []
    tries: dict[str, Trie] = {}

    def runs(entries: int) -> Iterator[pa.RecordBatch]:
        names = np.fromiter(numbers, np.uint64, len(numbers)).view(np.int64)
        spelt = pa.array(texts, pa.string())
        for lang, trie in tries.items():
            for phrases, counts in trie.spill(entries // len(tries)):
                ids = [phrases >> ID_BITS * (length - 1 - k) & (1 << ID_BITS) - 1 for k in range(length)]
                words = [pa.array(names[i]) for i in ids] + [pa.nulls(len(phrases), pa.int64())] * (3 - length)
                text = spelt.take(pa.array(ids[0])) if length == 1 else pa.nulls(len(phrases), pa.string())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), *words, text, pa.array(counts)],
                                                 ["lang", "first", "second", "third", "word", "n"])

    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for row, end, data, offsets in wordhash.blocks(batch["text"]):
            spans = wordhash.word_spans(data, offsets, _BLANK)
            words, heads = wordhash.hash_words(data, offsets, lower=True, blank=_BLANK, spans=spans)
            if len(words) < length:
                continue
            # the phrases by their first word; all words must be of one piece
            text = np.repeat(np.arange(end - row), np.diff(heads))
            good = text[:len(text) - length + 1] == text[length - 1:]
            if length > 1:
                breaks = np.searchsorted(np.flatnonzero(_BREAK[data]), spans[0])
                good &= breaks[:len(good)] == breaks[length - 1:]
                parts = _inside(bitmap, part_hash(*[words[k:] for k in range(length - 1)]))
                good &= parts[:len(good)] & parts[1:]
            at = np.flatnonzero(good)
            used = np.zeros(len(words), bool)
            for k in range(length):
                used[at + k] = True
            known, first, word = np.unique(words[used], return_index=True, return_inverse=True)
            if len(numbers) + len(known) > 1 << ID_BITS:
                yield from runs(0)
                numbers, texts, tries = defaultdict(count().__next__), [], {}
            before = len(numbers)
            ids = np.fromiter(map(numbers.__getitem__, known.tolist()), np.int64, len(known))
            if length == 1:
                new, body = first[ids >= before], data.tobytes().lower()  # of bytes, lower() changes A-Z only
                texts += [body[a:a + n].decode() for a, n in zip(spans[0][new].tolist(), spans[1][new].tolist())]
            numbered = np.zeros(len(words), np.int64)
            numbered[used] = ids[word]
            phrases = np.zeros(len(at), np.int64)
            for k in range(length):
                phrases = phrases << ID_BITS | numbered[at + k]
            names, lang = np.unique(langs[row:end].astype(str), return_inverse=True)
            lang = lang[text[at]]
            for k, name in enumerate(names.tolist()):
                mine = phrases[lang == k]
                if len(mine):
                    tries.setdefault(name, Trie()).add(mine)
            if sum(trie.size for trie in tries.values()) > ENTRIES:
                yield from runs(ENTRIES // 2)
    if tries:
        yield from runs(0)


def part_hash(*words: np.ndarray) -> np.ndarray:
    """The hash by which the bitmap knows a word or a pair."""
    return words[0] if len(words) == 1 else wordhash.join_hashes(words[0][:len(words[1])], words[1])


def _bitmap(parts: DataFrame) -> np.ndarray:
    """A bitmap of fixed size over the words, or the pairs, of ``parts``."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [batch[c].to_numpy().view(np.uint64) for c in batch.schema.names]
            place = part_hash(*words) % np.uint64(64 * BITMAP_WORDS)
            yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype(np.int32)),
                                              pa.array((np.uint64(1) << (place & np.uint64(63))).view(np.int64))], ["at", "bits"])

    filled = parts.mapInArrow(places, "at int, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_WORDS, np.uint64)
    bitmap[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return bitmap


def _counts(docs: DataFrame, length: int, parts: DataFrame | None) -> DataFrame:
    """Occurrences of all phrases of ``length`` words that can be frequent."""
    bitmap = docs.sparkSession.sparkContext.broadcast(None if parts is None else _bitmap(parts))
    # a single word's text is a key beside its hash, as an aggregate of texts would have to sort
    words = {1: ["first", "word"], 2: ["first", "second"], 3: ["first", "second", "third"]}[length]
    runs = docs.mapInArrow(lambda batches: _runs(batches, length, bitmap.value), _RUN).select("lang", *words, "n")
    # a run counts a phrase once, so there is hardly anything to combine before the shuffle
    return runs.repartition("lang", *words).groupBy("lang", *words).agg(F.sum("n").alias("n"))


def _of(counts: DataFrame, suffix: str, *names: str) -> DataFrame:
    """``counts`` with its words, count and phrase renamed for a join."""
    words = ["first", "second"][:len(names)]
    return counts.select("lang", *[F.col(w).alias(n) for w, n in zip(words, names)], F.col("n").alias(f"n_{suffix}"), F.col("phrase").alias(f"phrase_{suffix}"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """Rank the phrases of two and three words in each language by how much their parts belong together.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and ends of lines; a phrase lies
    within a piece.  A phrase with ``a`` occurrences that is cut in two parts with ``l`` and ``r``
    occurrences scores 1,000,000 * a * a / (l * r), rounded down; the cut with the lowest score counts.
    Phrases with fewer than ``least`` occurrences, and those of which half lie in one longer phrase, are left out.

    Returns the first ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.  Equal scores are ranked by ``a``, then by the phrase.

    * A NULL ``lang`` is the language ``und``; a NULL text is empty.
    * Repeated rows all count, whatever their ``doc_id``.
    * Other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(_counts(docs, 1, None).withColumnRenamed("word", "phrase"), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least)
    pairs = _counts(docs, 2, words.select("first")).where(F.col("n") >= least)
    pairs = stored(pairs.join(_of(words, "l", "first"), ["lang", "first"]).join(_of(words, "r", "second"), ["lang", "second"])
                   .withColumn("phrase", F.concat_ws(" ", "phrase_l", "phrase_r")), "pairs")
    triples = _counts(docs, 3, pairs.select("first", "second")).where(F.col("n") >= least)
    triples = (triples.join(_of(pairs, "head", "first", "second"), ["lang", "first", "second"])
               .join(_of(pairs, "tail", "second", "third"), ["lang", "second", "third"])
               .join(_of(words, "l", "first"), ["lang", "first"]).join(_of(words, "r", "third"), ["lang", "third"]))
    # in decimals, since the products may pass 64 bits
    score = "(cast(1000000 as decimal(7)) * cast(n as decimal(15)) * cast(n as decimal(15))) div (cast({0} as decimal(19)) * cast({1} as decimal(18)))"
    triples = stored(triples.withColumn("early", F.expr(score.format("n_l", "n_tail"))).withColumn("late", F.expr(score.format("n_head", "n_r")))
                     .withColumn("phrase", F.concat_ws(" ", "phrase_head", "phrase_r")), "triples")

    longer = triples.select("lang", "first", "second", "n").union(triples.select("lang", "second", "third", "n"))
    longer = longer.groupBy("lang", "first", "second").agg(F.max("n").alias("longer"))
    pairs = pairs.join(longer, ["lang", "first", "second"], "left").where(
        f"longer is null or cast(100 as decimal(3)) * longer < cast({FRAGMENT_PERCENT} as decimal(3)) * n")
    found = pairs.select("lang", "phrase", F.col("n").alias("a"), F.col("n_l").alias("l"), F.col("n_r").alias("r"),
                         F.expr(score.format("n_l", "n_r")).alias("score"))
    found = found.union(triples.select(
        "lang", "phrase", "n", F.expr("if(early <= late, n_l, n_head)"), F.expr("if(early <= late, n_tail, n_r)"), F.least("early", "late")))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the first of each part hold the first of all, so no task sorts a whole language
    found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``collocations`` of the documents table."""
    return collocations(read_table(spark, tables_dir, "documents"))
