"""Near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

A document is its set of distinct shingles of some words each (lower-cased A-Z).  Two
documents are linked when 100 * |intersection| >= 80 * |union|, and linked
documents form groups.

1. One pass over the texts takes ``BANDS`` x ``ROWS`` MinHash samples of each set.
   Bands of samples are search keys: two sets at similarity 0.8 share no band
   with a probability of 3e-6.  The samples are also folded into an odd sketch, a
   bitmap that holds the parity of the samples per bit.  The population count of
   the XOR of two sketches estimates how many samples differ.
2. Documents with equal sets are one class from here on.
3. Pairs of adjacent bands are narrow keys.  Each class is compared with the
   smallest class under each of its narrow keys, which joins nearly all of a
   large group with a number of comparisons that grows with its size only.
4. Under the bands whose classes are still in several groups, all pairs from
   different groups are tested inside the tasks: first by band and sketch, then on
   the full sets.  Only confirmed links leave a task.  Large bands are cut in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import wordhash
from tallyframe.llm.components import connected_components, stored
from tallyframe.tables import read_table

#: Words per shingle.
SHINGLE = 5
ROWS, BANDS = 5, 32
SKETCH_BITS = 512
#: Sketches that differ in more bits than this are of sets with a similarity below 0.8.  At 0.8, 32 of the
#: 160 samples are expected to differ, which makes 57 bits; 76 of them (nearly nine standard deviations) make 115.
#: Unrelated sets differ in about 180 bits.
MOST_BITS = 115
#: Classes of one band that are compared inside one task.
BLOCK = 1000

_SAMPLES = ROWS * BANDS
_FACTORS = (wordhash.keys(_SAMPLES, 1) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = (wordhash.keys(_SAMPLES, 2) >> np.uint64(32)).astype(np.uint32)
_SEATS = wordhash.keys(_SAMPLES, 3)

SIGNATURE = ("doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
             "sketch array<bigint>, bands array<bigint>, narrow array<bigint>")


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words than a shingle is one itself."""
    words, texts = wordhash.hash_words(data, offsets, lower=True)
    runs = [words]  # the runs of 1, 2, ... words, by first word
    for n in range(1, shingle):
        runs.append(wordhash.join_hashes(runs[-1][:-1], words[n:]) if len(words) > n else words[:0])
    return [np.unique(runs[min(b - a, shingle) - 1][a:max(b - shingle, a) + 1]) if b > a else words[:0]
            for a, b in zip(texts[:-1], texts[1:])]


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int = SHINGLE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in wordhash.blocks(batch["text"]):
            sets = shingle_sets(data, offsets, shingle)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            samples = np.zeros((_SAMPLES, len(sets)), np.uint32)
            digests = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                values = np.concatenate(sets)
                heads = (np.cumsum(sizes) - sizes)[full]
                high = (values >> np.uint64(32)).astype(np.uint32)
                for k in range(_SAMPLES):
                    samples[k, full] = np.minimum.reduceat(high * _FACTORS[k] + _TERMS[k], heads)
                digests[0, full] = np.add.reduceat(values, heads)
                digests[1, full] = np.add.reduceat(wordhash.mix(values), heads)
            wide = samples.astype(np.uint64)
            seats = (wordhash.mix(wide + _SEATS[:, None]) % np.uint64(SKETCH_BITS)).T
            odd = np.zeros((len(sets), SKETCH_BITS), np.uint8)
            np.bitwise_xor.at(odd, (np.arange(len(sets))[:, None], seats.astype(np.int64)), 1)
            sketch = np.packbits(odd, axis=1).view(np.int64)
            bands = np.stack([wordhash.join_hashes(np.full(len(sets), b, np.uint64), *wide[b * ROWS:(b + 1) * ROWS])
                              for b in range(BANDS)])
            narrow = np.stack([wordhash.join_hashes(bands[b], bands[b + 1]) for b in range(0, BANDS, 2)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, end - row).cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                 _lists(sketch), _lists(bands.T), _lists(narrow.T)],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands", "narrow"])


def differing_bits(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bits of two sketches differ, row by row."""
    # as unsigned values: of a signed one, numpy counts the bits of its absolute value
    return np.bitwise_count((one ^ other).view(np.uint64)).sum(axis=-1)


def _lists(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as an Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).reshape(-1).view(np.int64)))


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted sets of distinct values meet the bound of 0.8."""
    small, large = sorted((len(one), len(other)))
    if not small or 100 * small < 80 * large:
        return False
    both = np.concatenate((one, other))
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= 80 * (small + large - common)


def _confirmed(batches: Iterator[pa.RecordBatch], shingle: int = SHINGLE) -> Iterator[pa.RecordBatch]:
    """The pairs of texts whose full sets are similar."""
    for batch in batches:
        keep = []
        for (row, end, *one), other in _paired(batch):
            ones, others = shingle_sets(*one, shingle), shingle_sets(*other, shingle)
            keep += [row + i for i in range(end - row) if similar(ones[i], others[i])]
        yield pa.RecordBatch.from_arrays([batch["a"].take(pa.array(keep, pa.int64())), batch["b"].take(pa.array(keep, pa.int64()))], ["a", "b"])


def _paired(batch: pa.RecordBatch):
    for block in wordhash.blocks(batch["text_a"]):
        yield block, wordhash.utf8(batch["text_b"].slice(block[0], block[1] - block[0]))


def _links_of_band(table: pa.Table, shingle: int = SHINGLE) -> pa.Table:
    """Confirmed links between the groups that meet under one band key (or in two of its blocks).

    A pair is tested under its first common band only, and not at all once links
    found here connect its groups.
    """
    key = table["key"][0].as_py()
    crossing = table["low"][0].as_py() != table["high"][0].as_py()
    block, ids, group = (table[c].to_numpy() for c in ("block", "id", "component"))
    group = group.copy()
    bands = np.stack(table["bands"].to_numpy())
    sketches = np.stack(table["sketch"].to_numpy())
    sizes = table["n_shingles"].to_numpy()
    here = int(np.flatnonzero((bands[0] == key))[0])
    sets: dict[int, np.ndarray] = {}

    def members(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingle_sets(*wordhash.utf8(table["text"].slice(i, 1)), shingle)[0]
        return sets[i]

    found = []
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        rest = rest[group[rest] != group[i]]
        if crossing:
            rest = rest[block[rest] != block[i]]
        rest = rest[100 * np.minimum(sizes[rest], sizes[i]) >= 80 * np.maximum(sizes[rest], sizes[i])]
        rest = rest[~(bands[rest, :here] == bands[i, :here]).any(axis=1)]
        if len(rest):
            bits = differing_bits(sketches[rest], sketches[i])
            nearest = np.argsort(bits, kind="stable")
            for j in rest[nearest[bits[nearest] <= MOST_BITS]]:
                if group[j] != group[i] and similar(members(i), members(j)):
                    found.append((int(group[i]), int(group[j])))
                    group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Group the documents that are linked, directly or through others, by near-equal texts.

    Texts are compared as sets of runs of ``shingle`` words; shorter runs forgive more changed words.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept`` (whether it
    is this document).

    * A NULL or blank text has no shingles and is linked with nothing.
    * Rows repeated under one ``doc_id`` are one document with several texts, and
      the links of each of them count.  A NULL ``doc_id`` is linked with nothing.
    * Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signatures = stored(texts.mapInArrow(lambda batches: _signatures(batches, shingle), SIGNATURE), "signatures")
    some = signatures.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    first = some.join(classes.select("id").distinct(), some.doc_id == classes.id, "left_semi")

    narrow = first.select("doc_id", F.explode("narrow").alias("key"))
    centres = narrow.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("top > b")
    near = narrow.join(centres, "key").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()
    sketches = first.select("doc_id", "sketch")
    near = (near.join(sketches.toDF("a", "one"), "a").join(sketches.toDF("b", "other"), "b")
            .where(f"aggregate(zip_with(one, other, (x, y) -> bit_count(x ^ y)), 0, (n, bits) -> n + bits) <= {MOST_BITS}").select("a", "b"))

    wide = first.select("doc_id", F.explode("bands").alias("key"))
    shared = wide.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("top")).where("top > low")
    crowded = stored(wide.join(shared.select("key"), "key"), "bands").select(F.col("doc_id").alias("id"), "key")
    near_texts = stored(texts.join(crowded.select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi"), "texts")

    pairs = (near.join(near_texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(near_texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    links = stored(pairs.mapInArrow(lambda batches: _confirmed(batches, shingle), "a bigint, b bigint"), "near")
    links = links.union(_links_between_groups(crowded, connected_components(links), first, near_texts, shingle))

    same = some.join(classes, ["set_a", "set_b"]).select("doc_id", "id").where("doc_id > id")
    groups = connected_components(links)
    member = same.join(groups, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component"))
    member = (member.union(groups.select("id", "component")).groupBy("doc_id")
              .agg(F.min("component").alias("component")))
    return (signatures.select("doc_id", "n_shingles").join(member, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _links_between_groups(crowded: DataFrame, groups: DataFrame, first: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """Links under bands whose documents are not in one group yet."""
    labelled = crowded.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    open_keys = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("top"), F.count("*").alias("n"))
    open_keys = open_keys.where("low < top").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = (labelled.join(open_keys, "key")
            .withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))
    rows = (rows.join(first.select(F.col("doc_id").alias("id"), "n_shingles", "sketch", "bands"), "id")
            .join(texts.select(F.col("doc_id").alias("id"), "text"), "id"))

    def links(table: pa.Table) -> pa.Table:
        return _links_of_band(table, shingle)

    return stored(rows.groupBy("key", "low", "high").applyInArrow(links, "a bigint, b bigint"), "between")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One document of each group, with its own columns."""
    groups = near_duplicate_groups(docs, shingle)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``near_duplicate_groups`` of the documents table, by pairs of words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=2)
