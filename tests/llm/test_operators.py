"""Operators on training text: brute-force comparisons, and rows with NULLs, blanks and repeats.

All texts here are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import (decontamination, exact_dedup, language_id, language_model, near_dedup, packing,
                            passages, quality, toxicity)
from tallyframe.llm.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"
# columns whose names the operators use themselves
SCHEMA = "doc_id bigint, text string, id int, key string, words string, component bigint, chunk int, label int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Prose with copies, near copies, shared passages, and odd rows."""
    pick = random.Random(1)
    vocabulary = ["".join(pick.choices("abcdeiost", k=pick.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage = prose(70)
    texts = {i: prose(pick.randint(5, 160)) for i in range(40)}
    for i in range(40, 60):  # a few words changed
        words = texts[i - 40].split()
        for _ in range(len(words) // 25):
            words[pick.randrange(len(words))] = "CHANGED"
        texts[i] = " ".join(words)
    texts |= {i: f"{prose(9)} {passage}\n{prose(12)}" for i in range(60, 66)}
    texts |= {66: texts[3], 67: texts[3], 68: None, 69: "", 70: " \t\n", 71: "one", 72: "ONE", 73: "  \x0b 　x",
              74: "word " * 3000, 75: "a  b\n\nc <|endoftext|> d"}
    return [(i, t) for i, t in texts.items()]


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "k", "w", 5, 0, 1) for i, t in rows], SCHEMA).repartition(3)


def result(df):
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def test_exact_copies(spark, rows):
    got = result(exact_dedup.duplicate_groups(table(spark, rows)))
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    for i, text in rows:
        same = groups[text or ""]
        assert got[i] == {"doc_id": i, "keep_id": max(same), "group_size": len(same), "kept": i == max(same),
                          "text_sha256": hashlib.sha256((text or "").encode()).hexdigest()}


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_copies(spark, rows, shingle):
    options = {} if shingle == 5 else {"shingle": shingle}  # five words are the default
    got = result(near_dedup.near_duplicate_groups(table(spark, rows), **options))
    sets = {}
    for i, text in rows:
        words = re.findall(WORD, lower(text))
        sets[i] = {tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == \
        {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_large_loose_group_is_compared_in_blocks():
    base = [f"w{k}" for k in range(200)]
    texts = [" ".join(base[:k] + ["x"] + base[k + 1:]) for k in range(0, 40, 4)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(10)), "text": texts})
    signed = next(near_dedup._signatures(iter([batch])))
    bands = np.stack(signed["bands"].to_numpy(zero_copy_only=False))
    key = collections.Counter(bands[:, 0].tolist()).most_common(1)[0][0]
    inside = np.flatnonzero(bands[:, 0] == key)
    part = pa.Table.from_batches([signed]).take(pa.array(inside))
    n = len(inside)
    found = near_dedup._links_of_band(pa.table({
        "key": [key] * n, "low": [0] * n, "high": [0] * n, "block": [0] * n, "id": inside, "component": inside,
        "bands": part["bands"], "sketch": part["sketch"], "n_shingles": part["n_shingles"], "text": [texts[i] for i in inside]}))
    assert len(found) == n - 1  # no more links than it takes to join them


def test_sketches_of_pairs_near_the_bound():
    pick = np.random.default_rng(6)
    texts = []
    for _ in range(3000):  # pairs that share between 0.8 and 0.85 of their words
        words = [f"w{k}" for k in pick.choice(1_000_000, 200, replace=False)]
        swapped = int(pick.integers(17, 23))
        texts += [" ".join(words), " ".join(words[:-swapped] + [f"v{k}" for k in range(swapped)])]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    sketches = np.concatenate([np.stack(b["sketch"].to_numpy(zero_copy_only=False)) for b in near_dedup._signatures(iter([batch]), 1)])
    assert near_dedup.differing_bits(sketches[::2], sketches[1::2]).max() <= near_dedup.MOST_BITS
    assert (near_dedup.differing_bits(sketches[:-2:2], sketches[2::2]) > near_dedup.MOST_BITS).mean() > 0.99


def test_one_document_per_text(spark):
    docs = [(None, "only here"), (1, "a"), (2, "a"), (2, "a"), (None, "a"), (3, None), (4, ""), (5, "b"), (5, "c"), (5, "c" * 3_000_000)]
    got = exact_dedup.drop_duplicates(table(spark, docs))
    assert got.columns == table(spark, []).columns
    assert sorted(((r.doc_id, r.text, r.words) for r in got.collect()), key=str) == sorted(
        [(None, "only here", "w"), (2, "a", "w"), (4, "", "w"), (5, "b", "w"), (5, "c", "w"), (5, "c" * 3_000_000, "w")], key=str)


def test_repeated_passages(spark, rows):
    got = result(passages.remove_repeated_passages(table(spark, rows)))
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(WORD, text or "")
        runs = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        covered = set()
        for k, run in enumerate(runs):
            if first.get(run, i) < i:
                covered.update(range(k, k + 50))
        for run in runs:
            first.setdefault(run, i)
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        assert got[i] == {"doc_id": i, "n_words": len(words), "n_removed": len(covered), "text": kept}


@pytest.mark.parametrize("order", [2, 3])
def test_language_model(spark, rows, order):
    held = {i for i, _ in rows if i % 4 == 0}
    got = result(language_model.score_documents(table(spark, rows), F.col("doc_id") % 4 != 0, order=order))
    tokens = {i: re.findall(WORD, lower(t)) + ["\n"] for i, t in rows}
    counts = collections.Counter(tuple(w[k:k + n]) for i, w in tokens.items() if i not in held
                                 for n in range(1, order + 1) for k in range(len(w) - n + 1))
    total = sum(len(w) for i, w in tokens.items() if i not in held)
    types = sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (types + 1))
        return (counts[gram] + language_model.PRIOR * chance(gram[1:])) / (counts[gram[:-1]] + language_model.PRIOR)

    for i, w in tokens.items():
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(counts[(x,)] > 0 for x in w), total)
        assert r["base_score"] == pytest.approx(sum(math.log10(chance((x,))) for x in w))
        assert r["score"] == pytest.approx(sum(math.log10(chance(tuple(w[max(0, k - order + 1):k + 1]))) for k in range(len(w))))


def test_packing_round_trip(spark, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(table(spark, rows), window=64).toPandas().sort_values(["doc_id", "start"])
    for i, text in rows:
        ids = b"".join(pieces[pieces.doc_id == i].ids.map(bytes))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    pieces = pieces.sort_values(["sequence_id", "offset"])
    sequences = pieces.groupby("sequence_id")
    assert (sequences.length.cumsum() - pieces.length == pieces.offset).all()
    assert (sequences.length.sum() < 64).sum() <= 1 and sequences.length.sum().max() == 64


def test_benchmark_leaks(spark):
    item = "A train leaves Boston at 9 and travels 120 km in 2 hours so how fast does it go on average today"
    other = item.replace("Boston", "Denver").replace("120", "300").replace("2 hours", "5 minutes").replace("9", "7")
    mixed = "If 5 pens cost 5 coins then 5 more pens and 5 more coins make how many pens and coins"
    docs = [(1, f"Some text before, {item} and after."), (2, f"Well. {other}, they said."), (3, "Nothing of the kind is in this text at all."),
            (4, None), (5, ""), (6, mixed.replace("5 pens", "7 pens").replace("5 coins", "8 coins")), (7, mixed.replace("5", "6"))]
    benchmark = spark.createDataFrame([(1, item, "x"), (2, "...", "x"), (3, None, "x"), (4, mixed, "x")], "item_id bigint, text string, doc_id string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, docs), benchmark).collect()}
    assert got == {(1, 1), (2, 1), (7, 4)}  # in document 6 one number stands for two
    assert decontamination.drop_contaminated(table(spark, docs), benchmark).count() == 4


def test_leaks_with_other_names_letter_case_or_few_words(spark):
    anna = "Anna has 5 apples and buys 7 more at the market. Anna gives 3 of them to a friend. How many apples does she have now?"
    train = "A train leaves Boston at 9 and travels 120 km in 2 hours so how fast does it go on average today"
    benchmark = spark.createDataFrame([(1, anna), (2, train), (3, "What is the capital of France?"), (4, "Define photosynthesis briefly"),
                                       (4, "Define photosynthesis briefly")], "item_id bigint, text string")
    docs = [(1, anna.replace("Anna", "Maria")), (2, train.lower()), (3, "He then asked, What is the capital of France? Nobody knew."),
            (4, "Please define photosynthesis briefly."), (5, "Paris is the capital of France, and Rome is not."), (6, "We define it briefly: photosynthesis."),
            (7, "x " * 200_000 + train.upper() + " y" * 200_000), (None, anna), (8, "nothing"), (8, anna)]
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, docs), benchmark).collect()}
    assert got == {(1, 1), (2, 2), (3, 3), (4, 4), (7, 2), (8, 1)}


def test_classifiers_learn_and_take_any_text(spark):
    pick = random.Random(2)
    plain = lambda: " ".join(pick.choices(["river", "stone", "green", "walks", "under", "light", "paper", "seven"], k=60))
    docs, labels = [], []
    for i in range(160):
        bad = i % 2
        words = plain().split()
        if bad:
            words[pick.randrange(60)] = pick.choice(["grubfoot", "grubface", "grubby"])
        docs.append((i, " ".join(words)))
        labels.append((i, bad))
    odd = [(900, None), (901, ""), (902, "\n"), (903, "x" * 5000), (903, "x" * 5000)]
    known = spark.createDataFrame([x for x in labels if x[0] < 120] + [(None, 1), (5, None)], "doc_id bigint, label int")
    df = table(spark, docs + odd)
    scored = toxicity.apply(df, toxicity.fit(df, known)).collect()
    assert len(scored) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in scored if 120 <= r.doc_id < 160]) >= 0.9
    lines = table(spark, [(i, "word " * 50 if y else t) for (i, t), (_, y) in zip(docs, labels)] + odd)
    scored = quality.score_quality(lines, known).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in scored if 120 <= r.doc_id < 160]) >= 0.9


def test_toxicity_of_a_text_is_that_of_its_worst_window():
    texts = pa.chunked_array([["a b c", "", None, " ".join(f"w{k % 97}" for k in range(400)), "x " * 49]])
    pick = np.random.default_rng(1)
    network = toxicity.Network()
    model = {"weights": network.weights, "vectors": pick.normal(0, 1, (toxicity.BUCKETS, toxicity.VECTOR)).astype(np.float32)}
    weights = {k: v.astype(float) for k, v in network.weights.items()}
    size = toxicity.HIDDEN

    def read(vectors):
        """One window, word by word."""
        states = np.zeros((len(vectors), 2 * size))
        for d, order in enumerate((range(len(vectors)), range(len(vectors) - 1, -1, -1))):
            h = np.zeros(size)
            for t in order:
                x, fed = vectors[t] @ weights["in"][d] + weights["bias"][d], h @ weights["state"][d]
                update, reset = (1 / (1 + np.exp(-(x[k:k + size] + fed[k:k + size]))) for k in (0, size))
                h = h + update * (np.tanh(x[2 * size:] + reset * fed[2 * size:]) - h)
                states[t, d * size:(d + 1) * size] = h
        look = np.exp(states @ weights["look"])
        return (look / max(look.sum(), 1e-9)) @ states @ weights["out"] + weights["level"][0]

    for text, got in zip(texts.to_pylist(), toxicity.score(model, texts)):
        words = (text or "").split()
        vectors = []
        for w in words:
            one = toxicity.Words(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]), toxicity.BUCKETS)
            vectors.append(model["vectors"][one.features].astype(float).mean(axis=0))
        starts = range(0, max(1, len(words) - toxicity.WINDOW + toxicity.STRIDE), toxicity.STRIDE)
        worst = max(read(np.array(vectors[a:a + toxicity.WINDOW]).reshape(-1, toxicity.VECTOR)) for a in starts)
        assert got == pytest.approx(1 / (1 + np.exp(-worst)), abs=1e-4)


def test_languages(spark):
    english, german = "the house and the garden with water", "das haus und der garten mit wasser"
    docs = table(spark, [(1, english), (2, german), (3, "the water"), (4, "und der garten"), (5, None), (6, "12 34 !"), (7, "")])
    known = spark.createDataFrame([(1, "en"), (2, "de"), (3, None)], "doc_id bigint, label string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, known).collect()}
    assert got == {1: "en", 2: "de", 3: "en", 4: "de", 5: "und", 6: "und", 7: "und"}


def test_more_languages_than_bits_of_a_mask():
    pick = random.Random(3)
    texts = [" ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)) for _ in range(150)]
    names = [f"l{k:03}" for k in range(150)]
    filters = language_id.fill_filters(pa.chunked_array([texts]), names)
    assert language_id.identify(filters, pa.array([t[:80] for t in texts]))[0] == names


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (300, 300), (None, 4)], "a bigint, b bigint")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(101)} | {200: 200, 201: 200}
