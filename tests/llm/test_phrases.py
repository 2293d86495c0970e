"""Ranked phrases against plain counting.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import phrases

SCHEMA = "doc_id bigint, lang string, text string, n int, word string, first int, phrase int"


def expected(rows, least, top):
    counts, total = {}, Counter()
    for lang, text in rows:
        seen = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                seen.update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in frequent.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéñ", k=pick.randint(1, 4))) for _ in range(60)]
    fixed = ["New York City", "as well as", "the  the the", "x\ty"]
    texts = [" ".join(pick.choice(fixed) if pick.random() < 0.1 else pick.choice(vocabulary) + pick.choice(["", "", "", ",", "\n", " ."])
                      for _ in range(pick.randint(0, 80))) for _ in range(300)]
    rows = [(pick.choice(["en", "de", None]), t) for t in texts]
    return rows + [("en", None), ("en", ""), ("fr", " \t.\n"), ("en", "new york city " * 20_000), ("xx", "a b")]


@pytest.mark.parametrize("entries", [1 << 20, 200])
def test_phrases_of_each_language(spark, monkeypatch, rows, entries):
    monkeypatch.setattr(phrases, "ENTRIES", entries)
    df = spark.createDataFrame([(i % 9 or None, lang, text, 1, "w", 2, 3) for i, (lang, text) in enumerate(rows)], SCHEMA).repartition(3)
    got = phrases.collocations(df, least=5, top=300)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 5, 300)


def test_full_containers_are_split(monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER", 4)
    random_ = np.random.default_rng(1)
    words = random_.choice([1, 1, 1, 2, 9], (3, 5000)).astype(np.int64) * random_.integers(1, 9, (3, 5000))
    keys = words[0] << 40 | words[1] << 20 | words[2]
    trie = phrases.Trie()
    for part in np.array_split(keys, 7):
        trie.add(part)
    assert len(trie.containers) > 50 and all(len(c) <= 4 for c in trie.containers) and trie.size == len(set(keys.tolist()))
    runs = list(trie.spill(trie.size // 2)) + list(trie.spill(0))
    assert trie.size == 0 and all((np.diff(p) > 0).all() for p, _ in runs)
    assert {int(p): int(n) for run in runs for p, n in zip(*run)} == Counter(keys.tolist())


def test_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
