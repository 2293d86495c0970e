"""Linked vectors against all pairs.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from tallyframe.llm import embedding_dedup

SCHEMA = "vec_id bigint, embedding array<float>, label int, seat int, cell string, component int"


def expected(rows):
    """vec_id, n_links, component_id and kept of every row, from all pairs."""
    units = {}
    for k, (i, v) in enumerate(rows):
        if i is not None and v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v) and any(v):
            v = np.array(v, np.float32).astype(float)
            units[k] = v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max())
    keys = list(units)
    matrix = np.array([units[k] for k in keys])
    near = matrix @ matrix.T >= 0.95
    np.fill_diagonal(near, False)
    links = dict(zip(keys, near.sum(axis=1)))
    names = {i: i for i, _ in rows}
    for a, b in zip(*np.nonzero(near)):
        x, y = names[rows[keys[a]][0]], names[rows[keys[b]][0]]
        if x != y:
            names = {i: min(x, y) if n in (x, y) else n for i, n in names.items()}
    return sorted(((i, int(links.get(k, 0)), names[i], names[i] == i) for k, (i, _) in enumerate(rows)), key=str)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    vectors = [random.normal(size=32) for _ in range(700)]
    for size, noise in ((400, 0.05), (120, 0.04), (30, 0.03), (2, 0.01)):  # crowds around one vector, with loose members
        base = random.normal(size=32)
        vectors += [base + random.normal(size=32) * noise * random.choice([1, 1, 1, 3, 6]) for _ in range(size)]
    chain = random.normal(size=32)
    for _ in range(40):  # neighbours are similar, ends are not
        chain = chain + random.normal(size=32) * 0.2
        vectors.append(chain)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(5000 + k, [x * 2.0 ** 60 for x in rows[5][1]]) for k in range(3)] + [(2, rows[2][1]), (2, rows[2][1]), (3, rows[9][1])]
    return rows + [(6000, None), (6001, []), (6002, [0.0] * 32), (6003, [math.nan] * 32), (6004, [None] + [1.0] * 31), (None, rows[5][1]),
                   (6005, [math.inf] + [0.0] * 31)]


@pytest.mark.parametrize("block", [4096, 64])
def test_links_of_all_vectors(spark, monkeypatch, rows, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    df = spark.createDataFrame([(i, v, 1, 2, "c", 3) for i, v in rows], SCHEMA).repartition(4)
    got = sorted((tuple(r) for r in embedding_dedup.near_duplicate_vectors(df).collect()), key=str)
    want = expected(rows)
    assert len(got) == len(want)
    # pairs across the border of two cells may be missed; those that are found are right
    missed = sum(w[1] for w in want) - sum(g[1] for g in got)
    assert 0 <= missed <= 0.001 * sum(w[1] for w in want)
    assert sum(g != w for g, w in zip(got, want)) <= 2 * missed


def test_cells_find_pairs_at_the_bound():
    random = np.random.default_rng(4)
    sample = random.normal(size=(4000, 64))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    side = random.normal(size=sample.shape)
    side -= (side * sample).sum(axis=1)[:, None] * sample
    side /= np.linalg.norm(side, axis=1)[:, None]
    other = 0.951 * sample + math.sqrt(1 - 0.951 ** 2) * side  # one partner each, just above the bound
    model = embedding_dedup.fit_cells(sample, 40)
    where = []
    for vectors in (sample, other):
        home, guest, cell = embedding_dedup.places(model, vectors)
        seen = [{h} for h in home]
        for i, c in zip(guest, cell):
            seen[i].add(c)
        where.append((home, seen))
    met = [a in t or b in s for a, b, s, t in zip(where[0][0], where[1][0], where[0][1], where[1][1])]
    assert np.mean(met) >= 0.97


@pytest.mark.parametrize("rows_", [[], [(1, None)], [(1, [0.0, 1.0])]])
def test_tables_with_nothing_to_compare(spark, rows_):
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame([(i, v, 1, 2, "c", 3) for i, v in rows_], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(i, 0, i, True) for i, _ in rows_]
