"""The Merkle tree against a plain one.  All documents are made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes, paths):
    """The root over ``nodes``; ``paths[i]`` gains the siblings of node i's ancestors."""
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, over = [], []
        for a in range(0, len(nodes), 16):
            run = nodes[a:a + 16]
            for k in range(len(run)):
                for i in under[a + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(h(*run))
            over.append(sum(under[a:a + 16], []))
        nodes, under = above, over
    return nodes[0]


def expected(rows):
    """doc_id, leaf, subroot, root, proof, folded root and whether it is the root, for each row."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots, paths = [], {}
    for s in order:
        trees[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        paths[s] = [[] for _ in trees[s]]
        subroots.append(climb([leaf(r) for r in trees[s]], paths[s]))
    tops = [[] for _ in order]
    root = climb(list(subroots), tops)
    out = []
    for s, subroot, top in zip(order, subroots, tops):
        for row, path in zip(trees[s], paths[s]):
            node = leaf(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                node = leaf((*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])))
            for before, after in path + top:
                node = h(before, node, after)
            out.append((row[0], leaf(row), subroot, root, h(*[b + a for b, a in path + top]), node, node == root))
    return sorted(out, key=str)


@pytest.fixture()
def rows():
    sources = [None, "", "a", "b", "é", "Z"] + [f"s{i}" for i in range(14)]
    sizes = [3, 1, 16, 17, 257, 4099] + [1 + 20 * (i % 3) for i in range(14)]
    rows, i = [], 0
    for source, size in zip(sources, sizes):
        for _ in range(size):
            rows.append((i, source, "en" if i % 3 else None, i % 7, f"Text {i} ü"))
            i += 1
    return rows + [(None, "a", None, None, None), (5, "a", "en", 1, ""), (5, "a", "en", 1, ""), (7, "b", "en", 1, "X" * 100_000)]


@pytest.mark.parametrize("cut", [None, 1, 0])
def test_every_document_is_proved(spark, tmp_path, rows, cut):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf int, tree int, path int"
    rows = rows[:cut]
    spark.createDataFrame([(*r, 1, 2, 3) for r in rows], schema).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.verified_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == (expected(rows) if rows else [])


def test_a_large_last_group_answers_for_missing_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "FANOUT", 2)
    monkeypatch.setattr(manifest, "BLOCK", 4)
    for size in (4, 5, 13, 29, 33):
        leaves = spark.range(size).select(F.lit("s").alias("source"), F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
        nodes = [h(str(i)) for i in range(size)]
        while len(nodes) > 1:
            nodes = [h(*nodes[a:a + 2]) for a in range(0, len(nodes), 2)]
        got = manifest.merkle_proofs(leaves).select("doc_id", "root", manifest.folded(F.col("leaf"), F.col("path")).alias("folded")).collect()
        assert len(got) == size and {(r.root, r.folded) for r in got} == {(nodes[0], nodes[0])}
