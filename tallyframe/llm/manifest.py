"""A Merkle tree over a table of documents, with a proof for every row.

Each document is a leaf.  The leaves of a source form a tree, in which every ``FANOUT``
consecutive nodes have one parent, and the roots of the sources form another such tree.

The tree is never climbed down.  Leaves are numbered within their source and cut into
aligned blocks of ``FANOUT`` ** 2, which hash their own two levels.  Then the blocks swap
roots like a butterfly: in each round, ``FANOUT`` neighbours (first blocks, then groups of
``FANOUT`` blocks, and so on) meet and each of them hashes their common ancestor.  After
the last round every block holds the root and all siblings on its way to it.  A round
shuffles one row per block, so the number of rounds grows with the logarithm of the
largest source, and no task ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.components import stored
from tallyframe.tables import read_table

FANOUT = 16
BLOCK = FANOUT**2

_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of the columns, each as its length in UTF-8 bytes, a colon and its value, or - where it is NULL."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
             for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``key``, ``leaf``, ``row``) with the ``place`` of each in its tree, from 0, and the tree's ``size``.

    The rows are sorted by range, so one tree may lie in many tasks; only the counts
    per task and tree are added up in order.
    """
    ranged = stored(leaves.repartitionByRange("tree", "key", "leaf").sortWithinPartitions("tree", "key", "leaf")
                    .withColumn("seat", F.monotonically_increasing_id()), "ranged", "zstd").withColumn("task", F.shiftright("seat", 33))
    parts = ranged.groupBy("tree", "task").agg(F.min("seat").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    parts = parts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(parts, ["tree", "task"]).withColumn("place", F.col("seat") + F.col("shift")).drop("seat", "task", "shift")


def _blocks(leaves: DataFrame) -> DataFrame:
    """The leaves in blocks: ``members`` in order, their parents' hashes in ``nodes``, and the block's root in ``top``."""
    blocks = (_numbered(leaves).groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))
              .agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "leaf", "row"))).alias("members")))
    blocks = blocks.withColumn("nodes", F.expr(f"""
        transform(sequence(0, (size(members) - 1) div {FANOUT}), i -> sha2(array_join(
          transform(slice(members, cast(i * {FANOUT} + 1 as int), {FANOUT}), m -> m.leaf), ''), 256))"""))
    return stored(blocks.withColumn("top", F.expr(
        f"if(size = 1, members[0].leaf, if(size <= {FANOUT}, nodes[0], sha2(array_join(nodes, ''), 256)))")), "blocks", "zstd")


def _exchanged(blocks: DataFrame) -> DataFrame:
    """For each block the root of its tree (``top``) and the siblings between the block and that root (``path``)."""
    state = blocks.select("tree", "block", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("blocks"), "top",
                          F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"))
    most = state.agg(F.max("blocks")).first()[0] or 0
    span = 1  # blocks under one of the nodes that meet in this round
    while span < most:
        # A last node of fewer blocks than its siblings also answers for those it lacks.
        there = f"least({span}, blocks - block div {span} * {span})"
        alone = f"(block div {span} % {FANOUT} = 0 and (block div {span} + 1) * {span} >= blocks)"
        sent = state.select("*", F.expr(f"block div {span}").alias("node"), F.explode(F.expr(
            f"if({alone}, array(block % {span}), sequence(block % {span}, {span - 1}L, {there}))")).alias("lane"))
        sent = sent.withColumn("own", F.expr(f"lane = block % {span}")).withColumn("path", F.when(F.col("own"), F.col("path")))
        met = sent.groupBy("tree", F.expr(f"node div {FANOUT}").alias("parent"), "lane", "blocks").agg(
            F.array_sort(F.collect_list(F.struct("node", "block", "own", "top", "path"))).alias("met"))
        met = met.select("tree", "blocks", "met", F.transform("met", lambda m: m["top"]).alias("tops"))
        met = met.select("tree", "blocks", F.sha2(F.array_join("tops", ""), 256).alias("parent"), F.explode(F.expr("""
            filter(transform(met, (m, i) -> struct(m.own, m.block, m.top, m.path, struct(
              array_join(slice(tops, 1, i), '') as before, array_join(slice(tops, i + 2, size(tops)), '') as after) as step)), m -> m.own)""")).alias("m"))
        risen = F.col("blocks") > span
        state = stored(met.select("tree", "m.block", "blocks", F.when(risen, F.col("parent")).otherwise(F.col("m.top")).alias("top"),
                                  F.when(risen, F.concat("m.path", F.array("m.step"))).otherwise(F.col("m.path")).alias("path")), "exchange", "zstd")
        span *= FANOUT
    return state.select("tree", "block", "top", "path")


def _rows(blocks: DataFrame, upper: DataFrame) -> DataFrame:
    """One row per leaf: ``row``, ``leaf``, the path through its block and on to the root, and what else ``upper`` has."""
    step = """struct(array_join({0}, '') as before, array_join({1}, '') as after)"""
    leaves = "transform(slice(members, cast({0} as int), cast({1} as int)), x -> x.leaf)"
    inner = step.format(leaves.format(f"i - i % {FANOUT} + 1", f"i % {FANOUT}"), leaves.format("i + 2", f"{FANOUT - 1} - i % {FANOUT}"))
    outer = step.format(f"slice(nodes, 1, cast(i div {FANOUT} as int))", f"slice(nodes, cast(i div {FANOUT} + 2 as int), {FANOUT})")
    every = F.expr(f"""transform(members, (m, i) -> struct(m.row, m.leaf, concat(
        if(size > 1, array({inner}), array()), if(size > {FANOUT}, array({outer}), array())) as path))""")
    joined = blocks.join(upper.withColumnRenamed("path", "upper").withColumnRenamed("top", "tree_root"), ["tree", "block"])
    rest = [c for c in upper.columns if c not in ("tree", "block", "path", "top")]
    return joined.select("upper", "tree_root", *rest, F.explode(every).alias("m")).select(
        "m.row", "m.leaf", F.concat("m.path", "upper").alias("path"), "tree_root", *rest)


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` and prove every one of them.

    ``leaves`` has ``source``, ``doc_id`` (which orders the leaves of a source) and ``leaf`` (a
    hash in lower-case hex).  All its columns are returned, with ``subroot`` (of the source), ``root`` and
    ``path``: for each level the hashes ``before`` and ``after`` the node among its siblings.

    * A NULL source is a source of its own, before all others; a NULL ``doc_id`` comes first.
    * Rows with equal ids are ordered by their leaf.
    * An empty table gives an empty result.
    """
    # the prefix keeps a NULL source apart from an empty one, and before it
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").alias("key"), "leaf",
                         F.struct(*leaves.columns).alias("row"))
    blocks = _blocks(rows)
    upper = _exchanged(blocks)
    roots = _blocks(upper.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("leaf"), F.lit(0).alias("row"))
                    .withColumn("row", F.struct("key")))
    top = _rows(roots, _exchanged(roots)).select(F.col("row.key").alias("tree"), F.col("path").alias("top_path"), F.col("tree_root").alias("root"))
    upper = upper.join(top, "tree").withColumn("path", F.concat("path", "top_path")).drop("top_path")
    return _rows(blocks, upper).select("row.*", F.col("tree_root").alias("subroot"), "root", "path")


def proof_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf's level up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))


def document_leaf(text: Column) -> Column:
    """The leaf of a document, with ``text`` in place of its text."""
    return leaf_hash(*[text if name == "text" else F.col(name) for name in _COLUMNS])


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every row of the documents table, and show that changed rows are found out.

    A fifth of the documents (by checksum of their id) is checked with a text whose capital
    letters A-Z were turned into small ones; ``verified`` is false where that changed the text.
    """
    docs = read_table(spark, tables_dir, "documents")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, document_leaf(small))
    leaves = docs.select("doc_id", "source", document_leaf(F.col("text")).alias("leaf"), changed.alias("changed"))
    proofs = merkle_proofs(stored(leaves, "leaves", "zstd"))
    checked = proofs.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"),
                            folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
