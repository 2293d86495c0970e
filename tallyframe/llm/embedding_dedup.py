"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one vector kept per group.

Cells are fitted on a sample and every vector belongs to the cell with the nearest centre.
Similar vectors can lie on both sides of a border, so a vector close to the border of a
cell with a lower number is a guest there.  A pair at the least similarity has a distance of
r = sqrt(2 - 2 * LEAST); its part across a border is about r / sqrt(dimensions), and guests
come from ``SPREAD`` times as far.

A crowd of copies would fill its cell with pairs.  So the densest places of the sample become
cores: all vectors within half the largest angle of a core's centre are linked with each
other by the triangle inequality, and are only counted.  Products are formed between them and
the vectors around the core, and within ordinary cells, in blocks inside the tasks.
Tasks return a count for each vector and the links that join its groups, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components, stored
from tallyframe.tables import read_table

#: Least cosine of two linked vectors.
LEAST = 0.95
SPREAD = 2.0
#: Vectors of one side of a product; larger cells are cut in blocks.
BLOCK = 4096
#: Sampled vectors per cell, and those at most that are searched for cores.
PER_CELL, DENSE_SAMPLE = 64, 2048
#: Least share of the searched sample that makes a core.
CORE_SHARE = 0.01



def unit_vectors(column: pa.Array | pa.ChunkedArray, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision and length 1, and the rows they come from.

    Left out are vectors that are NULL or zero, hold a NULL or a value that is not finite, or have another
    dimension than ``width`` (by default that of most vectors).
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False).astype(float)).astype(int)
    if not sizes.any():
        return np.zeros((0, 1)), np.zeros(0, int)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = width or np.bincount(sizes[sizes > 0]).argmax()
    rows = np.flatnonzero(sizes == width)
    values = flat[(np.cumsum(sizes) - sizes)[rows][:, None] + np.arange(width)]
    rows, values = rows[np.isfinite(values).all(axis=1)], values[np.isfinite(values).all(axis=1)]
    # scaled first, so that neither tiny nor huge values are lost in their squares
    top = np.abs(values).max(axis=1, initial=0)
    rows, values = rows[top > 0], values[top > 0] / top[top > 0][:, None]
    return values / np.linalg.norm(values, axis=1)[:, None], rows


def fit_cells(sample: np.ndarray, cells: int, steps: int = 10) -> dict[str, np.ndarray]:
    """Centres of the cores and of ``cells`` ordinary cells, from unit vectors in random order."""
    dense = sample[:DENSE_SAMPLE]
    near = dense @ dense.T >= LEAST
    open_, cores = np.ones(len(dense), bool), []
    while open_.any():
        crowd = (near & open_).sum(axis=1)
        if crowd.max() < max(8, CORE_SHARE * len(dense)):
            break
        members = near[crowd.argmax()] & open_
        centre = dense[members].sum(axis=0)
        cores.append(centre / np.linalg.norm(centre))
        open_ &= ~(members | (dense @ cores[-1] >= math.sqrt((1 + LEAST) / 2)))
    cores = np.array(cores).reshape(-1, sample.shape[1])
    loose = sample[(sample @ cores.T).max(axis=1, initial=-1) < math.sqrt((1 + LEAST) / 2)]
    centres = loose[:cells] if len(loose) else sample[:1]
    for _ in range(steps if len(loose) else 0):
        sums = np.zeros_like(centres)
        np.add.at(sums, (loose @ centres.T).argmax(axis=1), loose)
        length = np.linalg.norm(sums, axis=1)[:, None]
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return {"cores": cores, "centres": centres}


def places(model: dict[str, np.ndarray], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The home cell of each vector, and the rows and cells of guests.  Cores have the lowest numbers."""
    cores, centres = model["cores"], model["centres"]
    half, whole = math.acos(LEAST) / 2 - 1e-6, math.acos(LEAST) + 1e-6
    close = vectors @ centres.T
    home = close.argmax(axis=1)
    gap = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))[home]
    border = SPREAD * math.sqrt((2 - 2 * LEAST) / vectors.shape[1])
    guest = (close[np.arange(len(home)), home][:, None] - close <= border * gap) & (np.arange(len(centres)) < home[:, None])
    home = home + len(cores)
    if len(cores):
        to_core = vectors @ cores.T
        inside = to_core.max(axis=1) >= math.cos(half)
        home[inside] = to_core.argmax(axis=1)[inside]
        guest[inside] = False
        around = (to_core >= math.cos(half + whole)) & (np.arange(len(cores)) < home[:, None])
        guest = np.concatenate((around, guest), axis=1)
    return home, *np.nonzero(guest)


def _joined(units: np.ndarray, counts: np.ndarray, label: np.ndarray, a: np.ndarray, b: np.ndarray, order: np.ndarray | None = None) -> None:
    """Count the similar pairs of the rows ``a`` with the rows ``b``, and give linked rows one ``label``.

    With ``order``, only pairs count whose first row comes before the second.
    """
    for at in range(0, len(a), 512):
        part = a[at:at + 512]
        near = units[part] @ units[b].T >= LEAST
        if order is not None:
            near &= order[part][:, None] < order[b]
        rows, columns = np.nonzero(near)
        np.add.at(counts, part, near.sum(axis=1))
        np.add.at(counts, b, near.sum(axis=0))
        left, right = part[rows], b[columns]
        while len(left):  # hang the larger of two different labels below the smaller until none differ
            differ = label[left] != label[right]
            left, right = left[differ], right[differ]
            x, y = label[left], label[right]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label[:] = label[label]


def _links(table: pa.Table) -> pa.Table:
    """Links found in one block of a cell: for each linked vector their number, and a member of its group here."""
    units, _ = unit_vectors(table["vector"])
    host, home, cell, ids, seats = (table[c].to_numpy() for c in ("host", "home", "cell", "vec_id", "seat"))
    counts, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    hosts, guests = np.flatnonzero(host), np.flatnonzero(~host & (home != cell))
    _joined(units, counts, label, hosts, guests)
    if table["within"][0].as_py():
        _joined(units, counts, label, hosts, hosts, seats)
    _joined(units, counts, label, hosts, np.flatnonzero(~host & (home == cell)), seats)
    found = np.flatnonzero(counts)
    return pa.table({"seat": seats[found], "links": counts[found], "a": ids[found], "b": ids[label[found]]})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link the vectors with a cosine of 0.95 or more, and keep one of each group.

    Returns one row per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links``, ``component_id``
    (the smallest ``vec_id`` of the group) and ``kept``.

    * A vector that is NULL or zero, or holds a NULL or a value that is not finite, is linked with
      nothing; so is one with a NULL ``vec_id``.
    * Rows repeated under one ``vec_id`` are vectors of their own that share a group.
    * Other columns are ignored, and an empty table gives an empty result.

    The cells are as many as an eighth of the square root of the number of vectors, and are fitted on 64 vectors each.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = stored(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast(kind).alias("vector"))
                  .withColumn("seat", F.monotonically_increasing_id()), "vectors")
    known = rows.where("vec_id is not null and vector is not null")
    total = known.count()
    cells = max(1, round(math.sqrt(total) / 8))
    size = max(DENSE_SAMPLE, PER_CELL * cells)
    drawn = known.withColumn("draw", F.xxhash64("seat", F.lit(7)))
    if total > size:
        drawn = drawn.where(F.pmod("draw", F.lit(1 << 30)) <= 1.2 * size / total * (1 << 30))
    sample, _ = unit_vectors(drawn.orderBy("draw").select("vector").toArrow()["vector"])
    if not len(sample):  # nothing to compare
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    model = fit_cells(sample, cells)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    cores = len(model["cores"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, at = unit_vectors(batch["vector"], shared.value["centres"].shape[1])
            if len(at):
                home, guest, cell = places(shared.value, units)
                row = np.concatenate((np.arange(len(at)), guest))
                source = batch.take(pa.array(at[row]))
                yield pa.RecordBatch.from_arrays(
                    [source["vec_id"], source["seat"], pa.array(home[row], pa.int32()), pa.array(np.concatenate((home, cell)), pa.int32()),
                     pa.array(np.arange(len(row)) < len(at)), source["vector"]], ["vec_id", "seat", "home", "cell", "host", "vector"])

    placed = known.select("vec_id", "seat", "vector").mapInArrow(
        place, f"vec_id bigint, seat bigint, home int, cell int, host boolean, vector {kind}")
    # the sizes of the cells decide into how many blocks their hosts and guests are cut
    sizes = stored(placed.groupBy("cell").agg(F.count_if("host").alias("hosts"), F.count_if(~F.col("host")).alias("guests"),
                                              F.min(F.when(F.col("host"), F.col("vec_id"))).alias("least")), "cells")
    cut = sizes.select("cell", (F.col("cell") < cores).alias("core"), F.greatest(F.ceil(F.col("hosts") / BLOCK), F.lit(1)).alias("across"), "guests", "hosts")
    # the hosts of a large ordinary cell are guests of its other blocks too
    cut = cut.withColumn("both", ~F.col("core") & (F.col("across") > 1)).select(
        "cell", "core", "across", "both", F.ceil((F.col("guests") + F.when(F.col("both"), F.col("hosts")).otherwise(0)) / BLOCK).alias("down"))
    dealt = placed.join(F.broadcast(cut), "cell")  # one row per cell
    deal, every = "cast(pmod(xxhash64(seat), {0}) as int)", "sequence(0, cast({0} as int) - 1)"
    as_host = (dealt.where("host and (not core or down > 0)").withColumn("i", F.expr(deal.format("across")))
               .withColumn("j", F.explode(F.expr(every.format("greatest(down, 1)")))))
    as_guest = (dealt.where("not host or both").withColumn("host", F.lit(False)).withColumn("j", F.expr(deal.format("down")))
                .withColumn("i", F.explode(F.expr(every.format("across")))))
    tiles = as_host.unionByName(as_guest).withColumn("within", F.expr("j = 0 and not core and not both"))
    links = stored(tiles.groupBy("cell", "i", "j").applyInArrow(_links, "seat bigint, links bigint, a bigint, b bigint"), "links")
    members = placed.where("host").where(F.col("cell") < cores).select("vec_id", "seat", "cell").join(
        F.broadcast(sizes.select("cell", "least", "hosts")), "cell")
    members = stored(members.select("seat", (F.col("hosts") - 1).alias("links"), F.col("vec_id").alias("a"), F.col("least").alias("b")), "cores")
    found = links.union(members)
    groups = connected_components(found.select("a", "b"))
    result = rows.select("vec_id", "seat").join(found.groupBy("seat").agg(F.sum("links").alias("links")), "seat", "left").join(
        groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").withColumn("component_id", F.coalesce("component", "vec_id"))
    return result.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), "component_id",
                        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def table_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``near_duplicate_vectors`` of the embeddings table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
