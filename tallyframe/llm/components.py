"""Stored intermediate tables, and connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe import session


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    This cuts the lineage: lost executors cost the stages after it only.
    """
    spark = df.sparkSession
    folder = session.fresh_folder(spark, label)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id of ``links`` (``a``, ``b``: BIGINT) with the smallest id it is connected to.

    Returns ``id, component``.  NULL ends and links of an id with itself are
    ignored; ids that have no other link are absent.

    Each round hangs every id below its smallest neighbour, follows those
    parents up to four steps, and keeps the links between different parents,
    so long chains shrink by a constant factor.  Grouping takes a minimum and so
    combines before the shuffle, whatever the number of links of one id.
    """
    live = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    labels = live.select("a").union(live.select("b")).distinct().select(F.col("a").alias("id"), F.col("a").alias("component"))
    while not live.isEmpty():
        # stored first, as each doubling below repeats its plan
        parents = stored(live.groupBy("a").agg(F.min("b").alias("parent")), "parents")
        for _ in range(2):
            above = parents.select(F.col("a").alias("parent"), F.col("parent").alias("above"))
            parents = parents.join(above, "parent", "left").select("a", F.coalesce("above", "parent").alias("parent"))
        parents = stored(parents, "parents")
        live = stored(_renamed(_renamed(live, "a", parents), "b", parents).where("a <> b")
                      .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        labels = _renamed(labels, "component", parents)
    # stored, as callers would otherwise plan the joins of all rounds again wherever they use the labels
    return stored(labels, "components")


def _renamed(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``df`` with each value of ``column`` replaced by its parent, where it has one."""
    lookup = parents.select(F.col("a").alias(column), "parent")
    return (df.join(lookup, column, "left")
            .select(*[F.coalesce("parent", column).alias(column) if name == column else name for name in df.columns]))
