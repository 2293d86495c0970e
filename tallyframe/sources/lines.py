"""Reading folders of text files as numbered lines.

Spark's text source splits large files into blocks read by separate tasks,
and it does not number lines.  :func:`read_numbered_lines` numbers them
without moving the lines: within one task a block's lines arrive in file
order, so a line's number is its position in its block plus the line count
of the file's earlier blocks.  Only one small row per block is aggregated
and joined back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe import session
from tallyframe.sources.tables_out import write_table

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (recursively) as ``line``.

    LF, CR and CR LF all end a line.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")


def _plain_path(c: Column) -> Column:
    decoded = F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, _SCHEME, "")


def _folder_prefix(path: str) -> str:
    bare = re.sub(_SCHEME, "", path)
    if "://" not in path and not path.startswith("file:"):
        bare = os.path.abspath(bare)
    return bare.rstrip("/") + "/"


def read_numbered_lines(spark: SparkSession, path: str, columns: Mapping[str, Column] | None = None) -> DataFrame:
    """``file, line_no, line`` for every line under ``path``; ``file`` is relative to it.

    With ``columns`` (expressions over ``line``), these take the place of ``line``.  They are
    stored before the lines are numbered, so the text is read and parsed a single time.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("__path"),
                   F.col("_metadata.file_block_start").alias("__block"),
                   F.monotonically_increasing_id().alias("__id"),
                   F.col("value").alias("line")))
    if columns is not None:
        parsed = raw.select("__path", "__block", "__id", *[c.alias(name) for name, c in columns.items()])
        raw = write_table(parsed, session.fresh_folder(spark, "parsed-lines"))
    blocks = raw.groupBy("__path", "__block").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("__path", "__block", "__first",
                            F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    prefix = _folder_prefix(path)
    # one row per block; adaptive execution picks the join from its measured size
    numbered = raw.join(offsets, on=["__path", "__block"], how="inner")
    rel = _plain_path(F.col("__path"))
    return numbered.select(
        F.when(rel.startswith(prefix), F.substr(rel, F.lit(len(prefix) + 1), F.length(rel))).otherwise(rel)
        .alias("file"),
        (F.col("__before") + F.col("__id") - F.col("__first") + 1).alias("line_no"),
        *(columns or ["line"]))
