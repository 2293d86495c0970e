"""Exact de-duplication of documents that stays even when one text holds a third of all rows.

Copies are combined in three steps, each of which compares whole texts:

1. every task combines the copies among its own rows (the map side of a grouped
   aggregate), so a hot text leaves a task as one row;
2. the rows of one digest are merged in ``SALTS`` separate groups;
3. the winners of those groups are merged into one winner per text.

The winners then return to the documents by digest *and* salt, so the rows of a
hot text are spread over ``SALTS`` join keys too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.tables import read_table

#: Groups into which the rows of one digest are dealt; one bit of a BIGINT each.
SALTS = 64


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Find the documents whose texts are identical; of each group the largest ``doc_id`` stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the document
    that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the UTF-8 text).

    * A NULL text counts as an empty one, and all empty texts are one group.
    * Columns other than ``doc_id`` and ``text`` are ignored.
    * Rows repeated under one ``doc_id`` count as copies; with the largest id
      they all stay.  A NULL ``doc_id`` gets a row and never wins over an id.
    * An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body")).select(
        "doc_id", "body", F.sha2("body", 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    salted = rows.groupBy("text_sha256", "salt", "body").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    winners = salted.groupBy("text_sha256", "body").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, cast(salt AS INT))")).alias("salts"))
    by_salt = winners.select(
        "text_sha256", "keep_id", "group_size",
        F.explode(F.expr(f"filter(sequence(0L, {SALTS - 1}L), s -> getbit(salts, cast(s AS INT)) = 1)")).alias("salt"))
    return (rows.drop("body").join(by_salt, ["text_sha256", "salt"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document per distinct text, that with the largest ``doc_id``, with its own columns.

    * NULL and empty texts are one text.  A NULL ``doc_id`` stays only if no other row has its text.
    * Of rows repeated under the largest ``doc_id`` one stays.
    """
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(
        F.coalesce("text", F.lit("")).alias("body"), F.struct(F.col("doc_id"), F.col("text").isNull(), F.struct(*rest)).alias("row"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")).withColumn("digest", F.sha2("body", 256))
    for salt in (["salt"], []):
        rows = rows.groupBy("digest", "body", *salt).agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    return rows.select(*[F.when(~F.col("row.col2"), F.col("body")).alias(c) if c == "text" else F.col(f"row.col3.`{c}`") for c in docs.columns])


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``duplicate_groups`` of the documents table."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
