"""Keywords: the words that tell a document from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe import session, tables
from tallyframe.plans.words import count_words
from tallyframe.sources.tables_out import write_table


def keywords(lines: DataFrame, k: int = 10, document: str = "file_name") -> DataFrame:
    """The ``k`` words of each document with the highest n * ln(documents / documents with the word).

    Returns the document, ``rank`` (from 1), ``word``, ``n`` and ``score``; ties go to the word that
    sorts first.  A word that is in every document scores 0.  The counts per document are stored,
    because three steps read them.
    """
    spark = lines.sparkSession
    counts = write_table(count_words(lines, by=(document,)).where("word <> ''"), session.fresh_folder(spark, "word-counts"))
    spread = counts.groupBy("word").agg(F.count("*").alias("found_in"))
    documents = counts.agg(F.count_distinct(document)).scalar()
    score = F.round(F.col("n") * F.log(documents / F.col("found_in")), 6)
    # the rank is filtered right away, so each task passes on k words a document at most
    rank = F.row_number().over(Window.partitionBy(document).orderBy(F.desc("score"), "word"))
    return (counts.join(spread, "word").select(document, "word", "n", score.alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= k).select(document, "rank", "word", "n", "score"))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best keywords of every document in the text lines."""
    return keywords(tables.text_lines(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DOCUMENT_KEYWORDS_SQL = r"""
WITH tok AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines),
c AS (SELECT file_name, translate(token, '?*[],.!:-'';', '') AS word, count(*)::BIGINT AS n FROM tok GROUP BY 1, 2),
w AS (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM c WHERE word <> ''),
s AS (SELECT file_name, word, n, round(n * ln((SELECT count(DISTINCT file_name) FROM w)::DOUBLE / df), 6) AS score FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word)::INTEGER AS rank FROM s)
SELECT file_name, rank, word, n, score FROM r WHERE rank <= 10"""
