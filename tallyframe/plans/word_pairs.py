"""Fixed phrases: neighbouring words that meet more often than their single frequencies suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import session, tables
from tallyframe.functions.text import strip_punctuation, token_array
from tallyframe.sources.tables_out import write_table

LEAST_PAIRS = 5


def neighbours(lines: DataFrame, text: str = "line") -> DataFrame:
    """Every word occurrence as ``first`` with the next word of its line as ``second`` (NULL at the end).

    Tokens that are nothing but punctuation are skipped, so the words around them are neighbours.
    """
    words = lines.select(F.filter(F.transform(token_array(text), strip_punctuation), lambda w: w != "").alias("words"))
    return words.select(F.explode(F.expr(
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> struct(a as first, b as second))")).alias("p")).select("p.*")


def pair_lift(lines: DataFrame, least: int = LEAST_PAIRS, text: str = "line") -> DataFrame:
    """Pairs that occur ``least`` times or more: ``first, second, n, lift``.

    ``lift`` is how many times as often the two words meet as they would if words were shuffled.
    Every occurrence of a word is the first of exactly one counted pair, so the counts of single words
    come from the pair counts, and the lines are read once.
    """
    spark = lines.sparkSession
    pairs = write_table(neighbours(lines, text).groupBy("first", "second").agg(F.count("*").alias("n")),
                        session.fresh_folder(spark, "word-pairs"))
    single = write_table(pairs.groupBy("first").agg(F.sum("n").alias("a")), session.fresh_folder(spark, "pair-words"))
    total = single.agg(F.sum("a").cast("double")).scalar()
    kept = pairs.where((F.col("n") >= least) & F.col("second").isNotNull())
    return (kept.join(single, "first").join(single.select(F.col("first").alias("second"), F.col("a").alias("b")), "second")
            .select("first", "second", "n", (F.col("n") * total / F.col("a") / F.col("b")).alias("lift")))


def word_pair_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words of the text lines with their lift."""
    return pair_lift(tables.text_lines(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

WORD_PAIR_ASSOCIATIONS_SQL = r"""
WITH w AS (SELECT list_filter(list_transform(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda t: regexp_replace(t, '[?*\[\],.!:\-'';]', '', 'g')),
                              lambda t: t <> '') AS ws FROM text_lines WHERE line IS NOT NULL),
o AS (SELECT unnest(ws) AS word FROM w),
s AS (SELECT word, count(*) AS a FROM o GROUP BY 1),
p AS (SELECT unnest(list_zip(ws[:-2], ws[2:])) AS q FROM w WHERE len(ws) > 1),
c AS (SELECT q[1] AS first, q[2] AS second, count(*)::BIGINT AS n FROM p GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT first, second, n, n * (SELECT sum(a)::DOUBLE FROM s) / x.a / y.a AS lift
FROM c JOIN s x ON first = x.word JOIN s y ON second = y.word"""
