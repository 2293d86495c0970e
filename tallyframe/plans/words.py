"""Word jobs over text lines: word counts, frequency buckets, token features.

Each job has a DataFrame form, taking a DataFrame of lines with a ``line``
column, and a table form taking ``(spark, tables_dir)`` that reads the
``text_lines`` table of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import session, tables
from tallyframe.functions.text import code_point_length, initial, strip_punctuation, token_array
from tallyframe.operators import aggregate, sketches
from tallyframe.sources.key_values import write_key_values


# ---------------------------------------------------------------- DataFrame form

def explode_tokens(lines: DataFrame, keep: tuple[str, ...] = ("line_id",), text: str = "line") -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, 1-based ``pos`` and ``token``."""
    return (lines.select(*keep, F.posexplode(token_array(text)).alias("pos0", "token"))
            .select(*keep, (F.col("pos0") + 1).alias("pos"), "token"))


def explode_words(lines: DataFrame, keep: tuple[str, ...] = (), text: str = "line") -> DataFrame:
    """One row per token occurrence with its punctuation-stripped ``word``."""
    tokens = lines.select(*keep, F.explode(token_array(text)).alias("token"))
    return tokens.select(*keep, strip_punctuation("token").alias("word"))


def count_words(lines: DataFrame, by: tuple[str, ...] = (), text: str = "line") -> DataFrame:
    """Occurrences per distinct word (and per ``by`` columns), case-sensitive.

    Words per ``by`` columns rarely repeat within the part of the lines that one task reads, so they are
    counted after the shuffle only.  Counting before it too would keep most words of that part in memory.
    """
    words = explode_words(lines, keep=by, text=text)
    return aggregate.count_by(words.repartition(*by, "word") if by else words, [*by, "word"])


def bucket_words_by_frequency(lines: DataFrame, text: str = "line") -> DataFrame:
    """Words grouped by their count, rarest first: ``n, members``."""
    counts = count_words(lines, text=text)
    return aggregate.bucket_by_total(counts, "word", "n").orderBy("n")


def mean_length_by_initial(lines: DataFrame, text: str = "line") -> DataFrame:
    """Mean code-point length of raw tokens per first character."""
    toks = lines.select(F.explode(token_array(text)).alias("token"))
    feats = toks.select(initial("token").alias("initial"), code_point_length("token").alias("length"))
    return aggregate.mean_by(feats, "initial", "length", name="avg_length")


def bucket_rows_by_frequency(lines: DataFrame, text: str = "line") -> DataFrame:
    """Words by frequency in long form: one ``(n, word)`` row per word, rarest first.

    Same content as :func:`bucket_words_by_frequency` without gathering a
    bucket's words into one row, so it scales to any vocabulary.
    """
    return aggregate.bucket_rows(count_words(lines, text=text), "word", "n", member="word")


def rank_top_words(lines: DataFrame, k: int = 100, text: str = "line") -> DataFrame:
    """The ``k`` most frequent words, by count descending then word ascending."""
    counts = count_words(lines, text=text)
    ranked = aggregate.top_k(counts, k, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def token_features(lines: DataFrame, text: str = "line") -> DataFrame:
    """Per token occurrence: ``line_id, pos, token, initial, length``."""
    toks = explode_tokens(lines, text=text)
    return toks.select("line_id", "pos", "token", initial("token").alias("initial"),
                       code_point_length("token").alias("length"))


def stripped_token_rows(lines: DataFrame, text: str = "line") -> DataFrame:
    """Per token occurrence: ``line_id, pos, token, word``."""
    toks = explode_tokens(lines, text=text)
    return toks.select("line_id", "pos", "token", strip_punctuation("token").alias("word"))


def distinct_words_per_document(lines: DataFrame, log_size: int = 13) -> DataFrame:
    """Approximate distinct words per ``file_name``.

    The HyperLogLog sketch starts small and grows to ``2 ** log_size`` registers (about 1% standard error).
    """
    words = explode_words(lines, keep=("file_name",))
    return (words.groupBy("file_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", log_size)).cast("bigint").alias("approx_words")))


# ---------------------------------------------------------------- table form

def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive count of punctuation-stripped words over all text lines."""
    return count_words(tables.text_lines(spark, tables_dir))


def word_frequency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words grouped by how often they occur, rarest first."""
    return bucket_words_by_frequency(tables.text_lines(spark, tables_dir))


def word_frequency_bucket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words by frequency as one (n, word) row per word, rarest first."""
    return bucket_rows_by_frequency(tables.text_lines(spark, tables_dir))


def avg_word_length_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw token length (code points) per first character."""
    return mean_length_by_initial(tables.text_lines(spark, tables_dir))


def word_counts_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped word counts per source document (``file_name``)."""
    return count_words(tables.text_lines(spark, tables_dir), by=("file_name",))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent stripped words with their rank."""
    return rank_top_words(tables.text_lines(spark, tables_dir), 100)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of each line, with its 1-based position."""
    return explode_tokens(tables.text_lines(spark, tables_dir))


def stripped_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token next to its punctuation-stripped word."""
    return stripped_token_rows(tables.text_lines(spark, tables_dir))


def token_initial_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First character and code-point length of each raw token."""
    return token_features(tables.text_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct stripped words per document."""
    return distinct_words_per_document(tables.text_lines(spark, tables_dir))


def approx_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-min estimate of every word's occurrences, overcounting by at most 0.1% of all tokens."""
    words = explode_words(tables.text_lines(spark, tables_dir))
    return sketches.estimate_frequencies(words, "word", epsilon=0.001, delta=0.001)


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, found approximately."""
    words = explode_words(tables.text_lines(spark, tables_dir))
    return sketches.heavy_hitters(words, "word", support=0.001, tolerance=0.0005)


def write_key_value_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as ``word<TAB>n`` lines in word order to a new folder, read back as lines."""
    out = session.fresh_folder(spark, "word-counts-text")
    write_key_values(word_counts(spark, tables_dir), out, "word", "n")
    return spark.read.text(out).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same rows as the job of the same name, by a
# different route (DuckDB's regular expressions and list functions), and is
# used to test the jobs.

_WORDS_CTE = r"""
WITH tok AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines),
wc AS (SELECT translate(token, '?*[],.!:-'';', '') AS word, count(*)::BIGINT AS n FROM tok GROUP BY 1)
"""

WORD_COUNTS_SQL = _WORDS_CTE + "SELECT word, n FROM wc"

WORD_FREQUENCY_BUCKETS_SQL = _WORDS_CTE + "SELECT n, list_sort(list(word)) AS members FROM wc GROUP BY n ORDER BY n"

WORD_FREQUENCY_BUCKET_ROWS_SQL = _WORDS_CTE + "SELECT n, word FROM wc ORDER BY n, word"

AVG_WORD_LENGTH_BY_INITIAL_SQL = r"""
WITH tok AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines)
SELECT substr(token, 1, 1) AS initial, avg(length(token))::DOUBLE AS avg_length FROM tok GROUP BY 1
"""

WORD_COUNTS_BY_DOCUMENT_SQL = r"""
WITH tok AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines)
SELECT file_name, translate(token, '?*[],.!:-'';', '') AS word, count(*)::BIGINT AS n FROM tok GROUP BY 1, 2
"""

TOP_WORDS_SQL = _WORDS_CTE + """
SELECT rank, word, n FROM (
  SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM wc) WHERE rank <= 100
"""

_TOKENS_CTE = r"""
WITH l AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines),
t AS (SELECT line_id, unnest(range(1, len(toks) + 1))::INTEGER AS pos, unnest(toks) AS token FROM l)
"""

LINE_TOKENS_SQL = _TOKENS_CTE + "SELECT line_id, pos, token FROM t"

STRIPPED_TOKENS_SQL = _TOKENS_CTE + "SELECT line_id, pos, token, translate(token, '?*[],.!:-'';', '') AS word FROM t"

TOKEN_INITIAL_LENGTH_SQL = _TOKENS_CTE + """
SELECT line_id, pos, token, substr(token, 1, 1) AS initial, length(token)::BIGINT AS length FROM t
"""

WRITE_KEY_VALUE_TEXT_SQL = _WORDS_CTE + "SELECT word || chr(9) || n::VARCHAR AS line FROM wc"

READ_KEY_VALUE_TEXT_SQL = _WORDS_CTE + "SELECT word AS key, n AS value FROM wc"

WORD_COUNT_JOB_SQL = WORD_FREQUENCY_BUCKETS_SQL

WORD_LENGTH_BY_INITIAL_JOB_SQL = AVG_WORD_LENGTH_BY_INITIAL_SQL

# A stored line's trailing carriage return ends the line when read back; NULL lines read back empty.
TEXT_LINES_READ_BACK_SQL = r"""
SELECT file_name AS file, line_no, regexp_replace(coalesce(line, ''), '\r$', '') AS line FROM text_lines"""
