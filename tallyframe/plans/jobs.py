"""File-to-file jobs: read a folder of text files, write counts and ranked buckets.

Each job reads every file under its input folder, skips line 1 of each CSV
file (the header, unless ``header=False``), and writes new output folders,
failing if one exists.  The fields a job needs are parsed and stored once, and
all outputs come from the stored table, so the input is read a single time.

Run them from the command line, for example::

    python -m tallyframe word-count INPUT COUNTS RANKED
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import session
from tallyframe.functions.fields import csv_field, split_plain
from tallyframe.operators import aggregate
from tallyframe.plans import players, prices, words
from tallyframe.sources.key_values import bucket_text_lines, read_key_values, write_key_values
from tallyframe.sources.lines import read_numbered_lines, read_text
from tallyframe.sources.records import PLAYER_FIELDS, body_lines
from tallyframe.sources.tables_out import write_table

log = logging.getLogger(__name__)


def line_table(spark: SparkSession, path: str, columns: Mapping[str, Column] | None = None) -> DataFrame:
    """Files under ``path`` as a line table: ``line_id, file_name, line_no, received_at, line``.

    ``line_id`` is a 64-bit hash of the file and line number.  ``columns``, expressions over
    ``line``, are stored and returned in its place.
    """
    numbered = read_numbered_lines(spark, path, columns)
    return numbered.select(
        F.xxhash64("file", "line_no").alias("line_id"), F.col("file").alias("file_name"), "line_no",
        F.lit(None).cast("timestamp_ntz").alias("received_at"), *(columns or ["line"]))


def _ranked_from_counts(spark: SparkSession, counts_path: str, ranked_path: str) -> DataFrame:
    counts = read_key_values(spark, counts_path, "bigint")
    ranked = aggregate.bucket_by_total(counts, "key", "value", "members").withColumnRenamed("value", "n")
    bucket_text_lines(ranked).write.mode("errorifexists").text(ranked_path)
    return ranked.orderBy("n")


def word_count(spark: SparkSession, input_path: str, counts_path: str, ranked_path: str, long: bool = False) -> DataFrame:
    """Count stripped words in the text files, write ``word<TAB>count`` lines in word
    order, then ``count<TAB>members`` lines in count order; returns the ranked buckets.

    About half of a vocabulary occurs once, and its words then share one line.  With ``long``, the ranked output
    is a ``count<TAB>word`` line for each word, which suits inputs of any size."""
    counts = words.count_words(read_text(spark, input_path))
    if long:
        stored = write_table(counts, session.fresh_folder(spark, "word-counts"))
        write_key_values(stored, counts_path, "word", "n")
        ranked = aggregate.bucket_rows(stored, "word", "n", member="word")
        ranked.select(F.concat_ws("\t", F.col("n").cast("string"), "word").alias("line")).write.mode("errorifexists").text(ranked_path)
        return ranked
    write_key_values(counts, counts_path, "word", "n")
    return _ranked_from_counts(spark, counts_path, ranked_path)


def word_length_by_initial(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Mean token length per first character, written as ``initial<TAB>mean`` lines."""
    means = words.mean_length_by_initial(read_text(spark, input_path))
    write_key_values(means, output_path, "initial", "avg_length")
    return read_key_values(spark, output_path, "double").withColumnsRenamed({"key": "initial", "value": "avg_length"})


def field_counts(spark: SparkSession, input_path: str, counts_path: str, ranked_path: str, key: Column,
                 header: bool = True) -> DataFrame:
    """Records per value of ``key``, an expression over ``line`` that is NULL for records to drop.

    Writes ``key<TAB>count`` lines in key order and ``count<TAB>members`` lines in count order,
    reports how many records were dropped, and returns the ranked buckets.
    """
    if header:
        keyed = read_numbered_lines(spark, input_path, {"key": key}).where("line_no > 1")
    else:
        keyed = read_text(spark, input_path).select(key.alias("key"))
    stored = write_table(aggregate.count_by(keyed, "key"), session.fresh_folder(spark, "job-counts"))
    dropped = stored.where(F.col("key").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    log.warning("records dropped as too short or malformed: %d", dropped)
    write_key_values(stored.where(F.col("key").isNotNull()), counts_path, "key", "n")
    return _ranked_from_counts(spark, counts_path, ranked_path)


def plain_field_job(spark: SparkSession, input_path: str, counts_path: str, ranked_path: str,
                    index: int | str, header: bool = True, min_fields: int = 0) -> DataFrame:
    """Records per value of field ``index`` (from 0) of comma-split lines (no quoting)."""
    f = split_plain("line")
    key = F.when(F.size(f) >= max(min_fields, int(index) + 1), F.get(f, int(index)))
    return field_counts(spark, input_path, counts_path, ranked_path, key, header)


def quoted_field_job(spark: SparkSession, input_path: str, counts_path: str, ranked_path: str,
                     index: int | str, header: bool = True) -> DataFrame:
    """Records per value of field ``index`` (from 0) of quoted CSV lines; malformed lines are dropped."""
    return field_counts(spark, input_path, counts_path, ranked_path, csv_field("line", int(index)), header)


def count_fields(spark: SparkSession, input_path: str, output_path: str, *indexes: int | str, header: bool = True) -> DataFrame:
    """Records per combination of the fields ``indexes`` (from 0) of comma-split lines (no quoting).

    Writes and returns a table ``field_<index>..., n``.  Records that lack one of the fields are
    dropped, and their number is reported.
    """
    f = split_plain("line")
    fields = {f"field_{i}": F.get(f, int(i)) for i in indexes}
    if header:
        records = read_numbered_lines(spark, input_path, fields).where("line_no > 1")
    else:
        records = read_text(spark, input_path).select(*[c.alias(name) for name, c in fields.items()])
    stored = write_table(aggregate.count_by(records, list(fields)), session.fresh_folder(spark, "job-counts"))
    lacking = " or ".join(f"{name} is null" for name in fields)
    dropped = stored.where(lacking).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    log.warning("records dropped as too short: %d", dropped)
    return write_table(stored.where(f"not ({lacking})"), output_path)


def toronto_outcome(spark: SparkSession, input_path: str, counts_path: str, ranked_path: str,
                    header: bool = True) -> DataFrame:
    """Toronto cases per outcome (field 10)."""
    return plain_field_job(spark, input_path, counts_path, ranked_path, 10, header)


def ontario_acquisition(spark: SparkSession, input_path: str, counts_path: str, ranked_path: str,
                        header: bool = True) -> DataFrame:
    """Ontario cases per acquisition type (field 7), reading quoted CSV."""
    return quoted_field_job(spark, input_path, counts_path, ranked_path, 7, header)


def players_by_nationality(spark: SparkSession, input_path: str, counts_path: str, ranked_path: str,
                           header: bool = True) -> DataFrame:
    """Players per nationality (field 5) from the wide player files."""
    return plain_field_job(spark, input_path, counts_path, ranked_path, PLAYER_FIELDS["nationality"], header,
                           players.MIN_FIELDS)


def valuation(spark: SparkSession, input_path: str, sums_path: str, ranked_path: str,
              quarantine_path: str, header: bool = True) -> DataFrame:
    """Total value per nationality and currency: ``label<TAB>total`` sums, then labels
    grouped by equal total; unsummable values are set aside with their line ids."""
    f = split_plain("line")
    parsed = line_table(spark, input_path, {
        "fields": F.size(f), **{name: F.get(f, PLAYER_FIELDS[name]) for name in ("nationality", "value")}})
    recs = body_lines(parsed, header).where(F.col("fields") >= players.MIN_FIELDS)
    write_table(players.value_quarantine(recs), quarantine_path)
    kept = players.priced(recs).where(F.col("status") == "ok")
    totals = kept.groupBy("nationality", "currency").agg(F.sum("amount_k").alias("total"))
    labelled = totals.select(
        F.format_string(players.VALUATION_LABEL, "nationality", "currency").alias("label"), "total")
    write_key_values(labelled, sums_path, "label", "total")
    sums = read_key_values(spark, sums_path, "decimal(28,3)")
    ranked = aggregate.bucket_by_total(sums, "key", "value", "members")
    ranked.orderBy("value").select(
        F.concat(F.col("value").cast("double").cast("string"), F.lit("\t"), F.array_join("members", ", ")).alias("line")
    ).write.mode("errorifexists").text(ranked_path)
    return ranked.orderBy("value").select(F.col("value").cast("double").alias("total_k"), "members")


def dates_by_high(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                  header: bool = True) -> DataFrame:
    """Per ticker, ``high<TAB>dates`` lines in numeric order of the high, one folder per
    ticker (``symbol=<T>``).

    Every record is either in the result or set aside, with the reason ``short``, ``bad_date``
    or ``bad_number``; only the date and the high are looked at.
    """
    recs = body_lines(line_table(spark, input_path, prices.high_fields()), header)
    reason = (F.when(F.col("fields") < 3, "short").when(F.col("trade_date").isNull(), "bad_date")
              .when(F.col("high").isNull(), "bad_number"))
    write_table(recs.select("line_id", "file_name", "line_no", reason.alias("reason")).where("reason is not null"),
                quarantine_path)
    highs = recs.where(reason.isNull()).select(prices.symbol("file_name").alias("symbol"), "trade_date", "high")
    grouped = prices.group_dates_by_high(highs)
    text = grouped.select(
        "symbol", "high",
        F.concat(F.col("high").cast("string"), F.lit("\t"),
                 F.array_join(F.transform("dates", lambda d: F.date_format(d, "MM/dd/yyyy")), ", ")).alias("line"))
    text.repartitionByRange("symbol", "high").sortWithinPartitions("symbol", "high") \
        .select("symbol", "line").write.mode("errorifexists").partitionBy("symbol").text(output_path)
    return grouped


__all__ = [
    "line_table", "field_counts", "plain_field_job", "quoted_field_job", "count_fields", "word_count", "word_length_by_initial", "toronto_outcome", "ontario_acquisition",
    "players_by_nationality", "valuation", "dates_by_high",
]
