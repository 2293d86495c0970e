"""Watching Ontario cases: alerts per city, a nowcast of cases not reported yet, and an audit of extracts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe import session, tables
from tallyframe.functions.dates import ISO_DATE, parse_date
from tallyframe.functions.fields import fields_well_formed, raw_csv_fields, unquote
from tallyframe.operators.merge import latest_per_key
from tallyframe.plans import ontario
from tallyframe.plans.prices import INTEGER
from tallyframe.sources import records as rec
from tallyframe.sources.tables_out import write_table

#: Days that a day is compared with, what a day may exceed them by unnoticed (in standard deviations), and the level of an alert.
BASELINE_DAYS, SLACK, ALERT_LEVEL = 28, 0.5, 5


def _latest(lines: DataFrame, *names: str) -> DataFrame:
    """The latest version of each case; its row id counts as text."""
    return latest_per_key(ontario.ontario_records(lines, ["row_id", *names]), "row_id", ("received_at", "line_id"), names)


# ---------------------------------------------------------------- alerts

def outbreak_alerts(lines: DataFrame) -> DataFrame:
    """New cases per city and day, and whether they climbed above their recent level.

    A cumulative sum adds up by how many standard deviations each day exceeds the mean of the 28 days
    before, less a slack; above 5 it raises an alert and starts anew.  Returns ``city, day, new_cases, level,
    alert`` from the 29th day on.  A city is one row of days while its levels are added up, which the calendar bounds.
    """
    cases = _latest(lines, "reported_date", "city").select("city", parse_date("reported_date", ISO_DATE).alias("day")).where("day is not null")
    counts = write_table(cases.groupBy("city", "day").agg(F.count("*").alias("new_cases")), session.fresh_folder(lines.sparkSession, "city-days"))
    days = F.sequence(counts.agg(F.min("day")).scalar(), counts.agg(F.max("day")).scalar())
    series = (counts.select("city").distinct().select("city", F.explode(days).alias("day"))
              .join(counts, ["city", "day"], "left").withColumn("new_cases", F.coalesce("new_cases", F.lit(0))))
    city = Window.partitionBy("city").orderBy("day")
    before = city.rowsBetween(-BASELINE_DAYS, -1)
    excess = (F.col("new_cases") - F.avg("new_cases").over(before)) / F.greatest(F.stddev_samp("new_cases").over(before), F.lit(1.0)) - SLACK
    scored = series.select("city", "day", "new_cases", excess.alias("excess"), F.row_number().over(city).alias("k")).where(F.col("k") > BASELINE_DAYS)
    ordered = scored.groupBy("city").agg(F.array_sort(F.collect_list(F.struct("day", "new_cases", "excess"))).alias("days"))
    levels = F.expr(f"""
        aggregate(days, cast(array() as array<double>), (levels, d) -> concat(levels, array(round(greatest(0D,
          if(size(levels) = 0 or element_at(levels, -1) > {ALERT_LEVEL}, 0D, element_at(levels, -1)) + d.excess), 6))))""")
    return (ordered.select("city", F.inline(F.arrays_zip("days", levels.alias("level"))))
            .select("city", "days.day", "days.new_cases", "level", (F.col("level") > ALERT_LEVEL).alias("alert")))


def ontario_outbreak_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``outbreak_alerts`` of the Ontario case lines."""
    return outbreak_alerts(tables.ontario_case_lines(spark, tables_dir))


# ---------------------------------------------------------------- nowcast

def nowcast(lines: DataFrame, as_of: datetime.date | str) -> DataFrame:
    """Cases per day on which they began, as known on ``as_of`` and as expected once all are reported.

    Of the cases known with a delay of less than k days, those that began k days ago or earlier show how many
    more a delay of k brings; later days are raised by these factors.  Returns ``episode_day, known, expected,
    actual``.  The factors need running totals over delays only, whose number the calendar bounds.
    """
    as_of = datetime.date.fromisoformat(str(as_of))
    cases = _latest(lines, "episode_date", "reported_date").select(
        parse_date("episode_date", ISO_DATE).alias("episode_day"), parse_date("reported_date", ISO_DATE).alias("reported"))
    counts = write_table(cases.where("reported >= episode_day").groupBy("episode_day", "reported").agg(F.count("*").alias("n")),
                         session.fresh_folder(lines.sparkSession, "reporting-delays"))
    known = counts.where(F.col("reported") <= F.lit(as_of)).select(
        "n", F.date_diff("reported", "episode_day").alias("delay"), F.date_diff(F.lit(as_of), "episode_day").alias("age"))
    by_delay = known.groupBy(F.col("delay").alias("k")).agg(F.sum("n").alias("late"))
    by_age = known.groupBy(F.col("age").alias("k")).agg(F.sum("n").alias("young"))
    before = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    # all cases younger than k days have a delay below k too
    settled = F.sum(F.coalesce("late", F.lit(0)) - F.coalesce("young", F.lit(0))).over(before)
    steps = by_delay.join(by_age, "k", "full").select("k", F.when(settled > 0, F.coalesce("late", F.lit(0)) / settled).otherwise(0.0).alias("more"))
    later = F.sum(F.log1p("more")).over(Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, -1))
    factors = steps.select(F.col("k").alias("age"), F.exp(F.coalesce(later, F.lit(0.0))).alias("factor"))
    days = counts.groupBy("episode_day").agg(
        F.sum(F.when(F.col("reported") <= F.lit(as_of), F.col("n"))).alias("known"), F.sum("n").alias("actual")).where("known is not null")
    return (days.withColumn("age", F.date_diff(F.lit(as_of), "episode_day")).join(factors, "age")
            .select("episode_day", "known", (F.col("known") * F.col("factor")).alias("expected"), "actual"))


def write_nowcast(spark: SparkSession, lines: DataFrame, output_path: str, as_of: datetime.date | str) -> DataFrame:
    """Write ``nowcast`` as a new table."""
    return write_table(nowcast(lines, as_of), output_path)


def ontario_nowcast(spark: SparkSession, tables_dir: str, as_of: str = "2021-03-31") -> DataFrame:
    """The nowcast of the Ontario case lines, written to a new table."""
    return write_nowcast(spark, tables.ontario_case_lines(spark, tables_dir), session.fresh_folder(spark, "nowcast"), as_of)


# ---------------------------------------------------------------- audit

def audit_extracts(lines: DataFrame) -> DataFrame:
    """What each extract brings: new, repeated, corrected and unreadable records, and whether its header changed.

    Extracts follow each other by name.  A readable record is repeated if its line was there before, else corrected
    if its row id was, else new.  Only first occurrences are counted, by minima that combine before the
    shuffle, so a line repeated in every extract costs no more than others.
    """
    place = F.struct("file_name", "line_no", "line_id")
    body = rec.body_lines(lines).select(place.alias("place"), "line", raw_csv_fields("line").alias("f"))
    row_id = unquote(F.get("f", 0))
    good = F.coalesce(fields_well_formed(F.col("f"), "line") & (F.size("f") == ontario.WIDTH) & row_id.rlike(INTEGER), F.lit(False))
    checked = body.select("place", F.when(good, F.col("line")).alias("line"), F.when(good, row_id).alias("row_id"))
    distinct = write_table(checked.groupBy("line", "row_id", F.when(F.col("line").isNull(), F.col("place.file_name")).alias("of")).agg(
        F.min("place").alias("first"), F.count("*").alias("n")), session.fresh_folder(lines.sparkSession, "extract-lines"))
    firsts = distinct.where("line is not null")
    known = firsts.groupBy("row_id").agg(F.min("first").alias("first"))
    parts = [
        lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("records"), F.coalesce(
            F.min_by(F.when(F.col("line_no") == 1, F.col("line")), F.when(F.col("line_no") == 1, F.col("line_id"))), F.lit("")).alias("header")),
        distinct.where("line is null").select(F.col("of").alias("file_name"), F.col("n").alias("unreadable")),
        firsts.groupBy("first.file_name").agg(F.count("*").alias("distinct_lines")),
        known.groupBy("first.file_name").agg(F.count("*").alias("new_cases"))]
    files = parts[0]
    for part in parts[1:]:
        files = files.join(part, "file_name", "left")
    files = files.na.fill(0)
    first_header = parts[0].agg(F.min_by("header", "file_name")).scalar()
    return files.select("file_name", "records", "unreadable", (F.col("records") - F.col("unreadable") - F.col("distinct_lines")).alias("repeated"),
                        (F.col("distinct_lines") - F.col("new_cases")).alias("corrected"), "new_cases", (F.col("header") != first_header).alias("header_changed"))


def write_audit(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Write ``audit_extracts`` as a new table."""
    return write_table(audit_extracts(lines), output_path)


def ontario_extract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the Ontario case lines, written to a new table."""
    return write_audit(spark, tables.ontario_case_lines(spark, tables_dir), session.fresh_folder(spark, "extract-audit"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ONTARIO_EXTRACT_AUDIT_SQL = ontario.RECORDS_CTE + r"""
, g AS (SELECT line_id, f[1] AS k FROM r WHERE len(f) = 18 AND regexp_full_match(f[1], '[+-]?[0-9]+')),
b AS (SELECT o.file_name, o.line_no, o.line_id, o.line, g.k,
             row_number() OVER (PARTITION BY g.k IS NULL, o.line ORDER BY o.file_name, o.line_no, o.line_id) AS nth_line,
             row_number() OVER (PARTITION BY g.k ORDER BY o.file_name, o.line_no, o.line_id) AS nth_case
      FROM ontario_case_lines o LEFT JOIN g USING (line_id) WHERE o.line_no > 1),
h AS (SELECT file_name, coalesce(arg_min(line, line_id) FILTER (WHERE line_no = 1), '') AS header FROM ontario_case_lines GROUP BY 1)
SELECT h.file_name, count(b.line_id)::BIGINT, count(b.line_id) FILTER (WHERE k IS NULL)::BIGINT,
       count(*) FILTER (WHERE k IS NOT NULL AND nth_line > 1)::BIGINT,
       count(*) FILTER (WHERE k IS NOT NULL AND nth_line = 1 AND nth_case > 1)::BIGINT,
       count(*) FILTER (WHERE k IS NOT NULL AND nth_line = 1 AND nth_case = 1)::BIGINT,
       any_value(header) <> (SELECT arg_min(header, file_name) FROM h)
FROM h LEFT JOIN b USING (file_name) GROUP BY 1"""
