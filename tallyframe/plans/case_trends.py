"""Ontario cases over time: the daily curve of each city, and the outcome history of each case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe import session, tables
from tallyframe.functions.dates import ISO_DATE, parse_date
from tallyframe.operators.merge import latest_per_key
from tallyframe.plans import ontario
from tallyframe.sources.tables_out import write_table


def daily_trend(lines: DataFrame) -> DataFrame:
    """New cases, running total and seven-day average per ``city`` and ``day``, days without cases included.

    The latest version of each case counts.  Days run from the first to the last reported
    date of all cases, so a city's window is bounded by the calendar.
    """
    recs = ontario.ontario_records(lines, ["row_id", "reported_date", "city"]).withColumn("row_id", F.col("row_id").try_cast("bigint"))
    latest = latest_per_key(recs.where("row_id is not null"), "row_id", ("received_at", "line_id"), ("reported_date", "city"))
    cases = latest.select("city", parse_date("reported_date", ISO_DATE).alias("day")).where("day is not null")
    counts = write_table(cases.groupBy("city", "day").agg(F.count("*").alias("new_cases")),
                         session.fresh_folder(lines.sparkSession, "daily-cases"))
    days = F.sequence(counts.agg(F.min("day")).scalar(), counts.agg(F.max("day")).scalar())
    every_day = counts.select("city").distinct().select("city", F.explode(days).alias("day"))
    so_far = Window.partitionBy("city").orderBy("day")
    return (every_day.join(counts, ["city", "day"], "left").withColumn("new_cases", F.coalesce("new_cases", F.lit(0)))
            .select("city", "day", "new_cases", F.sum("new_cases").over(so_far).alias("total_cases"),
                    F.avg("new_cases").over(so_far.rowsBetween(-6, 0)).alias("avg_7d")))


def sightings(lines: DataFrame) -> DataFrame:
    """The outcome that each extract gives for a case; the extract's date is in its file name."""
    recs = ontario.ontario_records(lines, ["row_id", "outcome"])
    found = recs.select(F.col("row_id").try_cast("bigint").alias("row_id"), "line_id", "outcome", parse_date(
        F.regexp_extract("file_name", r"\d{4}-\d{2}-\d{2}", 0), ISO_DATE).alias("extract_date"))
    return found.where("row_id is not null and extract_date is not null")


def outcome_periods(seen: DataFrame) -> DataFrame:
    """From when to when each case had which outcome: ``row_id, outcome, valid_from, valid_to``.

    Repeated sightings and their order make no difference.  The windows hold one row per extract
    for a case.
    """
    daily = seen.groupBy("row_id", "extract_date").agg(F.max_by("outcome", "line_id").alias("outcome"))
    case = Window.partitionBy("row_id").orderBy("extract_date")
    changes = daily.withColumn("before", F.lag("outcome").over(case)).where("not outcome <=> before")
    return changes.select("row_id", "outcome", F.col("extract_date").alias("valid_from"),
                          F.lead("extract_date").over(case).alias("valid_to"))


def load_history(spark: SparkSession, lines: DataFrame, sightings_path: str, history_path: str) -> DataFrame:
    """Add extracts to the sightings table, and write the history of all cases to a new folder.

    Extracts may come in any order.  Sightings that the table already has are not added again;
    to find them, only the partitions of the incoming extract dates are read.
    """
    schema = "row_id bigint, line_id bigint, outcome string, extract_date date"
    # an empty write makes the folder on the first load and changes nothing later
    spark.createDataFrame([], schema).write.mode("append").partitionBy("extract_date").parquet(sightings_path)
    known = spark.read.schema(schema).parquet(sightings_path)
    new = sightings(lines).join(known, ["extract_date", "row_id", "line_id"], "left_anti")
    new.select("row_id", "line_id", "outcome", "extract_date").write.mode("append").partitionBy("extract_date").parquet(sightings_path)
    return write_table(outcome_periods(spark.read.schema(schema).parquet(sightings_path)), history_path)


def ontario_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The epidemic curve of every city in the Ontario case lines."""
    return daily_trend(tables.ontario_case_lines(spark, tables_dir))


def ontario_case_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome history of every case, after loading all extracts into a new table."""
    folder = session.fresh_folder(spark, "case-history")
    return load_history(spark, tables.ontario_case_lines(spark, tables_dir), f"{folder}/sightings", f"{folder}/history")


# ---------------------------------------------------------------- reference SQL (DuckDB)

ONTARIO_DAILY_TREND_SQL = ontario.RECORDS_CTE + """
, v AS (SELECT TRY_CAST(f[1] AS BIGINT) AS id, f[3] AS reported, f[14] AS city, row_number() OVER (
            PARTITION BY TRY_CAST(f[1] AS BIGINT) ORDER BY received_at DESC NULLS LAST, line_id DESC) AS k
        FROM r WHERE len(f) >= 14 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL),
c AS (SELECT city, try_strptime(reported, '%Y-%m-%d')::DATE AS day FROM v WHERE k = 1 AND try_strptime(reported, '%Y-%m-%d') IS NOT NULL),
g AS (SELECT city, unnest(generate_series((SELECT min(day) FROM c), (SELECT max(day) FROM c), INTERVAL 1 DAY))::DATE AS day
      FROM (SELECT DISTINCT city FROM c)),
n AS (SELECT g.city, g.day, count(c.day)::BIGINT AS new_cases FROM g LEFT JOIN c ON c.city = g.city AND c.day = g.day GROUP BY 1, 2)
SELECT city, day, new_cases, sum(new_cases) OVER (PARTITION BY city ORDER BY day)::BIGINT AS total_cases,
       avg(new_cases) OVER (PARTITION BY city ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d FROM n"""

ONTARIO_CASE_HISTORY_SQL = ontario.RECORDS_CTE + r"""
, s AS (SELECT TRY_CAST(f[1] AS BIGINT) AS row_id, regexp_extract(file_name, '\d{4}-\d{2}-\d{2}')::DATE AS d, arg_max(f[9], line_id) AS outcome
        FROM r WHERE len(f) >= 9 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, lag(outcome) OVER (PARTITION BY row_id ORDER BY d) AS before FROM s),
e AS (SELECT * FROM b WHERE outcome IS DISTINCT FROM before)
SELECT row_id, outcome, d AS valid_from, lead(d) OVER (PARTITION BY row_id ORDER BY d) AS valid_to FROM e"""
