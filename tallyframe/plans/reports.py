"""Jobs over pasted bucket reports: members back into rows, and the dashboard table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe import tables
from tallyframe.functions.percent import percent_text
from tallyframe.sources.bucket_reports import parse_bucket_reports, report_entries

AGE_SECTION = "Age group"


def report_dashboard(reports: DataFrame, no_share_section: str = AGE_SECTION) -> DataFrame:
    """One row per (report, category) with its count and share of the report's total.

    Each category is counted once, so tied categories are not undercounted.  A report is
    one input row, so its total needs no shuffle.
    Reports of the ``no_share_section`` keep no blank category and carry NULL
    shares, as the dashboard's age panel does.
    """
    entries = reports.select("report_id", "section", report_entries(F.col("body")).alias("entries"))
    total = F.aggregate("entries", F.lit(0).cast("bigint"), lambda so_far, entry: so_far + entry["n"])
    rows = (entries.select("report_id", "section", total.alias("total"), F.inline("entries"))
            .withColumnRenamed("member", "category")
            .where(~((F.col("section") == no_share_section) & (F.col("category") == ""))))
    share = F.try_divide(F.col("n") * 100, "total").cast("double")
    pct = F.when(F.col("section") == no_share_section, F.lit(None).cast("double")).otherwise(share)
    return rows.select("report_id", "section", "category", "n", pct.alias("pct"), percent_text(pct).alias("pct_text"))


def previous_reports(reports: DataFrame) -> DataFrame:
    """``report_id`` and ``previous_id``, the report before it in its section; a section's first report is left out.

    A section may hold most of the reports, so they are put in order day by day.  The first report
    of a day follows the last one of the nearest day before it.
    """
    order = F.struct("created_at", "report_id")
    # reports without a date come first
    dated = reports.select("report_id", "section", order.alias("at"), F.coalesce(
        F.to_date("created_at"), F.date_from_unix_date(F.lit(-1_000_000))).alias("day"))
    within = dated.withColumn("previous", F.lag("at").over(Window.partitionBy("section", "day").orderBy("at")))
    days = dated.groupBy("section", "day").agg(F.max("at").alias("last"))
    before = days.select("section", "day", F.lag("last").over(Window.partitionBy("section").orderBy("day")).alias("day_before"))
    return (within.join(before, within["section"].eqNullSafe(before["section"]) & (within["day"] == before["day"]))
            .select("report_id", F.coalesce("previous", "day_before")["report_id"].alias("previous_id")).where("previous_id is not null"))


def category_changes(reports: DataFrame) -> DataFrame:
    """Each category's count in a report and in the one before it in its section.

    Returns ``report_id, section, category, n_before, n_now, change``; a category that one of the two lacks
    counts 0 there.
    """
    entries = parse_bucket_reports(reports).withColumnRenamed("member", "category")
    pairs = previous_reports(reports)
    now = entries.join(pairs, "report_id").select("report_id", "section", "category", F.lit(0).alias("n_before"), F.col("n").alias("n_now"))
    before = (entries.withColumnRenamed("report_id", "previous_id").join(pairs, "previous_id")
              .select("report_id", "section", "category", F.col("n").alias("n_before"), F.lit(0).alias("n_now")))
    return (now.union(before).groupBy("report_id", "section", "category").agg(F.sum("n_before").alias("n_before"), F.sum("n_now").alias("n_now"))
            .withColumn("change", F.col("n_now") - F.col("n_before")))


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in every pasted report since the previous one of its section."""
    return category_changes(tables.report_texts(spark, tables_dir))


def bucket_report_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered bucket reports turned back into one row per member."""
    return parse_bucket_reports(tables.report_texts(spark, tables_dir))


def case_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard table from pasted bucket reports, with shares of each report's total."""
    return report_dashboard(tables.report_texts(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MEMBERS_CTE = r"""
WITH rec AS (SELECT report_id, section, unnest(regexp_split_to_array(body, '<>|\n')) AS r FROM report_texts),
parts AS (SELECT report_id, section, TRY_CAST(split_part(r, chr(9), 1) AS BIGINT) AS n,
                 list_filter(string_split(substr(r, strpos(r, chr(9)) + 1), ', '), lambda x: x <> '') AS m
          FROM rec WHERE r <> '' AND strpos(r, chr(9)) > 0),
mem AS (SELECT report_id, section, n, unnest(CASE WHEN len(m) = 0 THEN [''] ELSE m END) AS member
        FROM parts WHERE n IS NOT NULL)
"""

PARSE_BUCKET_REPORTS_SQL = _MEMBERS_CTE + "SELECT report_id, section, n, member FROM mem"

CASE_DASHBOARD_JOB_SQL = _MEMBERS_CTE + r"""
, d AS (SELECT * FROM mem WHERE NOT (section = 'Age group' AND member = '')),
s AS (SELECT report_id, section, member AS category, n,
             CASE WHEN section = 'Age group' THEN NULL
                  ELSE (n * 100 / sum(n) OVER (PARTITION BY report_id))::DOUBLE END AS pct FROM d)
SELECT report_id, section, category, n, pct,
       CASE WHEN pct IS NULL THEN NULL ELSE substr(regexp_replace(regexp_replace(pct::DECIMAL(38,12)::VARCHAR,
       '0+$', ''), '\.$', ''), 1, 6) || ' %' END AS pct_text FROM s"""


REPORT_CHANGES_SQL = _MEMBERS_CTE + """
, c AS (SELECT report_id, member AS category, sum(n)::BIGINT AS n FROM mem GROUP BY 1, 2),
o AS (SELECT report_id, section, lag(report_id) OVER (PARTITION BY section ORDER BY created_at NULLS FIRST, report_id) AS previous
      FROM report_texts),
k AS (SELECT o.*, category FROM o JOIN c ON c.report_id IN (o.report_id, o.previous) WHERE previous IS NOT NULL GROUP BY ALL)
SELECT k.report_id, section, k.category, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_now, n_now - n_before AS change
FROM k LEFT JOIN c a ON a.report_id = k.report_id AND a.category = k.category
       LEFT JOIN c b ON b.report_id = k.previous AND b.category = k.category"""
