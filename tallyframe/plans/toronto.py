"""Toronto case jobs: case counts by outcome, gender and area, grouped by count.

Toronto records are plain comma-separated lines of 17 fields (no quoting).
Every job reads only the fields it uses; records too short for them are
dropped.  Categories are exact strings, so a blank is its own category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import session, tables
from tallyframe.functions.dates import ISO_DATE, parse_date, week_start
from tallyframe.functions.fields import label
from tallyframe.operators import aggregate
from tallyframe.operators.merge import latest_per_key
from tallyframe.plans.cases import profile, ranked_counts
from tallyframe.sources import records as rec
from tallyframe.sources.tables_out import write_table

AREA = "%s : %s"
AREA_OUTCOME = "%s : %s >> %s"
GENDER_OUTCOME = "%s with status => %s"

PROFILE_DIMENSIONS = {
    "outbreak": "outbreak", "age_group": "age_group", "neighbourhood": "neighbourhood",
    "source": "infection_source", "gender": "gender", "outcome": "outcome",
}


def toronto_records(lines: DataFrame, names: list[str] | tuple[str, ...], on_error: str = "drop") -> DataFrame:
    """Toronto records with the named fields (see ``records.TORONTO_FIELDS``)."""
    return rec.plain_records(lines, rec.positions(rec.TORONTO_FIELDS, names), on_error=on_error)


def case_labels(records: DataFrame) -> DataFrame:
    """The three composite labels of each case: area, area with outcome, gender with outcome."""
    return records.select(
        "line_id",
        label(AREA, "neighbourhood", "fsa").alias("area"),
        label(AREA_OUTCOME, "neighbourhood", "fsa", "outcome").alias("area_outcome"),
        label(GENDER_OUTCOME, "gender", "outcome").alias("gender_outcome"),
    )


def severity(lines: DataFrame) -> DataFrame:
    """Cases per ``age_group`` and the percentage of them ever in hospital, in intensive care or intubated, or fatal.

    The latest version of each case counts.
    """
    marks = {"hospital_pct": ("ever_in_hospital", "Yes"), "icu_pct": ("ever_in_icu", "Yes"),
             "intubated_pct": ("ever_intubated", "Yes"), "fatal_pct": ("outcome", "FATAL")}
    # the last field is one of them, and must not keep a line's carriage return
    clean = lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    fields = ["age_group", *[name for name, _ in marks.values()]]
    latest = latest_per_key(toronto_records(clean, ["case_id", *fields]), "case_id", ("received_at", "line_id"), fields)
    return latest.groupBy("age_group").agg(F.count("*").alias("cases"), *[
        (100 * F.count_if(F.col(name) == value) / F.count("*")).alias(pct) for pct, (name, value) in marks.items()])


def short_lines(lines: DataFrame, width: int = len(rec.TORONTO_FIELDS)) -> DataFrame:
    """Body lines with fewer than ``width`` comma-separated fields, with reason 'short'."""
    counted = rec.body_lines(lines).select(
        "line_id", "file_name", "line_no",
        F.coalesce(rec.plain_field_count("line"), F.lit(1)).alias("n_fields"))
    return rec.emit_where(counted, F.col("n_fields") < width, {
        "line_id": F.col("line_id"), "file_name": F.col("file_name"), "line_no": F.col("line_no"),
        "n_fields": F.col("n_fields"), "reason": F.lit("short")})


# ---------------------------------------------------------------- table form

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.toronto_case_lines(spark, tables_dir)


def toronto_cases_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes grouped by their case count, ascending."""
    return ranked_counts(toronto_records(_lines(spark, tables_dir), ["outcome"]), "outcome")


def toronto_cases_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genders grouped by case count, ascending."""
    return ranked_counts(toronto_records(_lines(spark, tables_dir), ["gender"]), "gender")


def toronto_area_buckets_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal prefixes (FSA) grouped by case count, ascending."""
    return ranked_counts(toronto_records(_lines(spark, tables_dir), ["fsa"]), "fsa")


def toronto_cases_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'neighbourhood : fsa' labels grouped by case count."""
    r = toronto_records(_lines(spark, tables_dir), ["neighbourhood", "fsa"])
    return ranked_counts(r, label(AREA, "neighbourhood", "fsa"))


def toronto_cases_by_area_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'neighbourhood : fsa >> outcome' labels grouped by case count."""
    r = toronto_records(_lines(spark, tables_dir), ["neighbourhood", "fsa", "outcome"])
    return ranked_counts(r, label(AREA_OUTCOME, "neighbourhood", "fsa", "outcome"))


def toronto_cases_by_gender_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'gender with status => outcome' labels grouped by case count."""
    r = toronto_records(_lines(spark, tables_dir), ["gender", "outcome"])
    return ranked_counts(r, label(GENDER_OUTCOME, "gender", "outcome"))


def toronto_case_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case, the labels used by the area and status counts."""
    r = toronto_records(_lines(spark, tables_dir), ["neighbourhood", "fsa", "gender", "outcome"])
    return case_labels(r)


def toronto_case_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case counts for six dimensions in one long table, from one scan."""
    r = toronto_records(_lines(spark, tables_dir), list(PROFILE_DIMENSIONS.values()))
    return profile(r, PROFILE_DIMENSIONS)


def toronto_severity_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``severity`` of the Toronto case lines."""
    return severity(tables.toronto_case_lines(spark, tables_dir))


def toronto_weekly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per reported week (starting Monday) and outcome; unparsable report dates are dropped."""
    r = toronto_records(_lines(spark, tables_dir), ["reported_date", "outcome"])
    dated = r.select(week_start(parse_date("reported_date", ISO_DATE)).alias("week_start"), "outcome")
    return aggregate.count_by(dated.where(F.col("week_start").isNotNull()), ["week_start", "outcome"])


def read_toronto_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named columns by position; records too short are dropped."""
    r = toronto_records(_lines(spark, tables_dir), ["case_id", "neighbourhood", "fsa", "gender", "outcome"])
    return r.select("line_id", "case_id", "neighbourhood", "fsa", "gender", "outcome")


def toronto_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines too short for a 17-field record, written to their own table."""
    out = session.fresh_folder(spark, "toronto-quarantine")
    return write_table(short_lines(_lines(spark, tables_dir)), out)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Field i of the layout is f[i + 1] in DuckDB's one-based lists.

TORONTO_SEVERITY_SQL = r"""
WITH r AS (SELECT line_id, received_at, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM toronto_case_lines WHERE line_no > 1),
c AS (SELECT arg_max(f, (received_at, line_id)) AS f FROM r WHERE len(f) >= 17 GROUP BY f[1])
SELECT f[3] AS age_group, count(*)::BIGINT AS cases, 100.0 * count(*) FILTER (f[15] = 'Yes') / count(*), 100.0 * count(*) FILTER (f[16] = 'Yes') / count(*),
       100.0 * count(*) FILTER (f[17] = 'Yes') / count(*), 100.0 * count(*) FILTER (f[11] = 'FATAL') / count(*)
FROM c GROUP BY 1"""

_RECORDS_CTE = """
WITH r AS (SELECT line_id, string_split(line, ',') AS f FROM toronto_case_lines WHERE line_no > 1)
"""


def _ranked_sql(key: str, need: int) -> str:
    return _RECORDS_CTE + f"""
, c AS (SELECT {key} AS k, count(*)::BIGINT AS n FROM r WHERE len(f) >= {need} GROUP BY 1)
SELECT n, list_sort(list(k)) AS members FROM c GROUP BY n ORDER BY n"""


TORONTO_CASES_BY_OUTCOME_SQL = _ranked_sql("f[11]", 11)
TORONTO_CASES_BY_GENDER_SQL = _ranked_sql("f[10]", 10)
TORONTO_AREA_BUCKETS_BY_COUNT_SQL = _ranked_sql("f[5]", 5)
TORONTO_CASES_BY_AREA_SQL = _ranked_sql("f[4] || ' : ' || f[5]", 5)
TORONTO_CASES_BY_AREA_OUTCOME_SQL = _ranked_sql("f[4] || ' : ' || f[5] || ' >> ' || f[11]", 11)
TORONTO_CASES_BY_GENDER_OUTCOME_SQL = _ranked_sql("f[10] || ' with status => ' || f[11]", 11)

TORONTO_CASE_LABELS_SQL = _RECORDS_CTE + """
SELECT line_id, f[4] || ' : ' || f[5] AS area, f[4] || ' : ' || f[5] || ' >> ' || f[11] AS area_outcome,
       f[10] || ' with status => ' || f[11] AS gender_outcome
FROM r WHERE len(f) >= 11"""

TORONTO_CASE_PROFILE_SQL = _RECORDS_CTE + """
, k AS (SELECT f FROM r WHERE len(f) >= 11)
SELECT dimension, category, count(*)::BIGINT AS n FROM (
  SELECT 'outbreak' AS dimension, f[2] AS category FROM k UNION ALL
  SELECT 'age_group', f[3] FROM k UNION ALL SELECT 'neighbourhood', f[4] FROM k UNION ALL
  SELECT 'source', f[6] FROM k UNION ALL SELECT 'gender', f[10] FROM k UNION ALL
  SELECT 'outcome', f[11] FROM k) GROUP BY 1, 2"""

READ_TORONTO_CASES_SQL = _RECORDS_CTE + """
SELECT line_id, f[1] AS case_id, f[4] AS neighbourhood, f[5] AS fsa, f[10] AS gender, f[11] AS outcome
FROM r WHERE len(f) >= 11"""

TORONTO_LINE_QUARANTINE_SQL = """
SELECT line_id, file_name, line_no, len(string_split(coalesce(line, ''), ','))::INTEGER AS n_fields,
       'short' AS reason
FROM toronto_case_lines WHERE line_no > 1 AND len(string_split(coalesce(line, ''), ',')) < 17"""

TORONTO_OUTCOME_JOB_SQL = TORONTO_CASES_BY_OUTCOME_SQL

TORONTO_WEEKLY_OUTCOMES_SQL = _RECORDS_CTE + """
, d AS (SELECT try_strptime(f[9], '%Y-%m-%d')::DATE AS reported, f[11] AS outcome FROM r WHERE len(f) >= 11)
SELECT (reported - (isodow(reported) - 1)::INTEGER) AS week_start, outcome, count(*)::BIGINT AS n
FROM d WHERE reported IS NOT NULL GROUP BY 1, 2"""

INFECTION_SOURCE_OUTCOME_COUNTS_SQL = """
WITH r AS (SELECT string_split(line, ',') AS f FROM toronto_case_lines WHERE line_no > 1)
SELECT f[6] AS field_5, f[11] AS field_10, count(*)::BIGINT AS n FROM r WHERE len(f) >= 11 GROUP BY 1, 2"""
