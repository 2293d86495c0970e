"""Ontario case jobs: the five-dimension report, shares, weekly counts, merges.

Ontario records are quoted CSV lines of 18 fields: a health unit's name or
address may be double-quoted and hold commas.  Records with an unterminated
quote, or too short for the fields a job uses, are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import session, tables
from tallyframe.functions.dates import ISO_DATE, parse_date, week_start
from tallyframe.functions.fields import csv_fields, fields_well_formed, legacy_fields, raw_csv_fields
from tallyframe.functions.percent import percent_text
from tallyframe.operators import aggregate
from tallyframe.operators.merge import upsert_latest
from tallyframe.plans.cases import dashboard_table, drop_blank, profile, ranked_counts, shares_within
from tallyframe.sources import records as rec
from tallyframe.sources.tables_out import write_table

WIDTH = len(rec.ONTARIO_FIELDS)

# The five report dimensions and the fields holding them.
REPORT_DIMENSIONS = {
    "gender": "gender", "outcome": "outcome", "city": "city", "age_group": "age_group",
    "acquisition": "acquisition",
}
# The four dashboard panels.
DASHBOARD_DIMENSIONS = {"gender": "gender", "outcome": "outcome", "city": "city", "age_group": "age_group"}


def ontario_records(lines: DataFrame, names: list[str] | tuple[str, ...], on_error: str = "drop") -> DataFrame:
    """Ontario records with the named fields (see ``records.ONTARIO_FIELDS``)."""
    return rec.quoted_records(lines, rec.positions(rec.ONTARIO_FIELDS, names), on_error=on_error)


def weekly_counts(records: DataFrame) -> DataFrame:
    """Records per (Monday of the reported week, city); unparsable report dates are dropped."""
    dated = records.select(week_start(parse_date("reported_date", ISO_DATE)).alias("week_start"), "city")
    return aggregate.count_by(dated.where(F.col("week_start").isNotNull()), ["week_start", "city"])


def city_shares(records: DataFrame) -> DataFrame:
    """Each city's share of all records, every city counted once."""
    return aggregate.share_of_total(aggregate.count_by(records, "city"), "n")


def line_problems(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Body lines that are not a valid ``width``-field CSV record, with the reason.

    ``bad_quote`` (an unterminated quote) wins over ``short`` and ``long``.
    """
    raw = rec.body_lines(lines).select("line_id", "file_name", "line_no", "line",
                                       raw_csv_fields("line").alias("__f"))
    checked = raw.select(
        "line_id", "file_name", "line_no",
        F.coalesce(F.size("__f"), F.lit(1)).alias("n_fields"),
        F.coalesce(fields_well_formed(F.col("__f"), "line"), F.lit(True)).alias("__wf"))
    reason = (F.when(~F.col("__wf"), "bad_quote").when(F.col("n_fields") < width, "short")
              .when(F.col("n_fields") > width, "long"))
    return rec.emit_where(checked, reason.isNotNull(), {
        "line_id": F.col("line_id"), "file_name": F.col("file_name"), "line_no": F.col("line_no"),
        "n_fields": F.col("n_fields"), "reason": reason})


def parse_disagreements(lines: DataFrame) -> DataFrame:
    """Lines where the one-span quote repair and proper CSV parsing give different fields."""
    body = rec.body_lines(lines).select("line_id", csv_fields("line").alias("p"), legacy_fields("line").alias("l"))
    differs = F.zip_with("p", "l", lambda a, b: ~a.eqNullSafe(b))
    first = F.array_position(differs, True) - 1
    first_diff = F.when(F.col("l").isNotNull(), first).cast("int")
    return rec.emit_where(body, F.col("l").isNull() | (first_diff >= 0), {
        "line_id": F.col("line_id"),
        "proper_fields": F.size("p"),
        "legacy_fields": F.when(F.col("l").isNotNull(), F.size("l")),
        "first_diff": first_diff})


def legacy_records(lines: DataFrame) -> DataFrame:
    """Unit name and city after the one-span repair, for lines with at least 18 fields."""
    body = rec.body_lines(lines).select("line_id", legacy_fields("line").alias("f"))
    return rec.emit_where(body, F.size("f") >= WIDTH, {
        "line_id": F.col("line_id"), "unit_name": F.get("f", 11), "city": F.get("f", 13)})


def report_lines(profile_counts: DataFrame, titles: dict[str, str]) -> DataFrame:
    """Render a profile as report text: per dimension a title line, then
    ``count<TAB>members`` lines ascending by count."""
    order = F.create_map(*[x for i, d in enumerate(titles) for x in (F.lit(d), F.lit(i))])
    buckets = (profile_counts.groupBy("dimension", "n")
               .agg(F.array_join(F.sort_array(F.collect_list("category")), ", ").alias("members")))
    body = buckets.select(order[F.col("dimension")].alias("s"), F.col("n").alias("k"),
                          F.concat_ws("\t", F.col("n").cast("string"), "members").alias("value"))
    heads = profile_counts.select("dimension").distinct().select(
        order[F.col("dimension")].alias("s"), F.lit(-1).cast("bigint").alias("k"),
        F.create_map(*[x for d, t in titles.items() for x in (F.lit(d), F.lit(t))])[F.col("dimension")]
        .alias("value"))
    return body.unionByName(heads).orderBy("s", "k").select("value")


REPORT_TITLES = {
    "gender": "Cases by gender", "outcome": "Cases by outcome", "city": "Cases by reporting city",
    "age_group": "Cases by age group", "acquisition": "Cases by acquisition",
}


def write_report(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The five-section report from one scan: the profile is stored as a table,
    the report text is rendered from it; returns the stored profile."""
    recs = ontario_records(lines, list(REPORT_DIMENSIONS.values()))
    stored = write_table(profile(recs, REPORT_DIMENSIONS), f"{out_dir.rstrip('/')}/profile")
    report_lines(stored, REPORT_TITLES).write.mode("errorifexists").text(f"{out_dir.rstrip('/')}/report")
    return stored


# ---------------------------------------------------------------- table form

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.ontario_case_lines(spark, tables_dir)


def _ranked(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return ranked_counts(ontario_records(_lines(spark, tables_dir), [name]), name)


def ontario_cases_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes grouped by case count, ascending."""
    return _ranked(spark, tables_dir, "outcome")


def ontario_cases_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genders grouped by case count, ascending."""
    return _ranked(spark, tables_dir, "gender")


def ontario_cases_by_acquisition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquisition types grouped by case count, ascending."""
    return _ranked(spark, tables_dir, "acquisition")


def ontario_cases_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting cities grouped by case count, ascending; tied cities share a row."""
    return _ranked(spark, tables_dir, "city")


def ontario_cases_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age bands grouped by case count; blank and UNKNOWN stay separate."""
    return _ranked(spark, tables_dir, "age_group")


def ontario_case_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for gender, outcome, city, age group and acquisition in one long table."""
    recs = ontario_records(_lines(spark, tables_dir), list(REPORT_DIMENSIONS.values()))
    return profile(recs, REPORT_DIMENSIONS)


def ontario_case_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard panels: counts, shares within each dimension and share text."""
    recs = ontario_records(_lines(spark, tables_dir), list(DASHBOARD_DIMENSIONS.values()))
    return dashboard_table(profile(recs, DASHBOARD_DIMENSIONS))


def ontario_share_within_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of each category within its dimension, over the five dimensions."""
    return shares_within(ontario_case_profile(spark, tables_dir))


def ontario_gender_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case counts per (gender, outcome) pair."""
    recs = ontario_records(_lines(spark, tables_dir), ["gender", "outcome"])
    return aggregate.count_by(recs, ["gender", "outcome"])


def ontario_outcome_share_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each age band, the share of cases with each outcome."""
    recs = ontario_records(_lines(spark, tables_dir), ["age_group", "outcome"])
    return aggregate.share_of_total(aggregate.count_by(recs, ["age_group", "outcome"]), "n", within="age_group")


def city_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's share of all cases."""
    return city_shares(ontario_records(_lines(spark, tables_dir), ["city"]))


def percent_text_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's share of cases with the dashboard's percent text."""
    shares = city_shares(ontario_records(_lines(spark, tables_dir), ["city"]))
    return shares.select("city", "pct", percent_text("pct").alias("pct_text"))


def nonblank_age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-band counts without the blank band (UNKNOWN stays)."""
    counts = aggregate.count_by(ontario_records(_lines(spark, tables_dir), ["age_group"]), "age_group")
    return drop_blank(counts, "age_group")


def ontario_weekly_cases_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per reported week (starting Monday) and reporting city."""
    return weekly_counts(ontario_records(_lines(spark, tables_dir), ["reported_date", "city"]))


def read_ontario_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named columns from quoted CSV lines with at least 14 fields (policy drop)."""
    names = ["row_id", "age_group", "gender", "acquisition", "outcome", "unit_name", "city"]
    return ontario_records(_lines(spark, tables_dir), names).select("line_id", *names)


def read_ontario_cases_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit name and city as the one-span quote repair reads them."""
    return legacy_records(_lines(spark, tables_dir))


def ontario_parse_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines where the quote repair and proper CSV parsing disagree."""
    return parse_disagreements(_lines(spark, tables_dir))


def ontario_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not a valid 18-field record, written to their own table."""
    out = session.fresh_folder(spark, "ontario-quarantine")
    return write_table(line_problems(_lines(spark, tables_dir)), out)


def latest_case_records(lines: DataFrame) -> DataFrame:
    """Records with an integer row id, ready to merge by ``row_id``."""
    recs = ontario_records(lines, ["row_id", "outcome", "city"])
    return recs.select(F.col("row_id").try_cast("bigint").alias("row_id"), "line_id", "received_at",
                       "outcome", "city").where(F.col("row_id").isNotNull())


def load_latest_cases(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Upsert records into the table at ``table_path`` keyed by row id, keeping the
    latest version (greatest ``received_at``, then ``line_id``) and the copy count."""
    state = upsert_latest(spark, table_path, latest_case_records(lines), key="row_id", line_id="line_id",
                          order=("received_at", "line_id"), values=("outcome", "city"))
    return state.select("row_id", "line_id", "received_at", "outcome", "city", "copies")


def ontario_latest_case_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each case after loading all lines into a fresh keyed table."""
    table = session.fresh_folder(spark, "ontario-latest")
    return load_latest_cases(spark, _lines(spark, tables_dir), table)


def ontario_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-section report as written text lines, read back from the written folder."""
    out = session.fresh_folder(spark, "ontario-report")
    write_report(spark, _lines(spark, tables_dir), out)
    return spark.read.text(f"{out}/report").withColumnRenamed("value", "line")


def ontario_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-section report, written from one scan; returns its counts."""
    return write_report(spark, _lines(spark, tables_dir), session.fresh_folder(spark, "ontario-report"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# These parse quotes differently from the jobs: the line is cut at every
# double quote, commas inside the odd (quoted) pieces are protected, and
# the rest splits on commas.  An odd number of quotes marks an unterminated
# quote.  Field i of the layout is f[i + 1].

RECORDS_CTE = """
WITH q AS (SELECT line_id, file_name, line_no, received_at, line, string_split(line, '"') AS parts
           FROM ontario_case_lines WHERE line_no > 1),
p AS (SELECT *, len(parts) % 2 = 1 AS quotes_ok,
             list_transform(string_split(array_to_string(list_transform(range(1, len(parts) + 1),
                 lambda i: CASE WHEN i % 2 = 0 THEN replace(parts[i], ',', chr(1)) ELSE parts[i] END), ''), ','),
                 lambda x: replace(x, chr(1), ',')) AS f
      FROM q),
r AS (SELECT * FROM p WHERE quotes_ok)
"""


def _ranked_sql(key: str, need: int) -> str:
    return RECORDS_CTE + f"""
, c AS (SELECT {key} AS k, count(*)::BIGINT AS n FROM r WHERE len(f) >= {need} GROUP BY 1)
SELECT n, list_sort(list(k)) AS members FROM c GROUP BY n ORDER BY n"""


ONTARIO_CASES_BY_OUTCOME_SQL = _ranked_sql("f[9]", 9)
ONTARIO_CASES_BY_GENDER_SQL = _ranked_sql("f[7]", 7)
ONTARIO_CASES_BY_ACQUISITION_SQL = _ranked_sql("f[8]", 8)
ONTARIO_CASES_BY_CITY_SQL = _ranked_sql("f[14]", 14)
ONTARIO_CASES_BY_AGE_GROUP_SQL = _ranked_sql("f[6]", 6)
ONTARIO_ACQUISITION_JOB_SQL = ONTARIO_CASES_BY_ACQUISITION_SQL

_PROFILE_CTE = RECORDS_CTE + """
, k AS (SELECT f FROM r WHERE len(f) >= 14),
prof AS (SELECT dimension, category, count(*)::BIGINT AS n FROM (
  SELECT 'gender' AS dimension, f[7] AS category FROM k UNION ALL SELECT 'outcome', f[9] FROM k UNION ALL
  SELECT 'city', f[14] FROM k UNION ALL SELECT 'age_group', f[6] FROM k UNION ALL
  SELECT 'acquisition', f[8] FROM k) GROUP BY 1, 2)
"""

ONTARIO_CASE_PROFILE_SQL = _PROFILE_CTE + "SELECT dimension, category, n FROM prof"
ONTARIO_REPORT_JOB_SQL = ONTARIO_CASE_PROFILE_SQL

ONTARIO_SHARE_WITHIN_DIMENSION_SQL = _PROFILE_CTE + """
SELECT dimension, category, n, (n * 100 / sum(n) OVER (PARTITION BY dimension))::DOUBLE AS pct FROM prof"""

_PCT_TEXT = ("CASE WHEN {p} IS NULL THEN NULL ELSE substr(regexp_replace(regexp_replace("
             "({p})::DECIMAL(38,12)::VARCHAR, '0+$', ''), '\\.$', ''), 1, 6) || ' %' END")

ONTARIO_CASE_DASHBOARD_SQL = _PROFILE_CTE + """
, d AS (SELECT * FROM prof WHERE dimension <> 'acquisition' AND NOT (dimension = 'age_group' AND category = '')),
s AS (SELECT dimension, category, n,
             CASE WHEN dimension = 'age_group' THEN NULL
                  ELSE (n * 100 / sum(n) OVER (PARTITION BY dimension))::DOUBLE END AS pct FROM d)
SELECT dimension, category, n, pct, """ + _PCT_TEXT.format(p="pct") + " AS pct_text FROM s"

ONTARIO_GENDER_OUTCOME_COUNTS_SQL = RECORDS_CTE + """
SELECT f[7] AS gender, f[9] AS outcome, count(*)::BIGINT AS n FROM r WHERE len(f) >= 9 GROUP BY 1, 2"""

_CITY_CTE = RECORDS_CTE + """
, c AS (SELECT f[14] AS city, count(*)::BIGINT AS n FROM r WHERE len(f) >= 14 GROUP BY 1),
s AS (SELECT city, n, (n * 100 / sum(n) OVER ())::DOUBLE AS pct FROM c)
"""

CITY_SHARE_OF_TOTAL_SQL = _CITY_CTE + "SELECT city, n, pct FROM s"

PERCENT_TEXT_SQL = _CITY_CTE + "SELECT city, pct, " + _PCT_TEXT.format(p="pct") + " AS pct_text FROM s"

NONBLANK_AGE_GROUPS_SQL = RECORDS_CTE + """
SELECT f[6] AS age_group, count(*)::BIGINT AS n FROM r WHERE len(f) >= 6 AND f[6] <> '' GROUP BY 1"""

ONTARIO_OUTCOME_SHARE_BY_AGE_GROUP_SQL = RECORDS_CTE + """
, c AS (SELECT f[6] AS age_group, f[9] AS outcome, count(*)::BIGINT AS n FROM r WHERE len(f) >= 9 GROUP BY 1, 2)
SELECT age_group, outcome, n, (n * 100 / sum(n) OVER (PARTITION BY age_group))::DOUBLE AS pct FROM c"""

ONTARIO_WEEKLY_CASES_BY_CITY_SQL = RECORDS_CTE + """
, d AS (SELECT try_strptime(f[3], '%Y-%m-%d')::DATE AS reported, f[14] AS city FROM r WHERE len(f) >= 14)
SELECT (reported - (isodow(reported) - 1)::INTEGER) AS week_start, city, count(*)::BIGINT AS n
FROM d WHERE reported IS NOT NULL GROUP BY 1, 2"""

READ_ONTARIO_CASES_SQL = RECORDS_CTE + """
SELECT line_id, f[1] AS row_id, f[6] AS age_group, f[7] AS gender, f[8] AS acquisition, f[9] AS outcome,
       f[12] AS unit_name, f[14] AS city FROM r WHERE len(f) >= 14"""

ONTARIO_LINE_QUARANTINE_SQL = RECORDS_CTE + """
SELECT line_id, file_name, line_no, len(f)::INTEGER AS n_fields,
       CASE WHEN NOT quotes_ok THEN 'bad_quote' WHEN len(f) < 18 THEN 'short' ELSE 'long' END AS reason
FROM p WHERE NOT quotes_ok OR len(f) <> 18"""

ONTARIO_LATEST_CASE_LINES_SQL = RECORDS_CTE + """
, k AS (SELECT TRY_CAST(f[1] AS BIGINT) AS row_id, line_id, received_at, f[9] AS outcome, f[14] AS city
        FROM r WHERE len(f) >= 14 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
SELECT row_id, arg_max(line_id, (received_at, line_id)) AS line_id,
       arg_max(received_at, (received_at, line_id)) AS received_at,
       arg_max(outcome, (received_at, line_id)) AS outcome, arg_max(city, (received_at, line_id)) AS city,
       count(*)::BIGINT AS copies
FROM k GROUP BY row_id"""

OUTCOME_COUNTS_SQL = RECORDS_CTE + """
SELECT f[9] AS outcome, count(*)::BIGINT AS n FROM r WHERE len(f) >= 9 GROUP BY 1"""

ON_TIME_WEEKLY_CASES_SQL = RECORDS_CTE + """
, d AS (SELECT try_strptime(f[3], '%Y-%m-%d')::DATE AS reported, f[14] AS city, received_at
        FROM r WHERE len(f) >= 14),
w AS (SELECT (reported - (isodow(reported) - 1)::INTEGER) AS week_start, city, received_at FROM d
      WHERE reported IS NOT NULL)
SELECT week_start, city, count(*)::BIGINT AS n FROM w
WHERE received_at < week_start::TIMESTAMP + INTERVAL 21 DAY GROUP BY 1, 2"""

DASHBOARD_SHARES_SQL = _PROFILE_CTE + """
, d AS (SELECT * FROM prof WHERE dimension <> 'acquisition' AND NOT (dimension = 'age_group' AND category = ''))
SELECT dimension, category, n,
       CASE WHEN dimension = 'age_group' THEN NULL
            ELSE (n * 100 / sum(n) OVER (PARTITION BY dimension))::DOUBLE END AS pct FROM d"""

# The one-span repair, done by position: the text between the first two quotes loses its commas.
_LEGACY_CTE = """
WITH a AS (SELECT line_id, line, strpos(line, '"') AS i1 FROM ontario_case_lines WHERE line_no > 1),
b AS (SELECT *, CASE WHEN i1 > 0 THEN strpos(substr(line, i1 + 1), '"') END AS i2 FROM a),
lg AS (SELECT line_id, line,
              CASE WHEN i1 = 0 THEN string_split(line, ',')
                   WHEN i2 > 0 THEN string_split(substr(line, 1, i1 - 1)
                        || replace(substr(line, i1 + 1, i2 - 1), ',', '') || substr(line, i1 + i2 + 1), ',')
              END AS l
       FROM b)
"""

READ_ONTARIO_CASES_LEGACY_SQL = _LEGACY_CTE + """
SELECT line_id, l[12] AS unit_name, l[14] AS city FROM lg WHERE len(l) >= 18"""

ONTARIO_PARSE_DISAGREEMENTS_SQL = RECORDS_CTE + "," + _LEGACY_CTE.replace("WITH ", "", 1) + """
, j AS (SELECT p.line_id, p.f, lg.l FROM p JOIN lg ON p.line_id = lg.line_id),
d AS (SELECT line_id, len(f)::INTEGER AS proper_fields, len(l)::INTEGER AS legacy_fields,
             CASE WHEN l IS NOT NULL THEN (list_position(list_transform(range(1, greatest(len(f), len(l)) + 1),
                  lambda i: f[i] IS DISTINCT FROM l[i]), true) - 1)::INTEGER END AS first_diff
      FROM j)
SELECT * FROM d WHERE legacy_fields IS NULL OR first_diff >= 0"""

_TITLES = ", ".join(f"('{d}', '{t}')" for d, t in REPORT_TITLES.items())

ONTARIO_REPORT_TEXT_SQL = _PROFILE_CTE + f"""
, titles(dimension, title) AS (VALUES {_TITLES}),
b AS (SELECT dimension, n, string_agg(category, ', ' ORDER BY category) AS members FROM prof GROUP BY 1, 2)
SELECT title AS line FROM titles WHERE dimension IN (SELECT dimension FROM prof)
UNION ALL SELECT n::VARCHAR || chr(9) || members FROM b"""
