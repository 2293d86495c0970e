"""Player jobs: players per nationality and market-value totals.

Player records are plain comma-separated lines of 89 fields; records with
fewer than 12 fields are dropped.  Market values such as ``€110.5M`` are
routed by :func:`tallyframe.functions.money.value_status` and summed as
exact decimals in thousands, per currency symbol, with no conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import session, tables
from tallyframe.functions.fields import label
from tallyframe.functions.money import MALFORMED, OK, UNKNOWN_SUFFIX, ZERO, amount_thousands, currency, \
    value_status
from tallyframe.functions.percent import percent_text
from tallyframe.operators import aggregate, sketches
from tallyframe.plans.cases import ranked_counts
from tallyframe.sources import records as rec
from tallyframe.sources.tables_out import write_table

MIN_FIELDS = 12
VALUATION_LABEL = "%s -> Valuation at : %s [units] -> K"


def player_records(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Player records with the fields the jobs read (``records.PLAYER_FIELDS``)."""
    return rec.plain_records(lines, rec.PLAYER_FIELDS, on_error=on_error, min_fields=MIN_FIELDS)


def priced(records: DataFrame) -> DataFrame:
    """Add ``currency``, ``status`` and exact ``amount_k`` for each record's value."""
    return records.withColumns({
        "currency": currency("value"),
        "status": value_status("value"),
        "amount_k": amount_thousands("value"),
    })


def valuation(records: DataFrame, include_zero: bool = False, by: tuple[str, ...] = ("nationality",),
              count: str | None = None, on_error: str = "drop") -> DataFrame:
    """Total value in thousands per ``by`` and currency, as DOUBLE (summed as decimals).

    Only ok values count; ``include_zero`` also keeps zero values, so groups
    whose values are all zero appear with total 0.  A malformed value is left
    out (``on_error="drop"``) or stops the job (``on_error="fail"``); values
    with an unknown suffix are always left out.
    """
    statuses = [OK, ZERO] if include_zero else [OK]
    rows = priced(records)
    if on_error == "fail":
        message = F.concat(F.lit("malformed money value at line_id "), F.col("line_id").cast("string"))
        rows = rows.where(F.when(F.col("status") == MALFORMED, F.raise_error(message).cast("boolean"))
                          .otherwise(F.lit(True)))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    kept = rows.where(F.col("status").isin(statuses))
    aggs = [F.sum("amount_k").alias("__total")]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    out = kept.groupBy(*by, "currency").agg(*aggs)
    return out.withColumn("total_k", F.col("__total").cast("double")).drop("__total")


def valuation_buckets(records: DataFrame) -> DataFrame:
    """Valuation labels grouped by equal exact total, ascending: ``total_k, members``."""
    kept = priced(records).where(F.col("status") == OK)
    totals = kept.groupBy("nationality", "currency").agg(F.sum("amount_k").alias("total"))
    labelled = totals.select("total", label(VALUATION_LABEL, "nationality", "currency").alias("label"))
    buckets = aggregate.bucket_by_total(labelled, "label", "total")
    return buckets.orderBy("total").select(F.col("total").cast("double").alias("total_k"), "members")


def value_quarantine(records: DataFrame) -> DataFrame:
    """Records whose value cannot be summed (malformed or unknown suffix), with the status."""
    bad = priced(records).where(F.col("status").isin(MALFORMED, UNKNOWN_SUFFIX))
    return bad.select("line_id", "file_name", "line_no", "value", "status")


def nationality_shares(records: DataFrame, symbol: str = "€") -> DataFrame:
    """Each nationality's share of all ok value in one currency, with percent text."""
    kept = priced(records).where((F.col("status") == OK) & (F.col("currency") == symbol))
    totals = aggregate.sum_by(kept, "nationality", "amount_k")
    # both sides of the division are exact decimal sums, so the share does not depend on task order
    everything = totals.agg(F.sum("total").cast("double")).scalar()
    shares = totals.select("nationality", F.col("total").cast("double").alias("total_k"))
    shares = shares.withColumn("pct", F.try_divide(F.col("total_k") * 100, everything))
    return shares.select("nationality", "total_k", "pct", percent_text("pct").alias("pct_text"))


def median_values(records: DataFrame) -> DataFrame:
    """Approximate median ok value in thousands per nationality, with the exact player count."""
    kept = priced(records).where(F.col("status") == OK)
    return sketches.approx_quantiles(kept, "nationality", "amount_k", [0.5], ["approx_median_k"],
                                     count_name="players")


def mean_ages(records: DataFrame) -> DataFrame:
    """Unrounded mean age per nationality over records whose age is an integer."""
    aged = records.select("nationality", F.col("age").try_cast("bigint").alias("age_n")).where(F.col("age_n").isNotNull())
    return aged.groupBy("nationality").agg(F.count(F.lit(1)).alias("players"), F.avg("age_n").alias("mean_age"))


# ---------------------------------------------------------------- table form

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_records(tables.player_lines(spark, tables_dir))


def players_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationalities grouped by player count, ascending."""
    return ranked_counts(_records(spark, tables_dir), "nationality")


def valuation_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total ok value in thousands per nationality and currency symbol."""
    return valuation(_records(spark, tables_dir)).select("nationality", "currency", "total_k")


def valuation_including_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As valuation_by_nationality, also listing groups whose values are all zero."""
    return valuation(_records(spark, tables_dir), include_zero=True).select("nationality", "currency", "total_k")


def valuation_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total ok value in thousands and player count per currency symbol."""
    return valuation(_records(spark, tables_dir), by=(), count="players").select("currency", "players", "total_k")


def club_value_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total ok value in thousands per club (blank is a club) and currency."""
    return valuation(_records(spark, tables_dir), by=("club",)).select("club", "currency", "total_k")


def valuation_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation labels grouped by equal total, ascending."""
    return valuation_buckets(_records(spark, tables_dir))


def nationality_value_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each nationality's share of all ok value in euros."""
    return nationality_shares(_records(spark, tables_dir), "€")


def player_value_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's value routed to ok, zero, unknown_suffix or malformed."""
    return priced(_records(spark, tables_dir)).select("line_id", "nationality", "value", "status")


def player_value_thousands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's currency symbol, status and exact amount in thousands."""
    return priced(_records(spark, tables_dir)).select("line_id", "value", "currency", "status", "amount_k")


def player_value_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value cannot be summed, written to their own table."""
    out = session.fresh_folder(spark, "player-quarantine")
    return write_table(value_quarantine(_records(spark, tables_dir)), out)


def mean_player_age_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean player age per nationality."""
    return mean_ages(_records(spark, tables_dir))


def approx_median_value_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median ok value in thousands per nationality."""
    return median_values(_records(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Field i of the layout is f[i + 1].

_PRICED_CTE = r"""
WITH r AS (SELECT line_id, file_name, line_no, string_split(line, ',') AS f FROM player_lines WHERE line_no > 1),
k AS (SELECT line_id, file_name, line_no, f[4] AS age, f[6] AS nationality, f[10] AS club, f[12] AS v
      FROM r WHERE len(f) >= 12),
s AS (SELECT *, substr(v, 1, 1) AS currency,
        CASE WHEN length(v) <= 1 THEN 'malformed' WHEN length(v) = 2 THEN 'zero'
             WHEN right(v, 1) IN ('K', 'M') AND regexp_full_match(substr(v, 2, length(v) - 2), '[0-9]+(\.[0-9]+)?')
                  THEN 'ok'
             WHEN right(v, 1) IN ('K', 'M') THEN 'malformed' ELSE 'unknown_suffix' END AS status
      FROM k),
m AS (SELECT *, CASE WHEN status = 'ok' THEN (CAST(substr(v, 2, length(v) - 2) AS DECIMAL(30,9))
                          * CASE WHEN right(v, 1) = 'M' THEN 1000 ELSE 1 END)::DECIMAL(18,3)
                     WHEN status = 'zero' THEN 0::DECIMAL(18,3) END AS amount_k
      FROM s)
"""

PLAYERS_BY_NATIONALITY_SQL = r"""
WITH r AS (SELECT string_split(line, ',') AS f FROM player_lines WHERE line_no > 1),
c AS (SELECT f[6] AS k, count(*)::BIGINT AS n FROM r WHERE len(f) >= 12 GROUP BY 1)
SELECT n, list_sort(list(k)) AS members FROM c GROUP BY n ORDER BY n"""
PLAYERS_BY_NATIONALITY_JOB_SQL = PLAYERS_BY_NATIONALITY_SQL

VALUATION_BY_NATIONALITY_SQL = _PRICED_CTE + """
SELECT nationality, currency, sum(amount_k)::DOUBLE AS total_k FROM m WHERE status = 'ok' GROUP BY 1, 2"""

VALUATION_INCLUDING_ZERO_SQL = _PRICED_CTE + """
SELECT nationality, currency, sum(amount_k)::DOUBLE AS total_k FROM m WHERE status IN ('ok', 'zero') GROUP BY 1, 2"""

VALUATION_BY_CURRENCY_SQL = _PRICED_CTE + """
SELECT currency, count(*)::BIGINT AS players, sum(amount_k)::DOUBLE AS total_k FROM m WHERE status = 'ok' GROUP BY 1"""

CLUB_VALUE_TOTALS_SQL = _PRICED_CTE + """
SELECT club, currency, sum(amount_k)::DOUBLE AS total_k FROM m WHERE status = 'ok' GROUP BY 1, 2"""

VALUATION_RANKING_SQL = _PRICED_CTE + """
, t AS (SELECT nationality || ' -> Valuation at : ' || currency || ' [units] -> K' AS label, sum(amount_k) AS total
        FROM m WHERE status = 'ok' GROUP BY nationality, currency)
SELECT total::DOUBLE AS total_k, list_sort(list(label)) AS members FROM t GROUP BY total ORDER BY total"""
VALUATION_BY_NATIONALITY_JOB_SQL = VALUATION_RANKING_SQL

NATIONALITY_VALUE_SHARE_SQL = _PRICED_CTE + """
, t AS (SELECT nationality, sum(amount_k)::DOUBLE AS total_k FROM m WHERE status = 'ok' AND currency = '€'
        GROUP BY 1),
p AS (SELECT nationality, total_k, total_k * 100 / sum(total_k) OVER () AS pct FROM t)
SELECT nationality, total_k, pct, substr(regexp_replace(regexp_replace(pct::DECIMAL(38,12)::VARCHAR, '0+$', ''),
       '\\.$', ''), 1, 6) || ' %' AS pct_text FROM p"""

PLAYER_VALUE_STATUS_SQL = _PRICED_CTE + "SELECT line_id, nationality, v AS value, status FROM m"

PLAYER_VALUE_THOUSANDS_SQL = _PRICED_CTE + "SELECT line_id, v AS value, currency, status, amount_k FROM m"

PLAYER_VALUE_QUARANTINE_SQL = _PRICED_CTE + """
SELECT line_id, file_name, line_no, v AS value, status FROM m WHERE status IN ('malformed', 'unknown_suffix')"""

MEAN_PLAYER_AGE_BY_NATIONALITY_SQL = _PRICED_CTE + """
SELECT nationality, count(*)::BIGINT AS players, avg(TRY_CAST(age AS BIGINT))::DOUBLE AS mean_age
FROM m WHERE TRY_CAST(age AS BIGINT) IS NOT NULL GROUP BY 1"""

VALUATION_WITH_PLAYERS_SQL = _PRICED_CTE + """
SELECT nationality, currency, sum(amount_k)::DOUBLE AS total_k, count(*)::BIGINT AS players
FROM m WHERE status = 'ok' GROUP BY 1, 2"""
