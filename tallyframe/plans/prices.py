"""Price jobs: trading dates grouped by daily high, per ticker.

Price files hold one ticker each (``prices/<TICKER>.csv``) with lines
``time,open,high,low,last,change,volume`` and dates as MM/dd/yyyy.  Highs
are compared as numbers, so ``9.5`` and ``9.50`` are one group, and dates
are real dates, so they sort chronologically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import session, tables
from tallyframe.functions.dates import US_DATE, parse_date, us_date_text
from tallyframe.functions.fields import split_plain
from tallyframe.operators import aggregate, sketches
from tallyframe.sources import records as rec
from tallyframe.sources.tables_out import write_table

# A plain decimal number (the high), a decimal with an optional sign, and an integer.  They end
# with \z because $ would also accept a line end after the number.
PLAIN_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
SIGNED_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER = r"\A[+-]?[0-9]+\z"
WIDTH = len(rec.PRICE_FIELDS)


def symbol(file_name: Column | str) -> Column:
    """Ticker symbol: the file name without ``prices/`` and ``.csv``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(F.regexp_replace(c, r"^prices/", ""), r"\.csv$", "")


def high_fields(line: Column | str = "line") -> dict[str, Column]:
    """Number of ``fields``, ``trade_date`` and ``high`` of a price line; NULL where one does not parse."""
    f = split_plain(line)
    high = F.get(f, 2)
    return {"fields": F.size(f), "trade_date": parse_date(F.get(f, 0), US_DATE),
            "high": F.when(high.rlike(PLAIN_DECIMAL), high.cast("double"))}


def daily_highs(lines: DataFrame) -> DataFrame:
    """``symbol, trade_date, high`` per record; records without a valid date or plain high are dropped."""
    recs = rec.plain_records(lines, {"trade_date": 0, "high": 2}, on_error="drop")
    typed = recs.select(symbol("file_name").alias("symbol"),
                        parse_date("trade_date", US_DATE).alias("trade_date"),
                        F.when(F.col("high").rlike(PLAIN_DECIMAL), F.col("high").cast("double")).alias("high"))
    return rec.emit_where(typed, F.col("trade_date").isNotNull() & F.col("high").isNotNull(),
                          {c: F.col(c) for c in ("symbol", "trade_date", "high")})


def group_dates_by_high(highs: DataFrame) -> DataFrame:
    """One row per (symbol, high) with every trade date, ascending (repeats kept)."""
    grouped = highs.groupBy("symbol", "high").agg(F.sort_array(F.collect_list("trade_date")).alias("dates"))
    return grouped.orderBy("symbol", "high")


def join_dates_by_high(highs: DataFrame) -> DataFrame:
    """One row per (symbol, high) with its dates as MM/dd/yyyy text, chronological, no separator."""
    return aggregate.concat_by(highs, ["symbol", "high"], us_date_text("trade_date"), F.col("trade_date"))


def count_highs(highs: DataFrame) -> DataFrame:
    """Days per distinct (symbol, high)."""
    return aggregate.count_by(highs, ["symbol", "high"])


def bucket_highs(highs: DataFrame) -> DataFrame:
    """Per symbol, highs grouped by how many days had them, ascending numerically."""
    counts = count_highs(highs)
    grouped = counts.groupBy("symbol", "n").agg(F.sort_array(F.collect_list("high")).alias("members"))
    return grouped.orderBy("symbol", "n")


def sort_highs(highs: DataFrame) -> DataFrame:
    """All records in order of symbol, high, then date (a distributed range sort)."""
    return highs.select("symbol", "high", "trade_date").orderBy("symbol", "high", "trade_date")


def high_quartiles(highs: DataFrame) -> DataFrame:
    """Approximate quartiles of the daily high per symbol, with the exact day count."""
    return sketches.approx_quantiles(highs, "symbol", "high", [0.25, 0.5, 0.75], ["q25", "q50", "q75"],
                                     count_name="days")


def _typed_columns(f: Column) -> dict[str, Column]:
    return {
        "trade_date": parse_date(F.get(f, 0), US_DATE),
        "open": F.get(f, 1), "high": F.get(f, 2), "low": F.get(f, 3), "last": F.get(f, 4),
        "change": F.get(f, 5), "volume": F.get(f, 6),
    }


def _checked(lines: DataFrame) -> DataFrame:
    body = rec.body_lines(lines).select("line_id", "file_name", "line_no", F.split("line", ",", -1).alias("f"))
    cols = _typed_columns(F.col("f"))
    numbers_ok = F.lit(True)
    for name in ("open", "high", "low", "last", "change"):
        numbers_ok = numbers_ok & cols[name].rlike(SIGNED_DECIMAL)
    numbers_ok = numbers_ok & cols["volume"].rlike(INTEGER) & cols["volume"].try_cast("bigint").isNotNull()
    reason = (F.when(F.coalesce(F.size("f"), F.lit(0)) < WIDTH, "short")
              .when(cols["trade_date"].isNull(), "bad_date")
              .when(~numbers_ok, "bad_number"))
    return body.select("*", reason.alias("reason"))


def typed_prices(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed daily prices; a line that does not type follows ``on_error``."""
    checked = _checked(lines)
    cols = _typed_columns(F.col("f"))
    typed = {"line_id": F.col("line_id"), "symbol": symbol("file_name"), "trade_date": cols["trade_date"]}
    typed.update({c: cols[c].cast("double") for c in ("open", "high", "low", "last", "change")})
    typed["volume"] = cols["volume"].try_cast("bigint")
    return rec.emit_where(checked, F.col("reason").isNull(), typed, on_error=on_error,
                          what="price line does not parse")


def price_problems(lines: DataFrame) -> DataFrame:
    """Lines that cannot be typed, with the first reason: short, bad_date or bad_number."""
    return rec.emit_where(_checked(lines), F.col("reason").isNotNull(),
                          {c: F.col(c) for c in ("line_id", "file_name", "line_no", "reason")})


# ---------------------------------------------------------------- table form

def _highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_highs(tables.price_lines(spark, tables_dir))


def dates_by_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, every distinct daily high with all its dates, ascending by high."""
    return group_dates_by_high(_highs(spark, tables_dir))


def high_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per distinct daily high, per ticker."""
    return count_highs(_highs(spark, tables_dir))


def high_frequency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, highs grouped by how many days had them."""
    return bucket_highs(_highs(spark, tables_dir))


def dates_joined_by_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and high, the dates as one chronological text."""
    return join_dates_by_high(_highs(spark, tables_dir))


def prices_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily highs in order of ticker, high and date."""
    return sort_highs(_highs(spark, tables_dir))


def approx_high_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the daily high per ticker."""
    return high_quartiles(_highs(spark, tables_dir))


def typed_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed price lines; lines that do not parse are dropped."""
    return typed_prices(tables.price_lines(spark, tables_dir), on_error="drop")


def price_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price lines that cannot be typed, written to their own table."""
    out = session.fresh_folder(spark, "price-quarantine")
    return write_table(price_problems(tables.price_lines(spark, tables_dir)), out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HIGHS_CTE = r"""
WITH r AS (SELECT line_id, file_name, string_split(line, ',') AS f FROM price_lines WHERE line_no > 1),
h AS (SELECT regexp_replace(regexp_replace(file_name, '^prices/', ''), '\.csv$', '') AS symbol,
             try_strptime(f[1], '%m/%d/%Y')::DATE AS trade_date, CAST(f[3] AS DOUBLE) AS high
      FROM r WHERE len(f) >= 3 AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?')
        AND try_strptime(f[1], '%m/%d/%Y') IS NOT NULL)
"""

DATES_BY_HIGH_SQL = _HIGHS_CTE + """
SELECT symbol, high, list_sort(list(trade_date)) AS dates FROM h GROUP BY 1, 2 ORDER BY 1, 2"""
DATES_BY_HIGH_JOB_SQL = DATES_BY_HIGH_SQL

HIGH_FREQUENCY_SQL = _HIGHS_CTE + "SELECT symbol, high, count(*)::BIGINT AS n FROM h GROUP BY 1, 2"

HIGH_FREQUENCY_BUCKETS_SQL = _HIGHS_CTE + """
, c AS (SELECT symbol, high, count(*)::BIGINT AS n FROM h GROUP BY 1, 2)
SELECT symbol, n, list_sort(list(high)) AS members FROM c GROUP BY 1, 2 ORDER BY 1, 2"""

DATES_JOINED_BY_HIGH_SQL = _HIGHS_CTE + """
SELECT symbol, high, string_agg(strftime(trade_date, '%m/%d/%Y'), '' ORDER BY trade_date) AS joined
FROM h GROUP BY 1, 2"""

PRICES_SORTED_SQL = _HIGHS_CTE + "SELECT symbol, high, trade_date FROM h ORDER BY 1, 2, 3"

_TYPED_CTE = r"""
WITH r AS (SELECT line_id, file_name, line_no, string_split(coalesce(line, ''), ',') AS f
           FROM price_lines WHERE line_no > 1),
c AS (SELECT *, try_strptime(f[1], '%m/%d/%Y')::DATE AS d,
             regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
             AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
             AND regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[7], '[+-]?[0-9]+')
             AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL AS numbers_ok
      FROM r),
q AS (SELECT *, CASE WHEN len(f) < 7 THEN 'short' WHEN d IS NULL THEN 'bad_date'
                     WHEN NOT numbers_ok THEN 'bad_number' END AS reason FROM c)
"""

TYPED_DAILY_PRICES_SQL = _TYPED_CTE + r"""
SELECT line_id, regexp_replace(regexp_replace(file_name, '^prices/', ''), '\.csv$', '') AS symbol, d AS trade_date,
       f[2]::DOUBLE AS open, f[3]::DOUBLE AS high, f[4]::DOUBLE AS low, f[5]::DOUBLE AS last,
       f[6]::DOUBLE AS change, f[7]::BIGINT AS volume
FROM q WHERE reason IS NULL"""

PRICE_LINE_QUARANTINE_SQL = _TYPED_CTE + "SELECT line_id, file_name, line_no, reason FROM q WHERE reason IS NOT NULL"
