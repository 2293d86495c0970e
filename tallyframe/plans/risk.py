"""Risk figures per ticker from daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe import tables
from tallyframe.functions.dates import US_DATE, parse_date
from tallyframe.plans.prices import PLAIN_DECIMAL, symbol
from tallyframe.sources import records as rec


def closing_prices(lines: DataFrame) -> DataFrame:
    """One last price above 0 per ``symbol`` and ``day``; of several, that of the greatest line number."""
    recs = rec.plain_records(lines, {"day": 0, "last": 4}, on_error="drop")
    typed = recs.select(symbol("file_name").alias("symbol"), parse_date("day", US_DATE).alias("day"), "line_no",
                        F.when(F.col("last").rlike(PLAIN_DECIMAL), F.col("last").cast("double")).alias("price"))
    return typed.where("day is not null and price > 0").groupBy("symbol", "day").agg(F.max_by("price", "line_no").alias("price"))


def risk_figures(prices: DataFrame) -> DataFrame:
    """Total return, volatility, deepest fall and beta of every symbol with two returns or more.

    ``prices`` has one ``price`` per ``symbol`` and ``day``.  The market's return on a day is the mean of
    all symbols' returns.  ``beta`` is NULL where the market did not vary.

    The windows hold one symbol's days, so their size is bounded by the calendar.
    """
    history = Window.partitionBy("symbol").orderBy("day")
    moves = prices.select("symbol", "day", "price", (F.col("price") / F.lag("price").over(history) - 1).alias("return"),
                          (1 - F.col("price") / F.max("price").over(history)).alias("fall"))
    market = moves.groupBy("day").agg(F.avg("return").alias("market"))
    market_return = F.when(F.col("return").isNotNull(), F.col("market"))
    return (moves.join(market, "day").groupBy("symbol").agg(
        F.count("*").alias("days"),
        (F.max_by("price", "day") / F.min_by("price", "day") - 1).alias("total_return"),
        F.stddev_samp("return").alias("volatility"), F.max("fall").alias("max_drawdown"),
        F.try_divide(F.covar_samp("return", market_return), F.var_samp(market_return)).alias("beta"))
        .where("days > 2"))


def ticker_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk figures of every ticker in the price lines."""
    return risk_figures(closing_prices(tables.price_lines(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TICKER_RISK_REPORT_SQL = r"""
WITH r AS (SELECT replace(replace(file_name, 'prices/', ''), '.csv', '') AS symbol, line_no, string_split(line, ',') AS f
           FROM price_lines WHERE line_no > 1),
t AS (SELECT symbol, line_no, try_strptime(f[1], '%m/%d/%Y')::DATE AS d,
             CASE WHEN regexp_full_match(f[5], '[0-9]+(\.[0-9]+)?') THEN f[5]::DOUBLE END AS price FROM r WHERE len(f) >= 5),
p AS (SELECT symbol, d, arg_max(price, line_no) AS price FROM t WHERE d IS NOT NULL AND price > 0 GROUP BY 1, 2),
m AS (SELECT *, price / lag(price) OVER w - 1 AS ret, 1 - price / max(price) OVER w AS fall
      FROM p WINDOW w AS (PARTITION BY symbol ORDER BY d)),
a AS (SELECT *, avg(ret) OVER (PARTITION BY d) AS market FROM m)
SELECT symbol, count(*)::BIGINT AS days, arg_max(price, d) / arg_min(price, d) - 1 AS total_return,
       stddev_samp(ret) AS volatility, max(fall) AS max_drawdown,
       covar_samp(ret, market) / nullif(var_samp(market) FILTER (WHERE ret IS NOT NULL), 0) AS beta
FROM a GROUP BY symbol HAVING count(ret) >= 2"""
