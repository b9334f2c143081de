"""Jobs over price histories, forecast series, feed bars and the tick log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import quotes as qt
from ..operators import series as sr
from ..operators import sketches as sk
from ..operators import ticks as tk
from ..operators import advice as adv
from ..sources.sinks import stage
from .advice import advice_frame, advice_sides
from .common import DEFAULT_AS_OF, advice_ctes, sql_date, tables, written

# Two trading weeks ending on the advice date.
QUOTE_RANGE_DAYS = 11


def trailing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 25, last 50 or all history rows of every ticker, per horizon."""
    return sr.trailing_history(tables(spark, tables_dir).price_history)


TRAILING_HISTORY_SQL = """
WITH n AS (
  SELECT ticker, price_date, price,
         row_number() OVER (PARTITION BY ticker
                            ORDER BY price_date DESC, price DESC NULLS LAST) AS rn
  FROM price_history),
m AS (SELECT * FROM (VALUES (1, 25), (3, 50), (6, NULL)) v(months, lim))
SELECT CAST(m.months AS INTEGER) AS months, n.ticker, n.price_date, n.price
FROM n JOIN m ON m.lim IS NULL OR n.rn <= m.lim"""


def leading_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 31, first 91 or all forecast rows of every ticker, per horizon."""
    return sr.leading_forecast(tables(spark, tables_dir).forecast_series)


LEADING_FORECAST_SQL = """
WITH n AS (
  SELECT ticker, price_date, price,
         row_number() OVER (PARTITION BY ticker
                            ORDER BY price_date ASC, price ASC NULLS FIRST) AS rn
  FROM forecast_series),
m AS (SELECT * FROM (VALUES (1, 31), (3, 91), (6, NULL)) v(months, lim))
SELECT CAST(m.months AS INTEGER) AS months, n.ticker, n.price_date, n.price
FROM n JOIN m ON m.lim IS NULL OR n.rn <= m.lim"""


def ticker_history(spark: SparkSession, tables_dir: str,
                   as_of: dt.date | None = None) -> DataFrame:
    """Recent history of each advised ticker that has a forecast series, per horizon."""
    t = tables(spark, tables_dir)
    ok, labelled, quoted = advice_sides(t, as_of)
    pairs = stage(adv.advised_pairs(ok, t.recommendations, labelled, quoted, "months"), "advised_pairs")
    return sr.ticker_history(pairs, t.price_history, t.forecast_series)


TICKER_HISTORY_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """,
pairs AS (SELECT DISTINCT months, ticker FROM adv
          WHERE ticker IN (SELECT ticker FROM forecast_series)),
th AS (""" + TRAILING_HISTORY_SQL + """)
SELECT th.months, th.ticker, th.price_date, th.price
FROM th JOIN pairs p ON p.months = th.months AND p.ticker = th.ticker"""


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each held or recommended ticker has a forecast series and a history."""
    t = tables(spark, tables_dir)
    return sr.series_coverage(t.holdings, t.recommendations, t.forecast_series, t.price_history)


SERIES_COVERAGE_SQL = """
WITH t AS (SELECT ticker FROM holdings UNION SELECT ticker FROM recommendations)
SELECT ticker, ticker IN (SELECT ticker FROM forecast_series) AS has_series,
       ticker IN (SELECT ticker FROM price_history) AS has_history
FROM t WHERE ticker IS NOT NULL"""


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day price returns per ticker."""
    return sr.daily_returns(tables(spark, tables_dir).price_history)


DAILY_RETURNS_SQL = """
WITH d AS (SELECT ticker, price_date, max(price) AS price FROM price_history
           WHERE price IS NOT NULL GROUP BY ticker, price_date),
l AS (SELECT ticker, price_date, price,
             lag(price_date) OVER (PARTITION BY ticker ORDER BY price_date) AS prev_date,
             lag(price) OVER (PARTITION BY ticker ORDER BY price_date) AS prev_price
      FROM d)
SELECT ticker, price_date, prev_date, price, price / nullif(prev_price, 0) - 1 AS ret
FROM l WHERE prev_date IS NOT NULL"""


def rolling_volatility_20d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 20-day volatility of daily returns per ticker."""
    return sr.rolling_volatility(sr.daily_returns(tables(spark, tables_dir).price_history), 20)


ROLLING_VOLATILITY_20D_SQL = """
WITH r AS (""" + DAILY_RETURNS_SQL + """),
w AS (SELECT ticker, price_date,
             row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS n,
             stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY price_date
                                    ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20d
      FROM r)
SELECT ticker, price_date, vol_20d FROM w WHERE n >= 20"""


def quotes_in_range(spark: SparkSession, tables_dir: str,
                    as_of: dt.date | None = None) -> DataFrame:
    """Adjusted closes of recommended tickers over the two trading weeks to the advice date."""
    t = tables(spark, tables_dir)
    end = as_of or DEFAULT_AS_OF
    return qt.quotes_in_range(t.quotes, t.recommendations,
                              end - dt.timedelta(days=QUOTE_RANGE_DAYS), end)


QUOTES_IN_RANGE_SQL = """
SELECT ticker, quote_date, adj_close AS close FROM quotes
WHERE quote_date BETWEEN """ + sql_date(DEFAULT_AS_OF - dt.timedelta(days=QUOTE_RANGE_DAYS)) + """
  AND """ + sql_date(DEFAULT_AS_OF) + """
  AND ticker IN (SELECT ticker FROM recommendations WHERE ticker IS NOT NULL)"""


def quote_board(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each advice row with its ticker's close on the previous calendar day."""
    t = tables(spark, tables_dir)
    day = as_of or DEFAULT_AS_OF
    return qt.quote_board(advice_frame(t, day),
                          qt.closes_on(t.quotes, day - dt.timedelta(days=1)))


QUOTE_BOARD_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """
SELECT a.request_id, a.ticker, a.trend,
       round_even(q.close_price * 100, 0) / 100 AS previous_close,
       coalesce(a.trend = 'Down', false) AS is_down
FROM adv a LEFT JOIN quotes q
  ON q.ticker = a.ticker AND q.quote_date = """ + sql_date(DEFAULT_AS_OF - dt.timedelta(days=1))


def missing_quote_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days inside each ticker's quoted span with no bar."""
    return qt.missing_quote_days(tables(spark, tables_dir).quotes)


MISSING_QUOTE_DAYS_SQL = """
WITH days AS (SELECT DISTINCT quote_date FROM quotes),
span AS (SELECT ticker, min(quote_date) AS lo, max(quote_date) AS hi FROM quotes GROUP BY ticker)
SELECT s.ticker, d.quote_date FROM span s JOIN days d ON d.quote_date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.ticker = s.ticker AND q.quote_date = d.quote_date)"""


def dedup_ticks(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The tick log without redeliveries, written as a table."""
    return written(tk.dedup_ticks(tables(spark, tables_dir).quote_ticks), "dedup_ticks", path)


DEDUP_TICKS_SQL = """
SELECT DISTINCT tick_id, ticker, ts, price, qty, received_at FROM quote_ticks"""

VALID_TICKS_CTE = """
v AS (SELECT DISTINCT tick_id, ticker, ts, price, qty,
             CAST(timezone('UTC', ts) AS DATE) AS trade_date
      FROM quote_ticks WHERE price IS NOT NULL AND price > 0)"""


def daily_bars_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low, close and volume per ticker from the tick log."""
    return tk.daily_bars(tk.valid_ticks(tables(spark, tables_dir).quote_ticks))


DAILY_BARS_FROM_TICKS_SQL = "WITH " + VALID_TICKS_CTE + """
SELECT ticker, trade_date, arg_min(price, (ts, tick_id)) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, (ts, tick_id)) AS close_price,
       CAST(sum(qty) AS BIGINT) AS volume, count(*) AS n_ticks
FROM v GROUP BY ticker, trade_date"""

DAILY_CLOSES_SQL = "WITH " + VALID_TICKS_CTE + """
SELECT ticker, trade_date, arg_max(price, (ts, tick_id)) AS close_price,
       arg_max(ts, (ts, tick_id)) AS close_ts, count(*) AS n_ticks
FROM v GROUP BY ticker, trade_date"""


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading day: ticks, ticks over a day late, and the worst delay."""
    return tk.late_ticks(tables(spark, tables_dir).quote_ticks)


LATE_TICKS_SQL = """
WITH d AS (SELECT DISTINCT tick_id, ts, received_at FROM quote_ticks),
x AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS trade_date,
             (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS delay FROM d)
SELECT trade_date, count(*) AS n_ticks, count(*) FILTER (WHERE delay > 86400) AS n_late,
       max(delay) AS max_delay_seconds
FROM x GROUP BY trade_date"""


def intraday_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per ticker and day."""
    return tk.intraday_vwap(tables(spark, tables_dir).quote_ticks)


INTRADAY_VWAP_SQL = "WITH " + VALID_TICKS_CTE + """
SELECT ticker, trade_date, CAST(sum(qty) AS BIGINT) AS total_qty,
       sum(price * qty) / sum(qty) AS vwap
FROM v WHERE qty > 0 GROUP BY ticker, trade_date"""


def close_vs_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick-built daily closes against the feed's daily closes."""
    t = tables(spark, tables_dir)
    return qt.close_vs_feed(tk.daily_closes(tk.valid_ticks(t.quote_ticks)), t.quotes)


CLOSE_VS_FEED_SQL = """
WITH c AS (""" + DAILY_CLOSES_SQL + """)
SELECT c.ticker, c.trade_date, c.close_price AS tick_close, q.close_price AS feed_close,
       c.close_price / nullif(q.close_price, 0) - 1 AS rel_diff
FROM c JOIN quotes q ON q.ticker = c.ticker AND q.quote_date = c.trade_date
WHERE q.close_price IS NOT NULL"""


def approx_top_traded_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers with at least one percent of all valid ticks, with their share."""
    return tk.heavy_tickers(tables(spark, tables_dir).quote_ticks, 0.01)


def approx_holders_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct holders per ticker."""
    return sk.approx_holders(tables(spark, tables_dir).holdings)

QUOTE_BOARD_FROM_TICKS_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + ",\ncl AS (" + DAILY_CLOSES_SQL + """)
SELECT a.request_id, a.ticker, a.trend,
       round_even(cl.close_price * 100, 0) / 100 AS previous_close,
       coalesce(a.trend = 'Down', false) AS is_down
FROM adv a LEFT JOIN cl
  ON cl.ticker = a.ticker AND cl.trade_date = """ + sql_date(DEFAULT_AS_OF - dt.timedelta(days=1))


def refresh_price_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The price history brought up to date with the feed's bars; written as a new snapshot."""
    t = tables(spark, tables_dir)
    return written(sr.refreshed_history(t.price_history, t.quotes), "price_history", path)


REFRESH_PRICE_HISTORY_SQL = """
WITH h AS (SELECT ticker, price_date, max(price) FILTER (NOT isnan(price)) AS price
           FROM price_history GROUP BY ticker, price_date),
q AS (SELECT ticker, quote_date AS price_date, max(close_price) AS price FROM quotes GROUP BY ticker, quote_date)
SELECT ticker, price_date, coalesce(h.price, q.price) AS price,
       CASE WHEN h.price IS NULL AND q.price IS NOT NULL THEN 'feed' ELSE 'history' END AS source
FROM h FULL JOIN q USING (ticker, price_date)"""
