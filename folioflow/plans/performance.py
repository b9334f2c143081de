"""Jobs that look back: risk and drawdown of portfolios, and how forecasts and advice turned out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import advice as adv
from ..operators import clients as cl
from ..operators import performance as pf
from ..operators.signals import HALF_LIFE
from .advice import advice_sides
from .common import CURRENT_PORTFOLIO_SQL_BODY, DEFAULT_AS_OF, advice_ctes, sql_date, tables
from .portfolio import PORTFOLIO_VALUE_HISTORY_SQL

DAY_PRICES_CTE = """
d AS (SELECT ticker, price_date, max(price) AS price FROM price_history
      WHERE price > 0 AND NOT isnan(price) GROUP BY ticker, price_date)"""


def portfolio_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-day loss that each client's portfolio exceeded on at most one past day in twenty."""
    t = tables(spark, tables_dir)
    exposure = cl.ticker_exposure(cl.current_lots(t.holdings, t.client_profiles), "client_id")
    return pf.value_at_risk(exposure, t.price_history)


PORTFOLIO_VALUE_AT_RISK_SQL = "WITH cur AS (" + CURRENT_PORTFOLIO_SQL_BODY + """),
e AS (SELECT client_id, ticker, coalesce(sum(market_value), 0.0) AS value FROM cur WHERE ticker IS NOT NULL GROUP BY ALL),""" + DAY_PRICES_CTE + """,
r AS (SELECT * FROM (SELECT ticker, price_date, price / lag(price) OVER (PARTITION BY ticker ORDER BY price_date) - 1 AS ret FROM d)
      WHERE ret IS NOT NULL),
days AS (SELECT DISTINCT price_date FROM r),
g AS (SELECT e.client_id, days.price_date, coalesce(sum(e.value * r.ret), 0.0) AS gain
      FROM e CROSS JOIN days LEFT JOIN r ON r.ticker = e.ticker AND r.price_date = days.price_date GROUP BY ALL),
k AS (SELECT client_id, gain FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY gain) AS rn FROM g)
      WHERE rn = (SELECT CAST(ceil(count(*) / 20.0) AS BIGINT) FROM days))
SELECT e.client_id, sum(e.value) AS value,
       coalesce(sum(e.value) FILTER (e.ticker IN (SELECT ticker FROM r)), 0.0) AS covered_value,
       greatest(0.0, coalesce(-any_value(k.gain), 0.0)) AS value_at_risk
FROM e LEFT JOIN k ON k.client_id = e.client_id GROUP BY e.client_id"""


def portfolio_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest fall from a peak that each client's present lots would have suffered."""
    t = tables(spark, tables_dir)
    return pf.drawdowns(cl.value_history(t.holdings, t.client_profiles, t.quotes))


# Without the two dates: several pairs of days may give the same fall.
DRAWDOWN_SIZE_SQL = "WITH v AS (" + PORTFOLIO_VALUE_HISTORY_SQL + """)
SELECT a.client_id, coalesce(max(1 - b.value / a.value) FILTER (a.value > 0 AND b.value < a.value), 0.0) AS drawdown
FROM v a LEFT JOIN v b ON b.client_id = a.client_id AND b.quote_date > a.quote_date GROUP BY a.client_id"""


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts from each month's end with earlier prices only, against the prices that came."""
    return pf.forecast_backtest(tables(spark, tables_dir).price_history)


FORECAST_BACKTEST_SQL = "WITH " + DAY_PRICES_CTE + """,
o AS (SELECT ticker, max(price_date) AS origin_date FROM d GROUP BY ticker, date_trunc('month', price_date)),
p AS (SELECT *, price_date - DATE '2025-01-01' AS x, ln(price) AS y, pow(2.0, (price_date - DATE '2025-01-01') / """ + f"{HALF_LIFE:.1f}" + """) AS w FROM d),
f AS (SELECT o.ticker, o.origin_date, arg_max(p.price, p.price_date) AS origin_price,
             CASE WHEN count(*) > 1 THEN (sum(w) * sum(w * x * y) - sum(w * x) * sum(w * y)) / (sum(w) * sum(w * x * x) - sum(w * x) * sum(w * x)) ELSE 0 END AS slope
      FROM o JOIN p ON p.ticker = o.ticker AND p.price_date <= o.origin_date GROUP BY ALL),
a AS (SELECT f.*, h.h, min(d.price_date) AS actual_date, arg_min(d.price, d.price_date) AS actual_price
      FROM f CROSS JOIN (VALUES (30), (90), (180)) h(h) JOIN d ON d.ticker = f.ticker AND d.price_date >= f.origin_date + h.h GROUP BY ALL)
SELECT ticker, origin_date, h AS horizon_days, origin_price, round(origin_price * exp(slope * h), 4) AS forecast, actual_date, actual_price,
       round(origin_price * exp(slope * h), 4) / actual_price - 1 AS error, origin_price / actual_price - 1 AS naive_error
FROM a"""


def advice_track_record(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How tickers advised to buy, hold or sell have moved since the client asked."""
    t = tables(spark, tables_dir)
    ok, labelled, _ = advice_sides(t, as_of)
    return pf.advice_track_record(ok, t.requests, t.recommendations, labelled, t.quotes, as_of or DEFAULT_AS_OF)


ADVICE_TRACK_RECORD_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """,
m AS (SELECT a.origin, a.action, s.adj_close AS start, e.adj_close AS final
      FROM abq a JOIN requests r ON r.request_id = a.request_id AND CAST(r.submitted_at AS DATE) < """ + sql_date(DEFAULT_AS_OF) + """
      LEFT JOIN quotes s ON s.ticker = a.ticker AND s.quote_date = CAST(r.submitted_at AS DATE)
      LEFT JOIN quotes e ON e.ticker = a.ticker AND e.quote_date = """ + sql_date(DEFAULT_AS_OF) + """),
p AS (SELECT *, coalesce(start > 0 AND NOT isnan(start) AND NOT isnan(final), false) AS priced FROM m)
SELECT origin, action, count(*) AS n_rows, count(*) FILTER (priced) AS n_priced,
       count(*) FILTER (priced AND final > start) AS n_up, avg(final / start - 1) FILTER (priced) AS avg_change
FROM p GROUP BY origin, action"""


def price_at_request(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """What each advised ticker traded at when the client asked."""
    t = tables(spark, tables_dir)
    ok, labelled, quoted = advice_sides(t, as_of)
    pairs = adv.advised_pairs(ok, t.recommendations, labelled, quoted, "request_id")
    asked = pairs.join(t.requests.selectExpr("request_id", "submitted_at", "submitted_at as at"), "request_id")
    return pf.price_at(asked, t.quote_ticks).select("request_id", "ticker", "submitted_at", "price", "price_ts")


PRICE_AT_REQUEST_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """,
p AS (SELECT DISTINCT a.request_id, a.ticker, r.submitted_at FROM adv a JOIN requests r ON r.request_id = a.request_id),
k AS (SELECT ticker, ts, arg_max(price, tick_id) AS price FROM quote_ticks WHERE price > 0 AND NOT isnan(price) GROUP BY ticker, ts)
SELECT p.request_id, p.ticker, p.submitted_at, k.price, k.ts AS price_ts
FROM p ASOF LEFT JOIN k ON k.ticker = p.ticker AND k.ts <= p.submitted_at"""
