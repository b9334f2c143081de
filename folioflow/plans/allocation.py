"""Jobs that split new cash over the buys and project each target portfolio."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import advice as adv
from ..operators import allocation as al
from ..operators import clients as cl
from ..operators import hedging
from ..operators import requests as rq
from .advice import SELL_ORDERS_SQL
from .common import CURRENT_PORTFOLIO_SQL_BODY, DEFAULT_AS_OF, STATUS_CTE, sql_horizon, sql_nan_null, tables, written


class _Allocation:
    """The shared pieces of one allocation plan over a set of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        t = self.t = tables(spark, tables_dir)
        self.ok = rq.ok_requests(
            rq.request_status(t.requests, t.client_profiles, None, t.recommendations))
        self.counts = al.buy_counts(self.ok, t.recommendations)
        self.split = al.cash_split(self.counts)

    def priced(self) -> DataFrame:
        return al.priced_buys(self.split, self.t.recommendations, self.t.forecasts)

    def target(self) -> DataFrame:
        return al.target_portfolio(self.ok, self.t.holdings, self.priced())


def buy_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-matched recommendations flagged exactly Buy, per valid request."""
    a = _Allocation(spark, tables_dir)
    return al.buy_candidates(a.ok, a.t.recommendations).drop("months")


BUYS_CTE = STATUS_CTE + """,
buys AS (
  SELECT ok.request_id, x.ticker,
         """ + sql_horizon("ok.months", "x.day_30", "x.day_90", "x.day_180") + """ AS predicted_price,
         ok.months
  FROM ok JOIN recommendations x
    ON x.client_id = ok.client_id AND x.volatility = ok.resolved_risk
  WHERE x.buy_flag = 'Buy'),
counts AS (
  SELECT ok.request_id, CAST(count(b.request_id) AS BIGINT) AS n_buys
  FROM ok LEFT JOIN buys b ON b.request_id = ok.request_id GROUP BY ok.request_id),
split AS (
  SELECT c.request_id, c.n_buys, round_even(ok.amount * 100 / c.n_buys, 0) / 100 AS cash_per_buy
  FROM counts c JOIN ok ON ok.request_id = c.request_id WHERE c.n_buys > 0),
ff AS (
  SELECT ticker, day_0, day_30, day_90, day_180, trend_180, volatility FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY
      day_0 ASC NULLS FIRST, day_30 ASC NULLS FIRST, day_90 ASC NULLS FIRST,
      day_180 ASC NULLS FIRST, trend_180 ASC NULLS FIRST, volatility ASC NULLS FIRST) AS rn
    FROM forecasts) WHERE rn = 1),
priced AS (
  SELECT b.request_id, b.ticker, s.cash_per_buy AS cash, f.day_0 AS unit_price,
         s.cash_per_buy / nullif(f.day_0, 0) AS raw_units,
         round_even(s.cash_per_buy / nullif(f.day_0, 0) * 100, 0) / 100 AS units,
         s.cash_per_buy / nullif(f.day_0, 0)
           * """ + sql_horizon("b.months", "f.day_30", "f.day_90", "f.day_180") + """ AS value
  FROM buys b JOIN split s ON s.request_id = b.request_id
  LEFT JOIN ff f ON f.ticker = b.ticker),
target AS (
  SELECT ok.request_id, 'held' AS origin, h.ticker, h.units, h.unit_price,
         round_even(CASE WHEN isnan(h.market_value) THEN NULL ELSE h.market_value END, 0) AS market_value
  FROM ok JOIN holdings h ON h.client_id = ok.client_id
  UNION ALL
  SELECT request_id, 'new' AS origin, ticker, units, unit_price,
         round_even(CASE WHEN isnan(value) THEN NULL ELSE value END, 0) AS market_value
  FROM priced),
taum AS (
  SELECT ok.request_id, coalesce(sum(t.market_value), 0.0) AS target_aum
  FROM ok LEFT JOIN target t ON t.request_id = ok.request_id GROUP BY ok.request_id)"""

BUY_CANDIDATES_SQL = "WITH " + BUYS_CTE + """
SELECT request_id, ticker, predicted_price FROM buys"""


def buy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys per valid request, zero when none."""
    return _Allocation(spark, tables_dir).counts.select("request_id", "n_buys")


BUY_COUNTS_SQL = "WITH " + BUYS_CTE + """
SELECT request_id, n_buys FROM counts"""


def cash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash per buy for each valid request with buys."""
    return _Allocation(spark, tables_dir).split.select("request_id", "n_buys", "cash_per_buy")


CASH_SPLIT_SQL = "WITH " + BUYS_CTE + """
SELECT request_id, n_buys, cash_per_buy FROM split"""


def first_forecast_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast row used to price purchases of each ticker."""
    return al.first_forecast_per_ticker(tables(spark, tables_dir).forecasts)


FIRST_FORECAST_PER_TICKER_SQL = "WITH " + BUYS_CTE + """
SELECT ticker, day_0, day_30, day_90, day_180, trend_180, volatility FROM ff"""


def priced_buys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buy priced from its ticker's first forecast row."""
    return _Allocation(spark, tables_dir).priced().drop("months")


PRICED_BUYS_SQL = "WITH " + BUYS_CTE + """
SELECT request_id, ticker, cash, unit_price, raw_units, units, value FROM priced"""


def target_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held lots plus the new lots each valid request would buy."""
    return _Allocation(spark, tables_dir).target()


TARGET_PORTFOLIO_SQL = "WITH " + BUYS_CTE + """
SELECT request_id, origin, ticker, units, unit_price, market_value FROM target"""


def target_aum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected assets under management per valid request."""
    a = _Allocation(spark, tables_dir)
    return al.target_aum_from_parts(a.ok, a.t.holdings, a.priced())


TARGET_AUM_SQL = "WITH " + BUYS_CTE + """
SELECT request_id, target_aum FROM taum"""


def ticker_exposure_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target value and lot count per valid request and ticker."""
    a = _Allocation(spark, tables_dir)
    return al.exposure_target_from_parts(a.ok, a.t.holdings, a.priced())


TICKER_EXPOSURE_TARGET_SQL = "WITH " + BUYS_CTE + """
SELECT request_id, ticker, coalesce(sum(market_value), 0.0) AS value, count(*) AS n_lots
FROM target GROUP BY request_id, ticker"""


def aum_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and projected AUM per valid request, and the change."""
    a = _Allocation(spark, tables_dir)
    cur = cl.current_aum(cl.current_lots(a.t.holdings, a.t.client_profiles))
    return al.aum_change(a.ok, cur, al.target_aum_from_parts(a.ok, a.t.holdings, a.priced()))


AUM_CHANGE_SQL = "WITH " + BUYS_CTE + """,
cur AS (""" + CURRENT_PORTFOLIO_SQL_BODY + """),
caum AS (SELECT client_id, coalesce(sum(market_value), 0.0) AS aum FROM cur GROUP BY client_id)
SELECT ok.request_id, ok.client_id, coalesce(caum.aum, 0.0) AS current_aum, taum.target_aum,
       taum.target_aum - coalesce(caum.aum, 0.0) AS change
FROM ok JOIN taum ON taum.request_id = ok.request_id
LEFT JOIN caum ON caum.client_id = ok.client_id"""


def buy_demand_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cash and units the advice directs to each ticker."""
    return al.buy_demand(_Allocation(spark, tables_dir).priced())


BUY_DEMAND_BY_TICKER_SQL = "WITH " + BUYS_CTE + """
SELECT ticker, count(*) AS n_buys, count(DISTINCT request_id) AS n_requests,
       sum(cash) AS total_cash, sum(raw_units) AS total_units
FROM priced GROUP BY ticker"""


def compare_risk_and_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What new cash would become under every risk class and horizon each client can choose."""
    t = tables(spark, tables_dir)
    return al.growth_by_choice(t.client_profiles, t.recommendations, t.forecasts)


COMPARE_RISK_AND_HORIZON_SQL = "WITH " + BUYS_CTE + """,
x AS (
  SELECT r.client_id, r.volatility AS risk, m.months, coalesce(r.buy_flag = 'Buy', false) AS buy, f.day_0,
         """ + sql_horizon("m.months", "f.day_30", "f.day_90", "f.day_180") + """ AS later
  FROM recommendations r CROSS JOIN (VALUES (1), (3), (6)) m(months)
  LEFT JOIN ff f ON f.ticker = r.ticker
  WHERE r.volatility IS NOT NULL AND r.client_id IN (SELECT client_id FROM client_profiles)),
y AS (SELECT *, buy AND coalesce(day_0 > 0 AND NOT isnan(day_0) AND NOT isnan(later), false) AS priced FROM x)
SELECT client_id, risk, CAST(months AS INTEGER) AS months, count(*) FILTER (buy) AS n_buys,
       count(*) FILTER (priced) AS n_priced, avg(later / day_0) FILTER (priced) AS growth
FROM y GROUP BY client_id, risk, months"""


def settle_advice(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, path: str | None = None) -> DataFrame:
    """The holdings once every client has followed its advice, written as a table for the next run."""
    a = _Allocation(spark, tables_dir)
    selling = adv.selling_tickers(a.t.sentiment, a.t.forecasts, adv.quoted_tickers(a.t.quotes, as_of or DEFAULT_AS_OF))
    return written(al.settled_holdings(a.ok, a.t.holdings, selling, a.priced()), "settled_holdings", path)


SETTLE_ADVICE_SQL = "WITH " + BUYS_CTE + """,
sold AS (SELECT DISTINCT client_id, ticker FROM (""" + SELL_ORDERS_SQL + """))
SELECT h.client_id, h.ticker, """ + ", ".join(f"{sql_nan_null('h.' + c)} AS {c}" for c in ("units", "unit_price", "market_value")) + """,
       CAST(NULL AS BIGINT) AS request_id
FROM holdings h WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.client_id = h.client_id AND s.ticker = h.ticker)
UNION ALL
SELECT ok.client_id, p.ticker, p.units, p.unit_price, round_even(p.units * p.unit_price * 100, 0) / 100, p.request_id
FROM priced p JOIN ok ON ok.request_id = p.request_id WHERE p.units > 0 AND NOT isnan(p.units)"""


def least_risk_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request's cash split over its buys so that the new lots together swing least."""
    a = _Allocation(spark, tables_dir)
    return hedging.least_risk_split(a.ok, a.t.recommendations, a.t.price_history)
