"""Jobs that validate requests and build the buy, hold and sell advice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import advice as adv
from ..operators import clients as cl
from ..operators import requests as rq
from ..operators.quotes import attach_quote
from .common import (
    CURRENT_PORTFOLIO_SQL_BODY, DEFAULT_AS_OF, FIRST_PROFILE_CTE, LABELLED_CTE,
    STATUS_CTE, advice_ctes, sql_date, sql_nan_null, tables, written,
)


def _status(t, with_holdings: bool = False) -> DataFrame:
    return rq.request_status(t.requests, t.client_profiles, t.holdings if with_holdings else None,
                             t.recommendations)


def advice_frame(t, as_of: dt.date | None = None, quoted: bool = True) -> DataFrame:
    """Advice rows of every valid request (with ``months``), optionally quote-filtered."""
    ok = rq.ok_requests(_status(t))
    before = adv.advice_before_quotes(ok, t.recommendations, t.holdings, t.sentiment,
                                      t.forecasts)
    return adv.filter_quoted(before, t.quotes, as_of or DEFAULT_AS_OF) if quoted else before


def request_status(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Status of every request, checked before any advice is made; written as a table."""
    status = _status(tables(spark, tables_dir), with_holdings=True).select(
        "request_id", "client_id", "resolved_risk", "status", "has_holdings")
    return written(status, "request_status", path)


REQUEST_STATUS_SQL = "WITH " + STATUS_CTE + """
SELECT request_id, client_id, resolved_risk, status, has_holdings FROM st"""


def resolve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's effective risk class."""
    t = tables(spark, tables_dir)
    return rq.resolve_requests(t.requests, t.client_profiles)


RESOLVE_REQUESTS_SQL = "WITH " + FIRST_PROFILE_CTE + """
SELECT r.request_id, r.client_id, fp.risk_profile AS profile,
       CAST(coalesce(r.risk, fp.risk_profile) AS INTEGER) AS resolved_risk, r.amount, r.months
FROM requests r LEFT JOIN fp ON fp.client_id = r.client_id"""


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status, and how many of them come from clients with lots."""
    return rq.status_summary(_status(tables(spark, tables_dir), with_holdings=True))


STATUS_SUMMARY_SQL = "WITH " + STATUS_CTE + """
SELECT status, count(*) AS n_requests, count(*) FILTER (WHERE has_holdings) AS n_with_holdings
FROM st GROUP BY status"""


def risk_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk classes offered for selection, class 0 appended last."""
    return rq.risk_options(tables(spark, tables_dir).recommendations)


RISK_OPTIONS_SQL = """
WITH c AS (SELECT DISTINCT volatility AS risk FROM recommendations WHERE volatility IS NOT NULL),
o AS (SELECT risk, 0 AS last FROM c UNION ALL SELECT 0 AS risk, 1 AS last)
SELECT row_number() OVER (ORDER BY last, risk) AS position, CAST(risk AS INTEGER) AS risk FROM o"""


def advice_table(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                 path: str | None = None) -> DataFrame:
    """Buy, hold and sell advice for all valid requests in one job; written as a table."""
    rows = advice_frame(tables(spark, tables_dir), as_of).select(adv.ADVICE_COLUMNS)
    return written(rows, "advice_table", path)


ADVICE_TABLE_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """
SELECT request_id, origin, ticker, trend, predicted_price, volatility, sentiment, action FROM adv"""


def advice_for_client(spark: SparkSession, tables_dir: str, client_id: str | None = None,
                      path: str | None = None) -> DataFrame:
    """The advice page of every client, or of ``client_id`` alone; written as a table.

    Each file holds its rows in the order of their clients, so a filter on ``client_id``
    reads only the pages of the files that hold that client.  Held lots are far more rows than
    the tables they come from; they are made in this order, and never shuffled or sorted.
    """
    t, order = tables(spark, tables_dir), ["client_id", "request_id", "ticker"]
    recommended, held = (adv.filter_quoted(rows, t.quotes, DEFAULT_AS_OF).select("client_id", *adv.ADVICE_COLUMNS)
                         for rows in adv.recommended_and_held(rq.ok_requests(_status(t)), t.recommendations, t.holdings,
                                                              t.sentiment, t.forecasts))
    pages = written(recommended.repartitionByRange(*order).sortWithinPartitions(*order)
                    .unionByName(held.sortWithinPartitions("client_id")), "advice_for_client", path)
    return pages if client_id is None else cl.for_client(pages, client_id)


ADVICE_FOR_CLIENT_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """
SELECT r.client_id, a.request_id, a.origin, a.ticker, a.trend, a.predicted_price, a.volatility,
       a.sentiment, a.action
FROM adv a JOIN requests r ON r.request_id = a.request_id"""


def advice_market_prices(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Advice rows with the day's adjusted price and the closes of yesterday and today."""
    t = tables(spark, tables_dir)
    return attach_quote(advice_frame(t, quoted=False).select(adv.ADVICE_COLUMNS), t.quotes,
                        as_of or DEFAULT_AS_OF)


ADVICE_MARKET_PRICES_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """
SELECT a.request_id, a.origin, a.ticker, a.trend, a.predicted_price, a.volatility, a.sentiment, a.action,
       d.adj_close AS market_price, y.close_price AS yesterday_close, d.close_price AS today_close
FROM adv a
LEFT JOIN quotes d ON d.ticker = a.ticker AND d.quote_date = """ + sql_date(DEFAULT_AS_OF) + """
LEFT JOIN quotes y ON y.ticker = a.ticker
  AND y.quote_date = """ + sql_date(DEFAULT_AS_OF - dt.timedelta(days=1))


def sell_orders(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The lots that each valid request's advice says to sell."""
    t = tables(spark, tables_dir)
    return adv.sell_orders(rq.ok_requests(_status(t)), t.holdings, t.sentiment, t.forecasts,
                           adv.quoted_tickers(t.quotes, as_of or DEFAULT_AS_OF))


SELL_ORDERS_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """
SELECT ok.request_id, h.client_id, h.ticker, h.units, h.unit_price,
       """ + sql_nan_null("h.market_value") + """ AS market_value
FROM ok JOIN holdings h ON h.client_id = ok.client_id
WHERE EXISTS (SELECT 1 FROM adv a WHERE a.request_id = ok.request_id AND a.ticker = h.ticker
                AND a.origin = 'held' AND a.action = 'Sell')"""


def advice_before_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice rows before the quote filter: the rows purchases are drawn from."""
    return advice_frame(tables(spark, tables_dir), quoted=False).select(adv.ADVICE_COLUMNS)


ADVICE_BEFORE_QUOTES_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """
SELECT request_id, origin, ticker, trend, predicted_price, volatility, sentiment, action FROM abq"""


def matched_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-matched recommendations of every request that is not invalid."""
    t = tables(spark, tables_dir)
    valid = _status(t).where(F.col("status") != rq.INVALID)
    return adv.matched_recommendations(valid, t.recommendations).drop("client_id", "months")


MATCHED_RECOMMENDATIONS_SQL = "WITH " + STATUS_CTE + """,
v AS (SELECT * FROM st WHERE status <> 'invalid_request')
SELECT v.request_id, x.ticker, x.trend_180 AS trend,
       CASE WHEN v.months = 1 THEN x.day_30 WHEN v.months = 3 THEN x.day_90
            WHEN v.months = 6 THEN x.day_180 END AS predicted_price,
       x.volatility, x.sentiment, x.buy_flag AS action
FROM v JOIN recommendations x ON x.client_id = v.client_id AND x.volatility = v.resolved_risk"""


def labelled_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every held lot labelled Hold or Sell, for all clients at once."""
    t = tables(spark, tables_dir)
    return adv.labelled_lots(t.holdings, t.sentiment, t.forecasts)


LABELLED_LOTS_SQL = "WITH " + LABELLED_CTE.lstrip(",\n") + """
SELECT client_id, ticker, units, market_value, sentiment, ss_rank, trend, volatility, day_0, action
FROM labelled"""


def advice_sides(t, as_of: dt.date | None = None):
    """Valid requests, labelled lots and the day's quoted tickers, for advice aggregates."""
    ok = rq.ok_requests(_status(t))
    labelled = adv.labelled_lots_full(t.holdings, t.sentiment, t.forecasts)
    return ok, labelled, adv.quoted_tickers(t.quotes, as_of or DEFAULT_AS_OF)


def advised_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tickers in each valid request's advice."""
    t = tables(spark, tables_dir)
    ok, labelled, quoted = advice_sides(t)
    return adv.advised_pairs(ok, t.recommendations, labelled, quoted, "request_id")


ADVISED_TICKERS_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """
SELECT DISTINCT request_id, ticker FROM adv"""


def advice_action_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice rows and requests per origin and action."""
    t = tables(spark, tables_dir)
    ok, labelled, quoted = advice_sides(t)
    return adv.action_mix_from_sides(ok, t.recommendations, labelled, quoted)


ADVICE_ACTION_MIX_SQL = "WITH " + advice_ctes(DEFAULT_AS_OF) + """
SELECT origin, action, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests
FROM adv GROUP BY origin, action"""


def sell_pressure_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held value the hold-or-sell rule would push out of each ticker."""
    t = tables(spark, tables_dir)
    return adv.sell_pressure(adv.labelled_lots(t.holdings, t.sentiment, t.forecasts))


SELL_PRESSURE_BY_TICKER_SQL = "WITH " + LABELLED_CTE.lstrip(",\n") + """
SELECT ticker, count(*) FILTER (WHERE action = 'Sell') AS n_sell,
       count(*) FILTER (WHERE action = 'Hold') AS n_hold,
       count(*) FILTER (WHERE action IS NULL) AS n_unlabelled,
       coalesce(sum(round_even(CASE WHEN isnan(market_value) THEN NULL ELSE market_value END, 0))
                FILTER (WHERE action = 'Sell'), 0.0) AS sell_value
FROM labelled GROUP BY ticker"""


def unpriced_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held tickers with no forecast, with their lots, clients and value."""
    t = tables(spark, tables_dir)
    return adv.unpriced_lots(cl.current_lots(t.holdings, t.client_profiles), t.forecasts)


UNPRICED_LOTS_SQL = """
WITH cur AS (""" + CURRENT_PORTFOLIO_SQL_BODY + """)
SELECT ticker, count(*) AS n_lots, count(DISTINCT client_id) AS n_clients,
       coalesce(sum(market_value), 0.0) AS value
FROM cur WHERE ticker IS NULL OR ticker NOT IN (SELECT ticker FROM forecasts)
GROUP BY ticker"""


def outdated_risk_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests advised at a stored risk class that the client no longer had when it asked."""
    t = tables(spark, tables_dir)
    return rq.outdated_risk(t.requests, t.client_profiles)


OUTDATED_RISK_REQUESTS_SQL = "WITH " + FIRST_PROFILE_CTE + """,
v AS (
  SELECT r.request_id, r.client_id, r.submitted_at, p.risk_profile AS valid_profile, p.loaded_at AS valid_since
  FROM requests r JOIN client_profiles p ON p.client_id = r.client_id AND p.loaded_at <= r.submitted_at
  WHERE r.risk IS NULL
  QUALIFY row_number() OVER (PARTITION BY r.request_id
                             ORDER BY p.loaded_at DESC, p.risk_profile ASC NULLS LAST) = 1)
SELECT v.request_id, v.client_id, v.submitted_at, fp.risk_profile AS used_profile, v.valid_profile, v.valid_since
FROM v JOIN fp ON fp.client_id = v.client_id WHERE fp.risk_profile IS DISTINCT FROM v.valid_profile"""
