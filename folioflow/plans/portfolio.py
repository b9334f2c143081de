"""Jobs over clients and their current portfolios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import clients as ops
from ..operators.quotes import closes_on
from ..sources.tables import read_catalog_table
from .common import (
    CURRENT_PORTFOLIO_SQL_BODY, DEFAULT_AS_OF, FIRST_PROFILE_CTE, sql_date, tables, written,
)


def current_portfolio(spark: SparkSession, tables_dir: str,
                      snapshot_path: str | None = None) -> DataFrame:
    """Every lot of every known client, value rounded whole; saved as a snapshot table."""
    t = tables(spark, tables_dir)
    return written(ops.current_lots(t.holdings, t.client_profiles), "current_portfolio",
                   snapshot_path)


CURRENT_PORTFOLIO_SQL = CURRENT_PORTFOLIO_SQL_BODY


def current_aum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets under management per client with lots."""
    t = tables(spark, tables_dir)
    return ops.current_aum(ops.current_lots(t.holdings, t.client_profiles))


CURRENT_AUM_SQL = """
WITH cur AS (""" + CURRENT_PORTFOLIO_SQL + """)
SELECT client_id, coalesce(sum(market_value), 0.0) AS aum FROM cur GROUP BY client_id"""


def client_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lot of a known client with its first stored risk profile."""
    t = tables(spark, tables_dir)
    return ops.client_holdings(t.holdings, t.client_profiles)


CLIENT_HOLDINGS_SQL = "WITH " + FIRST_PROFILE_CTE + """
SELECT h.client_id, fp.risk_profile, h.ticker, h.units, h.unit_price,
       (CASE WHEN isnan(h.market_value) THEN NULL ELSE h.market_value END) AS market_value
FROM holdings h JOIN fp ON fp.client_id = h.client_id"""


def first_profile_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first loaded risk profile of each client."""
    return ops.first_profiles(tables(spark, tables_dir).client_profiles)


FIRST_PROFILE_PER_CLIENT_SQL = "WITH " + FIRST_PROFILE_CTE + """
SELECT client_id, risk_profile, loaded_at FROM fp"""


def client_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client ids numbered in code-point order."""
    return ops.client_list(tables(spark, tables_dir).client_profiles)


CLIENT_LIST_SQL = """
SELECT client_id, row_number() OVER (ORDER BY client_id) AS position
FROM (SELECT DISTINCT client_id FROM client_profiles WHERE client_id IS NOT NULL)"""


def _exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.ticker_exposure(ops.current_lots(t.holdings, t.client_profiles), "client_id")


def ticker_exposure_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value and lot count per client and ticker."""
    return _exposure(spark, tables_dir)


TICKER_EXPOSURE_CURRENT_SQL = """
WITH cur AS (""" + CURRENT_PORTFOLIO_SQL + """)
SELECT client_id, ticker, coalesce(sum(market_value), 0.0) AS value, count(*) AS n_lots
FROM cur GROUP BY client_id, ticker"""


def top_holdings_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's three largest tickers by current value."""
    return ops.top_holdings(_exposure(spark, tables_dir), 3)


TOP_HOLDINGS_PER_CLIENT_SQL = """
WITH ex AS (""" + TICKER_EXPOSURE_CURRENT_SQL + """),
r AS (SELECT client_id, ticker, value,
             row_number() OVER (PARTITION BY client_id
                                ORDER BY value DESC, ticker ASC) AS rank
      FROM ex WHERE ticker IS NOT NULL)
SELECT client_id, CAST(rank AS INTEGER) AS rank, ticker, value FROM r WHERE rank <= 3"""


def client_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest-ticker share and Herfindahl index of each client's portfolio."""
    return ops.concentration(_exposure(spark, tables_dir))


CLIENT_CONCENTRATION_SQL = """
WITH ex AS (""" + TICKER_EXPOSURE_CURRENT_SQL + """),
t AS (SELECT client_id, ticker, value, sum(value) OVER (PARTITION BY client_id) AS total
      FROM ex WHERE ticker IS NOT NULL)
SELECT client_id, count(*) AS n_tickers, any_value(total) AS total,
       max(value) / any_value(total) AS largest_share,
       sum((value / total) * (value / total)) AS hhi
FROM t WHERE total > 0 GROUP BY client_id"""


def aum_by_risk_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client count and AUM per first stored risk profile."""
    t = tables(spark, tables_dir)
    aum = ops.current_aum(ops.current_lots(t.holdings, t.client_profiles))
    return ops.aum_by_risk_class(aum, t.client_profiles)


AUM_BY_RISK_CLASS_SQL = "WITH " + FIRST_PROFILE_CTE + """,
a AS (""" + CURRENT_AUM_SQL + """)
SELECT fp.risk_profile, count(*) AS n_clients, sum(a.aum) AS total_aum
FROM a JOIN fp ON fp.client_id = a.client_id GROUP BY fp.risk_profile"""


def approx_aum_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of client AUM."""
    t = tables(spark, tables_dir)
    return ops.aum_quantiles(ops.current_aum(ops.current_lots(t.holdings, t.client_profiles)))


def mark_to_market(spark: SparkSession, tables_dir: str,
                   as_of: dt.date | None = None) -> DataFrame:
    """Each client's stored AUM and its AUM at the feed's close on the advice date."""
    t = tables(spark, tables_dir)
    return ops.mark_to_market(ops.current_lots(t.holdings, t.client_profiles),
                              closes_on(t.quotes, as_of or DEFAULT_AS_OF))


MARK_TO_MARKET_SQL = """
WITH cur AS (""" + CURRENT_PORTFOLIO_SQL_BODY + """),
c AS (SELECT ticker, max(close_price) AS close_price FROM quotes
      WHERE quote_date = """ + sql_date(DEFAULT_AS_OF) + """ GROUP BY ticker),
m AS (SELECT cur.client_id, cur.market_value,
             round_even(CASE WHEN isnan(cur.units * c.close_price) THEN NULL
                             ELSE cur.units * c.close_price END, 0) AS marked
      FROM cur LEFT JOIN c ON c.ticker = cur.ticker)
SELECT client_id, count(*) AS n_lots, coalesce(sum(market_value), 0.0) AS stored_aum,
       coalesce(sum(marked), 0.0) AS market_aum, count(*) FILTER (WHERE marked IS NULL) AS n_unmarked
FROM m GROUP BY client_id"""


def risk_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value each client holds in tickers more aggressive than its risk profile."""
    t = tables(spark, tables_dir)
    return ops.risk_mismatch(ops.current_lots(t.holdings, t.client_profiles),
                             t.client_profiles, t.forecasts)


RISK_MISMATCH_SQL = "WITH " + FIRST_PROFILE_CTE + """,
cur AS (""" + CURRENT_PORTFOLIO_SQL_BODY + """),
ff AS (
  SELECT ticker, volatility FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY
      day_0 ASC NULLS FIRST, day_30 ASC NULLS FIRST, day_90 ASC NULLS FIRST,
      day_180 ASC NULLS FIRST, trend_180 ASC NULLS FIRST, volatility ASC NULLS FIRST) AS rn
    FROM forecasts) WHERE rn = 1),
x AS (
  SELECT c.client_id, fp.risk_profile, c.market_value,
         coalesce(ff.volatility IN (1, 2, 3) AND ff.volatility < fp.risk_profile, false) AS bad
  FROM cur c JOIN fp ON fp.client_id = c.client_id LEFT JOIN ff ON ff.ticker = c.ticker
  WHERE fp.risk_profile IN (1, 2, 3))
SELECT client_id, risk_profile, count(*) AS n_lots, coalesce(sum(market_value), 0.0) AS aum,
       count(*) FILTER (WHERE bad) AS n_mismatched,
       coalesce(sum(market_value) FILTER (WHERE bad), 0.0) AS mismatched_value
FROM x GROUP BY client_id, risk_profile"""


def portfolio_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value of each client's present lots at every daily close of the feed."""
    t = tables(spark, tables_dir)
    return ops.value_history(t.holdings, t.client_profiles, t.quotes)


PORTFOLIO_VALUE_HISTORY_SQL = """
WITH px AS (
  SELECT d.quote_date, q.ticker, arg_max(q.close_price, q.quote_date) AS price
  FROM (SELECT DISTINCT quote_date FROM quotes) d JOIN quotes q ON q.quote_date <= d.quote_date
  GROUP BY d.quote_date, q.ticker)
SELECT h.client_id, px.quote_date, sum(h.units * px.price) AS value, count(*) AS n_lots
FROM holdings h JOIN px ON px.ticker = h.ticker
WHERE NOT isnan(h.units) AND h.client_id IN (SELECT client_id FROM client_profiles)
GROUP BY h.client_id, px.quote_date"""


def holdings_from_catalog(spark: SparkSession, profiles_table: str, holdings_table: str) -> DataFrame:
    """Every lot of a known client with its first risk profile, from a warehouse's catalog tables."""
    return ops.client_holdings(read_catalog_table(spark, holdings_table, "holdings"),
                               read_catalog_table(spark, profiles_table, "client_profiles"))
