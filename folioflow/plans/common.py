"""Shared job settings and SQL fragments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..session import work_root
from ..sources.sinks import write_snapshot
from ..sources.tables import Tables, load_tables

# The advice date jobs use unless told otherwise: the day the batch of
# requests is advised and quotes are filtered on.
DEFAULT_AS_OF = dt.date(2025, 3, 14)


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The input tables under ``tables_dir``, scanned lazily."""
    return load_tables(spark, tables_dir)


def written(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as the newest snapshot of a table and return it.

    The table lives at ``path``, or under its name in the shared work folder, where
    each run replaces the snapshot that readers see.
    """
    return write_snapshot(df, path or f"{work_root(df.sparkSession)}/folioflow/tables/{name}")


def sql_date(d: dt.date) -> str:
    """A DuckDB date literal."""
    return f"DATE '{d.isoformat()}'"


def sql_nan_null(x: str) -> str:
    """DuckDB expression turning NaN into NULL."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def sql_round_whole(x: str) -> str:
    """DuckDB expression rounding to whole units, ties to even, NaN to NULL."""
    return f"round_even({sql_nan_null(x)}, 0)"


def sql_horizon(months: str, d30: str, d90: str, d180: str) -> str:
    """DuckDB expression picking the 30, 90 or 180-day price for 1, 3 or 6 months."""
    return (f"(CASE WHEN {months} = 1 THEN {d30} WHEN {months} = 3 THEN {d90} "
            f"WHEN {months} = 6 THEN {d180} END)")


# First stored profile per client: earliest load, then lowest class, NULL last.
FIRST_PROFILE_CTE = """
fp AS (
  SELECT client_id, risk_profile, loaded_at FROM (
    SELECT client_id, risk_profile, loaded_at,
           row_number() OVER (PARTITION BY client_id
                              ORDER BY loaded_at ASC, risk_profile ASC NULLS LAST) AS rn
    FROM client_profiles WHERE client_id IS NOT NULL)
  WHERE rn = 1)"""

# Every request with its status and resolved risk.
STATUS_CTE = FIRST_PROFILE_CTE + """,
st AS (
  SELECT r.request_id, r.client_id,
         CAST(coalesce(r.risk, fp.risk_profile) AS INTEGER) AS resolved_risk,
         CASE
           WHEN fp.client_id IS NULL OR r.amount IS NULL OR r.amount < 0
                OR r.months IS NULL OR r.months NOT IN (1, 3, 6) THEN 'invalid_request'
           WHEN NOT EXISTS (SELECT 1 FROM recommendations x
                            WHERE x.client_id = r.client_id) THEN 'no_recommendations'
           WHEN NOT EXISTS (SELECT 1 FROM recommendations x
                            WHERE x.client_id = r.client_id
                              AND x.volatility = coalesce(r.risk, fp.risk_profile))
             THEN 'no_match_for_risk'
           ELSE 'ok' END AS status,
         EXISTS (SELECT 1 FROM holdings h WHERE h.client_id = r.client_id) AS has_holdings,
         r.amount, r.months
  FROM requests r LEFT JOIN fp ON fp.client_id = r.client_id),
ok AS (SELECT request_id, client_id, resolved_risk, amount, months FROM st WHERE status = 'ok')"""

# Recommended rows of valid requests.
RECOMMENDED_CTE = """,
rec AS (
  SELECT ok.request_id, 'recommended' AS origin, x.ticker, x.trend_180 AS trend,
         """ + sql_horizon("ok.months", "x.day_30", "x.day_90", "x.day_180") + """ AS predicted_price,
         x.volatility, x.sentiment, x.buy_flag AS action, ok.months
  FROM ok JOIN recommendations x
    ON x.client_id = ok.client_id AND x.volatility = ok.resolved_risk)"""

# Every lot with a ticker, labelled Hold or Sell.
LABELLED_CTE = """,
lab0 AS (
  SELECT h.client_id, h.ticker, h.units, h.market_value,
         coalesce(s.sentiment, 'Neutral') AS sentiment, coalesce(s.ss_rank, 2) AS ss_rank,
         f.trend_180 AS trend, f.volatility, f.day_0, f.day_30, f.day_90, f.day_180
  FROM holdings h
  LEFT JOIN sentiment s ON s.ticker = h.ticker
  JOIN forecasts f ON f.ticker = h.ticker
  WHERE h.ticker IS NOT NULL),
labelled AS (
  SELECT *, CASE WHEN ss_rank = 3 OR (trend = 'Down' AND ss_rank = 2) THEN 'Sell'
                 WHEN trend = 'Up' OR (trend = 'Down' AND ss_rank = 1) THEN 'Hold' END AS action
  FROM lab0)"""

HELD_CTE = LABELLED_CTE + """,
held AS (
  SELECT ok.request_id, 'held' AS origin, l.ticker, l.trend,
         """ + sql_horizon("ok.months", "l.day_30", "l.day_90", "l.day_180") + """ AS predicted_price,
         l.volatility, l.sentiment, l.action, ok.months
  FROM ok JOIN labelled l ON l.client_id = ok.client_id)"""


def advice_ctes(as_of: dt.date) -> str:
    """CTEs ``abq`` (advice before the quote filter) and ``adv`` (advice)."""
    return STATUS_CTE + RECOMMENDED_CTE + HELD_CTE + """,
abq AS (SELECT * FROM rec UNION ALL SELECT * FROM held),
adv AS (SELECT * FROM abq WHERE ticker IN
          (SELECT ticker FROM quotes WHERE quote_date = """ + sql_date(as_of) + """))"""

# The current portfolio: lots of known clients, value rounded whole.
CURRENT_PORTFOLIO_SQL_BODY = """
SELECT client_id, ticker, units, unit_price, """ + sql_round_whole("market_value") + """ AS market_value
FROM holdings WHERE client_id IN (SELECT client_id FROM client_profiles)"""
