"""Jobs that quarantine unusable rows and report faults in the input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks as ck
from .common import tables, written


def validate_holdings(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Holdings rows that cannot be valued or matched, with a reason; written as a table."""
    t = tables(spark, tables_dir)
    return written(ck.holdings_faults(t.holdings, t.client_profiles), "holdings_quarantine", path)


_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

VALIDATE_HOLDINGS_SQL = """
SELECT client_id, ticker, units, unit_price, market_value, reason FROM (
  SELECT h.*, CASE
    WHEN h.client_id NOT IN (SELECT client_id FROM client_profiles WHERE client_id IS NOT NULL)
      THEN 'client_unknown'
    WHEN h.ticker IS NULL OR """ + _TRIM.format("h.ticker") + """ = '' THEN 'ticker_missing'
    WHEN h.ticker <> upper(""" + _TRIM.format("h.ticker") + """) THEN 'ticker_not_normalized'
    WHEN h.units IS NULL OR NOT (h.units > 0) THEN 'units_invalid'
    WHEN h.unit_price IS NULL OR NOT (h.unit_price > 0) THEN 'price_invalid'
    WHEN h.market_value IS NULL OR isnan(h.market_value) THEN 'value_missing'
  END AS reason FROM holdings h)
WHERE reason IS NOT NULL"""


def validate_ticks(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Ticks that cannot be used for closes, with a reason; written as a table."""
    return written(ck.tick_faults(tables(spark, tables_dir).quote_ticks), "tick_quarantine", path)


VALIDATE_TICKS_SQL = """
SELECT tick_id, ticker, ts, price, reason FROM (
  SELECT d.*, CASE
    WHEN d.price IS NULL OR isnan(d.price) THEN 'price_missing'
    WHEN d.price <= 0 THEN 'price_not_positive'
    WHEN d.ticker IS NULL OR d.ticker = '' OR d.ticker <> upper(""" + _TRIM.format("d.ticker") + """)
      THEN 'ticker_not_normalized'
    WHEN d.received_at < d.ts THEN 'received_before_ts'
  END AS reason
  FROM (SELECT DISTINCT tick_id, ticker, ts, price, received_at FROM quote_ticks) d)
WHERE reason IS NOT NULL"""


def validate_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forecast ticker: repeats, conflicts, unusable prices, unknown trends and classes."""
    return ck.forecast_faults(tables(spark, tables_dir).forecasts)


VALIDATE_FORECASTS_SQL = """
SELECT ticker, count(*) AS n_rows,
       count(DISTINCT (day_0, day_30, day_90, day_180, trend_180, volatility)) > 1 AS conflicting,
       bool_or(day_0 IS NULL OR isnan(day_0) OR NOT (day_0 > 0)) AS bad_day_0,
       bool_or(trend_180 IS NULL OR trend_180 NOT IN ('Up', 'Down')) AS unknown_trend,
       bool_or(volatility IS NULL OR volatility NOT IN (1, 2, 3)) AS unknown_volatility
FROM forecasts GROUP BY ticker"""


def stale_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendation rows that disagree with the ticker's first forecast row."""
    t = tables(spark, tables_dir)
    return ck.stale_recommendations(t.recommendations, t.forecasts)


STALE_RECOMMENDATIONS_SQL = """
WITH ff AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY
      day_0 ASC NULLS FIRST, day_30 ASC NULLS FIRST, day_90 ASC NULLS FIRST,
      day_180 ASC NULLS FIRST, trend_180 ASC NULLS FIRST, volatility ASC NULLS FIRST) AS rn
    FROM forecasts) WHERE rn = 1)
SELECT r.client_id, r.ticker, r.day_180 AS reco_day_180, r.trend_180 AS reco_trend,
       f.day_180 AS forecast_day_180, f.trend_180 AS forecast_trend
FROM recommendations r JOIN ff f ON f.ticker = r.ticker
WHERE r.day_30 IS DISTINCT FROM f.day_30 OR r.day_90 IS DISTINCT FROM f.day_90
   OR r.day_180 IS DISTINCT FROM f.day_180 OR r.trend_180 IS DISTINCT FROM f.trend_180"""


def repair_holdings(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Lots with known tickers and market values put right; written as a table of their own."""
    t = tables(spark, tables_dir)
    return written(ck.repaired_holdings(t.holdings, t.forecasts, t.price_history), "repaired_holdings", path)


REPAIR_HOLDINGS_SQL = r"""
WITH known AS (SELECT ticker FROM forecasts UNION SELECT ticker FROM price_history),
h AS (
  SELECT *, upper(trim(ticker, E' \t\r\n')) AS clean,
         CASE WHEN NOT isnan(market_value) THEN market_value END AS stored,
         round_even(units * unit_price * 100, 0) / 100 AS computed
  FROM holdings),
r AS (
  SELECT *, ticker NOT IN (SELECT ticker FROM known) AND clean IN (SELECT ticker FROM known) AS renamed,
         CASE WHEN NOT isnan(computed) THEN computed END AS usable
  FROM h)
SELECT client_id, CASE WHEN renamed THEN clean ELSE ticker END AS ticker, units, unit_price,
       coalesce(stored, usable) AS market_value,
       coalesce(renamed, false) OR (stored IS NULL AND usable IS NOT NULL) AS repaired
FROM r"""
