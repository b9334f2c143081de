"""Data checks: quarantine rows that cannot be used, and report file faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import nan_to_null, round_cents
from .allocation import first_forecast_per_ticker
from .clients import known_clients
from .ticks import dedup_ticks

_EDGE_SPACE = r"^\s+|\s+$"


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def holdings_faults(holdings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Holdings rows breaking a rule, with the first rule broken as ``reason``."""
    known = known_clients(profiles).withColumn("_known", F.lit(True))
    t, u, p, v = F.col("ticker"), F.col("units"), F.col("unit_price"), F.col("market_value")
    reason = (F.when(F.col("_known").isNull(), "client_unknown")
              .when(t.isNull() | (_trimmed(t) == ""), "ticker_missing")
              .when(t != F.upper(_trimmed(t)), "ticker_not_normalized")
              .when(u.isNull() | ~(u > 0), "units_invalid")
              .when(p.isNull() | ~(p > 0), "price_invalid")
              .when(v.isNull() | F.isnan(v), "value_missing"))
    return (holdings.join(known, "client_id", "left")
            .select("client_id", "ticker", "units", "unit_price", "market_value",
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def tick_faults(ticks: DataFrame) -> DataFrame:
    """Distinct ticks breaking a rule, with the first rule broken as ``reason``."""
    t, p = F.col("ticker"), F.col("price")
    reason = (F.when(p.isNull() | F.isnan(p), "price_missing")
              .when(p <= 0, "price_not_positive")
              .when(t.isNull() | (t == "") | (t != F.upper(_trimmed(t))), "ticker_not_normalized")
              .when(F.col("received_at") < F.col("ts"), "received_before_ts"))
    return (dedup_ticks(ticks.select("tick_id", "ticker", "ts", "price", "received_at"))
            .select("tick_id", "ticker", "ts", "price", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def forecast_faults(forecasts: DataFrame) -> DataFrame:
    """Per forecast ticker: row count, conflicting repeats and unusable values."""
    row = F.struct("day_0", "day_30", "day_90", "day_180", "trend_180", "volatility")
    d0, trend, vol = F.col("day_0"), F.col("trend_180"), F.col("volatility")
    return forecasts.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (~F.min(row).eqNullSafe(F.max(row))).alias("conflicting"),
        F.bool_or(d0.isNull() | F.isnan(d0) | ~(d0 > 0)).alias("bad_day_0"),
        F.bool_or(trend.isNull() | ~trend.isin("Up", "Down")).alias("unknown_trend"),
        F.bool_or(vol.isNull() | ~vol.isin(1, 2, 3)).alias("unknown_volatility"))


def stale_recommendations(recommendations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Recommendation rows whose prices or trend differ from the first forecast row."""
    first = first_forecast_per_ticker(forecasts).select(
        "ticker", F.col("day_30").alias("f30"), F.col("day_90").alias("f90"),
        F.col("day_180").alias("f180"), F.col("trend_180").alias("ftrend"))
    same = (F.col("day_30").eqNullSafe(F.col("f30")) & F.col("day_90").eqNullSafe(F.col("f90"))
            & F.col("day_180").eqNullSafe(F.col("f180"))
            & F.col("trend_180").eqNullSafe(F.col("ftrend")))
    return (recommendations.join(first, "ticker", "inner").where(~same)
            .select("client_id", "ticker", F.col("day_180").alias("reco_day_180"),
                    F.col("trend_180").alias("reco_trend"),
                    F.col("f180").alias("forecast_day_180"), F.col("ftrend").alias("forecast_trend")))


def repaired_holdings(holdings: DataFrame, forecasts: DataFrame, price_history: DataFrame) -> DataFrame:
    """Every lot, with badly written tickers and missing market values put right where possible.

    A ticker that neither table has is trimmed and put in upper case (a-z), if they
    have it then.  A missing value becomes units times unit price, to cents.
    """
    known = forecasts.select("ticker").unionByName(price_history.select("ticker")).distinct()
    trimmed = F.regexp_replace("ticker", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    clean = F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    rows = (holdings.withColumn("clean", clean)
            .join(known.withColumn("is_known", F.lit(True)), "ticker", "left")
            .join(known.select(F.col("ticker").alias("clean"), F.lit(True).alias("clean_known")), "clean", "left"))
    renamed = F.col("is_known").isNull() & F.col("clean_known").isNotNull()
    stored, computed = nan_to_null("market_value"), nan_to_null(round_cents(F.col("units") * F.col("unit_price")))
    return rows.select("client_id", F.when(renamed, F.col("clean")).otherwise(F.col("ticker")).alias("ticker"),
                       "units", "unit_price", F.coalesce(stored, computed).alias("market_value"),
                       (renamed | (stored.isNull() & computed.isNotNull())).alias("repaired"))
