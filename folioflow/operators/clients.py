"""Clients, their lots and their current portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import nan_to_null, round_whole, sum_or_zero
from ..functions.keys import time_then_int_nulls_last
from .allocation import first_forecast_per_ticker
from .ordering import global_position

#: Lots whose values are followed over all days in one task, on average.
LOTS_AT_ONCE = 100_000


def for_client(df: DataFrame, client_id: str) -> DataFrame:
    """One client's rows, matched exactly (case and spaces count)."""
    return df.where(F.col("client_id") == F.lit(client_id))


def first_profiles(profiles: DataFrame) -> DataFrame:
    """One stored profile per client: its earliest load.

    Among rows loaded at the same time the lowest class wins, with NULL last.
    A client whose first row has no class keeps NULL.
    Columns: client_id, risk_profile, loaded_at.
    """
    order = time_then_int_nulls_last(F.col("loaded_at"), F.col("risk_profile"))
    return (profiles.groupBy("client_id")
            .agg(F.min_by("risk_profile", order).alias("risk_profile"),
                 F.min("loaded_at").alias("loaded_at")))


def known_clients(profiles: DataFrame) -> DataFrame:
    """Distinct client ids that have a stored profile."""
    return profiles.select("client_id").where(F.col("client_id").isNotNull()).distinct()


def client_list(profiles: DataFrame) -> DataFrame:
    """Distinct client ids numbered from 1 in code-point order."""
    return global_position(known_clients(profiles), ["client_id"]).select("client_id", "position")


def current_lots(holdings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every lot of a known client, value rounded whole (ties to even).

    A semi join never repeats a lot, however often a client is listed.
    """
    return (holdings.join(known_clients(profiles), "client_id", "left_semi")
            .select("client_id", "ticker", "units", "unit_price",
                    round_whole("market_value").alias("market_value")))


def client_holdings(holdings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every lot of a known client with the client's first stored profile, unrounded."""
    return (holdings.join(first_profiles(profiles).select("client_id", "risk_profile"),
                          "client_id", "inner")
            .select("client_id", "risk_profile", "ticker", "units", "unit_price",
                    nan_to_null("market_value").alias("market_value")))


def current_aum(current: DataFrame) -> DataFrame:
    """Per client with lots: the sum of the rounded lot values (0.0 if all missing)."""
    return current.groupBy("client_id").agg(sum_or_zero("market_value").alias("aum"))


def ticker_exposure(portfolio: DataFrame, key: str) -> DataFrame:
    """Value and lot count per ``key`` and ticker; a NULL ticker is its own group."""
    return portfolio.groupBy(key, "ticker").agg(
        sum_or_zero("market_value").alias("value"),
        F.count(F.lit(1)).alias("n_lots"))


def top_holdings(exposure: DataFrame, k: int = 3) -> DataFrame:
    """Each client's ``k`` largest tickers by value, ties by ticker.

    A client has at most one row per ticker here, so each window partition is
    bounded by the number of listed tickers.
    """
    w = Window.partitionBy("client_id").orderBy(F.desc("value"), F.asc("ticker"))
    return (exposure.where(F.col("ticker").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("client_id", "rank", "ticker", "value"))


def concentration(exposure: DataFrame) -> DataFrame:
    """Largest ticker share and Herfindahl index per client with a positive total."""
    named = exposure.where(F.col("ticker").isNotNull())
    w = Window.partitionBy("client_id")
    shares = named.withColumn("total", F.sum("value").over(w)).where(F.col("total") > 0)
    return shares.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.first("total").alias("total"),
        (F.max("value") / F.first("total")).alias("largest_share"),
        F.sum(F.pow(F.col("value") / F.col("total"), 2)).alias("hhi"))


def aum_by_risk_class(aum: DataFrame, profiles: DataFrame) -> DataFrame:
    """Client count and total AUM per first stored profile (NULL its own group)."""
    return (aum.join(first_profiles(profiles).select("client_id", "risk_profile"), "client_id")
            .groupBy("risk_profile")
            .agg(F.count(F.lit(1)).alias("n_clients"), F.sum("aum").alias("total_aum")))


def aum_quantiles(aum: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                  accuracy: int = 10_000) -> DataFrame:
    """Approximate AUM quantiles; rank error at most ``1 / accuracy`` of the clients.

    ``percentile_approx`` merges per-partition summaries, so no task sees all
    clients.
    """
    q = F.array(*[F.lit(x) for x in quantiles])
    est = F.percentile_approx("aum", q, accuracy)
    return (aum.agg(F.arrays_zip(q.alias("quantile"), est.alias("aum")).alias("z"))
            .select(F.explode("z").alias("z"))
            .select(F.col("z.quantile").cast("double").alias("quantile"),
                    F.col("z.aum").alias("aum")))


def mark_to_market(current: DataFrame, closes: DataFrame) -> DataFrame:
    """Each client's stored AUM beside its lots valued at the day's close.

    ``closes`` has one ``close_price`` per ticker.  A lot is marked at units
    times that close; lots with no close or no units are counted as unmarked
    and left out of the marked value.
    """
    marked = F.col("units") * F.col("close_price")
    return (current.join(closes, "ticker", "left")
            .groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("n_lots"),
                 sum_or_zero("market_value").alias("stored_aum"),
                 sum_or_zero(round_whole(marked)).alias("market_aum"),
                 F.count(F.when(round_whole(marked).isNull(), 1)).alias("n_unmarked")))


def risk_mismatch(current: DataFrame, profiles: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per client with a known class (1-3) and lots: how much it holds in tickers
    whose volatility class is more aggressive (a lower number) than its profile.

    A ticker's class is that of its first forecast row; lots of tickers with no
    known class count toward the AUM but never as mismatched.
    """
    prof = (first_profiles(profiles).where(F.col("risk_profile").isin(1, 2, 3))
            .select("client_id", "risk_profile"))
    classes = first_forecast_per_ticker(forecasts).select("ticker", "volatility")
    lots = current.join(prof, "client_id").join(classes, "ticker", "left")
    bad = F.col("volatility").isin(1, 2, 3) & (F.col("volatility") < F.col("risk_profile"))
    return lots.groupBy("client_id", "risk_profile").agg(
        F.count(F.lit(1)).alias("n_lots"), sum_or_zero("market_value").alias("aum"),
        F.count(F.when(bad, 1)).alias("n_mismatched"),
        sum_or_zero(F.when(bad, F.col("market_value"))).alias("mismatched_value"))


def value_history(holdings: DataFrame, profiles: DataFrame, quotes: DataFrame) -> DataFrame:
    """What the lots that each known client holds now were worth at every close of the feed.

    A missing bar takes the ticker's last close before it.  Lots without units, and
    days before a ticker's first bar, are left out.  Units are added up per client
    and ticker before they meet the days, and clients are dealt over tasks by the number of
    their lots before their rows are repeated for every day.  The closes have one row per listed
    ticker, so clients are never shuffled for them.
    """
    units = (holdings.where(F.col("units").isNotNull() & ~F.isnan("units"))
             .join(known_clients(profiles), "client_id", "left_semi")
             .groupBy("client_id", "ticker").agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("n")))
    last_day = quotes.agg(F.max("quote_date")).first()[0]
    following = F.lead("quote_date").over(Window.partitionBy("ticker").orderBy("quote_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_day).cast("date"))
    closes = (quotes.groupBy("ticker", "quote_date").agg(F.max("close_price").alias("price"))
              .withColumn("until", until)
              .select("ticker", "price", F.explode(F.sequence("quote_date", "until")).alias("quote_date"))
              .join(quotes.select("quote_date").distinct(), "quote_date", "left_semi")
              .groupBy("ticker").agg(F.collect_list(F.struct("quote_date", "price")).alias("days"))
              .select("ticker", F.col("days.quote_date").alias("quote_date"), F.col("days.price").alias("price")))
    return (units.repartition(holdings.count() // LOTS_AT_ONCE + 1, "client_id").join(F.broadcast(closes), "ticker")
            .select("client_id", "units", "n", F.inline(F.arrays_zip("quote_date", "price")))
            .groupBy("client_id", "quote_date")
            .agg(F.sum(F.col("units") * F.col("price")).alias("value"), F.sum("n").alias("n_lots")))
