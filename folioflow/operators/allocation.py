"""Splitting new cash over the recommended buys and projecting the portfolio.

Buys come from the risk-matched recommendations before any quote filter.
Each buy is priced from its ticker's first forecast row, found with a
map-side-combining aggregate, so repeated forecast rows never fan out a buy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import horizon_price, nan_to_null, round_cents, round_whole, safe_divide
from .advice import matched_recommendations, with_lots
from .ordering import first_per_key

FORECAST_ORDER = ["day_0", "day_30", "day_90", "day_180", "trend_180", "volatility"]


def first_forecast_per_ticker(forecasts: DataFrame) -> DataFrame:
    """The ticker's forecast row first in ascending order of its values, NULLs first."""
    return first_per_key(forecasts.select("ticker", *FORECAST_ORDER), ["ticker"],
                         [F.col(c) for c in FORECAST_ORDER]).select("ticker", *FORECAST_ORDER)


def buy_candidates(ok: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Risk-matched recommendations flagged exactly ``Buy``; repeats stay.

    Columns: request_id, ticker, predicted_price, months.
    """
    return (matched_recommendations(ok, recommendations)
            .where(F.col("action") == "Buy")
            .select("request_id", "ticker", "predicted_price", "months"))


def buy_counts(ok: DataFrame, recommendations: DataFrame) -> DataFrame:
    """The valid requests with ``n_buys``, their number of buys, 0 when they have none.

    Buys are counted per client and class before they meet the requests, so a
    client's requests never multiply its recommendations.
    """
    counts = (recommendations.where(F.col("buy_flag") == "Buy")
              .groupBy("client_id", F.col("volatility").alias("resolved_risk"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (ok.join(counts, ["client_id", "resolved_risk"], "left")
            .withColumn("n_buys", F.coalesce("n", F.lit(0)).cast("bigint")).drop("n"))


def cash_split(counted: DataFrame) -> DataFrame:
    """The requests that have buys, with ``cash_per_buy``: ``amount / n_buys`` to cents (ties to even)."""
    cash = F.rint(F.col("amount") * F.lit(100) / F.col("n_buys")) / F.lit(100)
    return counted.where(F.col("n_buys") > 0).withColumn("cash_per_buy", cash)


def priced_buys(split: DataFrame, recommendations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Units bought today and their value at the horizon, per buy.

    ``raw_units`` is cash over the first forecast row's ``day_0`` (NULL when it
    is NULL or 0); ``value`` uses the unrounded units.  A buy with no forecast
    row keeps NULLs.  Keeps ``months``.
    """
    first = first_forecast_per_ticker(forecasts).select(
        "ticker", F.col("day_0").alias("unit_price"), F.col("day_30").alias("f30"),
        F.col("day_90").alias("f90"), F.col("day_180").alias("f180"))
    flagged = (recommendations.where(F.col("buy_flag") == "Buy")
               .select("client_id", F.col("volatility").alias("resolved_risk"), "ticker"))
    joined = (split.withColumnRenamed("cash_per_buy", "cash")
              .join(flagged, ["client_id", "resolved_risk"]).join(first, "ticker", "left"))
    return (joined.withColumn("raw_units", safe_divide("cash", "unit_price"))
            .select("request_id", "ticker", "cash", "unit_price", "raw_units",
                    round_cents("raw_units").alias("units"),
                    (F.col("raw_units") * horizon_price("months", "f30", "f90", "f180"))
                    .alias("value"),
                    "months"))


def growth_by_choice(profiles: DataFrame, recommendations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """What a unit of new cash becomes under each risk class and horizon that a known client can choose.

    The cash is split equally over the class's buys; ``growth`` is the mean of
    horizon price over today's price in their tickers' first forecast rows.  Buys
    without usable prices count in ``n_buys`` alone.
    """
    prices = first_forecast_per_ticker(forecasts).select(
        "ticker", *[nan_to_null(c).alias(c) for c in ("day_0", "day_30", "day_90", "day_180")])
    offered = (recommendations.where(F.col("volatility").isNotNull())
               .join(profiles.select("client_id").distinct(), "client_id", "left_semi")
               .select("client_id", F.col("volatility").alias("risk"), "ticker",
                       F.coalesce(F.col("buy_flag") == "Buy", F.lit(False)).alias("buy")))
    growth = {m: F.when(F.col("buy") & (F.col("day_0") > 0), F.col(c) / F.col("day_0"))
              for m, c in ((1, "day_30"), (3, "day_90"), (6, "day_180"))}
    totals = (offered.join(prices, "ticker", "left").groupBy("client_id", "risk")
              .agg(F.count_if("buy").alias("n_buys"),
                   *[F.count(g).alias(f"n_{m}") for m, g in growth.items()],
                   *[F.avg(g).alias(f"growth_{m}") for m, g in growth.items()]))
    rows = F.array(*[F.struct(F.lit(m).alias("months"), "n_buys", F.col(f"n_{m}").alias("n_priced"),
                              F.col(f"growth_{m}").alias("growth")) for m in growth])
    return totals.select("client_id", "risk", F.inline(rows))


def target_portfolio(ok: DataFrame, holdings: DataFrame, priced: DataFrame) -> DataFrame:
    """Held lots at stored value plus one new lot per buy at its horizon value."""
    held = (with_lots(ok.select("request_id", "client_id"), holdings)
            .select("request_id", F.lit("held").alias("origin"), "ticker", "units",
                    "unit_price", round_whole("market_value").alias("market_value")))
    new = priced.select("request_id", F.lit("new").alias("origin"), "ticker", "units",
                        "unit_price", round_whole("value").alias("market_value"))
    return held.unionByName(new)


def settled_holdings(ok: DataFrame, holdings: DataFrame, selling: DataFrame, priced: DataFrame) -> DataFrame:
    """The holdings once every client with a valid request has sold and bought as advised.

    ``selling`` lists the tickers to sell.  Lots are marked and filtered where they
    are, so a client's requests never multiply its lots.  New lots carry their ``request_id``
    and are valued at what they cost; a buy without units adds none.
    """
    advised = ok.select("client_id").distinct().withColumn("advised", F.lit(True))
    kept = (holdings.join(selling.select("ticker", F.lit(True).alias("sell")), "ticker", "left")
            .join(advised, "client_id", "left").where("sell is null or advised is null")
            .select("client_id", "ticker", *[nan_to_null(c).alias(c) for c in ("units", "unit_price", "market_value")],
                    F.lit(None).cast("long").alias("request_id")))
    new = (priced.where((F.col("units") > 0) & ~F.isnan("units")).join(ok.select("request_id", "client_id"), "request_id")
           .select("client_id", "ticker", "units", "unit_price",
                   round_cents(F.col("units") * F.col("unit_price")).alias("market_value"), "request_id"))
    return kept.unionByName(new)


def target_aum(ok: DataFrame, target: DataFrame) -> DataFrame:
    """Sum of the target lots' rounded values per valid request, 0.0 when none."""
    sums = target.groupBy("request_id").agg(F.sum("market_value").alias("s"))
    return (ok.select("request_id").join(sums, "request_id", "left")
            .select("request_id", F.coalesce("s", F.lit(0.0)).alias("target_aum")))


def aum_change(ok: DataFrame, current_aum: DataFrame, target: DataFrame) -> DataFrame:
    """Current and target AUM per valid request and the change between them (0.0 without lots)."""
    cur = current_aum.select("client_id", F.col("aum").alias("current_aum"))
    return (ok.select("request_id", "client_id").join(cur, "client_id", "left")
            .join(target, "request_id")
            .select("request_id", "client_id",
                    F.coalesce("current_aum", F.lit(0.0)).alias("current_aum"),
                    "target_aum",
                    (F.col("target_aum") - F.coalesce("current_aum", F.lit(0.0))).alias("change")))


def buy_demand(priced: DataFrame) -> DataFrame:
    """Per ticker: buys, distinct requests, cash directed and units bought."""
    return priced.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_buys"),
        F.count_distinct("request_id").alias("n_requests"),
        F.sum("cash").alias("total_cash"),
        F.sum("raw_units").alias("total_units"))


def _held_by(holdings: DataFrame, keys: list[str]) -> DataFrame:
    """Rounded lot value sum and lot count of every client's holdings per ``keys``."""
    return holdings.groupBy(*keys).agg(F.sum(round_whole("market_value")).alias("s"),
                                       F.count(F.lit(1)).alias("n"))


def target_aum_from_parts(ok: DataFrame, holdings: DataFrame, priced: DataFrame) -> DataFrame:
    """Target AUM per valid request without listing its lots.

    Held lots are summed per client before they meet the requests; new lots
    are summed per request.  Values are whole numbers, so the sums are exact
    whatever their order.
    """
    held = _held_by(holdings, ["client_id"]).select("client_id", F.col("s").alias("held"))
    new = priced.groupBy("request_id").agg(F.sum(round_whole("value")).alias("new"))
    total = F.coalesce(F.col("held"), F.lit(0.0)) + F.coalesce(F.col("new"), F.lit(0.0))
    return (ok.select("request_id", "client_id").join(held, "client_id", "left")
            .join(new, "request_id", "left")
            .select("request_id", total.alias("target_aum")))


def exposure_target_from_parts(ok: DataFrame, holdings: DataFrame, priced: DataFrame) -> DataFrame:
    """Target value and lot count per valid request and ticker without listing its lots.

    All requests of a client and class buy the same tickers.  Held tickers that they don't
    buy are passed on as they are; only the bought ones are added up per request.
    """
    own = ["client_id", "resolved_risk"]
    held = _held_by(holdings, ["client_id", "ticker"])
    new = (priced.groupBy("request_id", "ticker").agg(F.sum(round_whole("value")).alias("new"), F.count(F.lit(1)).alias("n_new"))
           .join(ok.select("request_id", *own), "request_id"))
    kept = (held.join(ok.select(*own).distinct(), "client_id")
            .join(new.select(*own, "ticker").distinct(), [*own, "ticker"], "left_anti"))
    rows = (with_lots(ok.select("request_id", *own), kept, own).select("request_id", "ticker", "s", "n")
            .withColumn("new", F.lit(None).cast("double")).withColumn("n_new", F.lit(0).cast("long")))
    bought = new.join(held, ["client_id", "ticker"], "left").select(*rows.columns)
    return rows.unionByName(bought).select(
        "request_id", "ticker", (F.coalesce("s", F.lit(0.0)) + F.coalesce("new", F.lit(0.0))).alias("value"),
        (F.coalesce("n", F.lit(0)) + F.col("n_new")).alias("n_lots"))
