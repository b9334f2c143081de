"""How portfolios, forecasts and advice have done: value at risk, drawdowns, backtests and track records."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.keys import time_then_long
from ..sources.sinks import stage
from .signals import HALF_LIFE, HORIZON_DAYS, fitted_slope, fit_sums, usable_prices
from .ticks import is_valid_tick
from .totals import in_blocks, totals_by_client

#: Length of the stretches into which ticks are cut to look up a price at a time.
STRETCH_SECONDS = 300
#: Days of returns that are added up at once.
HALF_YEAR = 182


def daily_returns(price_history: DataFrame) -> DataFrame:
    """Each ticker's return since its price before: ticker, price_date, gain."""
    before = F.lag("price").over(Window.partitionBy("ticker").orderBy("price_date"))
    return (usable_prices(price_history).withColumn("gain", F.col("price") / before - 1)
            .where("gain is not null").select("ticker", "price_date", "gain"))


def daily_gains(price_history: DataFrame) -> tuple[int, DataFrame]:
    """The number of days with a return of any ticker, and every ticker's returns on them as one vector.

    Columns: ticker, gains (0.0 on days without a return), n_gains (days with one).
    """
    returns = daily_returns(price_history).withColumn("n", F.lit(1))
    days = [r.price_date for r in returns.select("price_date").distinct().collect()]  # the calendar
    quiet = returns.select("ticker").distinct().select("ticker", F.explode(F.lit(days).cast("array<date>")).alias("price_date"),
                                                       F.lit(0.0).alias("gain"), F.lit(0).alias("n"))
    in_order = F.array_sort(F.collect_list(F.struct("price_date", "gain")))
    return len(days), (returns.unionByName(quiet).groupBy("ticker", "price_date").agg(F.sum("gain").alias("gain"), F.sum("n").alias("n"))
                       .groupBy("ticker").agg(F.transform(in_order, lambda x: x.gain).alias("gains"), F.sum("n").alias("n_gains")))


def value_at_risk(exposure: DataFrame, price_history: DataFrame, one_day_in: int = 20) -> DataFrame:
    """The one-day loss that each client's tickers exceeded on at most one past day in ``one_day_in``.

    ``exposure`` has a value per client and ticker.  A client's gain on a day is the sum of
    its tickers' returns times their values.
    Returns: client_id, value, covered_value (of tickers with returns), value_at_risk.

    Each half year sends a client's worst days only; rows per client, ticker and day never exist.
    """
    exposure = stage(exposure.where("ticker is not null").select("client_id", "ticker", "value"), "exposure")
    returns = in_blocks(daily_returns(price_history).withColumn("day", F.unix_date("price_date")), "day", "gain", HALF_YEAR)
    days = returns.select(F.explode("at")).distinct().count()
    rank = -(-days // one_day_in)

    def losses(clients: pa.Table, times: np.ndarray, gains: np.ndarray) -> pa.Table:
        worst = np.partition(gains, rank - 1, axis=1)[:, :rank] if rank < len(times) else gains
        ends = np.cumsum((worst < 0).sum(axis=1), dtype=np.int32)
        return pa.table({"client_id": clients["client_id"],
                         "losses": pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), worst[worst < 0])})

    worst = (totals_by_client(exposure, returns, "client_id string, losses array<double>", losses).groupBy("client_id")
             .agg(F.get(F.array_sort(F.flatten(F.collect_list("losses"))), F.lit(rank - 1)).alias("worst")))
    covered = returns.select("ticker", F.lit(True).alias("covered")).distinct()
    return (exposure.join(covered, "ticker", "left").groupBy("client_id")
            .agg(F.sum("value").alias("value"), F.coalesce(F.sum(F.when(F.col("covered"), F.col("value"))), F.lit(0.0)).alias("covered_value"))
            .join(worst, "client_id", "left")
            .select("client_id", "value", "covered_value", F.coalesce(-F.col("worst"), F.lit(0.0)).alias("value_at_risk")))


def drawdowns(history: DataFrame) -> DataFrame:
    """Each client's largest fall from a peak: its size as a fraction of the peak, and its two days.

    ``history`` has a client's value per day.  A client that never fell has 0.0 and no days.
    """
    day = Window.partitionBy("client_id").orderBy("quote_date").rowsBetween(Window.unboundedPreceding, 0)
    above = F.when(F.col("value") > 0, F.struct("value", "quote_date"))
    # A negative value lies furthest below the lowest peak, in fractions of it.
    peak = F.when(F.col("value") < 0, F.min(above).over(day)).otherwise(F.max(above).over(day))
    fall = F.when(F.col("peak.value") > F.col("value"), 1 - F.col("value") / F.col("peak.value"))
    return (history.withColumn("peak", peak).withColumn("fall", fall).groupBy("client_id")
            .agg(F.coalesce(F.max("fall"), F.lit(0.0)).alias("drawdown"), F.max_by("peak.quote_date", "fall").alias("peak_date"),
                 F.max_by(F.when(F.col("fall").isNotNull(), F.col("quote_date")), "fall").alias("trough_date")))


def forecast_backtest(price_history: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Forecasts from every month's end with the prices known then, beside the prices that came.

    Running sums give the fit at every date in one pass over a ticker's prices.
    Returns: ticker, origin_date, horizon_days, origin_price, forecast, actual_date,
    actual_price, error, naive_error (of expecting no change).
    """
    by_date = Window.partitionBy("ticker").orderBy("price_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead("price_date").over(by_date)
    fits = (usable_prices(price_history)
            .select("ticker", "price_date", "price", *[x.over(so_far).alias(name) for name, x in fit_sums(half_life).items()],
                    (following.isNull() | (F.trunc(following, "month") != F.trunc("price_date", "month"))).alias("is_origin")))
    rows = fits.select("ticker", "price_date", "price", F.when(F.col("is_origin"), fitted_slope()).alias("slope"))
    origins = rows.where("slope is not null").select(
        "ticker", F.explode(F.lit(list(HORIZON_DAYS))).alias("horizon_days"), F.col("price_date").alias("origin_date"),
        F.col("price").alias("origin_price"), "slope")
    # Going back in time, the last price seen is the first one at or after the target date.
    later = Window.partitionBy("ticker").orderBy(F.desc("at"), F.col("horizon_days").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    targets = origins.withColumn("at", F.expr("date_add(origin_date, horizon_days)"))
    prices = rows.select("ticker", F.col("price_date").alias("at"), F.struct("price_date", "price").alias("actual"))
    return (targets.unionByName(prices, allowMissingColumns=True)
            .withColumn("actual", F.last("actual", ignorenulls=True).over(later))
            .where("horizon_days is not null and actual is not null")
            .withColumn("forecast", F.round(F.col("origin_price") * F.exp(F.col("slope") * F.col("horizon_days")), 4))
            .select("ticker", "origin_date", "horizon_days", "origin_price", "forecast", F.col("actual.price_date").alias("actual_date"),
                    F.col("actual.price").alias("actual_price"), (F.col("forecast") / F.col("actual.price") - 1).alias("error"),
                    (F.col("origin_price") / F.col("actual.price") - 1).alias("naive_error")))


def advice_track_record(ok: DataFrame, requests: DataFrame, recommendations: DataFrame, labelled: DataFrame,
                        quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """How advised tickers have moved from the day of the request to ``as_of``, per origin and action.

    Requests are counted per client, class and day, and advice per ticker, action and
    day, before prices are joined; advice rows are never listed.
    """
    asked = (ok.select("request_id", "client_id", "resolved_risk")
             .join(requests.select("request_id", utc_date(F.col("submitted_at")).alias("day")), "request_id")
             .where(F.col("day") < F.lit(as_of)).groupBy("client_id", "resolved_risk", "day").agg(F.count("*").alias("n")))
    reco = (recommendations.groupBy("client_id", F.col("volatility").alias("resolved_risk"), "ticker", F.col("buy_flag").alias("action"))
            .agg(F.count("*").alias("rows")).join(asked, ["client_id", "resolved_risk"])
            .select(F.lit("recommended").alias("origin"), "ticker", "action", "day", F.expr("n * rows").alias("n")))
    held = (labelled.groupBy("client_id", "ticker", "action").agg(F.count("*").alias("rows"))
            .join(asked.groupBy("client_id", "day").agg(F.sum("n").alias("n")), "client_id")
            .select(F.lit("held").alias("origin"), "ticker", "action", "day", F.expr("n * rows").alias("n")))
    counts = reco.unionByName(held).groupBy("origin", "action", "ticker", "day").agg(F.sum("n").alias("n"))
    price = F.max(F.when(~F.isnan("adj_close"), F.col("adj_close")))
    prices = quotes.groupBy("ticker", F.col("quote_date").alias("day")).agg(price.alias("start"))
    end = quotes.where(F.col("quote_date") == F.lit(as_of)).groupBy("ticker").agg(price.alias("end"))
    priced = F.when((F.col("start") > 0) & F.col("end").isNotNull(), F.col("n"))
    return (counts.join(prices, ["ticker", "day"], "left").join(end, "ticker", "left").withColumn("priced", priced)
            .groupBy("origin", "action")
            .agg(F.sum("n").alias("n_rows"), F.coalesce(F.sum("priced"), F.lit(0)).alias("n_priced"),
                 F.coalesce(F.sum(F.when(F.col("end") > F.col("start"), F.col("priced"))), F.lit(0)).alias("n_up"),
                 (F.sum(F.expr("priced * (end / start - 1)")) / F.sum("priced")).alias("avg_change")))


def price_at(asked: DataFrame, ticks: DataFrame) -> DataFrame:
    """``asked(ticker, at, ...)`` with the price and time of the ticker's last valid tick up to ``at``.

    Ticks are cut into stretches of five minutes.  Rows are matched within their
    stretch; where it has no earlier tick, the last price of the stretch before serves.
    A ticker that holds many ticks and requests is thus spread over many tasks.
    """
    stretch = lambda at: F.floor(F.unix_micros(at) / (STRETCH_SECONDS * 1_000_000)).alias("stretch")
    trade = F.struct("price", F.col("ts").alias("price_ts"))
    traded = (ticks.where(is_valid_tick(F.col("price")))
              .select("ticker", stretch("ts"), F.col("ts").alias("at"), time_then_long(F.col("ts"), F.col("tick_id")).alias("order"), trade.alias("trade")))
    asked = asked.select("*", stretch("at"))
    last_of_each = traded.groupBy("ticker", "stretch").agg(F.max_by("trade", "order").alias("trade"))
    # One row per ticker and stretch, so a ticker's rows are bounded by the calendar.
    before = Window.partitionBy("ticker").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (asked.select("ticker", "stretch").distinct().unionByName(last_of_each, allowMissingColumns=True)
               .groupBy("ticker", "stretch").agg(F.max("trade").alias("trade"))
               .select("ticker", "stretch", F.last("trade", ignorenulls=True).over(before).alias("earlier")))
    until = Window.partitionBy("ticker", "stretch").orderBy("at", F.col("asked").isNotNull(), "order").rowsBetween(Window.unboundedPreceding, 0)
    own = asked.select("ticker", "stretch", "at", F.struct(*asked.drop("stretch").columns).alias("asked"))
    return (own.unionByName(traded, allowMissingColumns=True)
            .withColumn("trade", F.last("trade", ignorenulls=True).over(until)).where("asked is not null")
            .join(earlier, ["ticker", "stretch"], "left").withColumn("trade", F.coalesce("trade", "earlier"))
            .select("asked.*", "trade.price", "trade.price_ts"))
