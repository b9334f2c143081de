"""Buy, hold and sell advice for every valid request in one plan.

Held lots are labelled once for all clients (``labelled_lots``) and then
joined to the requests, so the per-ticker joins run once per lot, not once per
request.  The per-ticker tables (forecasts, sentiment, the day's quotes) are
small; adaptive execution broadcasts them when their measured size is under
the threshold and otherwise shuffles, splitting a hot ticker's partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import horizon_price, round_whole, sum_or_zero
from ..functions.rules import hold_or_sell

ADVICE_COLUMNS = ["request_id", "origin", "ticker", "trend", "predicted_price",
                  "volatility", "sentiment", "action"]

#: Requests and lots of one client that meet in one task, on average.
REQUESTS_AT_ONCE = 500
LOTS_AT_ONCE = 20_000
#: Pairs of a request and a lot, and rows of either table, for which a task is added.
PAIRS_AT_ONCE = 10_000_000
ROWS_AT_ONCE = 1_000_000


def default_sentiment(df: DataFrame) -> DataFrame:
    """Missing sentiment text becomes Neutral and a missing rank 2, each on its own."""
    return (df.withColumn("sentiment", F.coalesce("sentiment", F.lit("Neutral")))
            .withColumn("ss_rank", F.coalesce("ss_rank", F.lit(2))))


def labelled_lots_full(holdings: DataFrame, sentiment: DataFrame,
                       forecasts: DataFrame) -> DataFrame:
    """Every lot with a ticker, joined to all its sentiment rows (kept if none)
    and all its forecast rows (dropped if none), labelled Hold or Sell.

    Missing sentiment text becomes Neutral and a missing rank 2, separately.
    Keeps the forecast's horizon prices for pricing advice.
    """
    sent = sentiment.select("ticker", "sentiment", "ss_rank")
    fc = forecasts.select("ticker", F.col("trend_180").alias("trend"), "volatility",
                          "day_0", "day_30", "day_90", "day_180")
    lots = holdings.where(F.col("ticker").isNotNull()).select(
        "client_id", "ticker", "units", "market_value")
    joined = default_sentiment(lots.join(sent, "ticker", "left").join(fc, "ticker", "inner"))
    return joined.withColumn("action", hold_or_sell(F.col("trend"), F.col("ss_rank")))


def labelled_lots(holdings: DataFrame, sentiment: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every held lot labelled Hold or Sell, with the inputs of its label."""
    return labelled_lots_full(holdings, sentiment, forecasts).select(
        "client_id", "ticker", "units", "market_value", "sentiment", "ss_rank",
        "trend", "volatility", "day_0", "action")


def matched_recommendations(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Recommendations of each request's client whose class equals its resolved risk.

    ``requests`` needs request_id, client_id, resolved_risk and months.  The
    price is the horizon's column of the recommendation row; the action is the
    stored buy flag, unchanged, as ``action``.  Keeps ``months``.
    """
    reco = recommendations.select(
        "client_id", "ticker", "trend_180", "day_30", "day_90", "day_180",
        F.col("volatility").alias("resolved_risk"), "sentiment", "buy_flag")
    joined = requests.select("request_id", "client_id", "resolved_risk", "months").join(
        reco, ["client_id", "resolved_risk"], "inner")
    return joined.select(
        "request_id", "client_id", "ticker", F.col("trend_180").alias("trend"),
        horizon_price("months", "day_30", "day_90", "day_180").alias("predicted_price"),
        F.col("resolved_risk").alias("volatility"), "sentiment",
        F.col("buy_flag").alias("action"), "months")


def with_lots(requests: DataFrame, lots: DataFrame, on: Sequence[str] = ("client_id",)) -> DataFrame:
    """Each request beside every lot of its client, or beside every row with equal values in the columns ``on``.

    A client with many requests and many lots has a row for each pair of them, far more than
    either table.  Both are dealt into parts, and each pair of parts meets in a task of its own.
    The number of tasks follows from the pairs, as the size of the inputs says little about them.
    Within a task the rows come in the order of ``on``, and each lot is followed by all requests
    of its part, so that files of them stay small.
    """
    spark, on = requests.sparkSession, list(on)
    counts = (requests.groupBy(*on).agg(F.count(F.lit(1)).alias("n_requests"))
              .join(lots.groupBy(*on).agg(F.count(F.lit(1)).alias("n_lots")), on)
              .withColumn("request_parts", F.ceil(F.col("n_requests") / REQUESTS_AT_ONCE))
              .withColumn("lot_parts", F.ceil(F.col("n_lots") / LOTS_AT_ONCE)))
    parts = F.struct(*on, "request_parts", "lot_parts")
    # Busy clients alone are listed: one at most for each REQUESTS_AT_ONCE requests or LOTS_AT_ONCE lots.
    found = counts.agg(F.sum(F.col("n_requests") * F.col("n_lots")).alias("pairs"), F.sum(F.col("n_requests") + F.col("n_lots")).alias("rows"),
                       F.collect_list(F.when(F.expr("request_parts * lot_parts > 1"), parts)).alias("busy")).first()
    if not found.busy and (found.pairs or 0) <= PAIRS_AT_ONCE:
        return requests.join(lots, on)
    tasks = (sum(x.request_parts * x.lot_parts for x in found.busy) + found.pairs // PAIRS_AT_ONCE + found.rows // ROWS_AT_ONCE + 1)
    busy = F.broadcast(spark.createDataFrame(found.busy, counts.select(*on, "request_parts", "lot_parts").schema))
    part = lambda of, key: F.expr(f"pmod(xxhash64({key}), coalesce({of}, 1L))").alias(of[:-1])
    each = lambda of: F.explode(F.expr(f"sequence(0L, coalesce({of}, 1L) - 1)")).alias(of[:-1])
    keys = [*on, "request_part", "lot_part"]
    dealt = requests.join(busy, on, "left").select(*requests.columns, part("request_parts", ", ".join(requests.columns)), each("lot_parts"))
    copied = lots.join(busy, on, "left").select(*lots.columns, part("lot_parts", ", ".join(lots.columns)), each("request_parts"))
    return (copied.repartition(tasks, *keys).join(dealt.repartition(tasks, *keys).hint("merge"), keys)
            .drop("request_part", "lot_part"))


def held_advice(requests: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every labelled lot of each request's client, priced at its horizon."""
    joined = with_lots(requests.select("request_id", "client_id", "months"), labelled)
    return joined.select(
        "request_id", "client_id", F.lit("held").alias("origin"), "ticker", "trend",
        horizon_price("months", "day_30", "day_90", "day_180").alias("predicted_price"),
        "volatility", "sentiment", "action", "months")


def recommended_and_held(ok: DataFrame, recommendations: DataFrame, holdings: DataFrame,
                         sentiment: DataFrame, forecasts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two kinds of advice rows, with the same columns (also ``client_id`` and ``months``)."""
    recommended = (matched_recommendations(ok, recommendations)
                   .withColumn("origin", F.lit("recommended")))
    held = held_advice(ok, labelled_lots_full(holdings, sentiment, forecasts))
    cols = ["client_id", *ADVICE_COLUMNS, "months"]
    return recommended.select(cols), held.select(cols)


def advice_before_quotes(ok: DataFrame, recommendations: DataFrame, holdings: DataFrame,
                         sentiment: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Recommended and held advice stacked by name, repeats kept (keeps ``client_id`` and ``months``)."""
    recommended, held = recommended_and_held(ok, recommendations, holdings, sentiment, forecasts)
    return recommended.unionByName(held)


def quoted_tickers(quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Tickers that have a feed bar dated ``as_of``."""
    return (quotes.where(F.col("quote_date") == F.lit(as_of))
            .select("ticker").distinct())


def filter_quoted(advice: DataFrame, quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Keep advice rows whose ticker has a bar on ``as_of``.

    The listed tickers are few beside the advice, which is never shuffled for them.
    """
    return advice.join(F.broadcast(quoted_tickers(quotes, as_of)), "ticker", "left_semi")


def selling_tickers(sentiment: DataFrame, forecasts: DataFrame, quoted: DataFrame) -> DataFrame:
    """The quoted tickers whose lots the advice says to sell.

    The rule depends on the ticker alone, so it is decided once per ticker: one
    sentiment and forecast row that say Sell are enough.
    """
    pairs = default_sentiment(forecasts.select("ticker", "trend_180")
                              .join(sentiment.select("ticker", "sentiment", "ss_rank"), "ticker", "left"))
    return (pairs.where(hold_or_sell(F.col("trend_180"), F.col("ss_rank")) == "Sell")
            .join(quoted, "ticker", "left_semi").select("ticker").distinct())


def sell_orders(ok: DataFrame, holdings: DataFrame, sentiment: DataFrame, forecasts: DataFrame,
                quoted: DataFrame) -> DataFrame:
    """Every lot of each request's client whose ticker the advice says to sell; a lot is listed once."""
    lots = holdings.join(selling_tickers(sentiment, forecasts, quoted), "ticker", "left_semi")
    return (with_lots(ok.select("request_id", "client_id"), lots)
            .select("request_id", "client_id", "ticker", "units", "unit_price",
                    F.when(~F.isnan("market_value"), F.col("market_value")).alias("market_value")))


def advised_tickers(advice: DataFrame) -> DataFrame:
    """Distinct (request_id, ticker) of materialised advice rows."""
    return advice.select("request_id", "ticker").distinct()


def action_mix(advice: DataFrame) -> DataFrame:
    """Rows and distinct requests per origin and action of materialised advice rows."""
    return advice.groupBy("origin", "action").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("request_id").alias("n_requests"))


def sell_pressure(labelled: DataFrame) -> DataFrame:
    """Per ticker: Sell, Hold and unlabelled counts and the rounded value to be sold."""
    action = F.col("action")
    return labelled.groupBy("ticker").agg(
        F.count(F.when(action == "Sell", 1)).alias("n_sell"),
        F.count(F.when(action == "Hold", 1)).alias("n_hold"),
        F.count(F.when(action.isNull(), 1)).alias("n_unlabelled"),
        sum_or_zero(F.when(action == "Sell", round_whole("market_value"))).alias("sell_value"))


def unpriced_lots(current: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Held tickers with no forecast row (NULL included): lots, clients and value."""
    priced = forecasts.select("ticker").distinct()
    return (current.join(priced, "ticker", "left_anti")
            .groupBy("ticker").agg(
                F.count(F.lit(1)).alias("n_lots"),
                F.count_distinct("client_id").alias("n_clients"),
                sum_or_zero("market_value").alias("value")))


def _quoted_sides(recommendations: DataFrame, labelled: DataFrame, quoted: DataFrame | None):
    """Recommendation and labelled-lot rows, quote-filtered, keyed for joining to requests."""
    reco = recommendations.select("client_id", F.col("volatility").alias("resolved_risk"),
                                  "ticker", F.col("buy_flag").alias("action"))
    lots = labelled.select("client_id", "ticker", "action")
    if quoted is not None:
        reco = reco.join(quoted, "ticker", "left_semi")
        lots = lots.join(quoted, "ticker", "left_semi")
    return reco, lots


def advised_pairs(ok: DataFrame, recommendations: DataFrame, labelled: DataFrame,
                  quoted: DataFrame | None, key: str) -> DataFrame:
    """Distinct (``key``, ticker) over the advice rows, without building them.

    ``key`` is a request column (``request_id`` or ``months``).  Both sides are
    reduced to distinct tickers per client and class before they meet the requests,
    so the pairs of a request, which has one client and class, need no comparing.
    """
    reco, lots = _quoted_sides(recommendations, labelled, quoted)
    req = ok.select("client_id", "resolved_risk", key).distinct()
    own = ["client_id", "resolved_risk"]
    held = lots.select("client_id", "ticker").distinct().join(req.select(*own).distinct(), "client_id")
    tickers = reco.select(*own, "ticker").unionByName(held.select(*own, "ticker")).distinct()
    pairs = with_lots(req, tickers, own).select(key, "ticker")
    return pairs if key == "request_id" else pairs.distinct()


def action_mix_from_sides(ok: DataFrame, recommendations: DataFrame, labelled: DataFrame,
                          quoted: DataFrame | None) -> DataFrame:
    """Advice rows and distinct requests per origin and action, without building the rows.

    Rows are counted per client (and class) and action first; each request then
    adds its client's counts, and is counted once per action it receives.
    """
    reco, lots = _quoted_sides(recommendations, labelled, quoted)
    req = ok.select("request_id", "client_id", "resolved_risk")
    reco_counts = (reco.groupBy("client_id", "resolved_risk", "action")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .join(req, ["client_id", "resolved_risk"])
                   .select(F.lit("recommended").alias("origin"), "action", "n", "request_id"))
    lot_counts = (lots.groupBy("client_id", "action").agg(F.count(F.lit(1)).alias("n"))
                  .join(req.select("request_id", "client_id"), "client_id")
                  .select(F.lit("held").alias("origin"), "action", "n", "request_id"))
    return (reco_counts.unionByName(lot_counts).groupBy("origin", "action")
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_requests")))
