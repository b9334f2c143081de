"""The signals behind the advice inputs: forecasts, volatility classes,
sentiment ranks, buy flags and per-client recommendation lists.

Each is a transparent rule over the tables, written as aggregates and windows
that combine map-side.  Per-ticker results are small (one row per listed
ticker); per-client lists are built by numbering candidate positions for each
client, never by pairing every client with every ticker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .allocation import first_forecast_per_ticker
from .ordering import global_position
from .series import daily_returns

# Calendar days after which a price counts half as much in a fit.
HALF_LIFE = 60
# Calendar days of the forecast series and the quoted horizons.
SERIES_DAYS = 180
HORIZON_DAYS = (30, 90, 180)
# Sentiment ranks by text: 1 positive, 2 neutral, 3 negative.
SENTIMENT_RANKS = {"Positive": 1, "Neutral": 2, "Negative": 3}
# Copies of the small ranking, so that clients' joins with it spread over as many tasks per position.
RANKING_COPIES = 64
# Tickers recommended per client and volatility class.
LIST_LENGTH = 5


def _day_and_weight(half_life: float) -> tuple[Column, Column]:
    """A row's day number and its weight, which halves with every ``half_life`` days of age.

    Days count from a fixed date: a ticker's fit depends on the ratios of its
    weights alone.
    """
    day = F.datediff("price_date", F.lit(dt.date(2025, 1, 1))).cast("double")
    return day, F.pow(F.lit(2.0), day / F.lit(float(half_life)))


def usable_prices(price_history: DataFrame) -> DataFrame:
    """One price per ticker and date: the greatest above 0."""
    return (price_history.where(F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0))
            .groupBy("ticker", "price_date").agg(F.max("price").alias("price")))


def fit_sums(half_life: float = HALF_LIFE) -> dict[str, Column]:
    """The sums that a weighted fit of log price on calendar day needs, as aggregates."""
    x, w = _day_and_weight(half_life)
    y = F.log("price")
    return {"n": F.count(F.lit(1)), "s": F.sum(w), "sx": F.sum(w * x), "sy": F.sum(w * y),
            "sxx": F.sum(w * x * x), "sxy": F.sum(w * x * y)}


def fitted_slope() -> Column:
    """Log change per calendar day from the columns of ``fit_sums``; 0 for a single price."""
    den = F.col("s") * F.col("sxx") - F.col("sx") * F.col("sx")
    return F.when(F.col("n") > 1, (F.col("s") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))


def trend_fit(price_history: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Weighted least-squares fit of log price on calendar day per ticker.

    The whole history counts, newer prices more.  The fit is closed form from
    five sums, so it is one aggregate.  Columns: ticker, last_date, last_price,
    slope (log change per calendar day), n.
    """
    sums = usable_prices(price_history).groupBy("ticker").agg(
        *[x.alias(name) for name, x in fit_sums(half_life).items()],
        F.max("price_date").alias("last_date"), F.max_by("price", "price_date").alias("last_price"))
    return sums.select("ticker", "last_date", "last_price", fitted_slope().alias("slope"), "n")


def forecast_prices(price_history: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Price today and 30, 90 and 180 days ahead from the fitted trend, per ticker."""
    fit = trend_fit(price_history, half_life)

    def ahead(h: int):
        return F.round(F.col("last_price") * F.exp(F.col("slope") * h), 4)

    d180 = ahead(180)
    trend = (F.when(d180 > F.col("last_price"), "Up")
             .when(d180 < F.col("last_price"), "Down").otherwise("Flat"))
    return fit.select("ticker", F.col("last_price").alias("day_0"), ahead(30).alias("day_30"),
                      ahead(90).alias("day_90"), d180.alias("day_180"), trend.alias("trend_180"))


def forecast_series(price_history: DataFrame, half_life: float = HALF_LIFE,
                    horizon: int = SERIES_DAYS) -> DataFrame:
    """One forecast price per ticker and future calendar day, for ``horizon`` days."""
    fit = trend_fit(price_history, half_life)
    step = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    return (fit.select("ticker", "last_date", "last_price", "slope", step)
            .select("ticker", F.date_add("last_date", F.col("k")).alias("price_date"),
                    F.round(F.col("last_price") * F.exp(F.col("slope") * F.col("k")), 4)
                    .alias("price")))


def volatility_classes(price_history: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Class 1 (aggressive), 2 (moderate) or 3 (conservative) per ticker.

    Tickers are ordered by the deviation of all their daily returns, newer ones
    weighing more, and cut into three equal groups, most volatile first; the first groups take
    what is left over.
    """
    returns = daily_returns(price_history)
    _, w = _day_and_weight(half_life)
    r = F.col("ret")
    sums = returns.where(r.isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("s"), F.sum(w * r).alias("sr"), F.sum(w * r * r).alias("srr"))
    mean = F.col("sr") / F.col("s")
    vol = sums.where("n > 1").select(
        "ticker", F.sqrt(F.greatest(F.lit(0.0), F.col("srr") / F.col("s") - mean * mean)).alias("vol_daily"))
    placed = global_position(vol.withColumn("calm", -F.col("vol_daily")), ["calm", "ticker"])
    size, extra = divmod(placed.count(), 3)
    at = F.col("position") - 1
    group = F.when(at < extra * (size + 1), F.floor(at / (size + 1))).otherwise(F.floor((at - extra) / max(1, size)))
    return placed.select("ticker", "vol_daily", (group + 1).cast("int").alias("volatility"))


def sentiment_ranks(sentiment: DataFrame) -> DataFrame:
    """One sentiment per ticker: text and rank 1, 2 or 3.

    A row's score is the rank its text names, else its stored rank when that
    is 1, 2 or 3.  A ticker's rank is the mean score rounded half toward
    neutral; with no usable row it is Neutral.
    """
    text_rank = F.create_map(*[x for k, v in SENTIMENT_RANKS.items() for x in (F.lit(k), F.lit(v))])
    score = F.coalesce(text_rank[F.col("sentiment")],
                       F.when(F.col("ss_rank").isin(1, 2, 3), F.col("ss_rank")))
    mean = sentiment.groupBy("ticker").agg(F.avg(score).alias("m"))
    rank = (F.when(F.col("m").isNull(), 2)
            .when(F.col("m") < 1.5, 1).when(F.col("m") > 2.5, 3).otherwise(2))
    names = F.create_map(*[x for k, v in SENTIMENT_RANKS.items() for x in (F.lit(v), F.lit(k))])
    return (mean.select("ticker", rank.cast("int").alias("ss_rank"))
            .select("ticker", names[F.col("ss_rank")].alias("sentiment"), "ss_rank"))


def buy_rule(trend, rank, offered_class, ticker_class, day_0, day_180):
    """Buy when the trend is up, sentiment is not negative, the expected
    180-day price is above today's, and the class offered is the ticker's own."""
    return F.when((trend == "Up") & (rank < 3) & (offered_class == ticker_class)
                  & (day_180 > day_0), F.lit("Buy")).otherwise(F.lit("Not"))


def buy_flags(recommendations: DataFrame, forecasts: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Buy or Not for each recommendation row, from the ticker's forecast and sentiment."""
    fc = first_forecast_per_ticker(forecasts).select(
        "ticker", F.col("trend_180").alias("f_trend"), F.col("volatility").alias("f_class"),
        F.col("day_0").alias("f_day_0"), F.col("day_180").alias("f_day_180"))
    ranks = sentiment_ranks(sentiment).select("ticker", "ss_rank")
    rows = (recommendations.select("client_id", "ticker", "volatility")
            .join(fc, "ticker", "left").join(ranks, "ticker", "left"))
    flag = buy_rule(F.col("f_trend"), F.coalesce("ss_rank", F.lit(2)), F.col("volatility"),
                    F.col("f_class"), F.col("f_day_0"), F.col("f_day_180"))
    return rows.select("client_id", "ticker", "volatility", flag.alias("buy_flag"))


def ranked_tickers(forecasts: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Tickers per volatility class ranked by expected 180-day return, best first.

    Only tickers with a known class, a positive price today and a 180-day
    price are ranked.  All are numbered at once; a class's ranks start at its first number.
    """
    fc = first_forecast_per_ticker(forecasts).where(
        F.col("volatility").isin(1, 2, 3) & (F.col("day_0") > 0) & ~F.isnan("day_0")
        & F.col("day_180").isNotNull() & ~F.isnan("day_180"))
    ranks = sentiment_ranks(sentiment)
    scored = fc.join(ranks, "ticker", "left").withColumn(
        "loss", F.lit(1) - F.col("day_180") / F.col("day_0"))
    placed = global_position(scored, ["volatility", "loss", "ticker"])
    firsts = placed.groupBy("volatility").agg(F.min("position").alias("first"))  # three rows at most
    return (placed.join(F.broadcast(firsts), "volatility")
            .withColumn("pos", (F.col("position") - F.col("first") + 1).cast("int")).drop("position", "first", "loss"))


def recommendation_lists(profiles: DataFrame, holdings: DataFrame, forecasts: DataFrame,
                         sentiment: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """For every client and class 1-3: the best ``length`` ranked tickers it does not hold.

    Each client needs at most ``length`` plus the number of its held tickers
    of that class candidate positions; those positions are numbered per
    client and class and joined to the ranking on (class, position), so work
    grows with clients and lots, not with clients times tickers.
    """
    ranked = ranked_tickers(forecasts, sentiment)
    clients = profiles.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    held = (holdings.where(F.col("ticker").isNotNull()).select("client_id", "ticker").distinct()
            .join(clients, "client_id", "left_semi"))
    held_ranked = held.join(ranked.select("ticker", "volatility"), "ticker")
    n_held = held_ranked.groupBy("client_id", "volatility").agg(F.count(F.lit(1)).alias("h"))
    classes = F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("volatility")
    slots = (clients.select("client_id", classes)
             .join(n_held, ["client_id", "volatility"], "left")
             .select("client_id", "volatility",
                     F.explode(F.sequence(F.lit(1), F.lit(length) + F.coalesce("h", F.lit(0))))
                     .alias("pos")))
    copies = ranked.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(RANKING_COPIES - 1))))
    candidates = (slots.withColumn("copy", F.pmod(F.hash("client_id"), F.lit(RANKING_COPIES)))
                  .join(copies, ["volatility", "pos", "copy"]).drop("copy")
                  .join(held, ["client_id", "ticker"], "left_anti"))
    w = Window.partitionBy("client_id", "volatility").orderBy("pos")
    chosen = candidates.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= length)
    flag = buy_rule(F.col("trend_180"), F.coalesce("ss_rank", F.lit(2)), F.col("volatility"),
                    F.col("volatility"), F.col("day_0"), F.col("day_180"))
    return chosen.select("client_id", "ticker", "trend_180", "day_30", "day_90", "day_180",
                         F.col("volatility").cast("int").alias("volatility"),
                         F.coalesce("sentiment", F.lit("Neutral")).alias("sentiment"),
                         flag.alias("buy_flag"))
