"""Splitting new cash so that the bought tickers together swing as little as possible."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import round_cents
from .performance import daily_gains

_SPLIT = "tickers array<string>, shares array<double>, volatility double"


def steadiest_mix(gains: np.ndarray) -> np.ndarray:
    """The shares, at least 0 and 1 in sum, with which the rows of ``gains`` add up to the least variance.

    This is the point of the rows' convex hull nearest to the origin, found by Wolfe's
    method: take in the row that helps most, move to the best mix of the rows taken in, and drop
    those whose share reaches 0.  It ends when no row can lower the deviation by a millionth.
    """
    centred = gains - gains.mean(axis=1, keepdims=True)
    products = centred @ centred.T / gains.shape[1]
    products /= products.diagonal().max() or 1.0
    shares = np.zeros(len(gains))
    taken = [int(products.diagonal().argmin())]
    shares[taken] = 1.0
    while True:
        pull = products @ shares
        variance, best = shares @ pull, int(pull.argmin())
        if variance - pull[best] <= 1e-6 * variance + 1e-14 or best in taken:
            return shares
        taken.append(best)
        while True:
            n = len(taken)
            system = np.ones((n + 1, n + 1))
            system[:n, :n], system[n, n] = products[np.ix_(taken, taken)], 0.0
            wanted = np.linalg.lstsq(system, np.eye(n + 1)[n], rcond=None)[0][:n]
            own = shares[taken]
            falling = wanted < 1e-12
            if not falling.any():
                shares[taken] = wanted / wanted.sum()
                break
            step = (own[falling] / np.maximum(own[falling] - wanted[falling], 1e-300)).min()
            own = own + min(step, 1.0) * (wanted - own)
            own[own < 1e-12] = 0.0
            if own.all():  # rounding alone: the share nearest to 0 goes
                own[np.argmin(np.where(falling, own, np.inf))] = 0.0
            shares[taken] = own / own.sum()
            taken = [i for i in taken if shares[i] > 0]


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shares for rows of ``tickers, judged, gains``; ``gains`` holds the judged tickers' gains one after another."""
    for batch in batches:
        shares, volatility = [], []
        for judged, gains in zip(batch.column("judged").to_pylist(), batch.column("gains")):
            own, risk = np.full(len(judged), 1 / len(judged)), None
            if any(judged):
                rows = gains.values.to_numpy().reshape(sum(judged), -1)
                own[judged] = steadiest_mix(rows) * sum(judged) / len(judged)
                risk = float((own[judged] @ rows).std())
            shares.append(own)
            volatility.append(risk)
        yield pa.record_batch({"tickers": batch.column("tickers"), "shares": pa.array(shares, pa.list_(pa.float64())),
                               "volatility": pa.array(volatility, pa.float64())})


def least_risk_split(ok: DataFrame, recommendations: DataFrame, price_history: DataFrame) -> DataFrame:
    """Each valid request's cash over its distinct buys, so that the new lots together swing least.

    A ticker is judged if it has returns on more than half of the days; others keep an
    equal share.  Returns: request_id, ticker, share, cash, volatility (the standard deviation of
    the judged tickers' daily returns times their shares; null if none is judged).

    Clients with the same buys share one solution, so work grows with the number of different sets of tickers.
    """
    days, vectors = daily_gains(price_history)
    judged = vectors.where(F.col("n_gains") * 2 > days).select("ticker", "gains")
    keys = ["client_id", "resolved_risk"]
    bought = (recommendations.where(F.col("buy_flag") == "Buy").select("client_id", F.col("volatility").alias("resolved_risk"), "ticker")
              .join(ok.select(*keys).distinct(), keys, "left_semi")
              .groupBy(*keys).agg(F.array_sort(F.collect_set("ticker")).alias("tickers")))
    sets = bought.select("tickers").distinct()
    # The sets are together already, so the tickers' gains are not shuffled with them.
    found = (sets.select("tickers", F.explode("tickers").alias("ticker")).join(judged, "ticker", "left").groupBy("tickers")
             .agg(F.array_sort(F.collect_list(F.struct("ticker", "gains"))).alias("parts"))
             .select("tickers", F.transform("parts", lambda x: x.gains.isNotNull()).alias("judged"),
                     F.flatten(F.filter(F.transform("parts", lambda x: x.gains), lambda x: x.isNotNull())).alias("gains")))
    shares = F.arrays_zip(F.col("tickers").alias("ticker"), F.col("shares").alias("share"))
    return (ok.select("request_id", "amount", *keys).join(bought, keys).join(found.mapInArrow(_split, _SPLIT), "tickers")
            .select("request_id", "amount", "volatility", F.inline(shares))
            .select("request_id", "ticker", "share", round_cents(F.col("amount") * F.col("share")).alias("cash"), "volatility"))
