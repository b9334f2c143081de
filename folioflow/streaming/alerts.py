"""Warn, while the market moves, of clients who lose more since the last close than their value at risk.

Every five minutes each client's loss follows from the live prices of its tickers.  A
refresh is judged once a tick shows that the log has passed it, so its result never depends
on how the stream is cut into micro-batches.  Each micro-batch adds the prices that it
brings and the alerts that they give rise to; these tables are all the state there is.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import utc_date
from ..functions.keys import time_then_long
from ..operators import clients as cl
from ..operators.performance import value_at_risk
from ..operators.ticks import is_valid_tick
from ..operators.totals import in_blocks, totals_by_client
from ..plans.common import CURRENT_PORTFOLIO_SQL_BODY
from ..plans.performance import PORTFOLIO_VALUE_AT_RISK_SQL
from ..session import run_folder
from ..sources.sinks import append_batch, input_version, read_batches, write_whole
from ..sources.tables import Tables, load_tables, read_table_stream
from .closes import REFRESH

EVERY, DAY = 300_000_000, 86_400_000_000  # microseconds
PRICES = "ticker string, refresh long, price double, latest decimal(38,0), trade_date date"
ALERTS = "client_id string, trade_date date, alerted_at timestamp, loss double, value_at_risk double"


def live_prices(ticks: DataFrame) -> DataFrame:
    """Each ticker's latest price among the ticks that a refresh is the first to see.

    ``refresh`` is the time of the refresh in microseconds.  It sees the ticks of its
    own UTC date that were received before it.
    """
    midnight = F.unix_date("trade_date").cast("long") * DAY
    seen = (F.floor(F.unix_micros("received_at") / EVERY) + 1) * EVERY
    order = time_then_long(F.col("ts"), F.col("tick_id"))
    return (ticks.where(is_valid_tick(F.col("price")) & F.col("received_at").isNotNull())
            .withColumn("trade_date", utc_date(F.col("ts"))).withColumn("refresh", F.greatest(seen, midnight))
            .where(F.col("refresh") < midnight + DAY).groupBy("ticker", "trade_date", "refresh")
            .agg(F.max_by("price", order).alias("price"), F.max(order).alias("latest")))


def moves(prices: DataFrame, quotes: DataFrame, after: int) -> DataFrame:
    """How far each ticker stands from its last close at every refresh later than ``after`` that saw a new tick.

    Columns: ticker, trade_date, refresh, move; tickers that did not move are left out.
    """
    tickers = prices.select("ticker", "trade_date").distinct()
    refreshes = prices.where(F.col("refresh") > after).select("trade_date", "refresh").distinct()
    so_far = Window.partitionBy("ticker", "trade_date").orderBy("refresh").rowsBetween(Window.unboundedPreceding, 0)
    live = (prices.select("ticker", "trade_date", "refresh", "latest", "price")
            .unionByName(tickers.join(refreshes, "trade_date"), allowMissingColumns=True)
            .groupBy("ticker", "trade_date", "refresh").agg(F.max_by("price", "latest").alias("price"), F.max("latest").alias("latest"))
            .withColumn("price", F.max(F.struct("latest", "price")).over(so_far).getField("price"))
            .where(F.col("refresh") > after))
    earlier = Window.partitionBy("ticker").orderBy(F.unix_date("trade_date")).rangeBetween(Window.unboundedPreceding, -1)
    bases = (quotes.select("ticker", F.col("quote_date").alias("trade_date"), "close_price")
             .unionByName(tickers.withColumn("asked", F.lit(True)), allowMissingColumns=True)
             .withColumn("base", F.last("close_price", ignorenulls=True).over(earlier))
             .where(F.col("asked") & is_valid_tick(F.col("base"))).select("ticker", "trade_date", "base"))
    return (live.join(bases, ["ticker", "trade_date"]).withColumn("move", F.col("price") / F.col("base") - 1)
            .where("move <> 0").select("ticker", "trade_date", "refresh", "move"))


def first_losses(exposure: DataFrame, moved: DataFrame) -> DataFrame:
    """The first refresh of each day at which a client's loss exceeds its value at risk.

    ``exposure`` has the client's ``value`` per ticker and its ``value_at_risk``.  Each quarter of a day
    sends a client's first loss only; rows per client, ticker and refresh never exist.
    """
    def first(clients: pa.Table, refreshes: np.ndarray, gains: np.ndarray) -> pa.Table:
        beyond = -gains > clients["value_at_risk"].to_numpy()[:, None]
        lost = np.flatnonzero(beyond.any(axis=1))
        at = beyond[lost].argmax(axis=1)
        return clients.select(["client_id", "value_at_risk"]).take(pa.array(lost)).append_column(
            "refresh", pa.array(refreshes[at])).append_column("loss", pa.array(-gains[lost, at]))

    at = F.timestamp_micros("refresh")
    return (totals_by_client(exposure, in_blocks(moved, "refresh", "move", DAY // 4),
                             "client_id string, value_at_risk double, refresh long, loss double", first)
            .groupBy("client_id", utc_date(at).alias("trade_date"))
            .agg(F.min(at).alias("alerted_at"), F.min_by("loss", "refresh").alias("loss"),
                 F.max("value_at_risk").alias("value_at_risk")))


class LossWatch:
    """The alerts under ``folder``, and what it takes to find more.

    Portfolios and their values at risk are staged there until their inputs change.
    """

    def __init__(self, t: Tables, folder: str):
        self.spark, self.folder, self.quotes = t.spark, folder, t.quotes
        path = f"{folder}/portfolios/{input_version(t.holdings, t.client_profiles, t.price_history)}"
        exposure = cl.ticker_exposure(cl.current_lots(t.holdings, t.client_profiles), "client_id").select("client_id", "ticker", "value")
        risk = value_at_risk(exposure, t.price_history).select("client_id", "value_at_risk")
        write_whole(self.spark, path, lambda new: exposure.join(risk, "client_id").write.parquet(new))
        self.exposure = self.spark.read.schema("client_id string, ticker string, value double, value_at_risk double").parquet(path)

    def passed(self, batches: int | None = None) -> int:
        """The last refresh that the log has passed, as of all or the first ``batches`` micro-batches."""
        times = read_batches(self.spark, f"{self.folder}/received", "newest long")
        newest = (times if batches is None else times.where(F.col("batch_id") < batches)).agg(F.max("newest")).first()[0]
        return -1 if newest is None else newest // EVERY * EVERY

    def found(self, before_batch: int | None = None) -> DataFrame:
        """The alerts of all micro-batches, or of those before one."""
        alerts = read_batches(self.spark, f"{self.folder}/alerts", ALERTS)
        return (alerts if before_batch is None else alerts.where(F.col("batch_id") < before_batch)).drop("batch_id")

    def due(self, after: int, until: int | None = None, batch_id: int | None = None) -> DataFrame:
        """New alerts of the refreshes later than ``after``; a client has one a day."""
        day = dt.date(1970, 1, 1) + dt.timedelta(microseconds=max(after, 0))
        prices = read_batches(self.spark, f"{self.folder}/prices", PRICES).where(F.col("trade_date") >= F.lit(day))
        if until is not None:
            prices = prices.where(F.col("refresh") <= until)
        known = self.found(batch_id).where(F.col("trade_date") >= F.lit(day)).select("client_id", "trade_date")
        return first_losses(self.exposure, moves(prices, self.quotes, after)).join(known, ["client_id", "trade_date"], "left_anti")

    def watch(self, ticks: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch and add the alerts of the refreshes that it completes."""
        append_batch(live_prices(ticks), f"{self.folder}/prices", batch_id, "trade_date")
        append_batch(ticks.agg(F.unix_micros(F.max("received_at")).alias("newest")), f"{self.folder}/received", batch_id)
        before, now = self.passed(batch_id), self.passed(batch_id + 1)
        if now > before:
            append_batch(self.due(before, now, batch_id), f"{self.folder}/alerts", batch_id)


def start_loss_alerts(ticks: DataFrame, watch: LossWatch, refresh: str = REFRESH, available_now: bool = False) -> StreamingQuery:
    """Start adding alerts to the table under the watch's folder.

    Ticks are expected in the order in which they were received; one that comes after its
    refresh was judged counts from the next refresh on and changes no alert.
    """
    writer = ticks.writeStream.foreachBatch(watch.watch).option("checkpointLocation", f"{watch.folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=refresh)
    return writer.start()


def stream_loss_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each client's first loss of a day beyond its value at risk, from all ticks available now.

    The refresh after the newest tick is judged too, but its alerts are stored only once the log has passed it.
    """
    watch = LossWatch(load_tables(spark, tables_dir), folder or run_folder(spark, "loss_alerts"))
    ticks = read_table_stream(spark, tables_dir, "quote_ticks", max_files_per_trigger)
    start_loss_alerts(ticks, watch, available_now=True).awaitTermination()
    return watch.found().unionByName(watch.due(watch.passed()))


STREAM_LOSS_ALERTS_SQL = "WITH v AS (" + PORTFOLIO_VALUE_AT_RISK_SQL + """),
c AS (""" + CURRENT_PORTFOLIO_SQL_BODY + """),
x AS (SELECT client_id, ticker, coalesce(sum(market_value), 0.0) AS value FROM c GROUP BY ALL),
t AS (SELECT ticker, price, epoch_us(ts)::HUGEINT * 18446744073709551616 + tick_id AS latest, epoch_us(ts) // 86400000000 AS day,
             greatest(epoch_us(received_at) // 300000000 * 300000000 + 300000000, epoch_us(ts) // 86400000000 * 86400000000) AS refresh
      FROM quote_ticks WHERE price > 0 AND NOT isnan(price)),
s AS (SELECT * FROM t WHERE refresh // 86400000000 = day),
l AS (SELECT g.day, g.refresh, s.ticker, arg_max(s.price, s.latest) AS price
      FROM (SELECT DISTINCT day, refresh FROM s) g JOIN s ON s.day = g.day AND s.refresh <= g.refresh GROUP BY ALL),
b AS (SELECT k.ticker, k.day, arg_max(q.close_price, q.quote_date) AS base
      FROM (SELECT DISTINCT ticker, day FROM s) k JOIN quotes q ON q.ticker = k.ticker AND q.quote_date < DATE '1970-01-01' + CAST(k.day AS INTEGER)
      GROUP BY ALL),
m AS (SELECT l.*, l.price / b.base - 1 AS move FROM l JOIN b ON b.ticker = l.ticker AND b.day = l.day WHERE b.base > 0 AND NOT isnan(b.base)),
f AS (SELECT x.client_id, m.day, m.refresh, -sum(x.value * m.move) AS loss FROM x JOIN m ON m.ticker = x.ticker GROUP BY ALL)
SELECT f.client_id, DATE '1970-01-01' + CAST(f.day AS INTEGER) AS trade_date, make_timestamp(min(f.refresh)) AS alerted_at,
       arg_min(f.loss, f.refresh) AS loss, any_value(v.value_at_risk) AS value_at_risk
FROM f JOIN v ON v.client_id = f.client_id WHERE f.loss > v.value_at_risk GROUP BY f.client_id, f.day"""
