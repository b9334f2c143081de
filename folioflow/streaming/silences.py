"""Watch the tick stream for tickers that stop trading while the market is open.

Each micro-batch adds the first and last trade of every ticker in each five minutes.
That is all a silence of fifteen minutes can show in, and adding it again, late or in
parts changes nothing, so the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import utc_date
from ..operators.ticks import is_valid_tick
from ..session import run_folder
from ..sources.sinks import append_batch, read_batches, write_snapshot
from ..sources.tables import read_table, read_table_stream
from .closes import REFRESH

OPENS, CLOSES = 52_200, 75_600  # 14:30 and 21:00 UTC, in seconds of the day
SILENT = 900
SPANS = "ticker string, trade_date date, first timestamp, last timestamp"


def trade_spans(ticks: DataFrame) -> DataFrame:
    """First and last trade of each ticker in every five minutes of open market."""
    micros = F.unix_micros("ts")
    return (ticks.where(is_valid_tick(F.col("price")) & (micros % 86_400_000_000).between(OPENS * 1_000_000, CLOSES * 1_000_000))
            .groupBy("ticker", utc_date(F.col("ts")).alias("trade_date"), F.floor(micros / 300_000_000).alias("part"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last")).drop("part"))


def silences(spans: DataFrame, watched: DataFrame, closed: bool = True) -> DataFrame:
    """Every stretch of 15 minutes or more without a trade of a ``watched(ticker)``, from the opening to the close.

    The market is open on days with a trade of any ticker.  Unless it has ``closed``, a
    silence counts once it has lasted 15 minutes by the newest trade of any ticker.
    """
    # One row for each trade date.
    days = [r.trade_date for r in spans.select("trade_date").distinct().collect()]
    at = lambda second: F.timestamp_seconds(F.unix_date("trade_date").cast("long") * 86_400 + second)
    ends = (watched.select("ticker").where("ticker is not null").distinct()
            .select("ticker", F.explode(F.lit(days).cast("array<date>")).alias("trade_date"))
            .select("ticker", "trade_date", F.explode(F.array(at(OPENS), at(CLOSES))).alias("first")).withColumn("last", F.col("first")))
    by_time = Window.partitionBy("ticker", "trade_date").orderBy("first", "last")
    latest = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    found = (spans.select("ticker", "trade_date", "first", "last").join(watched.select("ticker").distinct(), "ticker", "left_semi")
             .unionByName(ends).select("ticker", latest.alias("silent_from"), F.col("first").alias("silent_until"))
             .where(F.unix_micros("silent_until") - F.unix_micros("silent_from") >= SILENT * 1_000_000))
    if closed or not days:
        return found
    now = spans.agg(F.max("last")).first()[0]
    return found.where(F.unix_micros(F.lit(now)) - F.unix_micros("silent_from") >= SILENT * 1_000_000)


def start_silence_watch(ticks: DataFrame, watched: DataFrame, folder: str, refresh: str = REFRESH,
                        available_now: bool = False) -> StreamingQuery:
    """Start publishing the silences so far as a table under ``folder`` with every micro-batch."""
    spark = watched.sparkSession

    def watch(batch: DataFrame, batch_id: int) -> None:
        append_batch(trade_spans(batch), f"{folder}/spans", batch_id)
        write_snapshot(silences(read_batches(spark, f"{folder}/spans", SPANS), watched, closed=False), f"{folder}/silences")

    writer = ticks.writeStream.foreachBatch(watch).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=refresh)
    return writer.start()


def silent_tickers(spark: SparkSession, tables_dir: str, folder: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Silences of every forecast ticker in all ticks available now, written once more as of the market's close."""
    root = folder or run_folder(spark, "silences")
    watched = read_table(spark, tables_dir, "forecasts").select("ticker").distinct()
    ticks = read_table_stream(spark, tables_dir, "quote_ticks", max_files_per_trigger)
    start_silence_watch(ticks, watched, root, available_now=True).awaitTermination()
    return write_snapshot(silences(read_batches(spark, f"{root}/spans", SPANS), watched), f"{root}/silences")


SILENT_TICKERS_SQL = """
WITH t AS (SELECT DISTINCT ticker, ts, epoch_us(ts) // 86400000000 AS day FROM quote_ticks
           WHERE price > 0 AND NOT isnan(price) AND epoch_us(ts) % 86400000000 BETWEEN 52200000000 AND 75600000000),
w AS (SELECT DISTINCT ticker FROM forecasts WHERE ticker IS NOT NULL),
x AS (SELECT w.ticker, d.day, to_timestamp(d.day * 86400 + e.e) AS ts
      FROM w CROSS JOIN (SELECT DISTINCT day FROM t) d CROSS JOIN (VALUES (52200), (75600)) e(e)
      UNION SELECT t.ticker, t.day, t.ts FROM t WHERE t.ticker IN (SELECT ticker FROM w)),
g AS (SELECT ticker, ts AS silent_from, lead(ts) OVER (PARTITION BY ticker, day ORDER BY ts) AS silent_until FROM x)
SELECT ticker, silent_from, silent_until FROM g WHERE silent_until - silent_from >= INTERVAL 15 MINUTE"""
