"""Loss alerts: the rules on made-up ticks, and the same alerts however the stream is cut."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from folioflow.sources.tables import load_tables
from folioflow.streaming import alerts

DAY = dt.date(2025, 3, 4)


def _at(text):
    return dt.datetime.fromisoformat(f"2025-03-{text}")


def _losses(spark, ticks, quotes, value_at_risk=10.0):
    ticks = spark.createDataFrame([(i, k, _at(ts), float(p), _at(got)) for i, (k, ts, p, got) in enumerate(ticks)],
                                  "tick_id long, ticker string, ts timestamp, price double, received_at timestamp")
    quotes = spark.createDataFrame([(k, dt.date(2025, 3, d), float(p)) for k, d, p in quotes], "ticker string, quote_date date, close_price double")
    exposure = spark.createDataFrame([("x", "A", 100.0, value_at_risk), ("x", "B", 100.0, value_at_risk)],
                                     "client_id string, ticker string, value double, value_at_risk double")
    found = alerts.first_losses(exposure, alerts.moves(alerts.live_prices(ticks), quotes, -1))
    return [(r.trade_date.day, r.alerted_at.strftime("%H:%M"), round(r.loss, 6)) for r in found.orderBy("trade_date").collect()]


def test_a_loss_is_found_at_the_first_refresh_that_sees_it(spark):
    quotes = [("A", 3, 10), ("B", 2, 10), ("A", 4, 1), ("B", 4, 1)]
    fall = ("A", "04 15:01:00", 8, "04 15:01:01")
    assert _losses(spark, [fall], quotes) == [(4, "15:05", 20.0)]
    assert _losses(spark, [fall], quotes, 20.1) == []
    # A tick received on the minute of a refresh is seen by the next one, and one of the day before by none.
    assert _losses(spark, [("A", "04 15:01:00", 8, "04 15:05:00"), ("A", "04 15:00:00", 1, "05 00:00:00")], quotes) == [(4, "15:10", 20.0)]
    # Gains of one ticker make up for another's loss, until they are gone; invalid prices and late old ticks count for nothing.
    later = [("B", "04 15:02:00", 12, "04 15:02:00"), ("A", "04 14:00:00", 1, "04 15:20:00"), ("A", "04 15:30:00", -1, "04 15:30:00"),
             ("B", "04 15:41:00", 10, "04 15:41:00"), ("B", "04 15:51:00", 1, "04 15:51:00")]
    assert _losses(spark, [fall, *later], quotes) == [(4, "15:45", 20.0)]
    # The next day starts from that day's close; tickers without an earlier close don't move.
    assert _losses(spark, [("A", "05 15:01:00", 0.5, "05 15:01:00")], quotes) == [(5, "15:05", 50.0)]
    assert _losses(spark, [fall], [("A", 4, 10), ("A", 3, 0)]) == []


def test_moves_meet_clients_in_blocks(spark):
    """Losses are added up where they are made; a client's rows are not repeated for every refresh."""
    exposure = spark.createDataFrame([("x", "A", 100.0, 5.0), ("x", "B", 100.0, 5.0)], "client_id string, ticker string, value double, value_at_risk double")
    at = [(_at(f"04 {hour}:00:00") - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for hour in ("05", "15", "16")]
    moved = spark.createDataFrame([("A", DAY, at[0], -0.05), ("B", DAY, at[1], -0.1), ("A", DAY, at[2], -0.2)],
                                  "ticker string, trade_date date, refresh long, move double")
    found = alerts.first_losses(exposure, moved)
    assert [tuple(r) for r in found.collect()] == [("x", DAY, _at("04 15:00:00"), 10.0, 5.0)]
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().toString()


def test_alerts_do_not_depend_on_the_cut_and_survive_a_replay(spark, sf0001):
    rows = lambda df: sorted(map(tuple, df.select("client_id", "trade_date", "alerted_at", F.round("loss", 6)).collect()))
    t = load_tables(spark, sf0001)
    whole = rows(alerts.stream_loss_alerts(spark, sf0001))
    times = t.quote_ticks.select(F.unix_micros("received_at").alias("at")).approxQuantile("at", [0.3, 0.31, 0.8], 0.001)
    folder = os.path.join(tempfile.mkdtemp(prefix="alerts-"), "t")
    stored = []
    for batch_id, (a, b) in enumerate(zip([0, *times], [*times, 1e18])):
        part = t.quote_ticks.where((F.unix_micros("received_at") >= a) & (F.unix_micros("received_at") < b))
        alerts.LossWatch(t, folder).watch(part, batch_id)
        watch = alerts.LossWatch(t, folder)  # as after a restart, which may replay the last batch
        watch.watch(part, batch_id)
        assert set(stored) <= set(rows(watch.found()))
        stored = rows(watch.found())
    assert len(whole) > 20 and rows(watch.found().unionByName(watch.due(watch.passed()))) == whole


def test_no_ticks_no_alerts(spark, sf0001):
    t = load_tables(spark, sf0001)
    watch = alerts.LossWatch(t, os.path.join(tempfile.mkdtemp(prefix="alerts-"), "t"))
    watch.watch(t.quote_ticks.limit(0), 0)
    assert watch.passed() == -1 and watch.due(-1).count() == watch.found().count() == 0
