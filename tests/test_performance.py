"""Looking back: risk, drawdowns, backtests, prices at a time, the nightly set and silences, on made-up rows."""

import contextlib
import datetime as dt
import io
import os
import tempfile

from folioflow.operators import performance as pf
from folioflow.operators import totals
from folioflow.operators.clients import value_history
from folioflow.sources.sinks import newest_version
from folioflow.streaming import silences as sl

DAY = dt.date(2025, 1, 1)


def _rows(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in df.collect()), key=str)


def _final_plan(df):
    """The plan as adaptive execution has run it."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().partition("== Initial Plan ==")[0]


def _history(spark, prices):
    return spark.createDataFrame([(k, DAY + dt.timedelta(days=i), float(p)) for k, own in prices.items() for i, p in enumerate(own) if p],
                                 "ticker string, price_date date, price double")


def test_value_at_risk_adds_up_the_tickers_of_a_day(spark):
    history = _history(spark, {"A": [100, 90, 99, 99], "B": [10, 11, None, 5.5], "C": [7]})
    exposure = spark.createDataFrame([("x", "A", 100.0), ("x", "B", 10.0), ("x", "C", 5.0), ("x", None, 1.0), ("y", "Z", 3.0)],
                                     "client_id string, ticker string, value double")
    # x gains -10 + 1, 10 and -5 on the three days.
    risk = pf.value_at_risk(exposure, history)
    assert not any("price_date" in x and "client_id" in x for x in _final_plan(risk).splitlines() if "Exchange" in x)
    assert _rows(risk) == [("x", 115.0, 110.0, 9.0), ("y", 3.0, 0.0, 0.0)]
    assert [r.value_at_risk for r in pf.value_at_risk(exposure, history, one_day_in=2).orderBy("client_id").collect()] == [5.0, 0.0]
    assert _rows(pf.value_at_risk(exposure, history.limit(0))) == [("x", 115.0, 0.0, 0.0), ("y", 3.0, 0.0, 0.0)]


def test_moves_meet_clients_in_blocks(spark, monkeypatch):
    """A client's moves are added up where they are made, in any number of groups, and only what is asked for is sent on."""
    monkeypatch.setattr(totals, "GROUP_ROWS", 7)
    exposure = spark.createDataFrame([(f"c{i}", t, float(i + j)) for i in range(9) for j, t in enumerate("ABZ")], "client_id string, ticker string, value double")
    history = _history(spark, {"A": [100, 90, 99, 99], "B": [10, 11, None, 5.5]})
    risk = pf.value_at_risk(exposure, history)
    plan = _final_plan(risk)
    assert "FlatMapCoGroupsInArrow" in plan and "gains" not in plan
    # On the three days A returns -0.1, 0.1 and 0, and B 0.1, 0 and -0.5.
    assert _rows(risk) == [(f"c{i}", 3.0 * i + 3, 2.0 * i + 1, (i + 1) / 2) for i in range(9)]


def test_drawdown_finds_the_largest_fall_between_any_two_days(spark):
    values = {"a": [10, 8, 12, 9, 7, 11], "b": [1, 2, 3], "c": [4, 10, -5], "d": [0, -1]}
    rows = [(k, DAY + dt.timedelta(days=i), float(v)) for k, own in values.items() for i, v in enumerate(own)]
    got = {r.client_id: tuple(r)[1:] for r in pf.drawdowns(spark.createDataFrame(rows, "client_id string, quote_date date, value double")).collect()}
    day = lambda i: DAY + dt.timedelta(days=i)
    assert got == {"a": (1 - 7 / 12, day(2), day(4)), "b": (0.0, None, None), "c": (1 + 5 / 4, day(0), day(2)), "d": (0.0, None, None)}


def test_later_prices_never_change_a_forecast(spark):
    prices = [100 + i % 17 + i / 9 for i in range(250)]
    forecasts = lambda p: {(r.origin_date, r.horizon_days): r.forecast for r in pf.forecast_backtest(_history(spark, {"A": p})).collect()}
    before, after = forecasts(prices), forecasts(prices[:120] + [3 * p for p in prices[120:]])
    known = [k for k in before if k[0] < DAY + dt.timedelta(days=120)]
    assert len(known) > 8 and all(before[k] == after[k] for k in known)
    assert any(before[k] != after[k] for k in before if k not in known)


def test_price_at_takes_the_last_tick_up_to_the_time(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2025-03-0{text}")
    ticks = [(1, "A", at("3 15:00:00"), 1.0), (3, "A", at("3 15:00:01"), 3.0), (2, "A", at("3 15:00:01"), 2.0), (3, "A", at("3 15:00:01"), 3.0),
             (4, "A", at("3 15:02:00"), -1.0), (5, "A", at("3 15:20:00"), 5.0), (6, "B", at("3 15:00:00"), 6.0)]
    asked = [(1, "A", at("3 14:59:59")), (2, "A", at("3 15:00:01")), (3, "A", at("3 15:19:59.999999")), (4, "A", at("5 09:00:00")), (5, "a", at("5 09:00:00"))]
    got = pf.price_at(spark.createDataFrame(asked, "id int, ticker string, at timestamp"),
                      spark.createDataFrame(ticks, "tick_id long, ticker string, ts timestamp, price double"))
    assert [(r.id, r.price, r.price_ts) for r in got.orderBy("id").collect()] == [
        (1, None, None), (2, 3.0, at("3 15:00:01")), (3, 3.0, at("3 15:00:01")), (4, 5.0, at("3 15:20:00")), (5, None, None)]


def test_clients_are_not_shuffled_once_per_day(spark):
    """Rows per client and day are added up where they are made."""
    holdings = spark.createDataFrame([("x", "A", 1.0)], "client_id string, ticker string, units double")
    quotes = spark.createDataFrame([("A", DAY, 1.0)], "ticker string, quote_date date, close_price double")
    shuffles = [line for line in _final_plan(value_history(holdings, holdings, quotes)).splitlines() if "hashpartitioning(client_id" in line]
    assert shuffles and not any("quote_date" in line for line in shuffles)


def test_values_of_clients_are_added_up_in_place_whatever_the_planner_expects(spark):
    holdings = spark.createDataFrame([("x", "A", 1.0), ("x", "B", 2.0), ("y", "A", 3.0)], "client_id string, ticker string, units double")
    quotes = spark.createDataFrame([("A", DAY, 1.0), ("B", DAY + dt.timedelta(days=1), 5.0)], "ticker string, quote_date date, close_price double")
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k) for k in names}
    try:
        for k in names:
            spark.conf.set(k, "-1")
        history = value_history(holdings, holdings, quotes)
        falls = pf.drawdowns(history)
        assert _rows(history) == sorted([("x", DAY, 1.0, 1), ("x", DAY + dt.timedelta(days=1), 11.0, 2),
                                         ("y", DAY, 3.0, 1), ("y", DAY + dt.timedelta(days=1), 3.0, 1)], key=repr)
        plans = [_final_plan(history), _final_plan(falls)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for plan in plans:
        after_closes = plan[:plan.index("BroadcastHashJoin")]
        assert "hashpartitioning" not in after_closes


def test_silences_are_reported_while_they_last_and_mended_by_late_trades(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2025-03-03 {text}")
    ticks = lambda *rows: spark.createDataFrame([(k, at(t), 1.0) for k, t in rows], "ticker string, ts timestamp, price double")
    watched = spark.createDataFrame([("A",), ("B",)], "ticker string")
    spans = sl.trade_spans(ticks(("A", "14:31:00"), ("A", "14:44:00"), ("C", "14:59:30"), ("C", "21:00:01")))
    assert _rows(sl.silences(spans, watched, closed=False)) == [("A", at("14:44:00"), at("21:00:00")), ("B", at("14:30:00"), at("21:00:00"))]
    more = spans.unionByName(sl.trade_spans(ticks(("A", "14:58:00"), ("A", "14:31:00"), ("B", "20:45:00.000001"))))
    assert _rows(sl.silences(more, watched)) == [("A", at("14:58:00"), at("21:00:00")), ("B", at("14:30:00"), at("20:45:00.000001"))]
