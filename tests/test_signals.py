"""Signal jobs against brute-force recomputation in plain Python and NumPy."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from folioflow.operators import signals as sg
from folioflow.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def t(spark, request):
    folder = request.getfixturevalue(request.param)
    return {n: read_table(spark, folder, n) for n in
            ("price_history", "sentiment", "forecasts", "recommendations", "client_profiles",
             "holdings")}


def _daily(price_history):
    day = defaultdict(dict)
    for r in price_history.collect():
        p = r.price
        if p is None or math.isnan(p) or p <= 0:
            continue
        d = day[r.ticker]
        d[r.price_date] = max(d.get(r.price_date, p), p)
    return day


def test_forecast_prices_match_a_numpy_fit(t):
    got = {r.ticker: r for r in sg.forecast_prices(t["price_history"]).collect()}
    for ticker, days in _daily(t["price_history"]).items():
        history = sorted(days.items())
        x = np.array([(d - history[-1][0]).days for d, _ in history], dtype=float)
        y = np.log([p for _, p in history])
        slope = np.polyfit(x, y, 1, w=np.sqrt(0.5 ** (-x / sg.HALF_LIFE)))[0] if len(history) > 1 else 0.0
        last = history[-1][1]
        row = got[ticker]
        assert row.day_0 == last
        for h, v in ((30, row.day_30), (90, row.day_90), (180, row.day_180)):
            assert v == pytest.approx(last * math.exp(slope * h), abs=1e-3)


def test_forecast_series_agrees_with_forecast_prices(t):
    prices = {r.ticker: r for r in sg.forecast_prices(t["price_history"]).collect()}
    series = sg.forecast_series(t["price_history"]).collect()
    by_ticker = defaultdict(list)
    for r in series:
        by_ticker[r.ticker].append(r)
    for ticker, rows in by_ticker.items():
        rows.sort(key=lambda r: r.price_date)
        assert len(rows) == sg.SERIES_DAYS
        assert rows[29].price == pytest.approx(prices[ticker].day_30, abs=1e-9)
        assert rows[179].price == pytest.approx(prices[ticker].day_180, abs=1e-9)


def test_volatility_classes_split_tickers_into_terciles(t):
    got = {r.ticker: (r.vol_daily, r.volatility)
           for r in sg.volatility_classes(t["price_history"]).collect()}
    vols = {}
    for ticker, days in _daily(t["price_history"]).items():
        ps = sorted(days.items())
        rets = np.array([b / a - 1 for (_, a), (_, b) in zip(ps, ps[1:])])
        if len(rets) > 1:
            w = np.array([0.5 ** ((ps[-1][0] - d).days / sg.HALF_LIFE) for d, _ in ps[1:]])
            vols[ticker] = float(np.sqrt(np.average((rets - np.average(rets, weights=w)) ** 2, weights=w)))
    assert got.keys() == vols.keys()
    order = sorted(vols, key=lambda k: (-vols[k], k))
    n = len(order)
    for i, ticker in enumerate(order):
        assert got[ticker][0] == pytest.approx(vols[ticker], rel=1e-9)
        size, extra = divmod(n, 3)
        bounds = [size + (1 if j < extra else 0) for j in range(3)]
        expected = 1 if i < bounds[0] else 2 if i < bounds[0] + bounds[1] else 3
        assert got[ticker][1] == expected


def test_sentiment_ranks(spark):
    rows = [("A", "Positive", 1), ("A", "Negative", 3), ("B", None, 4), ("C", None, 3),
            ("D", "Negative", None), ("E", "Positive", 1), ("E", "Neutral", 2)]
    df = spark.createDataFrame(rows, SCHEMAS["sentiment"])
    got = {r.ticker: (r.sentiment, r.ss_rank) for r in sg.sentiment_ranks(df).collect()}
    assert got == {"A": ("Neutral", 2), "B": ("Neutral", 2), "C": ("Negative", 3),
                   "D": ("Negative", 3), "E": ("Neutral", 2)}


def _first_forecasts(forecasts):
    def key(r):
        return tuple((v is not None, v if v is not None else 0) for v in
                     (r.day_0, r.day_30, r.day_90, r.day_180, r.trend_180, r.volatility))
    first = {}
    for r in forecasts.collect():
        if r.ticker not in first or key(r) < key(first[r.ticker]):
            first[r.ticker] = r
    return first


def test_buy_flags_follow_the_rule(t):
    first = _first_forecasts(t["forecasts"])
    ranks = {r.ticker: r.ss_rank for r in sg.sentiment_ranks(t["sentiment"]).collect()}
    got = sg.buy_flags(t["recommendations"], t["forecasts"], t["sentiment"]).collect()
    assert len(got) == t["recommendations"].count()
    for r in got:
        f = first.get(r.ticker)
        buy = (f is not None and f.trend_180 == "Up" and ranks.get(r.ticker, 2) < 3
               and r.volatility is not None and r.volatility == f.volatility
               and f.day_0 is not None and f.day_180 is not None and f.day_180 > f.day_0)
        assert r.buy_flag == ("Buy" if buy else "Not"), r


def test_recommendation_lists_pick_the_best_unheld_tickers(t):
    first = _first_forecasts(t["forecasts"])
    ranked = defaultdict(list)
    for f in first.values():
        ok = (f.volatility in (1, 2, 3) and f.day_0 is not None and not math.isnan(f.day_0)
              and f.day_0 > 0 and f.day_180 is not None and not math.isnan(f.day_180))
        if ok:
            ranked[f.volatility].append((-(f.day_180 / f.day_0 - 1), f.ticker))
    for v in ranked:
        ranked[v].sort()
    clients = {r.client_id for r in t["client_profiles"].collect()}
    held = defaultdict(set)
    for r in t["holdings"].collect():
        held[r.client_id].add(r.ticker)
    got = defaultdict(list)
    for r in sg.recommendation_lists(t["client_profiles"], t["holdings"], t["forecasts"],
                                     t["sentiment"]).collect():
        got[(r.client_id, r.volatility)].append(r.ticker)
    for c in clients:
        for v in (1, 2, 3):
            want = [tk for _, tk in ranked[v] if tk not in held[c]][:sg.LIST_LENGTH]
            assert sorted(got.get((c, v), [])) == sorted(want), (c, v)
