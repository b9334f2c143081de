"""The least-risk split against a search over many mixes, on made-up prices."""

import datetime as dt

import numpy as np
import pytest

from folioflow.operators.hedging import least_risk_split, steadiest_mix

DAY = dt.date(2025, 1, 1)


@pytest.mark.parametrize("seed", range(30))
def test_no_other_mix_swings_less(seed):
    rng = np.random.default_rng(seed)
    n, days = int(rng.integers(1, 9)), int(rng.integers(2, 60))
    gains = rng.normal(size=(n, days)) * rng.uniform(0.001, 0.1, (n, 1)) + rng.normal(size=days) * rng.uniform(0, 0.1)
    if seed % 3 == 0:
        gains = np.concatenate([gains, gains[:1], gains.mean(axis=0, keepdims=True)])  # copies and mixes of others
    if seed % 10 == 0:
        gains[0] = 0.0
    shares = steadiest_mix(gains)
    assert shares.min() >= 0 and abs(shares.sum() - 1) < 1e-9
    least = (shares @ gains).std()
    others = rng.dirichlet(np.full(len(gains), 0.3), 20_000)
    near = 0.99 * shares + 0.01 * others
    for mixes in (others, near, np.eye(len(gains))):
        assert least <= (mixes @ gains).std(axis=1).min() * 1.0001 + 1e-6


def test_many_similar_tickers_end(spark):
    rng = np.random.default_rng(1)
    gains = rng.normal(size=60)[None] + 1e-6 * rng.normal(size=(300, 60))
    shares = steadiest_mix(gains)
    assert (shares @ gains).std() <= gains.std(axis=1).min() and abs(shares.sum() - 1) < 1e-9


def test_rarely_priced_tickers_keep_an_equal_share(spark):
    up, down = [100, 110, 99, 108.9, 98.01], [100, 90, 99, 89.1, 98.01]  # +10 % and -10 % in turn, and the reverse
    rows = [(k, DAY + dt.timedelta(days=i), float(p)) for k, own in {"A": up, "B": down, "C": [5, 6]}.items() for i, p in enumerate(own)]
    history = spark.createDataFrame(rows, "ticker string, price_date date, price double")
    ok = spark.createDataFrame([(1, "x", 1, 300), (2, "x", 1, 0), (3, "y", 1, 100), (4, "z", 1, 100)],
                               "request_id long, client_id string, resolved_risk int, amount long")
    buys = spark.createDataFrame([("x", "A", 1, "Buy"), ("x", "B", 1, "Buy"), ("x", "B", 1, "Buy"), ("x", "C", 1, "Buy"), ("x", "D", 1, "Not"),
                                  ("x", "D", 2, "Buy"), ("y", "C", 1, "Buy"), ("z", "A", 1, None)],
                                 "client_id string, ticker string, volatility int, buy_flag string")
    got = {(r.request_id, r.ticker): (round(r.share, 4), r.cash, r.volatility) for r in least_risk_split(ok, buys, history).collect()}
    assert {k: v[:2] for k, v in got.items()} == {
        (1, "A"): (0.3333, 100.0), (1, "B"): (0.3333, 100.0), (1, "C"): (0.3333, 100.0),
        (2, "A"): (0.3333, 0.0), (2, "B"): (0.3333, 0.0), (2, "C"): (0.3333, 0.0), (3, "C"): (1.0, 100.0)}
    assert got[1, "A"][2] == got[2, "C"][2] < 1e-6 and got[3, "C"][2] is None
    none = least_risk_split(ok, buys, history.limit(0)).collect()
    assert len(none) == 7 and all(r.volatility is None for r in none)
