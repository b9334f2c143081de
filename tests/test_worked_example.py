"""The hand-checked example: AUM, advice, quote board and target portfolios."""

import pytest
from pyspark.sql import functions as F

from folioflow.operators import advice as adv
from folioflow.operators import allocation as al
from folioflow.operators import clients as cl
from folioflow.operators import requests as rq
from tests import example


@pytest.fixture(scope="module")
def t(spark):
    return example.frames(spark)


@pytest.fixture(scope="module")
def ok(t):
    status = rq.request_status(t["requests"], t["client_profiles"], t["holdings"],
                               t["recommendations"])
    return rq.ok_requests(status)


def test_current_aum_rounds_each_lot_to_even_before_summing(t):
    cur = cl.current_lots(t["holdings"], t["client_profiles"])
    got = {r.client_id: r.aum for r in cl.current_aum(cur).collect()}
    assert got == {"C1": 513.0, "C2": 50.0}


def test_statuses(t):
    status = rq.request_status(t["requests"], t["client_profiles"], t["holdings"],
                               t["recommendations"])
    got = {r.request_id: (r.status, r.resolved_risk, r.has_holdings) for r in status.collect()}
    assert got == {1: ("ok", 1, True), 2: ("ok", 2, True), 3: ("no_match_for_risk", 2, True),
                   4: ("no_recommendations", 0, False), 5: ("ok", 1, False)}


def test_advice_for_request_one(t, ok):
    before = adv.advice_before_quotes(ok, t["recommendations"], t["holdings"], t["sentiment"],
                                      t["forecasts"])
    rows = adv.filter_quoted(before, t["quotes"], example.AS_OF).where("request_id = 1")
    got = sorted((r.origin, r.ticker, r.trend, r.predicted_price, r.volatility, r.sentiment,
                  r.action or "") for r in rows.collect())
    assert got == sorted([
        ("recommended", "EEE", "Up", 25.0, 1, "Positive", "Buy"),
        ("recommended", "AAA", "Up", 12.0, 1, "Negative", "Not"),
        ("held", "AAA", "Up", 12.0, 1, "Negative", "Sell"),
        ("held", "AAA", "Up", 12.0, 1, "Negative", "Sell"),
        ("held", "BBB", "Down", 46.0, 2, "Positive", "Hold"),
        ("held", "CCC", "Down", 23.0, 3, "Neutral", "Sell"),
        ("held", "DDD", "Flat", 30.0, 2, "Neutral", ""),
    ])


def test_target_portfolios_and_aum(t, ok):
    split = al.cash_split(al.buy_counts(ok, t["recommendations"]))
    priced = al.priced_buys(split, t["recommendations"], t["forecasts"])
    target = al.target_portfolio(ok, t["holdings"], priced)
    new = sorted((r.request_id, r.ticker, r.units, r.unit_price, r.market_value)
                 for r in target.where(F.col("origin") == "new").collect())
    assert new == [(1, "EEE", 25.0, 20.0, 625.0), (1, "FFF", 1.67, 300.0, 600.0),
                   (5, "EEE", 5.0, 20.0, 150.0)]
    aum = {r.request_id: r.target_aum for r in al.target_aum(ok, target).collect()}
    assert aum == {1: 1738.0, 2: 513.0, 5: 150.0}


def test_actions_do_not_depend_on_the_horizon(t):
    status = rq.request_status(t["requests"], t["client_profiles"], t["holdings"],
                               t["recommendations"])
    ok = rq.ok_requests(status).where("request_id = 1")
    actions = []
    for months in (1, 3, 6):
        rows = adv.advice_before_quotes(ok.withColumn("months", F.lit(months)),
                                        t["recommendations"], t["holdings"], t["sentiment"],
                                        t["forecasts"])
        actions.append(sorted((r.origin, r.ticker, r.action or "") for r in rows.collect()))
    assert actions[0] == actions[1] == actions[2]


def test_a_batch_equals_requests_run_one_by_one(t):
    status = rq.request_status(t["requests"], t["client_profiles"], t["holdings"],
                               t["recommendations"])
    ok = rq.ok_requests(status)

    def advice(reqs):
        return sorted(tuple(r) for r in adv.advice_before_quotes(
            reqs, t["recommendations"], t["holdings"], t["sentiment"], t["forecasts"]).collect())

    together = advice(ok)
    single = sorted(row for rid in (1, 2, 5) for row in advice(ok.where(F.col("request_id") == rid)))
    assert together == single


def test_aggregates_over_advice_rows_equal_the_per_client_forms(spark, sf0001):
    from folioflow.plans.advice import advice_frame, advice_sides
    from folioflow.plans.common import tables

    t = tables(spark, sf0001)
    rows = advice_frame(t)
    ok, labelled, quoted = advice_sides(t)

    def srt(df):
        return sorted((tuple(r) for r in df.collect()),
                      key=lambda x: tuple((v is None, v if v is not None else 0) for v in x))

    assert srt(adv.action_mix(rows)) == srt(
        adv.action_mix_from_sides(ok, t.recommendations, labelled, quoted).select(
            "origin", "action", "n_rows", "n_requests"))
    assert srt(adv.advised_tickers(rows)) == srt(
        adv.advised_pairs(ok, t.recommendations, labelled, quoted, "request_id"))
