"""Approximate jobs against brute-force counts."""

import math

import pytest
from pyspark.sql import functions as F

from folioflow.plans.market import approx_holders_per_ticker, approx_top_traded_tickers
from folioflow.plans.portfolio import approx_aum_quantiles, current_aum
from folioflow.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_holders_within_five_percent_and_exact_when_small(spark, request, scale):
    folder = request.getfixturevalue(scale)
    est = {r.ticker: r.est_holders for r in approx_holders_per_ticker(spark, folder).collect()}
    exact = {r.ticker: r.n for r in read_table(spark, folder, "holdings")
             .where(F.col("ticker").isNotNull()).groupBy("ticker")
             .agg(F.count_distinct("client_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for t, n in exact.items():
        if n < 100:
            assert est[t] == n, t
        else:
            assert abs(est[t] - n) <= 0.05 * n, t


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_aum_quantiles_fall_in_the_rank_window(spark, request, scale):
    folder = request.getfixturevalue(scale)
    values = sorted(r.aum for r in current_aum(spark, folder).collect())
    n = len(values)
    for r in approx_aum_quantiles(spark, folder).collect():
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.aum]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, r


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_top_traded_tickers_by_share(spark, request, scale):
    folder = request.getfixturevalue(scale)
    ticks = read_table(spark, folder, "quote_ticks").where("price IS NOT NULL AND price > 0")
    counts = {r.ticker: r.n for r in ticks.groupBy("ticker")
              .agg(F.count_distinct("tick_id").alias("n")).collect()}
    total = sum(counts.values())
    got = {r.ticker: r.est_share for r in approx_top_traded_tickers(spark, folder).collect()}
    for t, n in counts.items():
        share = n / total
        if share >= 0.011:
            assert t in got
        if share < 0.009:
            assert t not in got
        if t in got:
            assert abs(got[t] - share) <= 0.001
