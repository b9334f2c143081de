"""Edge cases of the advice rules, built from small made-up rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from folioflow.functions.rules import hold_or_sell
from folioflow.operators import advice as adv
from folioflow.operators import allocation as al
from folioflow.operators import clients as cl
from folioflow.operators import requests as rq
from folioflow.sources import exports as ex
from folioflow.sources.tables import SCHEMAS


def test_hold_or_sell_table(spark):
    trends = ["Up", "Down", "Flat", None]
    ranks = [1, 2, 3, 4, None]
    rows = [(t, r) for t in trends for r in ranks]
    df = spark.createDataFrame(rows, "trend string, rank int")
    got = {(r.trend, r.rank): r.action
           for r in df.select("trend", "rank", hold_or_sell(F.col("trend"), F.col("rank"))
                              .alias("action")).collect()}
    expected = {}
    for t, r in rows:
        if r == 3 or (t == "Down" and r == 2):
            expected[(t, r)] = "Sell"
        elif t == "Up" or (t == "Down" and r == 1):
            expected[(t, r)] = "Hold"
        else:
            expected[(t, r)] = None
    assert got == expected
    assert got[("Up", 3)] == "Sell" and got[("Down", 4)] is None and got[(None, 3)] == "Sell"


def test_missing_rank_and_text_are_filled_separately(spark):
    holdings = spark.createDataFrame([("C1", "AAA", 1.0, 1.0, 10.0), ("C1", "BBB", 1.0, 1.0, 5.0)],
                                     SCHEMAS["holdings"])
    sentiment = spark.createDataFrame([("AAA", "Positive", None), ("BBB", None, 3)],
                                      SCHEMAS["sentiment"])
    forecasts = spark.createDataFrame([("AAA", 1.0, 1.0, 1.0, 1.0, "Down", 1),
                                       ("BBB", 1.0, 1.0, 1.0, 1.0, "Up", 1)], SCHEMAS["forecasts"])
    got = {r.ticker: (r.sentiment, r.ss_rank, r.action)
           for r in adv.labelled_lots(holdings, sentiment, forecasts).collect()}
    assert got == {"AAA": ("Positive", 2, "Sell"), "BBB": ("Neutral", 3, "Sell")}


def test_repeated_forecast_rows_fan_out_lots_but_price_buys_once(spark):
    holdings = spark.createDataFrame([("C1", "AAA", 1.0, 1.0, 10.0)], SCHEMAS["holdings"])
    sentiment = spark.createDataFrame([], SCHEMAS["sentiment"])
    forecasts = spark.createDataFrame([("AAA", 20.0, 1.0, 1.0, 1.0, "Up", 1),
                                       ("AAA", 10.0, 2.0, 2.0, 2.0, "Up", 1)], SCHEMAS["forecasts"])
    assert adv.labelled_lots(holdings, sentiment, forecasts).count() == 2
    first = al.first_forecast_per_ticker(forecasts).collect()
    assert [(r.ticker, r.day_0) for r in first] == [("AAA", 10.0)]


def test_first_forecast_puts_nulls_first(spark):
    forecasts = spark.createDataFrame([("AAA", 1.0, 2.0, 3.0, 4.0, "Up", 1),
                                       ("AAA", None, 9.0, 9.0, 9.0, "Up", 1),
                                       ("AAA", 1.0, None, 3.0, 4.0, "Up", 1)], SCHEMAS["forecasts"])
    [row] = al.first_forecast_per_ticker(forecasts).collect()
    assert row.day_0 is None and row.day_30 == 9.0


def _ok(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, client_id string, resolved_risk int, "
                                       "amount bigint, months int")


def test_repeated_buys_count_twice_and_cash_rounds_to_cents(spark):
    ok = _ok(spark, [(1, "C1", 1, 100, 1)])
    reco = spark.createDataFrame(
        [("C1", "AAA", "Up", 1.0, 1.0, 1.0, 1, "Positive", "Buy")] * 2
        + [("C1", "BBB", "Up", 1.0, 1.0, 1.0, 1, "Positive", "Buy"),
           ("C1", "CCC", "Up", 1.0, 1.0, 1.0, 1, "Positive", "buy"),
           ("C1", "DDD", "Up", 1.0, 1.0, 1.0, 1, "Positive", "Buy ")],
        SCHEMAS["recommendations"])
    buys = al.buy_candidates(ok, reco)
    assert sorted(r.ticker for r in buys.collect()) == ["AAA", "AAA", "BBB"]
    [split] = al.cash_split(al.buy_counts(ok, reco)).collect()
    assert (split.n_buys, split.cash_per_buy) == (3, 33.33)


def test_zero_price_and_missing_forecast_keep_the_buy_with_nulls(spark):
    ok = _ok(spark, [(1, "C1", 1, 100, 1)])
    reco = spark.createDataFrame([("C1", k, "Up", 1.0, 1.0, 1.0, 1, "Positive", "Buy") for k in ("AAA", "ZZZ")],
                                 SCHEMAS["recommendations"])
    split = al.cash_split(al.buy_counts(ok, reco))
    forecasts = spark.createDataFrame([("AAA", 0.0, 1.0, 1.0, 1.0, "Up", 1)], SCHEMAS["forecasts"])
    got = {r.ticker: (r.cash, r.unit_price, r.raw_units, r.units, r.value)
           for r in al.priced_buys(split, reco, forecasts).collect()}
    assert got == {"AAA": (50.0, 0.0, None, None, None), "ZZZ": (50.0, None, None, None, None)}


def test_invalid_requests(spark):
    t0 = dt.datetime(2024, 1, 1)
    profiles = spark.createDataFrame([("C1", 1, t0)], SCHEMAS["client_profiles"])
    holdings = spark.createDataFrame([], SCHEMAS["holdings"])
    reco = spark.createDataFrame([("C1", "AAA", "Up", 1.0, 1.0, 1.0, 1, "Positive", "Buy")],
                                 SCHEMAS["recommendations"])
    reqs = spark.createDataFrame(
        [(1, "C1", None, 100, 2, t0), (2, "c1", None, 100, 1, t0), (3, "C1", None, -1, 1, t0),
         (4, "C1", None, None, 1, t0), (5, "C1", None, 100, None, t0), (6, "C1", 0, 100, 1, t0),
         (7, "C1", None, 0, 6, t0)], SCHEMAS["requests"])
    got = {r.request_id: r.status
           for r in rq.request_status(reqs, profiles, holdings, reco).collect()}
    assert got == {1: "invalid_request", 2: "invalid_request", 3: "invalid_request",
                   4: "invalid_request", 5: "invalid_request", 6: "no_match_for_risk", 7: "ok"}


def test_first_profile_prefers_earliest_then_lowest_then_null_last(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    profiles = spark.createDataFrame(
        [("A", 3, t0), ("A", None, t0), ("A", 1, t1), ("B", None, t0), ("B", 2, t1),
         ("C", 2, t0), ("C", 2, t0)], SCHEMAS["client_profiles"])
    got = {r.client_id: r.risk_profile for r in cl.first_profiles(profiles).collect()}
    assert got == {"A": 3, "B": None, "C": 2}


def test_risk_options_list_zero_last_even_when_present(spark):
    reco = spark.createDataFrame(
        [("C", "T", None, None, None, None, v, None, None) for v in (2, 0, None, 1, 2)],
        SCHEMAS["recommendations"])
    got = [(r.position, r.risk) for r in rq.risk_options(reco).orderBy("position").collect()]
    assert got == [(1, 0), (2, 1), (3, 2), (4, 0)]


def test_client_list_numbers_in_code_point_order(spark):
    t0 = dt.datetime(2024, 1, 1)
    ids = ["b", "B", " a", "A", "B", "a"]
    profiles = spark.createDataFrame([(i, 1, t0) for i in ids], SCHEMAS["client_profiles"])
    got = [(r.position, r.client_id)
           for r in cl.client_list(profiles).orderBy("position").collect()]
    assert got == list(enumerate(sorted(set(ids)), start=1))


def test_wide_file_drops_its_first_data_line_only(spark):
    folder = tempfile.mkdtemp(prefix="wide-")
    path = os.path.join(folder, "prices.csv")
    with open(path, "w") as f:
        f.write("Date,AAA,BRK.B,aaa\nDate,AAA,BRK.B,aaa\n2024-01-02,1.5,,7\n2024-01-03,2,3,x\n")
    got = sorted(tuple(r) for r in ex.read_wide_series(spark, path, True).collect())
    assert got == [("AAA", dt.date(2024, 1, 2), 1.5), ("AAA", dt.date(2024, 1, 3), 2.0),
                   ("BRK.B", dt.date(2024, 1, 2), None), ("BRK.B", dt.date(2024, 1, 3), 3.0),
                   ("aaa", dt.date(2024, 1, 2), 7.0), ("aaa", dt.date(2024, 1, 3), None)]


def test_headed_csv_binds_columns_by_name_in_any_case(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "forecasts.csv")
    with open(path, "w") as f:
        f.write("volatile,Ticker,Day_180,Day_0,Trend_180,Day_90,Day_30\n"
                "2,AAA,4,1,Up,3,2\nx,\"B,B\",,1.5,Down ,,\n")
    got = sorted(tuple(r) for r in ex.read_forecasts_csv(spark, path).collect())
    assert got == [("AAA", 1.0, 2.0, 3.0, 4.0, "Up", 2), ("B,B", 1.5, None, None, None, "Down ", None)]


def test_headed_csv_merges_spellings_and_names_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    both, short = os.path.join(folder, "both.csv"), os.path.join(folder, "short.csv")
    with open(both, "w") as f:
        f.write("Volatile,volatile,Ticker,Day_0,Day_30,Day_90,Day_180,Trend_180\n1,,AAA,1,2,3,4,Up\n,3,BBB,1,2,3,4,Up\n")
    assert sorted((r.ticker, r.volatility) for r in ex.read_forecasts_csv(spark, both).collect()) == [("AAA", 1), ("BBB", 3)]
    with open(short, "w") as f:
        f.write("Ticker,Sentiment\nAAA,Positive\n")
    with pytest.raises(ValueError, match="ss_rank"):
        ex.read_sentiment_csv(spark, short)


def test_quote_snapshot_keeps_tickers_that_differ_in_case(spark):
    wide = spark.createDataFrame([(dt.date(2025, 3, 3), 1.0, 2.0)], ["quote_date", "AAA", "aaa"])
    assert sorted(tuple(r) for r in ex.quote_snapshot(wide).collect()) == [("AAA", 1.0), ("aaa", 2.0)]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from folioflow.plans.allocation import target_aum

    a = sorted(tuple(r) for r in target_aum(spark, sf0001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in target_aum(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_split_cash_is_within_half_a_cent_per_buy_of_the_amount(spark, sf0001):
    from folioflow.plans.allocation import _Allocation

    a = _Allocation(spark, sf0001)
    rows = a.split.join(a.ok.select("request_id", "amount"), "request_id").collect()
    assert rows
    for r in rows:
        assert abs(r.cash_per_buy * r.n_buys - r.amount) <= 0.005 * r.n_buys + 1e-9


def test_load_wide_series_writes_one_folder_per_ticker(spark):
    folder = tempfile.mkdtemp(prefix="wide-load-")
    path = os.path.join(folder, "series.csv")
    with open(path, "w") as f:
        f.write("Date,AAA,BBB\n2025-03-15,1,\n2025-03-16,2,5\n")
    out = os.path.join(folder, "long")
    got = sorted(tuple(r) for r in ex.load_wide_series(spark, path, out, False).collect())
    assert got == [("AAA", dt.date(2025, 3, 15), 1.0), ("AAA", dt.date(2025, 3, 16), 2.0),
                   ("BBB", dt.date(2025, 3, 15), None), ("BBB", dt.date(2025, 3, 16), 5.0)]
    assert sorted(p for p in os.listdir(out) if p.startswith("ticker=")) == ["ticker=AAA", "ticker=BBB"]


def test_quote_snapshot_takes_the_earliest_row(spark):
    wide = spark.createDataFrame(
        [(dt.date(2025, 3, 4), 2.0, 9.0), (dt.date(2025, 3, 3), 1.0, None)],
        "quote_date date, `AAA` double, `B.B` double")
    got = sorted(tuple(r) for r in ex.quote_snapshot(wide).collect())
    assert got == [("AAA", 1.0), ("B.B", None)]


def test_first_data_line_is_dropped_once_per_file_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="wide-split-")
    d0 = dt.date(2020, 1, 1)
    for part, (start, n) in enumerate([(0, 400), (400, 300)]):
        with open(os.path.join(folder, f"part-{part}.csv"), "w") as f:
            f.write("Date,AAA,BBB\n")
            for i in range(start, start + n):
                f.write(f"{d0 + dt.timedelta(days=i)},{i}.5,{i}\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = ex.read_wide_series(spark, folder, True).where(F.col("ticker") == "AAA").collect()
        splits = ex._positional(spark, folder, 3).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 4
    dates = sorted(r.price_date for r in rows)
    expected = sorted(d0 + dt.timedelta(days=i) for i in list(range(1, 400)) + list(range(401, 700)))
    assert dates == expected


def test_wide_files_of_a_folder_must_share_their_header(spark):
    folder = tempfile.mkdtemp(prefix="wide-")
    for name, header in (("a.csv", "Date,AAA,BBB"), ("b.csv", "Date,AAA,BBB")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(f"{header}\n2024-01-02,1.0,2.0\n")
    assert ex.read_wide_series(spark, folder, skip_first_line=False).count() == 4
    with open(os.path.join(folder, "c.csv"), "w") as f:
        f.write("Date,BBB,AAA\n2024-01-03,1.0,2.0\n")
    with pytest.raises(ValueError, match="different headers"):
        ex.read_wide_series(spark, folder, skip_first_line=False)
