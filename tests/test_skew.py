"""A hot client: one account holds a third of all lots and files many requests.

With broadcasts off and skew thresholds lowered, the advice join runs as a
shuffled join that adaptive execution splits, and the result still equals the
DuckDB statement.  The book is made up for the test.
"""

import contextlib
import datetime as dt
import io
import tempfile

from pyspark.sql import functions as F

from folioflow.operators import advice as adv
from folioflow.operators.allocation import exposure_target_from_parts
from folioflow.plans import advice as advice_plans
from folioflow.plans.advice import ADVICE_BEFORE_QUOTES_SQL, advice_frame
from folioflow.plans.common import DEFAULT_AS_OF, tables
from folioflow.sources.tables import SCHEMAS
from tests.compare import diff, duck_for


def _book(spark, folder):
    n_clients, n_lots, tickers = 60, 3000, ["T%02d" % i for i in range(20)]
    cid = F.when(F.col("id") % 3 == 0, F.lit("C00")).otherwise(
        F.format_string("C%02d", (F.col("id") % (n_clients - 1)) + 1))
    tick = F.element_at(F.array(*[F.lit(t) for t in tickers]), (F.col("id") % 20 + 1).cast("int"))
    t0 = dt.datetime(2025, 1, 1)
    frames = {
        "client_profiles": spark.range(n_clients).select(
            F.format_string("C%02d", F.col("id")).alias("client_id"),
            (F.col("id") % 3 + 1).cast("int").alias("risk_profile"), F.lit(t0).alias("loaded_at")),
        "holdings": spark.range(n_lots).select(
            cid.alias("client_id"), tick.alias("ticker"), F.lit(2.0).alias("units"),
            F.lit(10.0).alias("unit_price"), (F.col("id") % 97 + 0.5).alias("market_value")),
        "recommendations": spark.range(n_clients * 4).select(
            F.format_string("C%02d", F.col("id") % n_clients).alias("client_id"),
            tick.alias("ticker"), F.lit("Up").alias("trend_180"), F.lit(11.0).alias("day_30"),
            F.lit(12.0).alias("day_90"), F.lit(13.0).alias("day_180"),
            (F.col("id") % 3 + 1).cast("int").alias("volatility"), F.lit("Positive").alias("sentiment"),
            F.lit("Buy").alias("buy_flag")),
        "requests": spark.range(400).select(
            F.col("id").alias("request_id"),
            F.when(F.col("id") < 200, F.lit("C00")).otherwise(
                F.format_string("C%02d", F.col("id") % n_clients)).alias("client_id"),
            F.lit(None).cast("int").alias("risk"), F.lit(1000).cast("bigint").alias("amount"),
            F.lit(3).alias("months"), F.lit(t0).alias("submitted_at")),
        "forecasts": spark.createDataFrame(
            [(t, 10.0, 11.0, 12.0, 13.0, "Up" if i % 2 else "Down", i % 3 + 1)
             for i, t in enumerate(tickers)], SCHEMAS["forecasts"]),
        "sentiment": spark.createDataFrame(
            [(t, "Neutral", 2) for t in tickers[::2]], SCHEMAS["sentiment"]),
        "quotes": spark.createDataFrame(
            [(t, DEFAULT_AS_OF, 1.0, 1.0, 1.0, 1.0, 1.0, 1) for t in tickers[1:]], SCHEMAS["quotes"]),
    }
    for name, schema in SCHEMAS.items():
        df = frames.get(name, spark.createDataFrame([], schema))
        df.select(schema.fieldNames()).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_hot_client_advice_is_split_and_whole(spark):
    folder = _book(spark, tempfile.mkdtemp(prefix="skewed-"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = advice_frame(tables(spark, folder), quoted=False).select(
            "request_id", "origin", "ticker", "trend", "predicted_price", "volatility",
            "sentiment", "action")
        problem = diff(df, duck_for(folder), ADVICE_BEFORE_QUOTES_SQL)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert problem is None, problem
    assert "skew=true" in out.getvalue()


def test_requests_of_one_client_meet_its_lots_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(adv, "REQUESTS_AT_ONCE", 10)
    requests = spark.createDataFrame([(i, "C00" if i < 100 else f"C{i}") for i in range(110)] + [(200, None)],
                                     "request_id long, client_id string").coalesce(1)
    lots = spark.createDataFrame([("C00", "A"), ("C00", "A"), ("C00", "B"), ("C101", "A"), (None, "A"), ("C999", "A")],
                                 "client_id string, ticker string").coalesce(1)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}  # as with tables of many rows
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = adv.with_lots(requests, lots).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = [(i, t) for i in range(100) for t in "AAB"] + [(101, "A")]
    assert sorted((r.request_id, r.ticker) for r in rows) == sorted(expected)
    assert len({r.task for r in rows if r.client_id == "C00"}) > 3


def test_many_lots_of_one_client_are_dealt_over_tasks(spark, monkeypatch):
    """Whatever the size of the inputs, as the pairs are what takes time."""
    monkeypatch.setattr(adv, "LOTS_AT_ONCE", 10, raising=False)
    requests = spark.createDataFrame([(1, "C00"), (2, "C00"), (3, "C01")], "request_id long, client_id string")
    lots = spark.createDataFrame([("C00", f"T{i}") for i in range(100)] * 2 + [("C01", "A")], "client_id string, ticker string")
    rows = adv.with_lots(requests, lots).withColumn("task", F.spark_partition_id()).collect()
    expected = [(r, f"T{i}") for i in range(100) for r in (1, 2)] * 2 + [(3, "A")]
    assert sorted((r.request_id, r.ticker) for r in rows) == sorted(expected)
    assert len({r.task for r in rows if r.client_id == "C00"}) > 3


def test_advice_pages_are_stored_in_order_without_sorting_the_advice(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(adv, "LOTS_AT_ONCE", 100, raising=False)
    plans = []

    def kept(df, name, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name, path)

    write = advice_plans.written
    monkeypatch.setattr(advice_plans, "written", kept)
    pages = advice_plans.advice_for_client(spark, _book(spark, str(tmp_path / "book")), path=str(tmp_path / "pages"))
    held = plans[0][plans[0].rindex("held AS origin"):]
    assert "rangepartitioning" not in held and held.index("SortMergeJoin") < held.index("Sort [")
    files = pages.where("origin = 'held'").select("client_id", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
    by_file = {}
    for row in files.orderBy("at").collect():
        by_file.setdefault(row.file, []).append(row.client_id)
    assert len(by_file) > 1 and all(ids == sorted(ids) for ids in by_file.values())


OK = "request_id long, client_id string, resolved_risk int"


def _first_of(df, *operators: str) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return min((plan.index(name), name) for name in operators if name in plan)[1]


def test_tickers_of_a_request_are_not_compared_again(spark):
    ok = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 1)], OK)
    offered = spark.createDataFrame([("a", "X", 1, "Buy"), ("a", "Y", 2, "Buy"), ("a", "X", 1, "Not")],
                                    "client_id string, ticker string, volatility int, buy_flag string")
    lots = spark.createDataFrame([("a", "X", "Hold"), ("a", "Z", "Sell"), ("a", "Z", "Sell"), ("b", "X", "Hold")],
                                 "client_id string, ticker string, action string")
    pairs = adv.advised_pairs(ok, offered, lots, None, "request_id")
    assert sorted(map(tuple, pairs.collect())) == [(1, "X"), (1, "Z"), (2, "X"), (2, "Y"), (2, "Z"), (3, "X")]
    assert _first_of(pairs, "HashAggregate", "HashJoin", "SortMergeJoin") != "HashAggregate"


def test_held_tickers_are_not_added_up_per_request(spark):
    ok = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "a", 2)], OK)
    lots = spark.createDataFrame([("a", "X", 10.0), ("a", "X", 5.0), ("a", None, 1.0), ("a", "Z", None)],
                                 "client_id string, ticker string, market_value double")
    priced = spark.createDataFrame([(1, "X", 7.0), (2, "X", None), (1, "Y", 2.0), (2, "Y", 3.0)], "request_id long, ticker string, value double")
    target = exposure_target_from_parts(ok, lots, priced)
    each = [(None, 1.0, 1), ("Z", 0.0, 1)]
    assert sorted(map(tuple, target.collect()), key=repr) == sorted(
        [(1, "X", 22.0, 3), (1, "Y", 2.0, 1), (2, "X", 15.0, 3), (2, "Y", 3.0, 1), (3, "X", 15.0, 2)]
        + [(i, *row) for i in (1, 2, 3) for row in each], key=repr)
    assert _first_of(target, "HashAggregate", "Union") == "Union"
