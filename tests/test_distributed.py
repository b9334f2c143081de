"""Distributed building blocks against direct computation on generated rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folioflow.operators.ordering import global_position
from folioflow.operators.sketches import approx_holders


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet="aAbB zZ09", max_size=4), min_size=0, max_size=300, unique=True),
       st.integers(min_value=1, max_value=9))
def test_global_position_numbers_rows_in_order(spark, ids, ranges):
    df = spark.createDataFrame([(i,) for i in ids], "client_id string")
    got = [(r.position, r.client_id) for r in
           global_position(df, ["client_id"], num_ranges=ranges).orderBy("position").collect()]
    assert got == list(enumerate(sorted(ids, key=lambda s: s.encode()), start=1))


def test_holder_estimates_use_the_sketch_for_large_tickers(spark):
    # Made-up lots: ticker BIG has 5,000 holders (two lots each), SMALL has 42.
    big = spark.range(10_000).select(F.concat(F.lit("C"), (F.col("id") % 5000).cast("string"))
                                     .alias("client_id"), F.lit("BIG").alias("ticker"))
    small = spark.range(42).select(F.concat(F.lit("C"), F.col("id").cast("string")).alias("client_id"),
                                   F.lit("SMALL").alias("ticker"))
    none = spark.createDataFrame([("C1", None)], "client_id string, ticker string")
    got = {r.ticker: r.est_holders
           for r in approx_holders(big.unionByName(small).unionByName(none)).collect()}
    assert set(got) == {"BIG", "SMALL"}
    assert got["SMALL"] == 42.0
    assert abs(got["BIG"] - 5000) <= 0.05 * 5000
