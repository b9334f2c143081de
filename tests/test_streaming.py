"""Streams equal their batch definitions, including after a stop and restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from folioflow.plans.common import tables
from folioflow.sources.tables import TABLE_NAMES, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, v if v is not None else 0) for v in row))


def _split_copy(spark, src, column):
    """Copy the tables to a new folder; ``column`` splits the streamed table in two.

    Returns the folder and a function that appends the second half.
    """
    folder = tempfile.mkdtemp(prefix="stream-")
    streamed = {"quote_ticks": "received_at", "requests": "submitted_at"}
    name = [n for n, c in streamed.items() if c == column][0]
    for t in TABLE_NAMES:
        if t != name:
            read_table(spark, src, t).write.parquet(os.path.join(folder, f"{t}.parquet"))
    df = read_table(spark, src, name)
    cut = df.agg(F.percentile_approx(column, 0.5)).first()[0]
    target = os.path.join(folder, f"{name}.parquet")
    df.where(F.col(column) < cut).write.parquet(target)

    def second_half():
        df.where(F.col(column) >= cut).write.mode("append").parquet(target)

    return folder, second_half


def _ticks(spark, rows):
    """Made-up ticks: id, ticker, time, price."""
    return spark.createDataFrame([(i, k, dt.datetime.fromisoformat(ts), p) for i, k, ts, p in rows],
                                 "tick_id long, ticker string, ts timestamp, price double")


def test_closes_read_only_ids_near_those_of_the_batch(spark):
    import contextlib
    import io

    from folioflow.streaming.counted import first_deliveries

    table = os.path.join(tempfile.mkdtemp(prefix="ids-"), "t")
    batch = _ticks(spark, [(7, "A", "2025-03-03 15:00:00", 10.0), (9, "A", "2025-03-03 16:00:00", 11.0)])
    with first_deliveries(batch, ["tick_id", "ts"], table, 0):
        pass
    out = io.StringIO()
    with first_deliveries(batch, ["tick_id", "ts"], table, 1) as new, contextlib.redirect_stdout(out):
        assert new.count() == 0
        new.explain("formatted")
    assert "GreaterThanOrEqual(tick_id,7)" in out.getvalue() and "LessThanOrEqual(tick_id,9)" in out.getvalue()
