"""Count every tick of a stream once, however often and late it is delivered.

The stream keeps no state.  The ids of counted ticks are a table with a folder for
each micro-batch and trade date, sorted so that Parquet skips most of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..operators.ticks import is_valid_tick
from ..sources.sinks import append_batch, read_batches


@contextmanager
def first_deliveries(batch: DataFrame, columns: list[str], counted: str, batch_id: int) -> Iterator[DataFrame]:
    """The batch's valid ticks that no earlier batch had, once each, with their ``trade_date``.

    Their ids are added to the table ``counted``.  A replayed batch gives the same ticks
    again.  Of earlier ids, only those of the batch's days and between its least and
    greatest id of the day are read.
    """
    ticks = (batch.where(is_valid_tick(F.col("price"))).select(*columns, utc_date(F.col("ts")).alias("trade_date"))
             .distinct().persist())
    try:
        # One row for each trade date in the batch.
        days = ticks.groupBy("trade_date").agg(F.min("tick_id").alias("low"), F.max("tick_id").alias("high")).collect()
        near = reduce(lambda a, b: a | b, [(F.col("trade_date") == d.trade_date) & F.col("tick_id").between(d.low, d.high)
                                           for d in days], F.lit(False))
        before = (read_batches(batch.sparkSession, counted, "tick_id long, trade_date date")
                  .where((F.col("batch_id") < batch_id) & near).select("tick_id"))
        # The batch is the small side: the long list of ids is cut to it before anything is shuffled.
        repeated = before.join(ticks.select("tick_id"), "tick_id", "left_semi")
        append_batch(ticks.select("tick_id", "trade_date").sortWithinPartitions("trade_date", "tick_id"), counted, batch_id, "trade_date")
        yield ticks.join(repeated, "tick_id", "left_anti")
    finally:
        ticks.unpersist()
