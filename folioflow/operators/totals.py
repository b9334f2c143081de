"""Add up the moves of many tickers for many clients.

A row per client, ticker and time would be far more than the inputs.  Clients are dealt
into groups and times into blocks instead, and each pair of them is one small product of
matrices: what the clients hold, times how the tickers moved.  Only what ``pick`` keeps
of the sums leaves a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage

#: Rows of clients and tickers in a group of clients, on average.
GROUP_ROWS = 4_000_000
#: Moves that are looked up at once.
CELLS = 1 << 22


def in_blocks(moves: DataFrame, at: str, move: str, block_length: int) -> DataFrame:
    """``moves`` as one row per ticker and block of times, stored for repeated use.

    ``at`` is a whole number.  Columns: block, ticker, at, moves (two arrays of one length).
    """
    both = F.collect_list(F.struct(F.col(at).cast("long").alias("at"), F.col(move).alias("move")))
    return stage(moves.groupBy(F.expr(f"{at} div {block_length}").alias("block"), "ticker").agg(both.alias("all"))
                 .select("block", "ticker", F.col("all.at").alias("at"), F.col("all.move").alias("moves")), "moves")


def _matrix(series: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The times of a block in order, and a row of moves per ticker; the last row is that of tickers without any."""
    at, moves = series["at"].combine_chunks(), series["moves"].combine_chunks()
    times, column = np.unique(at.flatten().to_numpy(), return_inverse=True)
    matrix = np.zeros((len(series) + 1, len(times)))
    matrix[np.repeat(np.arange(len(series)), pc.list_value_length(at).to_numpy()), column] = moves.flatten().to_numpy()
    return times, matrix


def totals_by_client(exposure: DataFrame, blocks: DataFrame, schema: str,
                     pick: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]) -> DataFrame:
    """What ``pick`` keeps of each client's sums of value times move, block by block.

    ``exposure`` has client_id, ticker, value and whatever else ``pick`` needs of a client;
    ``blocks`` comes from ``in_blocks``.  ``pick`` gets one row of ``exposure`` per client, the
    times of a block, and the sums with a row per client and a column per time.  Both inputs are
    read more than once.
    """
    groups = max(1, -(-exposure.count() // GROUP_ROWS))
    numbers = [r.block for r in blocks.select("block").distinct().collect()]  # a few per year or day

    def add_up(held: pa.Table, series: pa.Table) -> pa.Table:
        kept = []
        if len(held) and len(series):
            times, matrix = _matrix(series)
            held = held.take(pc.sort_indices(held, [("client_id", "ascending"), ("ticker", "ascending")]))
            row = pc.fill_null(pc.index_in(held["ticker"], series["ticker"].combine_chunks()), len(series)).to_numpy()
            client = pc.rank(held["client_id"], tiebreaker="dense").to_numpy()
            value = held["value"].to_numpy()
            starts = np.flatnonzero(np.diff(client, prepend=0))
            first = 0
            while first < len(starts):
                last = max(first + 1, int(np.searchsorted(starts, starts[first] + CELLS // len(times))))
                here = slice(starts[first], starts[last] if last < len(starts) else len(held))
                sums = np.add.reduceat(matrix[row[here]] * value[here, None], starts[first:last] - starts[first])
                kept.append(pick(held.take(pa.array(starts[first:last])), times, sums))
                first = last
        return pa.concat_tables(kept) if kept else empty

    empty = pa.table({name: pa.array([], kind) for name, kind in _arrow_types(schema).items()})
    held = (exposure.withColumn("client_group", F.expr(f"pmod(xxhash64(client_id), {groups})"))
            .withColumn("block", F.explode(F.lit(numbers).cast("array<long>"))))
    series = blocks.withColumn("client_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    return (held.groupBy("client_group", "block").cogroup(series.groupBy("client_group", "block"))
            .applyInArrow(add_up, schema))


def _arrow_types(schema: str) -> dict[str, pa.DataType]:
    kinds = {"string": pa.string(), "long": pa.int64(), "double": pa.float64(), "array<double>": pa.list_(pa.float64())}
    return {name: kinds[kind] for name, kind in (column.split() for column in schema.split(", "))}
