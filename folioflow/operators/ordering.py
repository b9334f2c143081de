"""Distributed numbering and first-row-per-key look-ups.

``first_per_key`` is an aggregate, ``min`` over a struct of the ordering
columns, rather than a ``row_number`` window: it combines map-side, so a key
that holds a third of all rows never lands whole in one task.

``global_position`` numbers rows 1..n in a total order without moving every
row to one partition: rows are range-partitioned, numbered inside each range
and shifted by the sizes of the ranges before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` struct is least.

    ``order`` lists the ordering expressions, ascending, with NULL before any
    value (struct order).  The result has the key columns and every other
    column of ``df``, taken from the chosen row.
    """
    others = [c for c in df.columns if c not in keys]
    names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, names)],
                      *[F.col(f"`{c}`") for c in others])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
            .select(*keys, *[F.col(f"_first.`{c}`").alias(c) for c in others]))


def global_position(df: DataFrame, order_cols: list[str], name: str = "position",
                    num_ranges: int | None = None) -> DataFrame:
    """Add ``name``, a 1-based position in ascending order of ``order_cols``.

    Rows equal in ``order_cols`` get distinct positions in no set order.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .withColumn("_range", F.spark_partition_id()))
    in_range = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)))
    # Range bounds are sampled anew whenever the ranges are computed, so rows and
    # range sizes must come from the same run.
    path = run_folder(spark, "positions")
    in_range.write.parquet(path)
    in_range = spark.read.schema(in_range.schema).parquet(path)
    # One row per range: its size and the number of rows in earlier ranges.
    sizes = in_range.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    # ``offsets`` has one row per range, a bound fixed by ``n``.
    return (in_range.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos")).cast("bigint"))
            .drop("_range", "_pos", "_before"))
