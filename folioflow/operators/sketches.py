"""Approximate counts that stay cheap over all lots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_holders(holdings: DataFrame) -> DataFrame:
    """Distinct holders per ticker.

    Counted in two steps, first to one row per ticker and client, which combines
    before each shuffle and spreads a widely held ticker over all tasks.  That is
    cheap enough to be exact for every ticker.
    """
    pairs = holdings.where(F.col("ticker").isNotNull()).groupBy("ticker", "client_id").agg(
        F.max(F.col("client_id").isNotNull().cast("int")).alias("known"))
    return pairs.groupBy("ticker").agg(F.sum("known").cast("double").alias("est_holders"))
