"""Tables written to the shared work folder between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from folioflow.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it read back.

    This cuts the lineage, survives a lost executor, and gives the planner the
    real size of the table for its choice of joins.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
