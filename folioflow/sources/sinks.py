"""Writers for result tables.

A table's rows are written to a new folder first, which then moves to its place in
one step.  Readers see all of it or nothing, and writing the same folder again
changes nothing, so a replayed micro-batch never counts twice.  The shared file
system must rename folders in one step, as HDFS and local disks do.

Writers never remove what is already at a path.  ``publish`` adds a new version of a
set of tables, and readers take the newest; old versions stay until whoever owns the
folder drops them.  ``stage`` writes an intermediate result under the shared work
folder and reads it back, which cuts the lineage so that a lost executor only
recomputes from the staged files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder


def _located(spark: SparkSession, path: str):
    """The path and its file system, as Spark itself opens it."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_whole(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder, then move it to ``folder``; one that is there already stays as it is."""
    place, files = _located(spark, folder)
    if files.exists(place):
        return
    started = f"{folder.rpartition('/')[0]}/_writing-{uuid.uuid4().hex}"  # readers skip names like this
    made, _ = _located(spark, started)
    try:
        write(started)
        if not files.rename(made, place):
            raise OSError(f"cannot move {started} to {folder}")
    except BaseException:
        files.delete(made, True)
        raise


def append_batch(rows: DataFrame, table: str, batch_id: int, *by: str) -> None:
    """Add one micro-batch to a table, in folders by the columns ``by``; a batch that is there already is not added again."""
    write_whole(rows.sparkSession, f"{table}/batch_id={batch_id}", lambda path: rows.write.partitionBy(*by).parquet(path))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows that ``append_batch`` added, with their ``batch_id``; none if there was no batch yet."""
    columns = f"{schema}, batch_id long"
    try:
        return spark.read.schema(columns).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], columns)


def publish(tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], root: str) -> str:
    """Write the tables as the newest version of the set at ``root``; return the version's folder.

    The tables appear together, so that readers never mix two versions.  A table may be given as
    a function of the tables before it, as written, so that large ones are made and stored once.
    """
    spark = next(df for df in tables.values() if isinstance(df, DataFrame)).sparkSession
    folder = f"{root}/version-{time.time_ns():020d}"

    def write(path: str) -> None:
        done: dict[str, DataFrame] = {}
        for name, table in tables.items():
            df = table if isinstance(table, DataFrame) else table(done)
            df.write.parquet(f"{path}/{name}")
            done[name] = spark.read.schema(df.schema).parquet(f"{path}/{name}")

    write_whole(spark, folder, write)
    return folder


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the tables published last at ``root``."""
    place, files = _located(spark, root)
    names = [x.getPath().getName() for x in files.listStatus(place)] if files.exists(place) else []
    last = max((name for name in names if name.startswith("version-")), default=None)
    return last and f"{root}/{last}"


def drop_own_version(spark: SparkSession, folder: str) -> None:
    """Remove a version that the caller has published in the same run."""
    place, files = _located(spark, folder)
    files.delete(place, True)


def write_snapshot(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``root`` and return it as written."""
    return df.sparkSession.read.schema(df.schema).parquet(f"{publish({'rows': df}, root)}/rows")


def input_version(*tables: DataFrame) -> str:
    """A name for the files behind some tables that changes whenever one of them does."""
    spark, found = tables[0].sparkSession, []
    for path in sorted({path for df in tables for path in df.inputFiles()}):
        place, files = _located(spark, path)
        status = files.getFileStatus(place)
        found.append((path, status.getLen(), status.getModificationTime()))
    return uuid.uuid5(uuid.NAMESPACE_URL, repr(found)).hex


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` in a new folder under the work root and read it back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
