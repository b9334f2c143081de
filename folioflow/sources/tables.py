"""Typed scans of the engine's input tables.

Every table has a fixed schema with snake_case names.  Scans select the
schema's columns by name and cast them, so a file with extra columns, another
column order or a wider numeric type still loads to the same shape, and
Catalyst prunes unread columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, I, L = StringType(), DoubleType(), IntegerType(), LongType()

SCHEMAS: dict[str, StructType] = {
    "client_profiles": _schema(("client_id", S), ("risk_profile", I),
                               ("loaded_at", TimestampType())),
    "holdings": _schema(("client_id", S), ("ticker", S), ("units", D),
                        ("unit_price", D), ("market_value", D)),
    "recommendations": _schema(("client_id", S), ("ticker", S), ("trend_180", S),
                               ("day_30", D), ("day_90", D), ("day_180", D),
                               ("volatility", I), ("sentiment", S), ("buy_flag", S)),
    "requests": _schema(("request_id", L), ("client_id", S), ("risk", I),
                        ("amount", L), ("months", I),
                        ("submitted_at", TimestampType())),
    "forecasts": _schema(("ticker", S), ("day_0", D), ("day_30", D), ("day_90", D),
                         ("day_180", D), ("trend_180", S), ("volatility", I)),
    "sentiment": _schema(("ticker", S), ("sentiment", S), ("ss_rank", I)),
    "price_history": _schema(("ticker", S), ("price_date", DateType()), ("price", D)),
    "forecast_series": _schema(("ticker", S), ("price_date", DateType()), ("price", D)),
    "quotes": _schema(("ticker", S), ("quote_date", DateType()), ("open_price", D),
                      ("high_price", D), ("low_price", D), ("close_price", D),
                      ("adj_close", D), ("volume", L)),
    "quote_ticks": _schema(("tick_id", L), ("ticker", S), ("ts", TimestampType()),
                           ("price", D), ("qty", L),
                           ("received_at", TimestampType())),
}

TABLE_NAMES = tuple(SCHEMAS)



def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its type."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its fixed schema."""
    return conform(spark.read.parquet(table_path(root, name)), SCHEMAS[name])


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read the catalog table ``table`` (such as ``warehouse.clients``) as the input table ``name``.

    Columns are found by name, whatever their case and order.
    """
    df = spark.table(table)
    return conform(df.toDF(*[c.lower() for c in df.columns]), SCHEMAS[name])


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream with its fixed schema.

    A table stored as a folder streams every new file in it.  A table stored
    as a single file streams from its parent folder, filtered to that name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, base = path.rsplit("/", 1)
    first = spark.read.format("binaryFile").load(path).select("path").first()
    if first and first.path.endswith(f"/{base}"):
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


@dataclass
class Tables:
    """Lazily scanned input tables under one folder (``<name>.parquet``)."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Lazily scanned input tables under ``root``."""
    return Tables(spark, root)
