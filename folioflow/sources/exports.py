"""Readers for the CSV exports: headed tables and wide per-ticker files.

Headed exports use display column names.  Columns are bound by header name
(case-insensitively, so both spellings of a name land in one column), never
by position, and each is cast with ``try_cast``: an empty or malformed cell
becomes NULL instead of failing the load.  Text is kept as written.

Wide files have a ``Date`` column and one column per ticker; they are
unpivoted to one row per ticker and date, with empty cells kept as NULL
prices.  Files are read line by line and split across tasks; fields may be
quoted (``"`` doubles a quote) but may not span lines.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .tables import SCHEMAS

# Display names of the export columns, by the column they load into.
RECOMMENDATION_NAMES = {
    "client_id": ["Client_ID"], "ticker": ["Ticker"], "trend_180": ["Trend_180"],
    "day_30": ["Day_30"], "day_90": ["Day_90"], "day_180": ["Day_180"],
    "volatility": ["volatile", "Volatile"], "sentiment": ["Sentiment"],
    "buy_flag": ["Buy/Not"],
}
SENTIMENT_NAMES = {"ticker": ["Ticker"], "sentiment": ["Sentiment"], "ss_rank": ["ss_rank"]}
FORECAST_NAMES = {
    "ticker": ["Ticker"], "day_0": ["Day_0"], "day_30": ["Day_30"], "day_90": ["Day_90"],
    "day_180": ["Day_180"], "trend_180": ["Trend_180"], "volatility": ["Volatile", "volatile"],
}


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def read_headed(spark: SparkSession, path: str, names: dict[str, list[str]], schema: StructType) -> DataFrame:
    """Load each schema column from the header names that spell it, cast by name.

    Where a header has several spellings of a name, the first filled cell counts.
    A column that no header name spells is an error.
    """
    header = header_names(spark, path)
    raw = _positional(spark, path, len(header))
    by_lower: dict[str, list[str]] = {}
    for i, c in enumerate(header):
        by_lower.setdefault(c.lower(), []).append(f"_c{i}")
    out = []
    for f in schema.fields:
        sources = [c for alias in dict.fromkeys(a.lower() for a in names[f.name])
                   for c in by_lower.get(alias, [])]
        if not sources:
            raise ValueError(f"{path} has no column {' or '.join(names[f.name])}")
        cells = [F.when(_q(c) != "", _q(c)) for c in sources]
        cell = cells[0] if len(cells) == 1 else F.coalesce(*cells)
        typed = cell if isinstance(f.dataType, StringType) else cell.try_cast(f.dataType)
        out.append(typed.alias(f.name))
    return raw.select(out)


def read_recommendations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The recommendations export (display names such as ``Buy/Not``) as the typed table."""
    return read_headed(spark, path, RECOMMENDATION_NAMES, SCHEMAS["recommendations"])


def read_sentiment_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sentiment export as the typed table."""
    return read_headed(spark, path, SENTIMENT_NAMES, SCHEMAS["sentiment"])


def read_forecasts_csv(spark: SparkSession, path: str) -> DataFrame:
    """The forecast export as the typed table; ``Volatile`` and ``volatile`` both load ``volatility``."""
    return read_headed(spark, path, FORECAST_NAMES, SCHEMAS["forecasts"])


def header_names(spark: SparkSession, path: str) -> list[str]:
    """The names on a CSV export's header line, exactly as written.

    The files of a folder must share one header, since columns go by position.
    """
    lines = spark.read.text(path)
    if len(spark.read.format("binaryFile").load(path).select("path").take(2)) < 2:
        heads = lines.take(1)
    else:  # a file's header is the first row that its first split yields
        heads = (lines.select("value", F.col("_metadata.file_path").alias("file"),
                              F.col("_metadata.file_block_start").alias("block"),
                              F.monotonically_increasing_id().alias("row"))
                 .where("block = 0").groupBy("file").agg(F.min_by("value", "row").alias("head"))
                 .select("head").distinct().take(2))
        if len(heads) > 1:
            raise ValueError(f"the files in {path} have different headers")
    return next(csv.reader([heads[0][0]])) if heads else []


def _positional(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Every data line of a headed CSV as string columns ``_c0 .. _c<width-1>``."""
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(width)])
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def drop_first_data_line(raw: DataFrame) -> DataFrame:
    """The rows of a headed CSV scan without each file's first data line.

    The reader drops the header only from the split at the start of a file, so
    a file's first data line is the first row that split yields.  Rows are
    numbered as they are scanned; for each file the least number among rows of
    its first split marks that line, which is then removed with an anti join.
    """
    cols = raw.columns
    numbered = raw.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    firsts = (numbered.where(F.col("_block") == 0)
              .groupBy("_file").agg(F.min("_row").alias("_row")))
    return numbered.join(firsts, ["_file", "_row"], "left_anti").select(*cols)


def read_wide_series(spark: SparkSession, path: str, skip_first_line: bool,
                     date_name: str = "Date") -> DataFrame:
    """A wide per-ticker export as (ticker, price_date, price).

    Columns are bound by position to the header's names as written, so
    tickers that differ only in case or spacing stay separate.  Every line
    gives one row per ticker column; an empty cell gives a NULL price.
    """
    names = header_names(spark, path)
    raw = _positional(spark, path, len(names))
    lines = drop_first_data_line(raw) if skip_first_line else raw
    date_at = names.index(date_name)
    cells = F.array(*[F.struct(F.lit(n).alias("ticker"), F.col(f"_c{i}").alias("cell"))
                      for i, n in enumerate(names) if i != date_at])
    return (lines.select(F.col(f"_c{date_at}").try_cast("date").alias("price_date"),
                         F.explode(cells).alias("c"))
            .select(F.col("c.ticker").alias("ticker"), "price_date",
                    F.when(F.col("c.cell") != "", F.col("c.cell")).try_cast("double")
                    .alias("price")))


def quote_snapshot(wide: DataFrame, date_col: str = "quote_date") -> DataFrame:
    """The earliest row of a wide quote table as (ticker, market_price).

    Only one row is kept, found by a top-1 that keeps one row per partition.
    Columns are taken by position: tickers may differ in case alone.
    """
    names = wide.columns
    date_at = names.index(date_col)
    first = wide.toDF(*[f"_c{i}" for i in range(len(names))]).orderBy(F.col(f"_c{date_at}").asc_nulls_last()).limit(1)
    cells = F.array(*[F.struct(F.lit(n).alias("ticker"), F.col(f"_c{i}").cast("double").alias("market_price"))
                      for i, n in enumerate(names) if i != date_at])
    return first.select(F.explode(cells).alias("c")).select("c.ticker", "c.market_price")


def load_wide_series(spark: SparkSession, path: str, out: str, skip_first_line: bool,
                     partition_by: str = "ticker") -> DataFrame:
    """Load a wide per-ticker export into a long table at ``out``, partitioned by
    ``partition_by`` (``ticker`` or ``price_date``), and return the written table.

    Rows are shuffled on the partition column first, so each writer task owns
    whole partitions and the table gets one file per partition value.
    """
    long = read_wide_series(spark, path, skip_first_line)
    long.repartition(partition_by).write.partitionBy(partition_by).parquet(out)
    return (spark.read.schema(long.schema).parquet(out)
            .select("ticker", "price_date", "price"))
