"""A small hand-checked book of clients, lots and advice inputs.

The rows are made up for the tests.  Expected results below were worked out
by hand from the advice rules.
"""

from __future__ import annotations

import datetime as dt

from folioflow.sources.tables import SCHEMAS

AS_OF = dt.date(2024, 1, 30)
T0 = dt.datetime(2024, 1, 1, 2, 0, 0)

CLIENT_PROFILES = [("C1", 1, T0), ("C2", 2, T0), ("C3", 0, T0), ("C4", 1, T0)]
HOLDINGS = [
    ("C1", "AAA", 10.0, 10.05, 100.5), ("C1", "AAA", 5.0, 20.3, 101.5),
    ("C1", "BBB", 4.0, 50.1, 200.4), ("C1", "CCC", 2.0, 25.25, 50.5),
    ("C1", "DDD", 1.0, 30.0, 30.0), ("C1", "ZZZ", 3.0, 10.2, 30.6),
    ("C2", "BBB", 1.0, 50.0, 50.0), ("C9", "AAA", 1.0, 10.0, 10.0),
]
SENTIMENT = [("AAA", "Negative", 3), ("BBB", "Positive", 1), ("EEE", "Positive", 1),
             ("FFF", "Neutral", 2)]
FORECASTS = [
    ("AAA", 10.0, 11.0, 12.0, 13.0, "Up", 1), ("BBB", 50.0, 48.0, 46.0, 44.0, "Down", 2),
    ("CCC", 25.0, 24.0, 23.0, 22.0, "Down", 3), ("DDD", 30.0, 30.0, 30.0, 30.0, "Flat", 2),
    ("EEE", 20.0, 22.0, 25.0, 30.0, "Up", 1), ("FFF", 300.0, 330.0, 360.0, 420.0, "Up", 1),
]
RECOMMENDATIONS = [
    ("C1", "EEE", "Up", 22.0, 25.0, 30.0, 1, "Positive", "Buy"),
    ("C1", "FFF", "Up", 330.0, 360.0, 420.0, 1, "Neutral", "Buy"),
    ("C1", "AAA", "Up", 11.0, 12.0, 13.0, 1, "Negative", "Not"),
    ("C1", "BBB", "Down", 48.0, 46.0, 44.0, 2, "Positive", "Not"),
    ("C2", "EEE", "Up", 22.0, 25.0, 30.0, 1, "Positive", "Buy"),
    ("C4", "EEE", "Up", 22.0, 25.0, 30.0, 1, "Positive", "Buy"),
]
SUBMITTED = dt.datetime(2024, 1, 30, 15, 0, 0)
REQUESTS = [
    (1, "C1", None, 1000, 3, SUBMITTED), (2, "C1", 2, 1000, 1, SUBMITTED),
    (3, "C2", None, 1000, 1, SUBMITTED), (4, "C3", None, 0, 1, SUBMITTED),
    (5, "C4", None, 100, 6, SUBMITTED),
]
D29, D30 = dt.date(2024, 1, 29), dt.date(2024, 1, 30)
QUOTES = [
    ("AAA", D29, None, None, None, 10.125, 10.0, 1), ("BBB", D29, None, None, None, 49.5, 49.0, 1),
    ("CCC", D29, None, None, None, 24.75, 24.0, 1), ("EEE", D29, None, None, None, 20.0, 20.0, 1),
    ("AAA", D30, None, None, None, 10.0, 10.0, 1), ("BBB", D30, None, None, None, 50.0, 50.0, 1),
    ("CCC", D30, None, None, None, 25.0, 25.0, 1), ("DDD", D30, None, None, None, 30.0, 30.0, 1),
    ("EEE", D30, None, None, None, 20.0, 20.0, 1),
]


def frames(spark) -> dict:
    rows = {"client_profiles": CLIENT_PROFILES, "holdings": HOLDINGS, "sentiment": SENTIMENT,
            "forecasts": FORECASTS, "recommendations": RECOMMENDATIONS, "requests": REQUESTS,
            "quotes": QUOTES}
    return {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()}


def write_tables(spark, folder: str) -> str:
    """Write the example as ``<name>.parquet`` folders under ``folder``."""
    for name, df in frames(spark).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    empty = {"price_history", "forecast_series", "quote_ticks"}
    for name in empty:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder
