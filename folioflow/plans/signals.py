"""Jobs that produce the advice inputs from market data: forecasts, classes,
sentiment ranks, buy flags and recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import signals as sg
from .common import tables


def forecast_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's price today and 30, 90 and 180 days ahead, from its recent trend,
    with its volatility class: a forecasts table built from price history."""
    history = tables(spark, tables_dir).price_history
    classes = sg.volatility_classes(history).select("ticker", "volatility")
    return sg.forecast_prices(history).join(classes, "ticker", "left")


def forecast_series_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's daily forecast series for the next 180 calendar days."""
    return sg.forecast_series(tables(spark, tables_dir).price_history)


def volatility_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility class 1, 2 or 3 per ticker from its price history."""
    return sg.volatility_classes(tables(spark, tables_dir).price_history)


def sentiment_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentiment text and rank per ticker."""
    return sg.sentiment_ranks(tables(spark, tables_dir).sentiment)


def buy_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy or Not for each client and recommended ticker."""
    t = tables(spark, tables_dir)
    return sg.buy_flags(t.recommendations, t.forecasts, t.sentiment)


def client_recommendation_lists(spark: SparkSession, tables_dir: str, length: int = sg.LIST_LENGTH) -> DataFrame:
    """For every client, the ``length`` tickers to recommend at each volatility class."""
    t = tables(spark, tables_dir)
    return sg.recommendation_lists(t.client_profiles, t.holdings, t.forecasts, t.sentiment, length)
