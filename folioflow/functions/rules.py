"""Business rules of the advice, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HORIZONS = (1, 3, 6)
# History rows shown per horizon in months; None means every row.
HISTORY_ROWS = {1: 25, 3: 50, 6: None}
# Forecast-series rows shown per horizon in months; None means every row.
FORECAST_ROWS = {1: 31, 3: 91, 6: None}


def hold_or_sell(trend: Column, rank: Column) -> Column:
    """Label a held lot from its 180-day trend and sentiment rank.

    Rank 3 always sells, and so does a falling trend with rank 2.  Otherwise a
    rising trend, or a falling one with rank 1, holds.  Anything else (a flat
    or missing trend, an unknown rank with a falling trend) has no label.
    """
    return (F.when((rank == 3) | ((trend == "Down") & (rank == 2)), F.lit("Sell"))
            .when((trend == "Up") | ((trend == "Down") & (rank == 1)), F.lit("Hold")))


def is_valid_horizon(months: Column) -> Column:
    """True for a horizon of 1, 3 or 6 months."""
    return months.isin(*HORIZONS)


def is_falling(trend: Column) -> Column:
    """True exactly when the trend is ``Down``; a missing or other trend is not falling."""
    return F.coalesce(trend == "Down", F.lit(False))
