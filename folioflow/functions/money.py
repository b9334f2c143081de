"""Money arithmetic with the rounding rules advice depends on.

Lot values are rounded to whole currency units with ties to even (100.5 gives
100, 101.5 gives 102) and only then summed.  Units, quotes and cash are
rounded to cents by scaling, ``rint(x * 100) / 100``, so 10.125 gives 10.12
just as it does for binary floating point in NumPy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes NULL, so that sums skip it the way missing values are skipped."""
    c = _c(x)
    return F.when(~F.isnan(c), c)


def round_whole(x: Column | str) -> Column:
    """Whole units, ties to even; NULL and NaN give NULL."""
    return F.rint(nan_to_null(x))


def round_cents(x: Column | str) -> Column:
    """Two places, ties to even on the value times 100."""
    return F.rint(_c(x) * F.lit(100)) / F.lit(100)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when the divisor is NULL or zero."""
    d = _c(den)
    return F.when(d != F.lit(0), _c(num) / d)


def sum_or_zero(x: Column | str) -> Column:
    """Sum that skips NULLs and gives 0.0 over no values."""
    return F.coalesce(F.sum(_c(x)), F.lit(0.0))


def horizon_price(months: Column | str, day_30: Column | str, day_90: Column | str,
                  day_180: Column | str) -> Column:
    """The forecast price for a horizon of 1, 3 or 6 months; NULL otherwise."""
    m = _c(months)
    return (F.when(m == 1, _c(day_30))
            .when(m == 3, _c(day_90))
            .when(m == 6, _c(day_180)))
