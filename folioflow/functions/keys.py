"""Ordering keys packed into one decimal, so "first/last by (a, b)" aggregates
run as hash aggregates (``min_by`` / ``max_by`` over a fixed-width key)
instead of sort aggregates over a struct.

A key is ``a * 10**w + b'``, where ``b'`` is ``b`` shifted to be non-negative
and below ``10**w``; comparing keys compares (a, b) lexicographically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY = "decimal(38,0)"
_LONG_SHIFT = "9223372036854775808"     # 2**63: maps any BIGINT to [0, 2**64)
_LONG_WIDTH = "100000000000000000000"   # 10**20 > 2**64
_INT_SHIFT = "2147483648"               # 2**31: maps any INT to [0, 2**32)
_INT_WIDTH = "100000000000"             # 10**11 > 2**32 + 1


def _dec(literal: str) -> Column:
    return F.expr(f"CAST({literal} AS DECIMAL(38,0))")


def time_then_long(ts: Column, n: Column) -> Column:
    """Key ordering by timestamp, then by a BIGINT."""
    return (F.unix_micros(ts).cast(_KEY) * _dec(_LONG_WIDTH)
            + (n.cast(_KEY) + _dec(_LONG_SHIFT)))


def time_then_int_nulls_last(ts: Column, n: Column) -> Column:
    """Key ordering by timestamp, then by an INT with NULL after every value."""
    second = F.coalesce(n.cast(_KEY) + _dec(_INT_SHIFT), _dec(_INT_WIDTH) - _dec("1"))
    return F.unix_micros(ts).cast(_KEY) * _dec(_INT_WIDTH) + second
