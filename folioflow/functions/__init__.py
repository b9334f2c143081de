"""Column expressions shared by the operators (all built-in, JVM-side)."""

from .money import (
    horizon_price, nan_to_null, round_cents, round_whole, safe_divide, sum_or_zero,
)
from .rules import hold_or_sell, is_valid_horizon
