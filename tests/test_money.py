"""Rounding rules against Python and NumPy on generated values."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from folioflow.functions.money import round_cents, round_whole

finite = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)
halves = st.integers(min_value=-10**6, max_value=10**6).map(lambda k: k + 0.5)
cents = st.integers(min_value=-10**7, max_value=10**7).map(lambda k: k / 1000)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(finite, halves, cents), min_size=1, max_size=200))
def test_rounding_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    rows = df.select("x", round_whole("x").alias("w"), round_cents("x").alias("c")).collect()
    for r in rows:
        if r.x is None:
            assert r.w is None and r.c is None
        elif math.isnan(r.x):
            assert r.w is None
        else:
            assert r.w == float(np.rint(r.x)) == float(round(r.x))
            assert r.c == float(np.rint(r.x * 100) / 100)
