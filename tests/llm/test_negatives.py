import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from folioflow.llm.negatives import choose_primes, hard_negatives, residues, scores

SCHEMA = "vec_id long, embedding array<float>, label int, score string, slot int"


def brute(rows, is_anchor, positives=5, negatives=3, lowest=50, highest=95):
    rows = [(i, [int(np.floor(256.0 * np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for i, v, label in {r[0]: r for r in rows if is_anchor(r[0])}.values():
        own = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows if j != i)
        for p, j, _ in [x for x in own if x[2] == label][:positives]:
            fit = [x for x in own if x[2] != label and lowest * -p <= 100 * -x[0] <= highest * -p][:negatives]
            found += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fit, 1)]
    return sorted(found)


def made_up_rows(n=260, size=6):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.1, 0.25, 0.7]) for _ in range(size)], rng.randrange(3), "x", 1) for i in range(n)]
    rows += [(n + i, rows[7][1], i % 2, "x", 1) for i in range(40)]  # ties
    odd = [(1000, None, 1), (1005, [0.5, None], 1), (1010, [float("nan")] * size, 1), (1015, [float("inf")] * size, 1),
           (1020, [0.5] * size, None), (None, [0.5] * size, 1), (1025, [], 2), (1030, [0.9, -0.4], 1), (1035, [0.0] * size, 0)]
    return rows + [(*row, None, None) for row in odd] + [rows[3], rows[10]]


@pytest.mark.parametrize("block", [1000, 20])
def test_equals_brute_force(spark, block):
    rows = made_up_rows()
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0, block=block)
    expected = brute(rows, lambda i: i % 5 == 0)
    assert sorted(map(tuple, got.collect())) == expected
    assert len({x[0] for x in expected}) > 40


@pytest.mark.parametrize(("size", "reach"), [(1, 5), (64, 256), (700, 90_000), (3000, 10 ** 6)])
def test_scores_are_exact(size, reach):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-reach, reach + 1, (40, size)), rng.integers(-reach, reach + 1, (30, size))
    a[0] = b[0] = reach
    b[1] = -reach
    primes = choose_primes(size, size * reach * reach)
    assert (scores(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def test_tables_without_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame(made_up_rows(20), SCHEMA), F.lit(False)).count() == 0
