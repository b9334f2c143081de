import numpy as np
import pytest

from folioflow.llm.similar_vectors import similar_vectors

SCHEMA = "vec_id long, embedding array<double>, n_links string, id int, cell int"


def brute(rows, least=0.9):
    """Compare all vectors and follow the links."""
    good = [k for k, (i, v, *_) in enumerate(rows) if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    size = max(len(rows[k][1]) for k in good)
    unit = np.array([rows[k][1] + [0.0] * (size - len(rows[k][1])) for k in good])
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    ids = np.array([rows[k][0] for k in good])
    low = ids.copy()
    while True:
        new = np.where(linked, low, ids.max() + 1).min(axis=1)
        if (new == low).all():
            break
        low = new
    found = {k: (int(linked[a].sum()) - 1, int(low[a])) for a, k in enumerate(good)}
    return sorted((i or -1, *(found.get(k, (0, i or -1)))) for k, (i, *_) in enumerate(rows))


def made_up_rows(size):
    rng = np.random.default_rng(size)
    spread = lambda n: rng.normal(size=(n, size))
    tight = spread(1) + 0.12 * spread(150)
    chain = np.cumsum(0.3 * spread(80), axis=0) + spread(1)
    loose = np.concatenate([m + 0.35 * spread(40) for m in spread(4)])
    vectors = np.concatenate([spread(250), tight, chain, loose, tight[:1].repeat(30, axis=0), 3 * tight[5:9]])
    ids = rng.permutation(len(vectors)) + 1
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    odd = [(2001, None), (2002, []), (2003, [0.0] * size), (2004, [None] * size), (2005, [float("nan")] * size),
           (2006, [float("-inf")] * size), (2007, [1e-200] * size), (2008, [1e200] * size), (2009, [1.0]), (None, rows[0][1]), rows[3]]
    return [(*r, "x", 1, 2) for r in rows + odd]


@pytest.mark.parametrize(("size", "block_rows", "visitors"), [(3, 50_000, 10 ** 6), (3, 40, 60), (12, 60, 150), (64, 100, 10 ** 6)])
def test_equals_comparing_all_pairs(spark, size, block_rows, visitors):
    rows = made_up_rows(size)
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), block_rows=block_rows, visitors=visitors).collect()
    assert sorted((r.vec_id or -1, r.n_links, r.component_id or -1) for r in got) == brute(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_tables_without_usable_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    got = similar_vectors(spark.createDataFrame([(1, None, "", 1, 1), (2, [0.0], "", 1, 1)], SCHEMA))
    assert sorted(map(tuple, got.collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
