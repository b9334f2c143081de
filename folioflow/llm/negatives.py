"""Find hard negatives: rows of another label that score nearly as high as an anchor's own.

Scores are inner products of whole numbers and exact.  Each number is split into
residues modulo a few primes, so small that a float32 matrix product of residues
rounds nothing; the Chinese remainder theorem puts the signed scores together again.

Anchors are taken in blocks of bounded size.  Every task scores its rows against the
block and keeps the best few of each anchor, so no row is shuffled; windows then
choose among what the tasks kept.  Work grows with anchors times rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow.llm.memory import tidy
from folioflow.llm.staging import staged
from folioflow.llm.vectors import finite, matrix

#: Anchors that are sent to every task at once; with 64 dimensions they take about 25 MB.
BLOCK = 50_000
_EXACT = 1 << 24  # float32 holds all whole numbers up to here
_SCORES = 1 << 21  # computed at once
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def choose_primes(size: int, largest: int) -> list[int]:
    """Primes whose residue products are exact for vectors of ``size``, and tell scores up to ``largest`` apart."""
    if largest >= 1 << 58:
        raise ValueError("scores don't fit in 64 bits; use a smaller scale")
    half = min(2000, isqrt(_EXACT // max(1, size)))
    while half and size * half * half + 2 * half + 1 >= _EXACT:
        half -= 1
    chosen, product = [], 1
    for p in range(2 * half + 1, 2, -2):
        if product > 4 * (largest + 1):
            break
        if all(p % k for k in range(3, isqrt(p) + 1, 2)):
            chosen.append(p)
            product *= p
    if product <= 4 * (largest + 1):
        raise ValueError("vectors are too long for exact scores")
    return chosen


def _reduce(values: np.ndarray, p: int) -> np.ndarray:
    """The residue nearest to zero."""
    return values - p * np.rint(values / values.dtype.type(p))


def residues(numbers: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    whole = numbers.astype(np.int64)
    return [((whole + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def scores(rows: list[np.ndarray], anchors: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of every row with every anchor, from their residues."""
    digits: list[np.ndarray] = []
    for own, other, p in zip(rows, anchors, primes):
        digit = _reduce(own @ other.T, p)
        for before, q in zip(digits, primes):
            inverse = pow(q, -1, p)
            digit = _reduce((digit - before) * np.float32(inverse - p if 2 * inverse > p else inverse), p)
        digits.append(digit)
    total = digits[-1].astype(np.int64)
    for digit, p in zip(digits[-2::-1], primes[-2::-1]):
        total = total * p + digit.astype(np.int64)
    return total


class _Best:
    """The best rows of each slot so far; a slot is an anchor with a range of scores."""

    def __init__(self, lowest: np.ndarray, highest: np.ndarray, keep: int) -> None:
        self.bar, self.highest, self.keep = lowest.copy(), highest, keep
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, score: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        slots, found, own = [self.slot], [self.score], [self.id]
        for k in range(self.bar.shape[1]):
            row, anchor = np.nonzero(allowed & (score >= self.bar[:, k]) & (score <= self.highest[:, k]))
            slots.append(anchor * self.bar.shape[1] + k)
            found.append(score[row, anchor])
            own.append(ids[row])
        if not sum(map(len, slots[1:])):
            return
        slot, score, ids = map(np.concatenate, (slots, found, own))
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        order, slot, rank = order[rank < self.keep], slot[rank < self.keep], rank[rank < self.keep]
        self.slot, self.score, self.id = slot, score[order], ids[order]
        full = rank == self.keep - 1
        self.bar.reshape(-1)[slot[full]] = self.score[full]


def _best(rows: DataFrame, anchors: pa.Table, lowest: np.ndarray, highest: np.ndarray, keep: int, same_label: bool,
          size: int, scale: int, primes: list[int]) -> DataFrame:
    """The ``keep`` best rows for each anchor and each of its score ranges, as ``anchor_id, slot, vec_id, score, rank``."""
    context, wide = rows.sparkSession.sparkContext, lowest.shape[1]
    held = anchors.combine_chunks()
    column = lambda name: held[name].combine_chunks() if held.num_rows else pa.array([], held[name].type)
    shared = context.broadcast((column("vec_id").to_numpy(), column("label").to_numpy(), lowest, highest,
                                residues(np.floor(scale * matrix(column("embedding"), size)), primes)))

    @tidy
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, low, high, anchor_parts = shared.value
        best, step = _Best(low, high, keep), max(1, _SCORES // max(1, len(anchor_ids)))
        for batch in batches:
            for at in range(0, batch.num_rows if len(anchor_ids) else 0, step):
                part = batch.slice(at, step)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                own = residues(np.floor(scale * matrix(part.column(2), size)), primes)
                allowed = (labels[:, None] == anchor_labels) == same_label
                best.add(scores(own, anchor_parts, primes), allowed & (ids[:, None] != anchor_ids), ids)
        for at in range(0, len(best.slot), 100_000):
            slot = best.slot[at:at + 100_000]
            yield pa.record_batch({"anchor_id": anchor_ids[slot // wide], "slot": slot % wide,
                                   "vec_id": best.id[at:at + 100_000], "score": best.score[at:at + 100_000]})

    found = rows.select("vec_id", "label", "embedding").mapInArrow(search, "anchor_id long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50,
                   highest: int = 95, scale: int = 256, block: int = BLOCK) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` chooses the anchors
    among them.  Components are multiplied by ``scale`` and rounded down.  An anchor's
    positives are the ``positives`` other rows of its label with the highest scores.
    For each of them, the negatives are the ``negatives`` highest rows of other labels
    that score from ``lowest`` to ``highest`` percent of the positive.  Smaller ids go
    first among equal scores.

    Rows with a null id or label, a null vector, or a null or non-finite component
    take no part; shorter vectors count as filled up with zeros.  A row that repeats an
    id is a candidate of its own, but an anchor counts once.  Other columns are left
    aside.  An empty table, or one without anchors, gives an empty table.
    """
    spark = vectors.sparkSession
    rows = (vectors.withColumn("anchor", is_anchor)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.col("embedding").cast("array<double>").alias("embedding"), "anchor")
            .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding")))
    squares = F.aggregate("embedding", F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.floor(x * scale), F.lit(2)))
    size, largest = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0)), F.coalesce(F.max(squares), F.lit(0.0))).first()
    primes = choose_primes(size, int(largest * (1 + 1e-9)))  # no score is beyond the largest square
    anchors = staged(rows.filter("anchor").drop("anchor").dropDuplicates(["vec_id"]), "anchors")
    blocks = max(1, -(-anchors.count() // block))
    results = []
    for k in range(blocks):
        own = anchors.filter(F.expr(f"pmod(xxhash64(vec_id), {blocks}) = {k}")).toArrow()
        n = own.num_rows
        search = lambda low, high, keep, same: _best(rows, own, low, high, keep, same, size, scale, primes)
        near = staged(search(np.full((n, 1), _LOWEST), np.full((n, 1), _HIGHEST), positives, True)
                      .selectExpr("anchor_id", "rank - 1L as slot", "vec_id as positive_id", "score as positive_score"), "positives")
        held = near.toArrow()
        low, high = np.full((n, positives), _HIGHEST), np.full((n, positives), _LOWEST)
        place = {id_: i for i, id_ in enumerate(own["vec_id"].to_pylist())}
        at = [place[id_] for id_ in held["anchor_id"].to_pylist()], held["slot"].to_numpy()
        score = held["positive_score"].to_numpy()
        low[at], high[at] = -(-lowest * score // 100), highest * score // 100
        results.append(staged(search(low, high, negatives, False).join(near, ["anchor_id", "slot"])
                              .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                      "positive_score", F.col("score").alias("negative_score")), "negatives"))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found
