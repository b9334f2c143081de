"""Link all vectors whose cosine reaches a threshold, exactly, and group them.

The angle between vectors is a metric.  Pivots split the vectors into cells, each
vector going to its nearest pivot, and the triangle inequality tells which other
cells may hold a vector within reach; only there is a copy sent.  Cells join on
their own, and every pair meets in one place.

Near copies come in dense groups, of up to a large part of all rows.  Pivots
are set in the middle of such groups first.  All vectors within half the reach of
a pivot, its core, are linked to each other without being compared; they
are counted, and compared only with the others around them.

Cells are cut into blocks of bounded size, and a block's visitors stream past it.
Evenly scattered vectors of many dimensions are all about as far from each pivot, so
that hardly a cell can be ruled out and the work grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, cos, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.components import connected_components
from folioflow.llm.memory import tidy
from folioflow.llm.staging import staged
from folioflow.llm.vectors import finite, matrix

#: Vectors from which pivots are chosen; the choice affects speed alone.
SAMPLE = 2048
BLOCK_ROWS = 50_000
VISITORS = 1_000_000
_PAIRS = 1 << 22  # compared at once
_SLACK = 1e-6  # for rounded angles


def choose_pivots(sample: np.ndarray, most: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Directions to split unit vectors by, densest first, and which of them may have a core."""
    near = sample @ sample.T >= cos(reach)
    chosen, cored = np.zeros((0, sample.shape[1])), np.zeros(0, bool)
    for i in np.argsort(-near.sum(axis=1), kind="stable"):
        middle = sample[near[i]].mean(axis=0)
        middle /= np.linalg.norm(middle)
        close = chosen @ middle
        if len(chosen) < most and (close < cos(reach)).all():
            # Cores of pivots this far apart can't reach each other.
            cored = np.append(cored, (close[cored] < cos(min(pi, 2 * reach + 4 * _SLACK))).all())
            chosen = np.vstack([chosen, middle])
    return chosen, cored


def _angles(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit @ pivots.T, -1, 1))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    """Unit vectors packed in a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


class _Block:
    """Vectors of one block, with the links found so far and a group number each."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, unit: np.ndarray, least: float, core: bool) -> None:
        self.ids, self.copies, self.unit, self.least = ids, copies, unit, least
        self.short = unit.astype(np.float32)
        self.n = np.zeros(len(ids), np.int64)
        self.group = np.zeros(len(ids), np.int64) if core else np.arange(len(ids))

    def meet(self, ids: np.ndarray, copies: np.ndarray, unit: np.ndarray, own: bool) -> Iterator[tuple]:
        """Compare visitors, or the block's ``own`` vectors, with the block; yield visitors' links."""
        step = max(1, _PAIRS // max(1, len(self.ids)))
        for at in range(0, len(ids), step):
            part, weight = unit[at:at + step], copies[at:at + step]
            close = part.astype(np.float32) @ self.short.T
            visitor, home = np.nonzero(close >= self.least - 1e-5)
            unsure = np.flatnonzero(close[visitor, home] < self.least + 1e-5)
            if len(unsure):
                exact = np.einsum("ij,ij->i", part[visitor[unsure]], self.unit[home[unsure]])
                linked = np.ones(len(visitor), bool)
                linked[unsure] = exact >= self.least
                visitor, home = visitor[linked], home[linked]
            if not len(visitor):
                continue
            count = np.bincount(visitor, self.copies[home], len(part)).astype(np.int64)
            lowest = self._unite(visitor, home, len(part))
            if own:
                self.n[at:at + step] += count - weight  # without the vector itself
            else:
                self.n += np.bincount(home, weight[visitor], len(self.ids)).astype(np.int64)
                hit = np.flatnonzero(count)
                yield ids[at:at + step][hit], count[hit], self.ids[lowest[hit]]

    def _unite(self, visitor: np.ndarray, home: np.ndarray, n: int) -> np.ndarray:
        """Put everything that a visitor links to in one group; return each visitor's group."""
        while True:
            group = self.group[home]
            lowest = np.full(n, len(self.ids))
            np.minimum.at(lowest, visitor, group)
            if (lowest[visitor] == group).all():
                return lowest
            parent = np.arange(len(self.ids))
            np.minimum.at(parent, group, lowest[visitor])
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.group = parent[self.group]

    def result(self) -> tuple:
        hit = np.flatnonzero(self.n)
        return self.ids[hit], self.n[hit], self.ids[self.group[hit]]


def _links(classes: DataFrame, size: int, n: int, least: float, block_rows: int, visitors: int) -> DataFrame:
    """Return ``id, n, other``: how many vectors each one links to, in parts, and one of its group."""
    spark, reach = classes.sparkSession, acos(least)
    packed = "unit binary, id long, copies long"

    @tidy
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(0), size)
            rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)  # squares of tiny or huge numbers stay in range
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            yield pa.record_batch({"unit": pa.array([r.tobytes() for r in rows], pa.binary()), "id": batch.column(1), "copies": batch.column(2)})

    units = classes.select("embedding", "id", "copies").mapInArrow(normalise, packed)
    sample = units.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("unit").toArrow()["unit"].combine_chunks()
    cells = max(2 * spark.sparkContext.defaultParallelism, ceil(n / block_rows))
    pivots, cored = choose_pivots(_rows(sample, size), cells, reach)

    @tidy
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angle = _angles(_rows(batch.column(0), size), pivots)
            inner = (angle <= reach / 2 - _SLACK) & cored
            core = inner.any(axis=1)
            cell = np.where(core, inner.argmax(axis=1), angle.argmin(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(core), pa.array(angle.min(axis=1, initial=pi))],
                                             ["unit", "id", "copies", "cell", "core", "angle"])

    homes = staged(units.mapInArrow(assign, f"{packed}, cell long, core boolean, angle double"), "cells")
    cores = homes.filter("core").groupBy("cell").agg(F.sum("copies").alias("all"), F.min("id").alias("other"))
    # One row for each cell and kind.
    blocks, owner, radius = {}, [], np.zeros(len(pivots))
    for r in homes.groupBy("core", "cell").agg(F.count("*").alias("n"), F.max("angle").alias("angle")).orderBy("core", "cell").collect():
        blocks[r.core, r.cell] = len(owner), ceil(r.n / block_rows)
        owner += [(r.core, r.cell)] * ceil(r.n / block_rows)
        if not r.core:
            radius[r.cell] = r.angle
    of_core, cell_of = np.array([core for core, _ in owner]), np.array([cell for _, cell in owner])
    outer = int((~of_core).sum())  # blocks outside the cores come first
    slices = ceil(n / 2 / visitors)

    @tidy
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, cell, core = (batch[name].to_numpy(zero_copy_only=False) for name in ("id", "cell", "core"))
            angle = _angles(_rows(batch["unit"], size), pivots)
            first, count = np.array([blocks[key] for key in zip(core.tolist(), cell.tolist())]).T
            home = first + ids % count
            # A linked vector of another cell is no nearer to this one's pivot than to its own.
            within = angle <= np.minimum(angle.min(axis=1, keepdims=True) + 2 * reach, radius + reach) + _SLACK
            visits = np.where(of_core, (angle <= 1.5 * reach + _SLACK)[:, cell_of], within[:, cell_of])
            # Of two blocks outside the cores, one visits the other, such that all have as many visitors.
            ahead = (home[:, None] - np.arange(outer)) % max(1, outer)
            turn = (ahead > 0) & ((2 * ahead < outer) | ((2 * ahead == outer) & (home[:, None] > np.arange(outer))))
            visits[:, :outer] &= turn
            visits[core] = False
            row, block = np.nonzero(visits)
            own = np.repeat(np.arange(len(ids)), slices)
            place = np.concatenate([2 * (home[own] * slices + np.tile(np.arange(slices), len(ids))),
                                    2 * (block * slices + ids[row] // 7 % slices) + 1])
            row = np.concatenate([own, row])
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(len(ids) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.ListArray.from_arrays(pa.array(ends), pa.array(place[order]))],
                                             ["unit", "id", "copies", "places"])

    @tidy
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block, now = [], None, None

        def close(place: int) -> Iterator[tuple]:
            """The rows of a block have all come: compare them with each other."""
            ids, copies, unit = map(np.concatenate, zip(*waiting))
            waiting.clear()
            core = bool(of_core[place // 2 // slices])
            found = _Block(ids, copies, unit, least, core)
            if not core and place // 2 % slices == 0:
                yield from found.meet(ids, copies, unit, own=True)
            return found

        def links() -> Iterator[tuple]:
            nonlocal block, now
            for batch in batches:
                places = batch.column(3).to_numpy()
                edges = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
                for a, b in zip(edges, edges[1:]):
                    if a == b:
                        continue
                    if places[a] != now:
                        if waiting:
                            block = yield from close(now)
                        if block and places[a] // 2 != now // 2:
                            yield block.result()
                            block = None
                        now = int(places[a])
                    part = batch.slice(a, b - a)
                    rows = part.column(1).to_numpy(), part.column(2).to_numpy(), _rows(part.column(0), size)
                    if now % 2 == 0:
                        waiting.append(rows)
                    elif block:
                        yield from block.meet(*rows, own=False)
            if waiting:
                block = yield from close(now)
            if block:
                yield block.result()

        for ids, count, other in links():
            yield pa.record_batch({"id": ids, "n": count, "other": other})

    sent = (homes.select("unit", "id", "copies", "cell", "core").mapInArrow(send, f"{packed}, places array<long>")
            .select("unit", "id", "copies", F.explode("places").alias("place"))
            .repartition(max(1, len(owner) * slices), F.expr("place div 2")).sortWithinPartitions("place"))
    inside = homes.filter("core").join(F.broadcast(cores), "cell").selectExpr("id", "all - copies as n", "other")
    return staged(sent.mapInArrow(join, "id long, n long, other long").unionAll(inside), "vector_links")


def similar_vectors(vectors: DataFrame, least: float = 0.9, block_rows: int = BLOCK_ROWS, visitors: int = VISITORS) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Vectors link when their cosine is ``least`` (over 0) or more.  ``n_links`` counts the
    others linked directly, ``component_id`` is the smallest ``vec_id`` reachable by
    links, itself included, and the vector of that id is the one kept.

    A vector that is null, zero or empty, or holds null or non-finite components, links
    with nothing, nor does a row without an id.  Shorter vectors count as filled up with
    zeros.  A repeated row counts as another vector.  Other columns are left
    aside, and an empty table gives an empty one.
    """
    rows = staged(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                  .withColumn("embedding", F.when(F.col("vec_id").isNotNull() & finite("embedding")
                                                  & F.exists("embedding", lambda x: x != 0), F.col("embedding"))), "vectors")
    classes = staged(rows.filter("embedding is not null").groupBy("embedding")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct_vectors")
    size, n = classes.agg(F.max(F.size("embedding")), F.count("*")).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = _links(classes, size, n, least, block_rows, visitors)
    roots = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    known = (classes.join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(roots, "id", "left")
             .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id")))
    found = rows.join(known, "embedding", "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
                        F.coalesce(F.expr("vec_id = component_id"), F.lit(True)).alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near copies and its group."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
