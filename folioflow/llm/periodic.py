"""Find stretches of text that repeat with a period, and shorten them to one period.

A run is a stretch of consecutive words that equals itself shifted by its period
and that no neighbouring word extends.  The words of some whole texts are searched
at once:

1. Periods under ``DIRECT`` words are found by comparing the text with itself
   shifted by each of them.
2. Longer periods are found at doubling scales.  At a scale of ``s`` words, the
   window minima (minimizers) of hashed ``s``-word phrases are the same in every
   period of a run of period ``2s`` to ``4s``, so two equal minima lie one period
   apart.  Every such pair is extended to both sides as far as the words agree.
3. Phrases inside a run of a much shorter period would tie as minima all along it.
   Only the first and the last of them count, which bounds the pairs; where two
   runs of one period meet out of step, the longer periods across the seam follow
   from their edges.

Phrases are compared by ranks, which are equal exactly for equal words, so that no
hash collision makes or hides a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.memory import tidy
from folioflow.llm.words import mix

SHORTEST = 12
DIRECT = 32
PIECE_WORDS = 50_000
_NONE = np.uint64(2 ** 64 - 1)
_RESULT = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all phrases of 1, 2, 4, ... words by where they start; phrases that stand once have ranks from n on."""
    n = len(words)
    alone = np.arange(n, 2 * n)
    found, keys, at, width = [], words, np.arange(n), 1
    while len(at):
        _, rank, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = count[rank] > 1
        own = alone.copy()
        own[at[again]] = rank[again]
        found.append(own)
        both = np.flatnonzero((own[:max(0, n - width)] < n) & (own[width:] < n))
        keys, at, width = own[both] * n + own[both + width], both, 2 * width
    return found


def _extend(ranks: list[np.ndarray], at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and end of the longest stretch of each period that holds the words from ``at`` to ``at + lag``."""
    n = len(ranks[0])
    start, end = at.copy(), at + lag
    for k in range(len(ranks) - 1, -1, -1):
        rank, width = ranks[k], 1 << k
        fits = end < n
        same = fits & (rank[np.where(fits, end - lag, 0)] == rank[np.where(fits, end, 0)])
        end = np.where(same, end + width, end)
        before = start - width
        fits = before >= 0
        same = fits & (rank[np.where(fits, before, 0)] == rank[np.where(fits, before + lag, 0)])
        start = np.where(same, before, start)
    return start, end


def _sliding(least, values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:  # a power of two
        values = least(values[:-span], values[span:])
        span *= 2
    return values


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions whose value is the least of some window that holds them; ties all count."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    edge = np.zeros(width - 1, np.uint64)
    highest = _sliding(np.maximum, np.concatenate([edge, _sliding(np.minimum, values, width), edge]), width)
    return np.flatnonzero((highest == values) & (values != _NONE))


def _pairs(rank: np.ndarray, at: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of equal phrases that lie 2 to 4 scales apart, with their distance."""
    at = np.unique(at)
    order = np.argsort(rank[at], kind="stable")
    at, own = at[order], rank[at[order]]
    left, lags, step = [], [], 1
    while step < len(at):
        lag = at[step:] - at[:-step]
        near = (own[step:] == own[:-step]) & (lag < 4 * scale)
        if not near.any():
            break
        far = np.flatnonzero(near & (lag >= 2 * scale))
        left.append(at[far])
        lags.append(lag[far])
        step += 1
    return (np.concatenate(left), np.concatenate(lags)) if left else (at[:0], at[:0])


def _seams(ranks: list[np.ndarray], runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Possible longer periods across the place where two runs of the same period meet out of step."""
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    meet = np.flatnonzero((runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1]))
    left, lags = [], []
    for (start, _, period), (other, end, _) in zip(runs[meet].tolist(), runs[meet + 1].tolist()):
        at = np.arange(start, start + period)
        _, until = _extend(ranks, at, other - at)
        for first in at[until - other >= period].tolist():  # the same words as at the other run's start
            lag = np.arange(other - first, 0, -period)
            lag = np.concatenate([lag, np.arange(other - first + period, end - start, period)])
            lag = lag[lag >= DIRECT]
            left.append(np.maximum(start, other - lag))
            lags.append(lag)
    return (np.concatenate(left), np.concatenate(lags)) if left else (meet[:0], meet[:0])


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs among numbered words, as rows of start, end and smallest period.

    A run spans two periods at least, and ``shortest`` words (12 or fewer).
    """
    n = len(words)
    ranks = _ranks(words)
    found = [np.zeros((0, 3), np.int64)]
    for lag in range(1, min(DIRECT, n)):
        least = max(lag, shortest - lag)
        same = np.flatnonzero(words[lag:] == words[:-lag])
        if len(same) >= least:
            cut = np.flatnonzero(np.diff(same) > 1) + 1
            start, last = same[np.concatenate([[0], cut])], same[np.concatenate([cut - 1, [-1]])]
            long = last - start + 1 >= least
            found.append(np.stack([start[long], last[long] + 1 + lag, np.full(int(long.sum()), lag)], axis=1))
    runs = _smallest(np.concatenate(found))
    done = 0
    for k in range(4, len(ranks)):
        scale, rank = 1 << k, ranks[k]
        if not (rank < n).any():
            break
        inner = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
        covered = np.zeros(n + 1, np.int64)
        np.add.at(covered, inner[:, 0], 1)
        np.add.at(covered, inner[:, 1] - scale + 1, -1)
        open_ = (np.cumsum(covered[:-1]) == 0) & (rank < n)
        values = np.where(open_, mix(rank.astype(np.uint64)), _NONE)
        seeds = [_pairs(rank, np.concatenate([_minima(values, scale), inner[:, 0], inner[:, 1] - scale]), scale),
                 _seams(ranks, runs[(runs[:, 2] > done) & (runs[:, 2] <= scale // 3)])]
        done = scale // 3
        at, lag = (np.concatenate(x) for x in zip(*seeds))
        start, end = _extend(ranks, at, lag)
        long = end - start >= np.maximum(2 * lag, shortest)
        runs = _smallest(np.concatenate([runs, np.stack([start, end, lag], axis=1)[long]]))
    return runs


def _smallest(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, in order."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _pieces(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, some whole texts at a time."""
    piece, size = [], 0
    for text in texts:
        piece.append((text.as_py() or "").encode().split())
        size += len(piece[-1])
        if size >= PIECE_WORDS:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def _shorten(texts: list[list[bytes]], shortest: int) -> pa.RecordBatch:
    """Runs of each text, and its words without the repeated periods."""
    sizes = np.array([len(words) for words in texts])
    firsts = np.cumsum(sizes) - sizes
    n = int(sizes.sum())
    flat = [word for words in texts for word in words]
    codes = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    runs = find_runs(text * max(1, n) + codes, shortest)  # words of different texts differ
    gone = np.zeros(n + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 1], -1)
    kept = np.cumsum(gone[:-1]) == 0
    order = np.lexsort((runs[:, 2], runs[:, 0]))
    start, end, period = runs[order].T
    own = text[start] if len(start) else start
    ends = np.searchsorted(own, np.arange(len(texts) + 1)).astype(np.int32)
    columns = [pa.array(start - firsts[own]), pa.array(end - start), pa.array(period)]
    changed = set(own.tolist())
    left = [b" ".join([words[j] for j in np.flatnonzero(kept[firsts[i]:firsts[i] + len(words)])] if i in changed else words)
            for i, words in enumerate(texts)]
    return pa.record_batch({
        "n_words": pa.array(sizes, pa.int64()),
        "runs": pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
        "text": pa.array(left, pa.binary()).cast(pa.string())})


def shorten_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Return ``doc_id, n_words, runs, text`` for every document.

    ``runs`` lists each run's first word, length and smallest period, by start and
    period.  ``text`` has the words left, joined by single spaces, when every run
    keeps its first period alone.  Runs have ``shortest`` words or more (12 or
    fewer) and two full periods.  A null or empty text has no words and no runs.
    Repeated rows give repeated results, whatever their ``doc_id``; other columns
    are left aside, and an empty table gives an empty one.  Texts are searched
    whole, and no rows are shuffled.
    """
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in _pieces(batch.column(1)):
                out = _shorten(piece, shortest)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(piece)), *out.columns],
                                                 ["doc_id", *out.schema.names])
                at += len(piece)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _RESULT)


def run_summary(shortened: DataFrame) -> DataFrame:
    """Count each document's runs, describe the longest, and add digests of all runs and of the text left.

    Of runs of equal length the first counts, then the one of the smaller period.
    A document without runs has nulls for the longest.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return (shortened.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
