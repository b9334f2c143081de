"""A text-quality classifier that needs no hand-made labels.

Simple heuristics each vote on every document: good, bad or no opinion.
Expectation-maximisation estimates from their agreements how far each can be
trusted, and so how likely each document is good.  Those weak labels train a
logistic regression on hashed character sequences, which then scores every
document, also where the heuristics say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.memory import tidy
from folioflow.llm.words import Run, runs

#: Documents that the scorer is fitted on, at most; they are taken by a hash of their ids.
TRAINING_ROWS = 4000
KEEP = 0.5
BUCKETS = 4096
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#$%&*|<>{}[]\\^~=_+@!")] = True
_UPPER, _LOWER = (np.isin(np.arange(256), list(b)) for b in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
_STOP = np.isin(np.arange(256), list(b".,;:?"))
#: Each heuristic's measure is good up to the first bound and bad from the second.
HEURISTICS = {"symbols": (0.03, 0.08), "capitals": (0.2, 0.5), "repeated_words": (0.05, 0.2),
              "unpunctuated": (0.97, 0.999), "long_words": (0.1, 0.4), "loose_signs": (0.02, 0.1)}


def _measures(run: Run) -> np.ndarray:
    """Each heuristic's measure for each text of a run; NaN where a text is too short to tell."""
    def within(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(total[run.offsets]).astype(float)

    words = np.bincount(run.doc, minlength=run.n).astype(float)
    share = lambda flags: np.bincount(run.doc, weights=flags, minlength=run.n) / words
    again = np.concatenate([[False], (run.hashes[1:] == run.hashes[:-1]) & (run.doc[1:] == run.doc[:-1])])[:len(run.doc)]
    size = run.ends - run.starts
    upper, lower = within(_UPPER[run.data]), within(_LOWER[run.data])
    with np.errstate(all="ignore"):
        found = np.stack([
            within(_SYMBOLS[run.data]) / np.bincount(run.doc, weights=size, minlength=run.n),
            upper / (upper + lower),
            share(again),
            np.where(words >= 20, 1 - share(_STOP[run.data[run.ends - 1]]), np.nan),
            share(size > 24),
            share((size == 1) & _SYMBOLS[run.data[run.starts]]),
        ], axis=1)
    found[words < 3] = np.nan
    return found


def _votes(measures: np.ndarray) -> np.ndarray:
    """0 for bad, 1 for good, 2 for no opinion."""
    good, bad = np.array(list(HEURISTICS.values())).T
    return np.where(measures <= good, 1, np.where(measures >= bad, 0, 2))


def _buckets(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its hashed features and their weight: four-character sequences and repeated words."""
    n = max(0, len(run.data) - 3)
    grams = np.zeros(n, np.uint32)
    shape = np.where(_UPPER, 65, np.where(_LOWER, np.arange(256), np.where(np.isin(np.arange(256), list(b"0123456789")), 48,
                     np.arange(256)))).astype(np.uint32)[run.data]
    for k in range(4):
        grams = grams * np.uint32(251) + shape[k:k + n]
    doc = np.repeat(np.arange(run.n), np.diff(run.offsets))
    inside = doc[:n] == doc[3:]
    again = (run.hashes[1:] == run.hashes[:-1]) & (run.doc[1:] == run.doc[:-1])
    features = (grams[inside] * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    return np.concatenate([doc[:n][inside], run.doc[1:][again]]), np.concatenate([features, np.full(again.sum(), BUCKETS)])


def _per_text(run: Run, weights: np.ndarray) -> np.ndarray:
    """The mean weight of a text's features, with repeated words per word."""
    doc, feature = _buckets(run)
    gram = feature < BUCKETS
    total = np.bincount(doc[gram], weights=weights[feature[gram]], minlength=run.n)
    again = np.bincount(doc[~gram], minlength=run.n) * weights[BUCKETS]
    return (total / np.maximum(1, np.bincount(doc[gram], minlength=run.n))
            + again / np.maximum(1, np.bincount(run.doc, minlength=run.n)) + weights[-1])


def estimate_trust(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that a document is good for each pattern of votes, by expectation-maximisation.

    ``votes`` has a row for each pattern, ``counts`` the documents that show it.
    """
    one = np.stack([votes == k for k in range(3)], axis=2).astype(float)
    good = (1 + (votes == 1).sum(axis=1)) / (2 + (votes < 2).sum(axis=1))
    # One clear warning counts for more than several signs of nothing wrong.
    good = np.where((votes == 0).any(axis=1), 0.3 * good, good)
    for _ in range(rounds):
        score = np.zeros((2, len(votes)))
        for k, own in enumerate((1 - good, good)):
            weight = own * counts
            rates = np.einsum("p,pjv->jv", weight, one) + 0.5
            rates /= rates.sum(axis=1, keepdims=True)
            score[k] = np.log(weight.sum() + 1) + np.einsum("pjv,jv->p", one, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(score[0] - score[1], -30, 30)))
    return good


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the intercept."""
    scale = np.maximum(np.sqrt((x ** 2).mean(axis=0)), 1e-4)
    x = np.concatenate([x / scale, np.ones((len(x), 1), np.float32)], axis=1)
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    balance = np.where(y > 0.5, 0.5 / max(1, (y > 0.5).sum()), 0.5 / max(1, (y <= 0.5).sum())).astype(np.float32)
    step = 2 / float(((x ** 2).sum(axis=1) * balance).sum())
    for _ in range(400):
        error = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y) * balance
        speed = 0.9 * speed - step * (error @ x + 1e-5 * weights)
        weights += speed
    return np.concatenate([weights[:-1] / scale, weights[-1:]])


def quality_scores(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Return ``doc_id, weak_label, score`` for every document, both from 0 (bad) to 1 (good).

    ``weak_label`` is what the heuristics' votes say, ``score`` what the trained
    classifier says.  Null, empty and very short texts get no votes and a score like
    any other.  Only ``doc_id`` and ``text`` are read.
    """
    context = documents.sparkSession.sparkContext
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    base = 3 ** np.arange(len(HEURISTICS))

    @tidy
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(0)):
                patterns, n = np.unique(_votes(_measures(run)) @ base, return_counts=True)
                yield pa.record_batch({"pattern": pa.array(patterns), "n": pa.array(n)})

    found = (documents.select("text").mapInArrow(vote, "pattern long, n long")
             .groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect())
    patterns = np.array([r.pattern for r in found], np.int64)
    good = np.full(3 ** len(HEURISTICS), 0.5)
    if found:
        good[patterns] = estimate_trust(patterns[:, None] // base % 3, np.array([r.n for r in found], float))

    @tidy
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(0)):
                doc, feature = _buckets(run)
                x = np.bincount(doc * (BUCKETS + 1) + feature, minlength=run.n * (BUCKETS + 1)).reshape(run.n, -1).astype(np.float32)
                x[:, :-1] /= np.maximum(1, x[:, :-1].sum(axis=1, keepdims=True))
                x[:, -1] /= np.maximum(1, np.bincount(run.doc, minlength=run.n))
                yield pa.record_batch({"y": pa.array(good[_votes(_measures(run)) @ base]),
                                       "x": pa.array([row.tobytes() for row in x], pa.binary())})

    sample = documents.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(training_rows)
    rows = documents.join(F.broadcast(sample), "doc_id").select("text").mapInArrow(features, "y double, x binary").collect()
    weights = np.zeros(BUCKETS + 2)
    if rows:
        weights = _fit(np.stack([np.frombuffer(r.x, np.float32) for r in rows]), np.array([r.y for r in rows], np.float32))
    shared = context.broadcast((good, weights.astype(np.float64)))

    @tidy
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                good, weights = shared.value
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(run.first, run.n), "weak_label": pa.array(good[_votes(_measures(run)) @ base]),
                    "score": pa.array(1 / (1 + np.exp(-np.clip(_per_text(run, weights), -30, 30))))})

    return documents.mapInArrow(score, "doc_id long, weak_label double, score double")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether to keep it."""
    scores = quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return scores.withColumn("keep", F.col("score") >= KEEP)
