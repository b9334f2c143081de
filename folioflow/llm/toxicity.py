"""Score texts for toxicity after undoing leetspeak, spacing and repetition.

Disguised words are restored by a noisy channel: each suspicious piece ("1d10t",
"i d i o t", "idioooot") becomes a lattice of the letters that may have been
meant, with a possible word's edge between spaced-out letters, and Viterbi
decoding picks the likeliest path under a model of four characters in a row,
counted over all documents.  Other words have a single path and stay.

The score is a logistic regression on marker words and word beginnings, chosen
from labelled documents.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.memory import tidy

#: Labelled documents of each class that the scorer is fitted on, at most.
TRAINING_ROWS = 6000
#: Words and word beginnings that the scorer weighs, at most: the strongest signs of toxic texts.
MARKERS = 3000
THRESHOLD = 0.7
#: Letters that a character may stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_SYMBOLS = 28  # a to z, a word's edge, any letter outside ASCII
_EDGE, _FOREIGN = 26, 27
_SYMBOL = np.array([b - 97 if 97 <= b <= 122 else b - 65 if 65 <= b <= 90 else _FOREIGN if b >= 128 else _EDGE
                    for b in range(256)])
_WORDS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_LETTER, _CODE, _GAP = 1, 2, 4
_KIND = np.array([_LETTER if 97 <= b <= 122 else _CODE if chr(b) in LEET else _GAP if chr(b) in " \t\r\n._-*" else 0
                  for b in range(256)], np.uint8)
_SUBSTITUTED, _DROPPED, _KEPT = -1.5, -0.5, -8.0
_ENDINGS = "!|+"  # often follow a word as themselves
_CACHED_LETTERS = 64
_WIDEST_GAP = 3
_FLUENT = -3.0  # words of the language are above, random letters below


def _grams(text: str) -> Iterator[np.ndarray]:
    """Codes of every four characters in a row; neighbouring edges count as one."""
    raw = np.frombuffer(f" {text} ".encode(), np.uint8)
    last = np.full(3, _EDGE)
    for at in range(0, len(raw), 1 << 18):
        s = np.concatenate([last, _SYMBOL[raw[at:at + (1 << 18)]]])
        again = (s[1:] == _EDGE) & (s[:-1] == _EDGE)
        again[:2] = False
        s = s[np.concatenate([[True], ~again])]
        yield ((s[:-3] * _SYMBOLS + s[1:-2]) * _SYMBOLS + s[2:-1]) * _SYMBOLS + s[3:]
        last = s[-3:]


def character_model(documents: DataFrame) -> np.ndarray:
    """Log-probability of each character after three others, counted over every text."""
    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS ** 4, np.int64)
        for batch in batches:
            for text in batch.column(0):
                if text.as_py():
                    for grams in _grams(text.as_py()):
                        np.add.at(total, grams, 1)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"gram": pa.array(seen), "n": pa.array(total[seen])})

    counts = np.zeros(_SYMBOLS ** 4)
    found = documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts[found["gram"].to_numpy()] = found["n"].to_numpy()
    shorter = [counts.reshape(-1, _SYMBOLS)]
    while len(shorter[-1]) > 1:
        shorter.append(shorter[-1].reshape(_SYMBOLS, -1, _SYMBOLS).sum(axis=0))
    chance = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for own in reversed(shorter):  # rare contexts lean on shorter ones
        chance = np.tile(chance, (len(own) // len(chance), 1))
        chance = (own + 2 * chance) / (own.sum(axis=1, keepdims=True) + 2)
    return np.log(chance).astype(np.float32).ravel()


def decode(piece: str, model: Sequence[float], spaced: bool = False) -> str:
    """The likeliest words behind a disguised piece of lower-case text.

    ``spaced`` letters had gaps between them, any of which may be a word's edge.
    """
    # A state is the code of the last three characters; a path links each letter to those before it.
    best: dict = {(_EDGE * _SYMBOLS + _EDGE) * _SYMBOLS + _EDGE: (0.0, None)}
    stretched = {char for char in set(piece) if char * 3 in piece}
    ending = len(piece.rstrip(_ENDINGS))

    def add(states: dict, state: int, score: float, symbol: int, path: tuple) -> None:
        if symbol != _EDGE or state % _SYMBOLS != _EDGE:
            state = state * _SYMBOLS + symbol
            score += model[state]
            state %= _SYMBOLS ** 3
        if state not in states or states[state][0] < score:
            states[state] = (score, path)

    for at, char in enumerate(piece):
        if spaced and at:
            for state, (score, path) in list(best.items()):
                if state % _SYMBOLS != _EDGE:
                    add(best, state, score, _EDGE, (" ", path))
        if char in LEET:
            choices = [(ord(c) - 97, c, _SUBSTITUTED) for c in LEET[char]] + [(_EDGE, " ", 0.0 if at >= ending else _KEPT)]
        elif "a" <= char <= "z":
            choices = [(ord(char) - 97, char, 0.0)]
        else:
            choices = [(_EDGE, " ", 0.0)]
        repeated = at > 0 and piece[at - 1] == char and char in stretched
        after: dict = {}
        for state, (score, path) in best.items():
            for symbol, letter, cost in choices:
                add(after, state, score + cost, symbol, (letter, path))
            if repeated and (state not in after or after[state][0] < score + _DROPPED):
                after[state] = (score + _DROPPED, path)
        best = after
    ends: dict = {}
    for state, (score, path) in best.items():
        add(ends, state, score, _EDGE, path)
    path = max(ends.values(), key=lambda end: end[0])[1]
    letters = []
    while path:
        letter, path = path
        letters.append(letter)
    return "".join(reversed(letters))


def fluency(word: str, model: Sequence[float]) -> float:
    """Mean log-probability of a word's letters and its end."""
    state, total = (_EDGE * _SYMBOLS + _EDGE) * _SYMBOLS + _EDGE, 0.0
    for symbol in [*(ord(c) - 97 for c in word), _EDGE]:
        state = state * _SYMBOLS + symbol
        total += model[state]
        state %= _SYMBOLS ** 3
    return total / (len(word) + 1)


def _disguised(kind: np.ndarray, low: np.ndarray) -> list[tuple[int, int, bytes | None]]:
    """Where pieces with more than one reading start and end, with the letters of spaced-out ones."""
    body = np.concatenate([[False], kind & (_LETTER | _CODE) > 0, [False]])
    starts, ends = np.flatnonzero(np.diff(body.astype(np.int8))).reshape(-1, 2).T
    if not len(starts):
        return []
    letter, code = kind == _LETTER, kind == _CODE
    seeds = np.zeros(len(kind), bool)
    seeds[:-1] = (letter[:-1] & code[1:]) | (code[:-1] & letter[1:])
    seeds[:-2] |= letter[:-2] & (low[:-2] == low[1:-1]) & (low[1:-1] == low[2:])
    # Letters that stand alone, with little but gaps between them.
    single = ends - starts == 1
    others = np.concatenate([[0], np.cumsum((kind == 0))])
    near = single[:-1] & single[1:] & (starts[1:] - ends[:-1] <= _WIDEST_GAP) & (others[starts[1:]] == others[ends[:-1]])
    edge = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]]).astype(np.int8))).reshape(-1, 2)
    found = []
    for a, b in edge.tolist():
        if b - a >= 2 and letter[starts[a:b + 1]].any():
            found.append((int(starts[a]), int(ends[b]), low[starts[a:b + 1]].tobytes()))
    for i in np.unique(np.searchsorted(starts, np.flatnonzero(seeds), "right") - 1).tolist():
        if not single[i]:
            found.append((int(starts[i]), int(ends[i]), None))
    return sorted(found, key=lambda piece: piece[0])


class Restorer:
    """Restores disguised words; short pieces that repeat are decoded once."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = array("f", model.tobytes())
        self.cached = lru_cache(50_000)(lambda piece, spaced: decode(piece, self.model, spaced))

    def decode(self, piece: str, spaced: bool) -> str:
        return self.cached(piece, spaced) if len(piece) <= _CACHED_LETTERS else decode(piece, self.model, spaced)

    def __call__(self, text: str | None) -> str:
        """The text's words in lower case, each UTF-8 byte as one character."""
        low = (text or "").encode().lower()
        if not low:
            return " "
        codes = np.frombuffer(low, np.uint8)
        parts, last = [], 0
        for start, end, letters in _disguised(_KIND[codes], codes):
            restored = self.decode((letters or low[start:end]).decode(), letters is not None)
            if letters and len(letters) == 3 and (" " in restored or fluency(restored, self.model) < _FLUENT):
                continue  # a short list, not a word
            parts += [low[last:start], restored.encode()]
            last = end
        return f" {' '.join(b''.join([*parts, low[last:]]).translate(_WORDS).decode('latin-1').split(' '))} "


def _features(text: str) -> set[str]:
    """Whole words and word beginnings, marked by the spaces around them."""
    words = {w for w in text.split(" ") if len(w) > 2}
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in (4, 5, 6) if len(w) > k}


def _count_features(training: DataFrame, model) -> DataFrame:
    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                counts: tuple[Counter, Counter] = (Counter(), Counter())
                for text, toxic in zip(batch.column(0)[at:at + 200], batch.column(1)[at:at + 200]):
                    counts[toxic.as_py()].update(_features(restore(text.as_py())))
                for toxic, own in enumerate(counts):
                    yield pa.record_batch({"feature": pa.array(own.keys(), pa.string()),
                                           "toxic": pa.array([toxic] * len(own), pa.int32()),
                                           "n": pa.array(own.values(), pa.int64())})

    return (training.mapInArrow(count, "feature string, toxic int, n long").groupBy("feature")
            .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean")))


def _automaton(markers: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for i, marker in enumerate(markers):
        automaton.add_word(marker, i)
    if markers:
        automaton.make_automaton()
    return automaton


def _found(automaton: ahocorasick.Automaton, text: str) -> list[int]:
    return sorted({i for _, i in automaton.iter(text)}) if len(automaton) else []


def _fit(rows: list[tuple[int, list[int]]], markers: int) -> np.ndarray:
    """Logistic regression with classes of equal weight; the last weight is the intercept."""
    x = np.zeros((len(rows), markers + 1), np.float32)
    x[:, -1] = 1
    for i, (_, own) in enumerate(rows):
        x[i, own] = 1
    y = np.array([toxic for toxic, _ in rows], np.float32)
    balance = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, len(y) - y.sum())).astype(np.float32)
    weights, speed = np.zeros(markers + 1, np.float32), np.zeros(markers + 1, np.float32)
    step = 4 / max(1.0, float((x.sum(axis=1) * balance).sum()))
    for _ in range(600):
        error = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y) * balance
        gradient = error @ x + 1e-4 * weights
        speed = 0.9 * speed - step * gradient
        weights += speed
    return weights


def toxicity_scores(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                    markers: int = MARKERS) -> DataFrame:
    """Return ``doc_id, score`` for every document, from 0 (clean) to 1 (toxic).

    ``labels(doc_id, toxic)`` names documents to learn from; at most
    ``training_rows`` of each class are used, and the ``markers`` strongest signs.  Rows with a null label are left
    aside, and without labels every score is 0.5.  Null and empty texts are scored
    as texts without words.  Only ``doc_id`` and ``text`` are read.
    """
    context = documents.sparkSession.sparkContext
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = context.broadcast(character_model(documents))
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    by_class = [labels.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows) for k in (0, 1)]
    training = documents.join(F.broadcast(by_class[0].unionAll(by_class[1])), "doc_id").select("text", "toxic")
    n_toxic, n_clean = training.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    rate = (F.col("toxic") / max(1, n_toxic), F.col("clean") / max(1, n_clean))
    strength = F.col("toxic") * F.log((rate[0] + 1e-9) / (rate[0] + rate[1] + 0.5 / max(1, n_clean)) * 2)
    chosen = (_count_features(training, model).filter((F.col("toxic") > 2) & (rate[0] > 4 * rate[1]))
              .orderBy(strength.desc(), "feature").limit(markers))
    features = [r.feature for r in chosen.collect()]
    finder = context.broadcast(_automaton(features))

    @tidy
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(model.value)
        for batch in batches:
            found = [_found(finder.value, restore(x.as_py())) for x in batch.column(1)]
            yield pa.record_batch({"key": batch.column(0), "markers": pa.array(found, pa.list_(pa.int32()))})

    rows = training.select("toxic", "text").mapInArrow(find, "key int, markers array<int>").collect()
    weights = _fit([(r.key, r.markers) for r in rows], len(features)).tolist() if rows else [0.0]
    total = F.aggregate("markers", F.lit(float(weights[-1])), lambda sum_, i: sum_ + F.get(F.lit(weights), i).cast("double"))
    return (documents.mapInArrow(find, "key long, markers array<int>")
            .select(F.col("key").alias("doc_id"), (1 / (1 + F.exp(-total))).alias("score")))


def held_out() -> F.Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document; a third of the labels stays unseen for evaluation."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out())
    scores = toxicity_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
