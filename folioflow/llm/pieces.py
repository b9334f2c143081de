"""Encode texts into SentencePiece ids with sampled segmentations, and decode ids.

The lattice of a text holds every way to put it together from pieces of the
vocabulary; characters without a piece are spelled in bytes.  All paths decode to
the same text.  A path's probability follows from the frequency ranks of its
pieces, flattened by ``smoothing``.

Distinct paths are drawn by Gumbel top-k sampling without replacement.  An A*
search keeps a queue of subtrees, each with the perturbed score of its best path,
and always opens the best one; numpy handles the words of a few hundred texts at a time.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import exp, expm1, inf, log

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.memory import tidy
from folioflow.llm.words import mix

SPACE = "▁"
_TEXTS = 64  # handled at once
_CACHED_NODES = 1_000_000
_CACHED_LETTERS = 24  # longer words are rarely met again
_BREAK = "\U0010ffff"  # between words; no piece holds it
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RESULT = "doc_id long, samples array<struct<ids:array<int>,log_prob:double,log_inclusion:double>>, decodes boolean"


class _Finder:
    """Finds every piece in an array of letters.

    The pieces' beginnings are the states of a trie.  All states share one table: the step from a state
    by a letter lies at the state's offset plus the letter's number, and names the state that owns it.
    """

    def __init__(self, pieces: dict[str, int]) -> None:
        states = {"": 0}
        for p in pieces:
            for n in range(1, len(p) + 1):
                states.setdefault(p[:n], len(states))
        self.piece = np.full(len(states), -1)
        self.piece[[states[p] for p in pieces]] = list(pieces.values())
        self.number = np.zeros(0x110000, np.int32)  # of each letter; 0 for those that no piece holds
        letters = sorted({c for p in pieces for c in p})
        self.number[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        steps: dict[int, list[tuple[int, int]]] = {}
        for p, state in states.items():
            if p:
                steps.setdefault(states[p[:-1]], []).append((int(self.number[ord(p[-1])]), state))
        room = 1 << (4 * len(states) + len(letters)).bit_length()
        self.owner, self.to = (np.full(room + len(letters) + 1, x, np.int32) for x in (-1, 0))
        self.offset, tried = np.zeros(len(states), np.int32), 0
        for state, own in sorted(steps.items(), key=lambda x: -len(x[1])):
            while any(self.owner[tried + c] >= 0 for c, _ in own):
                tried = (tried + 0x9E3779B1) % room  # odd, so that every offset has its turn
            self.offset[state] = tried
            for c, after in own:
                self.owner[tried + c], self.to[tried + c] = state, after

    def __call__(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each piece starts and ends, and its id; the last letter is in no piece.  Those with one start come by length."""
        numbers, found = self.number[letters], []
        start = np.flatnonzero(numbers)
        state, length = np.zeros(len(start), np.int32), 0
        while len(start):
            step = self.offset[state] + numbers[start + length]
            on = np.flatnonzero(self.owner[step] == state)
            start, state, length = start[on], self.to[step[on]], length + 1
            piece = self.piece[state]
            whole = np.flatnonzero(piece >= 0)
            found.append((start[whole], start[whole] + length, piece[whole]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


class _Nodes(dict):
    """The node of every known word; other words that are looked up get -1, -2, ... and are kept in ``new``."""

    def __missing__(self, word: str) -> int:
        return self.new.setdefault(word, -1 - len(self.new))


class Lattice:
    """All segmentations of words into vocabulary pieces.

    A node is the rest of a word.  Its edges are the pieces it may begin with, each
    with its share of the summed weight of all segmentations of that rest, so that a
    walk from a word's node draws from exactly all of its segmentations.  The edges of a node
    lie together, with running sums of their shares.
    """

    def __init__(self, tokenizer: sentencepiece.SentencePieceProcessor, smoothing: float) -> None:
        self.tokenizer = tokenizer
        n = tokenizer.get_piece_size()
        names = tokenizer.id_to_piece(list(range(n)))
        self.plain = {p: i for i, p in enumerate(names)
                      if not (tokenizer.is_byte(i) or tokenizer.is_control(i) or tokenizer.is_unknown(i))}
        self.log_weight = np.array([-smoothing * log(10 + min(n, -tokenizer.get_score(i))) for i in range(n)])
        self.log_rare = -smoothing * log(10 + n)
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(names) if tokenizer.is_byte(i)}
        self.rare = np.ones(0x110000, bool)  # letters without a piece of their own
        self.rare[[ord(p) for p in (*self.plain, _BREAK) if len(p) == 1]] = False
        self.finder = _Finder(self.plain)
        # Pieces hold spaces only in front, and no line breaks, so words are independent.
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.plain):
            self.words = re.compile("(?s).+")
        self.first, self.count = (np.zeros(1, np.int32) for _ in range(2))
        self.log_share, self.sum = (np.zeros(1) for _ in range(2))
        self.piece, self.next, self.guide = (np.zeros(1, np.int32) for _ in range(3))
        self.clear()

    def clear(self) -> None:
        self.known = _Nodes()
        self.nodes, self.edges = 1, 0  # in use; node 0 is a word's end

    def _spelled(self, letter: int) -> list[int]:
        ids = [self.bytes.get(b, self.tokenizer.unk_id()) for b in chr(letter).encode()]
        return ids if self.bytes else ids[:1]

    def _store(self, names: tuple, at: int, values: tuple) -> None:
        for name, value in zip(names, values):
            held = getattr(self, name)
            if at + len(value) > len(held):
                held = np.concatenate([held, np.zeros(at + len(value), held.dtype)])
                setattr(self, name, held)
            held[at:at + len(value)] = value

    def _build(self, words: list[str]) -> list[int]:
        """Add the lattices of some words; return their nodes."""
        joined = _BREAK.join(words) + _BREAK
        letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        n, ends = len(letters), np.flatnonzero(letters == ord(_BREAK))
        start, to, piece = self.finder(letters)
        weight = self.log_weight[piece]
        alone = np.flatnonzero(self.rare[letters])  # spelled in bytes
        spelled = {c: self._spelled(c) for c in np.unique(letters[alone]).tolist()}
        start, to = np.concatenate([start, alone]), np.concatenate([to, alone + 1])
        piece = np.concatenate([piece, [-c - 1 for c in letters[alone].tolist()]]).astype(np.int64)
        weight = np.concatenate([weight, [len(spelled[c]) * self.log_rare for c in letters[alone].tolist()]])

        # From the words' ends to their beginnings: the summed weight of all segmentations of each rest.
        # Each rest's edges lie together; they are put in their places one length of piece after the other.
        count = np.bincount(start, minlength=n)
        owner = np.flatnonzero(count)
        left = np.repeat(ends, np.diff(ends, prepend=-1))[owner] - owner
        by_left = np.argsort(left.astype(np.min_scalar_type(left.max())), kind="stable")
        owner, left = owner[by_left], left[by_left]
        size = count[owner]
        group = np.cumsum(size) - size
        free, order = np.zeros(n, np.int64), np.empty(len(start), np.int64)
        free[owner] = group
        runs = [0, *(np.flatnonzero(start[1:] <= start[:-1]) + 1).tolist(), len(start)]
        for a, b in zip(runs, runs[1:]):
            at = free[start[a:b]]
            order[at] = np.arange(a, b)
            free[start[a:b]] = at + 1
        start, to, piece, weight = (x[order] for x in (start, to, piece, weight))
        levels = np.flatnonzero(np.concatenate([[True], np.diff(left) > 0, [True]])).tolist()
        cut, mass = [*group.tolist(), len(start)], np.zeros(n)
        for a, b in zip(levels, levels[1:]):
            edges = slice(cut[a], cut[b])
            weight[edges] += mass[to[edges]]
            mass[owner[a:b]] = np.logaddexp.reduceat(weight[edges], group[a:b] - cut[a])
        log_share = np.minimum(weight - mass[start], 0)
        total = np.cumsum(np.exp(log_share))
        sums = total - np.repeat(np.concatenate([[0.0], total])[group], size)
        sums[group + size - 1] = 1.0
        of = np.repeat(np.arange(len(group)), size)
        slot = (np.arange(len(start)) - group[of]) / size[of]
        guide = np.maximum(np.searchsorted(of + sums, of + slot - 1e-7), group[of])

        node = np.zeros(n, np.int64)
        node[owner] = self.nodes + np.arange(len(group))
        next_, first = node[to], self.edges + group
        more: list[tuple[int, int]] = []  # further bytes of a letter: a node with one edge each
        for edge in np.flatnonzero(piece < 0).tolist():
            ids = spelled[-int(piece[edge]) - 1]
            piece[edge] = ids[0]
            if len(ids) > 1:
                after = int(next_[edge])
                next_[edge] = self.nodes + len(group) + len(more)
                more += [(i, self.nodes + len(group) + len(more) + k + 1) for k, i in enumerate(ids[1:])]
                more[-1] = (more[-1][0], after)
        at = self.edges + len(start) + np.arange(len(more))
        ids, following = np.array(more, np.int64).reshape(-1, 2).T
        join = lambda *parts: np.concatenate(parts)
        self._store(("log_share", "sum", "piece", "next", "guide"), self.edges, (
            join(log_share, np.zeros(len(more))), join(sums, np.ones(len(more))), join(piece, ids), join(next_, following),
            join(self.edges + guide, at)))
        self._store(("first", "count"), self.nodes, (join(first, at), join(size, np.ones(len(more), np.int64))))
        self.nodes += len(group) + len(more)
        self.edges += len(start) + len(more)
        return node[np.concatenate([[0], ends[:-1] + 1])].tolist()

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The nodes of all words of some normalised texts, and how many each has; they hold until the next call."""
        if self.nodes > _CACHED_NODES:
            self.clear()
        words = [self.words.findall(text) for text in texts]
        sizes = np.array([len(own) for own in words])
        new = self.known.new = {}
        nodes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
        short, long = ([w for w in new if (len(w) <= _CACHED_LETTERS) == kept] for kept in (True, False))
        if short:
            built = self._build(short)
            self.known.update(zip(short, built))
            new.update(zip(short, built))
        held = self.nodes, self.edges
        if long:
            new.update(zip(long, self._build(long)))
        self.nodes, self.edges = held  # the next call writes over the long words
        unknown = np.flatnonzero(nodes < 0)
        nodes[unknown] = np.fromiter(new.values(), np.int64, len(new))[-1 - nodes[unknown]]
        return nodes, sizes

    def __call__(self, text: str) -> np.ndarray:
        """The nodes of one text's words."""
        return self.read([self.tokenizer.normalize(text) if text else ""])[0]

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A segmentation of every word by its own seed: the edges in order, and how many each word has."""
        left, node, steps = np.arange(len(words)), words, []
        size = np.zeros(len(words), np.int64)
        while len(left):
            seeds = seeds + _STEP
            chance = (mix(seeds) >> np.uint64(11)) * 2.0 ** -53
            edge = self.guide[self.first[node] + (chance * self.count[node]).astype(np.int64)]
            short = np.flatnonzero(self.sum[edge] <= chance)
            while len(short):
                edge[short] += 1
                short = short[self.sum[edge[short]] <= chance[short]]
            steps.append((left, edge))
            size[left] += 1
            node = self.next[edge]
            on = np.flatnonzero(node)
            left, node, seeds = left[on], node[on], seeds[on]
        start = np.cumsum(size) - size
        edges = np.empty(int(size.sum()), np.int64)
        for k, (word, edge) in enumerate(steps):
            edges[start[word] + k] = edge
        return edges, size

    def draw_other(self, word: int, used: tuple, rng: np.random.Generator) -> np.ndarray:
        """A segmentation of one word that is none of the ``used`` ones."""
        found, node, before = [], word, 1.0
        live = [(own.tolist(), exp(self.log_share[own].sum())) for own in used]
        while node and live:
            first, n = int(self.first[node]), int(self.count[node])
            whole = before * np.exp(self.log_share[first:first + n])
            rest = whole.copy()
            for own, p in live:
                rest[own[len(found)] - first] -= p
            rest[rest <= 1e-13 * whole] = 0
            sums = np.cumsum(rest)
            at = min(int(np.searchsorted(sums, rng.random() * sums[-1], "right")), n - 1)
            before, edge = float(whole[at]), first + at
            live = [(own, p) for own, p in live if own[len(found)] == edge]
            found.append(edge)
            node = int(self.next[edge])
        rest = self.draw(np.array([node]), rng.integers(0, 1 << 64, 1, np.uint64))[0] if node else []
        return np.array([*found, *rest], np.int64)


def sample_paths(lattice: Lattice, words: np.ndarray, k: int, rng: np.random.Generator,
                 draws: Iterator[tuple[np.ndarray, np.ndarray]] | None = None) -> list[tuple]:
    """Draw up to ``k`` distinct paths as (piece ids, log-probability, log of the chance to be drawn).

    ``draws`` gives independent segmentations of all words, if they are drawn already.
    """
    if not len(words):
        return [(np.zeros(0, np.int64), 0.0, 0.0)]
    draws = draws or iter(lambda: lattice.draw(words, rng.integers(0, 1 << 64, len(words), np.uint64)), None)
    queue: list[tuple] = []
    drawn = []

    def open_path(edges: np.ndarray, size: np.ndarray, top: float, at: int, used: tuple) -> None:
        """Emit the best path below a node and queue what branches off it from word ``at`` on."""
        start = np.cumsum(size) - size
        own = np.add.reduceat(lattice.log_share[edges], start)
        before = np.concatenate([[0.0], np.cumsum(own)])
        drawn.append((lattice.piece[edges], float(before[-1]), top))
        segment = lambda i: edges[start[i]:start[i] + size[i]]
        used = (*used, segment(at))
        left = -np.expm1(np.minimum(own[at:], 0))
        if len(used) > 1:
            left[0] = 1 - sum(exp(lattice.log_share[u].sum()) for u in used)
        sides = np.flatnonzero(left > 1e-12)
        if len(sides):
            mass = before[at + sides] + np.log(left[sides])
            score = -np.logaddexp(-top, np.log(rng.standard_exponential(len(sides))) - mass)
            best = np.argpartition(-score, k)[:k + 1] if len(score) > k + 1 else np.arange(len(score))
            for s in best.tolist():
                where = at + int(sides[s])
                heapq.heappush(queue, (-float(score[s]), rng.random(), where, used if where == at else (segment(where),), edges, size))

    open_path(*next(draws), -log(rng.standard_exponential()), 0, ())
    while len(drawn) < k and queue:
        top, _, at, used, edges, size = heapq.heappop(queue)
        other = lattice.draw_other(int(words[at]), used, rng)
        later, sizes = next(draws)
        edges = np.concatenate([edges[:size[:at].sum()], other, later[sizes[:at + 1].sum():]])
        open_path(edges, np.concatenate([size[:at], [len(other)], sizes[at + 1:]]), -top, at, used)
    bar = -queue[0][0] if queue else -inf

    def inclusion(score: float) -> float:
        over = score - bar
        return over if over < -30 else 0.0 if over > 5 else log(-expm1(-exp(over)))

    return [(path, score, inclusion(score)) for path, score, _ in drawn]


def _sample_texts(lattice: Lattice, keys: list, texts: list[str], k: int, seed: int) -> Iterator[list[tuple]]:
    """The samples of each normalised text."""
    words, n = lattice.read(texts)
    ends, seeds = np.cumsum(n), [xxhash.xxh64_intdigest(str(key), seed) for key in keys]
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(ends - n, n).astype(np.uint64)
    own = mix(np.repeat(np.array(seeds, np.uint64), n) ^ mix(place))  # a word's draws depend on its row and place alone
    draws = []
    for i in range(k):
        edges, size = lattice.draw(words, mix(own + np.uint64(i)))
        draws.append((edges, size, np.concatenate([[0], np.cumsum(size)])))
    for seed_, a, b in zip(seeds, (ends - n).tolist(), ends.tolist()):
        parts = ((edges[start[a]:start[b]], size[a:b]) for edges, size, start in draws)
        yield sample_paths(lattice, words[a:b], k, np.random.Generator(np.random.SFC64(seed_)), parts)


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices start[0], start[0] + 1, ... for each start and size in turn."""
    end = np.cumsum(size)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(start - (end - size), size)


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@lru_cache(1)
def _lattice(model: bytes, smoothing: float) -> Lattice:
    """A worker's lattice, kept from task to task."""
    return Lattice(sentencepiece.SentencePieceProcessor(model_proto=model), smoothing)


class _Speller:
    """Puts the texts of piece ids together."""

    def __init__(self, tokenizer: sentencepiece.SentencePieceProcessor) -> None:
        names = tokenizer.id_to_piece(list(range(tokenizer.get_piece_size())))
        spelled = [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else b"" if tokenizer.is_control(i)
                   else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        self.size = np.array([len(p) for p in spelled])
        self.start, self.letters = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(spelled), np.uint8)

    def __call__(self, ids: np.ndarray) -> bytes:
        return self.letters[_spread(self.start[ids], self.size[ids])].tobytes()


def encode(documents: DataFrame, model_path: str | None = None, samples: int = 2, smoothing: float = 0.2,
           seed: int = 0) -> DataFrame:
    """Return ``doc_id, samples, decodes`` for every document.

    Each sample has the ``ids`` of a distinct segmentation of the whole text, its
    ``log_prob``, and ``log_inclusion``, the logarithm of its chance to be among
    the samples.  ``decodes`` tells whether the ids of every sample give the tokenizer's
    normalised text again.  The same ``doc_id``, text and ``seed`` give the same samples; a
    text with fewer segmentations gives fewer.  The tokenizer reads the sign "▁" as
    a space.  A null or empty text has one
    sample without ids.  ``model_path`` names a SentencePiece BPE model on the
    driver; it defaults to one in the folder that TOKENIZER_DIR names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_model(model_path))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(shared.value, smoothing)
        spell = _Speller(lattice.tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(first, _TEXTS)
                texts = [lattice.tokenizer.normalize(text) if text else "" for text in part.column(1).to_pylist()]
                counts, found, whole = [0], [], []
                for text, own in zip(texts, _sample_texts(lattice, part.column(0).to_pylist(), texts, samples, seed)):
                    meant = text.replace(SPACE, " ").encode()
                    whole.append(all(spell(ids) == meant for ids, _, _ in own))
                    found += own
                    counts.append(len(found))
                ids, log_prob, inclusion = zip(*found)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                rows = pa.StructArray.from_arrays([lists, pa.array(log_prob), pa.array(inclusion)],
                                                  ["ids", "log_prob", "log_inclusion"])
                yield pa.record_batch({"doc_id": part.column(0), "samples": pa.ListArray.from_arrays(pa.array(counts, pa.int32()), rows),
                                       "decodes": pa.array(whole)})

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _RESULT))


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id, text`` for rows of ``doc_id, ids``; null or no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(_model(model_path))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = _Speller(sentencepiece.SentencePieceProcessor(model_proto=shared.value))
        for batch in batches:
            texts = [spell(row.values.to_numpy()) if row.is_valid else b"" for row in batch.column(1)]
            # The tokenizer puts a space in front.
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array([t.removeprefix(b" ").decode(errors="replace") for t in texts])})

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, each checked by decoding it."""
    return encode(spark.read.parquet(f"{tables_dir}/documents.parquet"))
