"""Find benchmark passages in documents with an Aho-Corasick automaton.

Texts are put in lower case (A-Z) and split into words of letters, digits and
non-ASCII characters.  A benchmark item is searched for as every window of ten
consecutive words, a shorter item as a whole.  All windows form one automaton,
which reads each document once; the words that it hits carry their character
offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.memory import tidy

#: An automaton is sent to all executors and takes about 36 bytes a character there; a larger
#: benchmark is searched in several.
AUTOMATON_CHARS = 4 << 20
_NORMAL = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32
                for b in range(256))
_RESULT = "doc_id long, n_words long, hits array<struct<word:int,start:int,end:int>>, items array<string>"


def _words(text: str | None) -> list[str]:
    """Normalised words; each UTF-8 byte is one character, which keeps offsets simple."""
    return (text or "").encode().translate(_NORMAL).decode("latin-1").split(" ")


def _automata(benchmark: DataFrame, window: int, chars: int) -> Iterator[ahocorasick.Automaton]:
    patterns: dict[str, tuple[int, set]] = {}
    size = 0

    def build() -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for pattern, (n, items) in patterns.items():
            automaton.add_word(pattern, (n, tuple(items)))
        automaton.make_automaton()
        return automaton

    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = [w for w in _words(text) if w]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            own = words[i:i + window]
            pattern = f" {' '.join(own)} "
            if pattern not in patterns:
                patterns[pattern] = (len(own), set())
                size += len(pattern)
            if item is not None:
                patterns[pattern][1].add(item)
        if size > chars:
            yield build()
            patterns, size = {}, 0
    if patterns:
        yield build()


def _scan(documents: DataFrame, automaton: ahocorasick.Automaton | None) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(automaton)

    def search(text: str) -> tuple[int, list[dict], list[str]]:
        words = [w for w in _words(text) if w]
        joined = f" {' '.join(words)} "
        found = list(shared.value.iter(joined)) if shared.value else []
        if not found:
            return len(words), [], []
        ends = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)[1:]
        last = np.searchsorted(ends, [end for end, _ in found])
        hit = sorted({w for at, (_, (n, _)) in zip(last.tolist(), found) for w in range(at - n + 1, at + 1)})
        raw = text.encode()
        letter = np.frombuffer(raw.translate(_NORMAL), np.uint8) != 32
        edges = np.flatnonzero(np.diff(np.concatenate([[False], letter, [False]]).astype(np.int8)))
        # A UTF-8 continuation byte starts no character.
        chars = np.concatenate([[0], np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)])
        spans = chars[edges].reshape(-1, 2)[hit].tolist()
        return (len(words), [{"word": w, "start": a, "end": b} for w, (a, b) in zip(hit, spans)],
                sorted({item for _, (_, items) in found for item in items}))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = pa.list_(pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            if batch.num_rows:
                n, spans, items = zip(*(search(x.as_py() or "") for x in batch.column(1)))
                yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(n, pa.int64()),
                                       "hits": pa.array(spans, hits), "items": pa.array(items, pa.list_(pa.string()))})

    return documents.mapInArrow(run, _RESULT)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                   automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Return ``doc_id, n_words, hits, items`` for every document.

    ``hits`` lists the words inside any occurrence of a benchmark window, with
    their character offsets in the original text; ``items`` the ids of the
    benchmark items found, sorted as strings.  An item without an id still hits
    words.  Null and empty texts have no words, and an item without words is never
    found.  ``doc_id`` is unique; other columns are left aside.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scans = [_scan(documents, automaton) for automaton in _automata(benchmark, window, automaton_chars)]
    if len(scans) < 2:
        return scans[0] if scans else _scan(documents, None)
    found = scans[0]
    for scan in scans[1:]:
        found = found.unionAll(scan)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    found = benchmark_hits(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        F.expr("size(hits) > 0").alias("contaminated"))
