"""Remove passages that already stand in an earlier document.

A window is 50 consecutive words.  A word goes when a window that covers it also
starts in a document with a smaller id.  Three passes over the texts find those
windows without shuffling the others:

1. Each window is represented by its smallest 8-word hash; equal windows have
   equal ones, and neighbouring windows share them, so a text has about one for
   22 words.  Partitions count them in count-min sketches, which Spark adds up.
   A sketch never counts too little.
2. Windows whose estimate is two documents or more, and only those, are grouped
   exactly by a 96-bit hash of their words.  No repeated window is lost.
3. Words covered by windows of an earlier document are taken out of the texts.

The merged sketch is a bitmap with five to ten cells for each key of the corpus, up to
256 MB, which serves some 50 GB of text.  When a corpus outgrows it, more windows
are grouped exactly and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.memory import tidy
from folioflow.llm.words import mix, rolling, runs

GRAM = 8
_GRAM_BASE, _FIRST_BASE, _SECOND_BASE = 0xC2B2AE3D27D4EB4D, 0xD6E8FEB86659FD95, 0xA0761D6478BD642D
_ROW_SEEDS = (np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0x589965CC75374CC3))
_BUCKET_BITS = 32768
_LEAST_BITS, _MOST_BITS = 20, 30
_LETTERS_PER_CELL = 24  # a text has a key for about 130 letters


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _windows(column: pa.Array, window: int) -> Iterator[tuple]:
    """Per run of texts: the row and word position of each window, its words' hashes and its key."""
    for run in runs(column):
        n = len(run.hashes) - window + 1
        if n <= 0:
            continue
        inside = np.flatnonzero(run.doc[:n] == run.doc[window - 1:])
        if len(inside):
            gram = min(GRAM, window)
            keys = _sliding_min(mix(rolling(run.hashes, gram, _GRAM_BASE)), window - gram + 1)
            starts = np.searchsorted(run.doc, np.arange(run.n))
            doc = run.doc[inside]
            yield run.first + doc, inside - starts[doc], run.hashes, inside, keys[inside]


def _cells(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """The key's cell in each row of the sketch; the second row follows the first."""
    return [(mix(keys ^ seed) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)
            for row, seed in enumerate(_ROW_SEEDS)]


def _sketch(documents: DataFrame, window: int, bits: int) -> np.ndarray:
    """A bit for each cell that counts two documents or more."""
    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, _, _, _, keys in _windows(batch.column(0), window):
                change = np.flatnonzero((keys[1:] != keys[:-1]) | (row[1:] != row[:-1])) + 1
                at = np.concatenate([[0], change])
                once = np.unique(np.rec.fromarrays([row[at], keys[at]]))  # a document counts once
                found += _cells(once.f1, bits)
            if found:
                cells, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch({"cell": pa.array(cells), "n": pa.array(n.astype(np.int64))})

    counted = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    buckets = (counted.filter("n > 1")
               .groupBy(F.expr("cell div 32768").alias("bucket"))
               .agg(F.expr("bitmap_construct_agg(cell % 32768)").alias("bits")))
    sketch = np.zeros((max(1, (2 << bits) // _BUCKET_BITS), _BUCKET_BITS // 8), np.uint8)
    for bucket, value in buckets.toLocalIterator():
        sketch[bucket] = np.frombuffer(value, np.uint8)
    return sketch.reshape(-1)


def _repeated(sketch: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    hit = np.ones(len(keys), bool)
    for cells in _cells(keys, bits):
        hit &= (sketch[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
    return hit


def remove_repeated_passages(documents: DataFrame, window: int = 50, sketch_bits: int | None = None) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text`` with repeated passages taken out.

    ``documents`` has a unique ``doc_id`` and a ``text``; other columns are left
    aside.  The kept words are joined by single spaces.  A null or empty text has
    no words; a text of fewer than ``window`` words loses none.  Repeats inside
    one document stay.  An empty table gives an empty table.  The sketch has two rows of
    ``2**sketch_bits`` cells, by default as many as the corpus needs.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if sketch_bits is None:
        letters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
        sketch_bits = min(_MOST_BITS, max(_LEAST_BITS, (letters // _LETTERS_PER_CELL).bit_length()))
    shared = spark.sparkContext.broadcast(_sketch(documents, window, sketch_bits))

    @tidy
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, at, words, inside, keys in _windows(batch.column(1), window):
                hit = _repeated(shared.value, keys, sketch_bits)
                if hit.any():
                    a, b = (rolling(words, window, base)[inside[hit]] for base in (_FIRST_BASE, _SECOND_BASE))
                    yield pa.record_batch({"a": a.view(np.int64), "b": (b >> np.uint64(32)).astype(np.uint32).view(np.int32), "doc_id": ids[row[hit]], "at": at[hit].astype(np.int32)})

    found = documents.mapInArrow(candidates, "a long, b int, doc_id long, at int")
    firsts = found.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    repeats = (found.join(firsts, ["a", "b"]).filter("doc_id > first")
               .groupBy("doc_id").agg(F.collect_list("at").alias("starts")))

    @tidy
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, texts = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    edges[at] += 1
                    edges[at + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(n_words, pa.int64()),
                                   "n_removed": pa.array(n_removed, pa.int64()),
                                   "text": pa.array(texts, pa.binary()).cast(pa.string())})

    return (documents.join(repeats, "doc_id", "left").select("doc_id", "text", "starts")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and a digest of what is left once repeated passages are gone."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
