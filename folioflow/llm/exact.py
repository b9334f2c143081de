"""Groups of documents with equal texts, by Grace hash de-duplication.

Each task first merges the copies it holds, so that a text copied millions of
times leaves it once; what is left is dealt out by text and merged again.  A
merge keeps texts in an open-addressing table and compares their complete
content.  When a table outgrows its memory, its records go to spill files by the
next bits of their hash, and each file is merged alone, split again if need be.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from tempfile import TemporaryFile

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.memory import tidy

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TABLE_BYTES = 32 << 20
_FAN_BITS = 4
_NO_ID = -2 ** 63
_HEAD = struct.Struct("<QqqI")  # hash, newest id, count, bytes of text


class TextTable:
    """Distinct texts with their newest id and number of copies, in linear-probed slots."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.records: list[list] = []
        self.size = 0

    def add(self, key: int, text: bytes, newest: int, n: int) -> None:
        mask = len(self.slots) - 1
        at = key & mask
        while (i := self.slots[at]) >= 0:
            record = self.records[i]
            if record[0] == key and record[1] == text:
                record[2], record[3] = max(record[2], newest), record[3] + n
                return
            at = (at + 1) & mask
        self.slots[at] = len(self.records)
        self.records.append([key, text, newest, n])
        self.size += len(text) + 200
        if 2 * len(self.records) > len(self.slots):
            self._grow()

    def _grow(self) -> None:
        mask = 2 * len(self.slots) - 1
        self.slots = [-1] * (mask + 1)
        for i, record in enumerate(self.records):
            at = record[0] & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = i


def _stored(file) -> Iterator[tuple]:
    file.seek(0)
    while head := file.read(_HEAD.size):
        key, newest, n, length = _HEAD.unpack(head)
        yield key, file.read(length), newest, n


def merged(records: Iterator[tuple], table_bytes: int = TABLE_BYTES, used_bits: int = 0) -> Iterator[list]:
    """Merge equal texts of any number of records in bounded memory; order is not kept."""
    table, files = TextTable(), []
    for record in records:
        if not files:
            table.add(*record)
            if table.size <= table_bytes or len(table.records) < 2 or used_bits >= 64:
                continue
            files = [TemporaryFile() for _ in range(1 << _FAN_BITS)]
            waiting, table = table.records, TextTable()
        else:
            waiting = [record]
        for key, text, newest, n in waiting:
            file = files[key >> (60 - used_bits) & 15]
            file.write(_HEAD.pack(key, newest, n, len(text)))
            file.write(text)
    yield from table.records
    for file in files:
        with file:
            yield from merged(_stored(file), table_bytes, used_bits + _FAN_BITS)


def _merge_texts(texts: DataFrame, table_bytes: int) -> DataFrame:
    """One row for each distinct text of each partition of ``text, newest, n``."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for text, newest, n in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = text.as_py()
                yield xxhash.xxh64_intdigest(raw), raw, newest, n

    @tidy
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for _, text, newest, n in merged(records(batches), table_bytes):
            rows.append((text, newest, n))
            size += len(text)
            if size > 8 << 20 or len(rows) >= 10_000:
                yield pack(rows)
                rows, size = [], 0
        if rows:
            yield pack(rows)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        text, newest, n = zip(*rows)
        return pa.record_batch({"text": pa.array(text, pa.binary()), "newest": pa.array(newest, pa.int64()),
                                "n": pa.array(n, pa.int64())})

    return texts.mapInArrow(merge, "text binary, newest long, n long")


def equal_texts(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when they are identical after A-Z are put in lower case; a
    null text equals an empty one.  Of equal texts the largest ``doc_id`` is kept; rows
    without one go if another copy has one.  Rows that repeat the kept ``doc_id`` all
    stay, as ids are expected to be unique.
    The digest is that of the lower-cased text.  Only ``doc_id`` and ``text`` are
    read.  An empty table gives an empty table.
    """
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER).alias("text"))
    once = _merge_texts(own.select(F.col("text").cast("binary").alias("text"), F.coalesce("doc_id", F.lit(_NO_ID)).alias("newest"),
                                   F.lit(1).cast("long").alias("n")), table_bytes)
    groups = _merge_texts(once.repartition("text"), table_bytes).select(
        F.sha2("text", 256).alias("text_sha256"), F.nullif(F.col("newest"), F.lit(_NO_ID)).alias("keep_id"), F.col("n").alias("group_size"))
    return (own.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"))


def equal_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return equal_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
