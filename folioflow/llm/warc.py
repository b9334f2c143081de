"""Write web pages as WARC archives and read archives back.

Archives are plain WARC/1.1 files.  A page whose payload equals that of another
is written as a revisit record that refers to it.

Files are read in splits.  A split can't tell a record's start from the same
bytes inside a payload, so every task lists each place that looks like a record
with the offset where its successor would start.  Pointer jumping from the start
of each file then keeps the records that the chain reaches: the number of rounds
grows with the logarithm of the records in a file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.memory import tidy
from folioflow.llm.staging import staged
from folioflow.session import run_folder

#: Equal payloads of fewer bytes are stored each time: a revisit record would be as long.
LEAST_REVISIT_BYTES = 1000
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 20
MOST_TASKS = 20_000
_END = b"\r\n\r\n"
_START = re.compile(rb"(?:\A|(?<=\r\n\r\n))WARC/1\.[01]\r\n")
_LINES = "\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` to files in ``path``.

    The payload is the html in UTF-8; a null html is an empty one and a null url
    leaves its header empty.  Of equal payloads of ``least_revisit_bytes`` or more,
    the page with the largest id is stored and the others revisit it.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"),
                         F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    stored = staged(pages.filter(F.col("bytes") >= least_revisit_bytes)
                    .groupBy("digest", "bytes").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "stored_pages")
    found = pages.join(stored, ["digest", "bytes"], "left")
    revisit = F.expr("stored_id != page_id")
    body = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("html")))
    header = [
        (F.lit("WARC/1.1"), ""),
        (F.when(revisit, "revisit").otherwise("response"), "WARC-Type: "),
        (F.concat(F.lit("<urn:page:"), "page_id", F.lit(">")), "WARC-Record-ID: "),
        (F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
         "WARC-Date: "),
        (F.col("url"), "WARC-Target-URI: "),
        (F.concat(F.lit("sha1:"), "digest"), "WARC-Payload-Digest: "),
        (F.col("bytes"), "WARC-Payload-Length: "),
        (F.when(revisit, F.concat(F.lit("<urn:page:"), "stored_id", F.lit(">"))), "WARC-Refers-To: "),
        (F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), "WARC-Profile: "),
        (F.lit("application/http; msgtype=response"), "Content-Type: "),
        (F.octet_length(body), "Content-Length: "),
    ]
    lines = F.concat_ws(_LINES, *(F.concat(F.lit(name), value) for value, name in header))
    found.select(F.concat(lines, F.lit("\r\n\r\n"), body).alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _open(path: str, files: ExitStack, opened: dict):
    if path not in opened:
        store, name = fs.FileSystem.from_uri(path)
        opened[path] = files.enter_context(store.open_input_file(name))
    return opened[path]


def _headers(block: bytes) -> dict[str, str]:
    return {k.strip().lower().decode(): v.strip().decode(errors="replace")
            for k, _, v in (line.partition(b":") for line in block.split(b"\r\n")[1:])}


def _bytes_at(file, at: int, data: bytes, start: int) -> bytes:
    """Four bytes of a file, of which ``data`` was read from ``start`` on."""
    if start <= at and at + len(_END) <= start + len(data):
        return data[at - start:at - start + len(_END)]
    file.seek(at)
    return file.read(len(_END))


def _candidates(splits: DataFrame, split_bytes: int) -> DataFrame:
    """``path, at, next`` for each place in the splits that looks like a record."""
    @tidy
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, first in zip(*(c.to_pylist() for c in batch.columns)):
                with ExitStack() as files:
                    file = _open(path, files, {})
                    before = min(first, len(_END))
                    file.seek(first - before)
                    data = file.read(before + split_bytes + 16)
                    starts, nexts = [], []
                    for match in _START.finditer(data):
                        at = first - before + match.start()
                        if not first <= at < first + split_bytes or (match.start() == 0 and at):
                            continue
                        known, read = data[match.start():match.start() + (1 << 12)], 1 << 13
                        while (end := known.find(_END)) < 0 and len(known) < length - at:
                            file.seek(at)  # the header goes on after the split
                            known, read = file.read(read), read * 2
                        block = known[:max(end, 0)]
                        size = _headers(block).get("content-length", "")
                        if end > 0 and size.isdecimal():
                            after = at + end + len(_END) + int(size) + len(_END)
                            if after <= length and _bytes_at(file, after - len(_END), data, first - before) == _END:
                                starts.append(at)
                                nexts.append(after)
                    yield pa.record_batch({"path": pa.array([path] * len(starts), pa.string()),
                                           "at": pa.array(starts, pa.int64()), "next": pa.array(nexts, pa.int64())})

    return splits.mapInArrow(scan, "path string, at long, next long")


def _reachable(records: DataFrame) -> DataFrame:
    """Keep the records that the chain of successors reaches from each file's start.

    These tables have a row per record and take many times their stored size in memory,
    where each row repeats its path, so none of them is broadcast.
    """
    jumps = [records]
    while True:  # each round doubles how far a jump goes
        far = jumps[-1].select("path", "at", F.col("next").alias("middle"))
        further = staged(far.join(jumps[-1].select("path", F.col("at").alias("middle"), "next").hint("merge"), ["path", "middle"])
                         .select("path", "at", "next"), "record_jumps")
        if further.isEmpty():
            break
        jumps.append(further)
    reached = records.filter("at = 0").select("path", "at")
    for jump in reversed(jumps):
        reached = (reached.join(jump.hint("merge"), ["path", "at"], "left")
                   .select("path", F.explode(F.array_compact(F.array("at", "next"))).alias("at")))
    return records.join(reached.hint("merge"), ["path", "at"], "left_semi")


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return the records of the uncompressed WARC files in ``path``.

    The columns are ``record_id, record_type, url, refers_to, payload_digest,
    payload_bytes, payload``.  A revisit has no payload of its own; its digest and
    size are those of the payload it refers to.  A record that is cut off or not followed
    by its closing blank lines is broken; neither it nor the bytes after it are read, and an empty file has no records.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")
    splits = files.select("path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {split_bytes}L)")).alias("first"))
    # A fixed number of tasks: the rows are few and small, but each stands for a split's bytes.
    tasks = max(1, min(splits.count(), MOST_TASKS))
    records = staged(_candidates(splits.repartition(tasks, "path", "first"), split_bytes), "record_candidates")

    @tidy
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as files:
            opened: dict = {}
            for batch in batches:
                rows, size = [], 0
                for path, at, end in zip(*(c.to_pylist() for c in batch.columns)):
                    file = _open(path, files, opened)
                    file.seek(at)
                    head, _, block = file.read(end - len(_END) - at).partition(_END)
                    own = _headers(head)
                    payload = block.partition(_END)[2] if own.get("content-type", "").startswith("application/http") else block
                    revisit = own.get("warc-type") == "revisit"
                    rows.append((own.get("warc-record-id"), own.get("warc-type"), own.get("warc-target-uri"),
                                 own.get("warc-refers-to"), own.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 int(own.get("warc-payload-length", len(payload))), None if revisit else payload))
                    size += len(payload)
                    if size > 8 << 20:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)

    names = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # Neighbours stay together, and no sample of the records goes through the driver.
    return (_reachable(records).select("path", "at", "next").repartition(tasks, "path", F.expr(f"at div {READ_BYTES}"))
            .sortWithinPartitions("path", "at")
            .mapInArrow(load, "record_id string, record_type string, url string, refers_to string, "
                              "payload_digest string, payload_bytes long, payload binary"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared work folder, and return what the archives hold of each."""
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
