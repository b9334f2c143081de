import contextlib
import hashlib
import io
from collections import defaultdict

from folioflow.llm.warc import _reachable, read_archives, write_archives

FAKE = ("\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello"
        "\r\n\r\nWARC/1.1\r\nContent-Length: none\r\n\r\n")


def made_up_pages():
    rows = [(1, None, None), (2, "u", ""), (3, "u\r\nX: y", "é" * 700), (4, "v", "é" * 700), (5, "w", "é" * 700),
            (6, "a", "é" * 499), (7, "a", "é" * 499), (8, "b", "x" * 1000), (9, "b", "x" * 1000), (10, "c", FAKE),
            (11, "c", FAKE * 20), (12, "c", "WARC/1.1\r\nContent-Length: 1\r\n\r\n"), (13, "d", "\r\n\r\n" * 3),
            (14, "e", "long " * 10000)]
    return rows + [(i, "f", f"<p>{i}</p>" * (i % 7)) for i in range(15, 150)]


def test_round_trip(spark, tmp_path):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    write_archives(pages, f"file://{tmp_path}/archives")
    same = defaultdict(list)
    for i, _, html in rows:
        same[html or ""].append(i)
    for split_bytes in (16 << 20, 5000, 997):
        records = read_archives(spark, f"file://{tmp_path}/archives", split_bytes).collect()
        got = {r.record_id: r for r in records}
        assert len(records) == len(rows) == len(got)
        for i, url, html in rows:
            record, raw = got[f"<urn:page:{i}>"], (html or "").encode()
            stored = max(same[html or ""]) if len(raw) >= 1000 else i
            assert (record.record_type, record.payload_bytes) == ("response" if stored == i else "revisit", len(raw))
            assert record.payload_digest == hashlib.sha1(raw).hexdigest()
            assert record.refers_to == (None if stored == i else f"<urn:page:{stored}>")
            assert record.payload == (raw if stored == i else None)
            assert record.url == (url or "").replace("\r\n", "")


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/none")
    assert read_archives(spark, f"file://{tmp_path}/none").count() == 0


def test_a_shortened_archive_gives_its_whole_records(spark, tmp_path):
    # Made-up archives, cut off at any place.
    records = [f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {i}\r\nContent-Length: {100 * i}\r\n\r\n{'x' * 100 * i}\r\n\r\n".encode() for i in range(5)]
    whole = b"".join(records)
    for cut in (1, 5, 401):
        folder = tmp_path / str(cut)
        folder.mkdir()
        (folder / "a.warc").write_bytes(whole[:len(whole) - cut])
        left = sum(len(b"".join(records[:k + 1])) <= len(whole) - cut for k in range(5))
        for split_bytes in (1 << 20, 150):
            got = read_archives(spark, f"file://{folder}", split_bytes).collect()
            assert sorted((r.record_id, len(r.payload)) for r in got) == [(str(i), 100 * i) for i in range(left)], (cut, split_bytes)


def test_records_are_followed_without_a_broadcast(spark):
    """A row per record is too much for the memory of one process."""
    records = spark.createDataFrame([("a", i, i + 1) for i in range(9) if i != 6] + [("b", 0, 5)], "path string, at long, next long")
    kept = _reachable(records)
    assert sorted((r.path, r.at) for r in kept.collect()) == [*(("a", i) for i in range(6)), ("b", 0)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        kept.explain()
    assert "SortMergeJoin" in out.getvalue() and "Broadcast" not in out.getvalue()
