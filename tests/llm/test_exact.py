import hashlib
import random
import re
from collections import defaultdict

from folioflow.llm.exact import TextTable, equal_texts, merged


def test_equals_grouping_in_memory(documents):
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, " "), (4, "É"), (5, "é"), (6, "AB"), (7, "ab"), (8, "x" * 300000), (9, "X" * 300000)]
    rows += [(i, rng.choice("aAbB") * rng.randint(1, 60)) for i in range(10, 400)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    for table_bytes in (1 << 20, 2000):
        got = [tuple(r) for r in equal_texts(documents(rows), table_bytes).collect()]
        assert len(got) == len(rows) and set(got) == expected


def test_equal_hashes_with_different_texts_stay_apart():
    table = TextTable()
    for text in (b"a", b"b", b"a"):
        table.add(5, text, 1, 1)
    assert [(r[1], r[3]) for r in table.records] == [(b"a", 2), (b"b", 1)]
    spilled = list(merged(iter([(5, b"%d" % (i % 30), i, 1) for i in range(90)]), table_bytes=100))
    assert sorted((int(r[1]), r[2], r[3]) for r in spilled) == [(i, i + 60, 3) for i in range(30)]


def test_empty_table(documents):
    assert equal_texts(documents([])).count() == 0


def test_rows_without_an_id_and_repeated_rows(documents):
    df = documents([(None, "a"), (3, "A"), (2, "a"), (None, "b"), (None, "B"), (5, "c"), (5, "c")]).selectExpr("*", "0 as n", "1 as newest", "2 as keep_id")
    got = sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in equal_texts(df).collect()), key=str)
    assert got == [(0, 3, 3, False), (0, None, 2, True), (0, None, 2, True), (2, 3, 3, False), (3, 3, 3, True), (5, 5, 2, True), (5, 5, 2, True)]
