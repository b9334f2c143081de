import random
import re

from folioflow.llm.benchmarks import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(rows, items):
    out = {}
    for i, text in rows:
        spans = [m.span() for m in WORD.finditer(lower(text))]
        words, hit, ids = WORD.findall(lower(text)), set(), set()
        for item, own in items:
            own = WORD.findall(lower(own))
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1 if n else 0):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids |= {str(item)} if item is not None else set()
        out[i] = (len(words), [(k, *spans[k]) for k in sorted(hit)], sorted(ids))
    return out


def test_equals_brute_force(spark, documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abÉé1") for _ in range(rng.randint(1, 2)))
    items = [(k, " ".join(word() for _ in range(rng.randint(11, 20)))) for k in range(12)]
    items += [(12, "one Two"), (13, None), (14, "?!"), (3, "seen twice as an id"), (None, "no id here"), (15, "one two")]
    rows = [(1, None), (2, ""), (3, "…—"), (4, "ONE-two one, two; zone two"), (5, "no\x00id [here] é" * 3),
            (6, "w " * 200000 + "one two")]
    for i in range(7, 80):
        own = (items[rng.randrange(12)][1] or "").split()
        at = rng.randint(0, 6)
        rows.append((i, ", ".join([word() for _ in range(rng.randint(0, 9))] + own[at:at + rng.randint(8, 14)] + [word()]).upper()))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    expected = brute(rows, items)
    for chars in (1 << 20, 300):
        got = {r.doc_id: (r.n_words, [tuple(h) for h in r.hits], r["items"])
               for r in benchmark_hits(documents(rows), benchmark, automaton_chars=chars).collect()}
        assert got == expected


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert benchmark_hits(documents([]), none).count() == 0
    assert [tuple(r) for r in benchmark_hits(documents([(1, "a b")]), none).collect()] == [(1, 2, [], [])]
