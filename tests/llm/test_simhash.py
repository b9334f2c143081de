import random
import re

import numpy as np
import xxhash

from folioflow.llm import simhash
from folioflow.llm.components import connected_components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = max(1, len(words) - 3)
    hashes = [xxhash.xxh64(" ".join(words[i:i + 4]).encode(), seed=42).intdigest() for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def groups(values, distance):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_equals_all_pairs(documents):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcÉé") for _ in range(4))
    rows = [(3, None), (4, ""), (5, "Ab"), (6, "aB"), (7, "a b c"), (8, "x " * 70000), (9, "\x1c \x85 b")]
    base = [word() for _ in range(400)]
    for i in range(10, 120):
        text = list(base) if i % 2 else [word() for _ in range(rng.randint(1, 60))]
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(len(text))] = word()
        rows.append((i, " ".join(text)))
    values = [slow_fingerprint(t) for _, t in rows]
    expected = {i: (v, rows[g][0]) for (i, _), v, g in zip(rows, values, groups(values, 4))}
    got = simhash.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == expected
    assert len({g for _, g in expected.values()}) < len(rows) - 20


def test_links_of_random_fingerprints(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(200)}
    for v in list(values):
        for _ in range(3):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << b
            values.add(v)
    values = sorted(values)
    df = spark.createDataFrame([(simhash._signed(v), 1) for v in values], "fingerprint long, copies long")
    roots = {r.node % 2**64: r.root for r in connected_components(simhash._links(df, 4)).collect()}
    got = [roots.get(v, v) for v in values]
    expected = groups(values, 4)
    pairs = set(zip(got, expected))
    assert len(pairs) == len(set(got)) == len(set(expected))


def test_thresholds_cover_the_distance():
    sample = np.array([random.Random(i).getrandbits(64) for i in range(300)], np.uint64)
    for n in (10, 10**5, 10**9):
        plan = simhash.plan_parts(sample, n, 4)
        assert sum(t + 1 for _, t in plan) == 5
        assert len({b for group, _ in plan for b in group}) == sum(len(group) for group, _ in plan)


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (5, 3), (3, 5), (3, 1)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {1: 1, 3: 1, 5: 1}


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
