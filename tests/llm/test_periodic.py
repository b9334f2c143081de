import hashlib
import random

import numpy as np

from folioflow.llm.periodic import find_runs, run_summary, shorten_runs


def brute(words, shortest=12):
    """Compare the words with themselves at every distance."""
    n, found = len(words), {}
    for lag in range(1, n // 2 + 1):
        at = 0
        while at + lag < n:
            end = at
            while end + lag < n and words[end] == words[end + lag]:
                end += 1
            if end - at >= max(lag, shortest - lag):
                found.setdefault((at, end + lag), lag)
            at = end + 1
    return sorted((start, end, lag) for (start, end), lag in found.items())


def made_up_words(rng):
    """Nested repetitions over few words, cut and joined out of step."""
    words = [rng.randrange(3) for _ in range(rng.randint(1, 12))]
    for _ in range(rng.randint(1, 6)):
        kind = rng.randrange(4)
        if kind == 0:
            words = (words * rng.randint(2, 9))[:rng.randint(1, 500)]
        elif kind == 1:
            words = words + words[rng.randrange(len(words)):] + words[:rng.randint(1, len(words))]
        elif kind == 2:
            words[rng.randrange(len(words))] = rng.randrange(3)
        else:
            words = words + [rng.randrange(2, 40) for _ in range(rng.randint(1, 60))] + words
        words = words[:700]
    return words


def test_finds_the_runs_that_comparing_at_every_distance_finds():
    rng = random.Random(7)
    longest = 0
    for _ in range(1500):
        words = made_up_words(rng)
        expected = brute(words)
        longest = max([longest, *(lag for _, _, lag in expected)])
        assert sorted(map(tuple, find_runs(np.array(words)).tolist())) == expected, words
    assert longest > 200


def test_texts_keep_the_first_period_of_each_run(documents):
    line = "made up words that stand in one line of this test"  # 11 words
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "ha " * 5000), (5, f"start {line} {line} {line} end"),
            (6, f"{line} {line}"), (6, f"{line} {line}"), (7, line), (None, "x y " * 8), (8, "é\x1cb  " * 12)]
    found = shorten_runs(documents(rows).selectExpr("*", "'x' as runs", "1 as n_words", "text as start"))
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found.collect())
    assert got == [(0, 16, [(0, 16, 2)], "x y"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 5000, [(0, 5000, 1)], "ha"),
                   (5, 35, [(1, 33, 11)], f"start {line} end"), (6, 22, [(0, 22, 11)], line), (6, 22, [(0, 22, 11)], line),
                   (7, 11, [], line), (8, 12, [(0, 12, 1)], "é\x1cb")]


def test_summary_names_the_longest_run(documents):
    text = "a " * 12 + "b c " * 6 + "d e f " * 7 + "x"
    rows = {r.doc_id: r for r in run_summary(shorten_runs(documents([(1, text), (2, None)]))).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 3, 24, 21, 3, 7000, digest("0,12,1\n12,12,2\n24,21,3\n"), digest("a b c d e f x"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_empty_table(documents):
    assert run_summary(shorten_runs(documents([]))).count() == 0
