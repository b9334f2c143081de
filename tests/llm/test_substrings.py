import random

from folioflow.llm.substrings import remove_repeated_passages


def brute(rows, window):
    """Check every window of every document against all earlier documents."""
    words = {i: (text or "").encode().split() for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i
                for j in range(k, k + window)}
        out[i] = (len(own), len(gone), b" ".join(w for j, w in enumerate(own) if j not in gone).decode())
    return out


def made_up_rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(60)]
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "a " * 300), (5, "a " * 70), (6, "x y \x1c z")]
    for i in range(7, 60):
        text = [word() for _ in range(rng.randint(0, 120))]
        if i % 3 == 0:
            at = rng.randint(0, len(text))
            text[at:at] = passage[rng.randint(0, 8):rng.randint(50, 60)]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    return [*rows, (60, rows[20][1]), (61, rows[20][1]), (62, " ".join(passage * 400))]


def test_equals_brute_force_for_any_sketch_size(documents):
    rows = made_up_rows()
    for window, bits in ((50, 20), (50, 14), (5, 20)):
        got = remove_repeated_passages(documents(rows), window, bits).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == brute(rows, window)
        assert len(got) == len(rows)


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).count() == 0


def _defeating_words():
    """Two long words whose letters follow the Thue-Morse sequence, which polynomial hashes can't tell apart."""
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    return ["".join("ab"[x] for x in signs), "".join("ba"[x] for x in signs)]


def test_long_words_that_defeat_polynomial_hashes_stay(documents):
    one, other = _defeating_words()
    rest = " ".join(f"w{i}" for i in range(49))
    rows = [(1, f"{one} {rest}"), (2, f"{other} {rest}"), (3, f"{other} {rest}")]
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(documents(rows)).collect()}
    assert got == {1: 0, 2: 0, 3: 50}


def test_other_columns_of_the_same_names_are_left_aside(documents):
    df = documents(made_up_rows()[:9]).selectExpr("*", "1 as a", "2 as b", "3 as at", "4 as n_words", "5 as starts")
    assert remove_repeated_passages(df).columns == ["doc_id", "n_words", "n_removed", "text"]
    assert remove_repeated_passages(df).count() == 9
