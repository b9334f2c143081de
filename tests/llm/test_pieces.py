import itertools
import os
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from folioflow.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "The weather  is nice ", " two\n\nlines\tand a ▁ sign", "ﬁné ① 梦 \x00", "word " * 30000,
         "unbelievable " * 3 + "end", "<s> </s> <0x41>", "the", "​", "same", "same"]


def test_round_trip_and_distinct_samples(documents):
    df = documents(list(enumerate(TEXTS)))
    encoded = pieces.encode(df, MODEL, samples=4)
    rows = {r.doc_id: r.samples for r in encoded.collect()}
    assert rows == {r.doc_id: r.samples for r in encoded.repartition(2).collect()}
    assert len(rows) == len(TEXTS)
    assert encoded.filter("decodes").count() == len(TEXTS)
    for i, samples in rows.items():
        assert len({tuple(s.ids) for s in samples}) == len(samples) >= 1
        assert all(s.log_prob <= 1e-9 and s.log_inclusion <= 1e-9 for s in samples)
    flat = encoded.select("doc_id", F.explode("samples.ids").alias("ids"))
    # The tokenizer itself writes a space for this sign.
    assert all(r.text == (TEXTS[r.doc_id] or "").replace("▁", " ") for r in pieces.decode(flat, MODEL).collect())


def _lattice(smoothing=0.2):
    return pieces.Lattice(sentencepiece.SentencePieceProcessor(model_file=MODEL), smoothing)


def _edges(lattice, node):
    return range(lattice.first[node], lattice.first[node] + lattice.count[node])


def _all_paths(lattice, words):
    """Every segmentation and its chance, by following all edges."""
    found, open_ = {}, [((), 0.0, 0, int(words[0]))]
    while open_:
        ids, score, at, node = open_.pop()
        if not node:
            at += 1
            if at == len(words):
                found[ids] = np.exp(score)
                continue
            node = int(words[at])
        for e in _edges(lattice, node):
            open_.append(((*ids, int(lattice.piece[e])), score + lattice.log_share[e], at, int(lattice.next[e])))
    return found


def test_lattice_holds_the_tokenizers_own_segmentation():
    lattice = _lattice()
    for text in [*TEXTS, "unbroken" * 5000]:
        node, rest = None, lattice(text or "").tolist()
        for i in lattice.tokenizer.encode(text or ""):
            node = node or rest.pop(0)
            node = next(lattice.next[e] for e in _edges(lattice, node) if lattice.piece[e] == i)
        assert not node and not rest


def test_lattice_holds_every_segmentation():
    lattice = _lattice()
    word = "▁there"
    cuts = itertools.product([False, True], repeat=len(word) - 1)
    spelled = [tuple("".join(c + "|" * cut for c, cut in zip(word, (*cut, False))).split("|")) for cut in cuts]
    want = {tuple(lattice.plain[p] for p in parts) for parts in spelled if all(p in lattice.plain for p in parts)}
    found = _all_paths(lattice, lattice("there"))
    assert set(found) == want and len(want) > 8
    assert abs(sum(found.values()) - 1) < 1e-9


def test_words_are_found_again_in_later_texts():
    lattice, fresh = _lattice(), _lattice()
    long = "unbroken" * 5
    for texts in (["▁the▁end", f"▁the▁{long}▁the"], [f"▁{long}▁new▁end▁{long}", "", "▁new▁梦"], ["▁the"]):
        nodes, sizes = lattice.read(texts)
        assert sizes.tolist() == [text.count("▁") for text in texts]
        for node, word in zip(nodes.tolist(), "".join(texts).split("▁")[1:], strict=True):
            fresh.clear()
            own = int(fresh.read([f"▁{word}"])[0][0])
            assert [lattice.piece[e] for e in _edges(lattice, node)] == [fresh.piece[e] for e in _edges(fresh, own)]
            assert np.allclose([lattice.log_share[e] for e in _edges(lattice, node)], [fresh.log_share[e] for e in _edges(fresh, own)])
    assert set(lattice.known) == {"▁the", "▁end", "▁new", "▁梦"}


def test_finder_finds_every_piece_in_order():
    known = {p: i for i, p in enumerate(["a", "ab", "abab", "b", "ba", "é", "éa", "梦", "▁a", "▁"])}
    text = "▁ababéabx梦éa▁▁a\U0010ffff"
    start, end, piece = pieces._Finder(known)(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    found = list(zip(start.tolist(), end.tolist(), piece.tolist()))
    want = [(a, b, known[text[a:b]]) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if text[a:b] in known]
    assert sorted(found, key=lambda x: x[0]) == want


def test_samples_follow_the_distribution():
    """First draws follow the paths' probabilities, and chances to be drawn weigh samples without bias."""
    lattice, rng, n = _lattice(), np.random.default_rng(1), 6000
    words = lattice("the a on")
    chance = _all_paths(lattice, words)
    first, weighted = Counter(), Counter()
    for _ in range(n):
        drawn = pieces.sample_paths(lattice, words, 5, rng)
        assert len({tuple(p) for p, _, _ in drawn}) == 5
        first[tuple(drawn[0][0].tolist())] += 1 / n
        for path, score, inclusion in drawn:
            weighted[tuple(path.tolist())] += np.exp(score - inclusion) / n
    for path, p in chance.items():
        assert abs(first[path] - p) < 0.025
        assert abs(weighted[path] - p) < 0.025
    assert len(pieces.sample_paths(lattice, words, 500, rng)) == len(chance)


def test_empty_table(documents):
    assert pieces.encode(documents([]), MODEL).count() == 0
