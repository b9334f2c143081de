import os
import random

import numpy as np
import pytest

from folioflow.llm import toxicity
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def corpus():
    """Made-up sentences; two rude words mark the toxic ones."""
    rng = random.Random(7)
    plain = ["the", "garden", "letter", "morning", "window", "idea", "station", "river", "market", "sister"]
    rows = []
    for i in range(300):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 40))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "moron"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_restores_disguised_words(spark, corpus):
    model = toxicity.character_model(spark.createDataFrame(corpus, "doc_id long, text string, toxic int"))
    restore = toxicity.Restorer(model)
    for text in ("You 1d10t!", "you i d i o t.", "YOU idiooooot", "you i.d.1.o.t", "you !diot", "you idiot"):
        assert restore(text).split() == ["you", "idiot"], text
    assert restore("a letter, the window").split() == ["a", "letter", "the", "window"]
    assert restore(None).split() == restore("").split() == []
    assert restore("é$ 4 " + "a1" * 5000)


@pytest.fixture(scope="module")
def restore(spark):
    """Made-up rude sentences, plain and later disguised for the tests."""
    rude = ["what a moron you are", "you are an idiot and a loser", "what an ass", "i am a moron", "this is shit, you idiot"]
    texts = [(i, rude[i % len(rude)]) for i in range(50)]
    return toxicity.Restorer(toxicity.character_model(spark.createDataFrame(texts, "doc_id long, text string")))


def test_finds_word_edges_between_spaced_letters(restore):
    assert restore("What a m o r o n").split() == ["what", "a", "moron"]
    assert restore("what a m.o.r.o.n").split() == ["what", "a", "moron"]
    assert restore("y o u i d i o t").split() == ["you", "idiot"]
    assert restore("y o u a r e a n 1 d i o t a n d a l o s e r").split() == "you are an idiot and a loser".split()


def test_finds_short_and_widely_spaced_words(restore):
    assert restore("what an a s s").split() == ["what", "an", "ass"]
    assert restore("you i  d  i  o  t").split() == restore("you i\nd\ni\no\nt").split() == ["you", "idiot"]
    assert restore("points a b c and 1 2 3").split() == ["points", "a", "b", "c", "and"]


def test_decodes_every_mixed_piece_of_any_length(restore):
    for disguised, meant in (("l053r", "loser"), ("1d107", "idiot"), ("a55", "ass"), ("sh17", "shit"), ("m" + "o" * 70 + "ron", "moron")):
        assert restore(f"you {disguised}!").split() == ["you", meant]
    assert restore("y o u a r e a n i d i o t " * 500).split() == "you are an idiot".split() * 500


def test_disguised_toxic_texts_score_high(spark, corpus):
    odd = [(1000, None, None), (1001, "", 1), (1002, "what an 1d10t you are", None), (1003, "the m o r o n said", None),
           (1004, "the river and the market " * 20000, None)]
    df = spark.createDataFrame(corpus + odd, "doc_id long, text string, toxic int").withColumn("lang", toxicity.F.lit("x"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(df, df.select("doc_id", "toxic")).collect()}
    assert len(scores) == len(corpus) + len(odd)
    assert min(scores[i] for i, _, toxic in corpus if toxic) > 0.7 > max(scores[i] for i, _, toxic in corpus if not toxic)
    assert scores[1002] > 0.7 and scores[1003] > 0.7
    assert max(scores[1000], scores[1001], scores[1004]) < 0.7


def test_no_labels_and_no_documents(spark, corpus):
    df = spark.createDataFrame(corpus[:5], "doc_id long, text string, toxic int")
    none = df.select("doc_id", "toxic").limit(0)
    assert {r.score for r in toxicity.toxicity_scores(df, none).collect()} == {0.5}
    assert toxicity.toxicity_scores(df.limit(0), none).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(data_dir(), "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxic_documents(spark, folder).filter("held_out").join(truth, "doc_id").toPandas()
    called, toxic = rows.predicted == 1, rows.toxic == 1
    assert np.mean(toxic[called]) > 0.9
    assert np.mean(called[toxic]) > 0.8
