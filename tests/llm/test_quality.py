import os
import random

import numpy as np
from pyspark.sql import functions as F

from folioflow.llm.quality import estimate_trust, quality_of_documents, quality_scores
from tests.conftest import data_dir


def test_trust_follows_accuracy():
    """Votes made up from known accuracies give back the true classes."""
    rng = np.random.default_rng(2)
    truth = rng.random(20000) < 0.7
    votes = np.stack([np.where(rng.random(20000) < a, truth, ~truth) for a in (0.95, 0.9, 0.9, 0.55)], axis=1).astype(int)
    votes[rng.random(votes.shape) < 0.2] = 2
    patterns, where, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert np.mean((estimate_trust(patterns, counts)[where.ravel()] > 0.5) == truth) > 0.93


def test_odd_texts(documents):
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)) + ".") for i in range(30)]
    rows += [(100, None), (101, ""), (102, "a"), (103, "spam " * 50000), (104, "\n"), (105, rows[0][1])]
    got = {r.doc_id: r for r in quality_scores(documents(rows).withColumn("score", F.lit("x"))).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and 0 <= r.weak_label <= 1 for r in got.values())
    assert got[0].score == got[105].score
    assert quality_scores(documents([])).count() == 0


def test_accuracy_on_labels(spark):
    folder = os.path.join(data_dir(), "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_of_documents(spark, folder).join(truth, "doc_id").toPandas()
    assert np.mean(rows.keep == (rows.quality == 1)) > 0.95
