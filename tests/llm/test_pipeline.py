import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(5)
    plain = ["the", "garden", "letter", "morning", "window", "idea", "station", "river", "market", "sister", "paper", "summer"]
    text = lambda n: " ".join(rng.choice(plain) + str(rng.randrange(40)) * rng.randrange(2) for _ in range(n))
    rows = [(i, text(60)) for i in range(200)]
    # Made-up rude texts; every labelled one teaches the scorer.
    rude = [(i, f"{text(20)} you idiot {text(20)}") for i in range(200, 260)]
    copied, long, leak = rows[3][1], text(2000), text(14)
    rest = [(300, copied.upper()), (301, long), (302, long + " end"), (303, f"{text(30)} {leak} {text(30)}"), (304, None), (305, ""), (None, None)]
    documents = [(i, t, "en", "s", len(t or "")) for i, t in rows + rude + rest]
    write = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write(documents, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, 1, int(i >= 200)) for i in range(258)], "doc_id long, quality int, toxic int", "labels")
    write([("q", leak), (None, None)], "item_id string, text string", "benchmark")
    got = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {*range(200), 300, 301, 305} - {3}


def test_empty_tables(spark, tmp_path):
    schemas = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
               "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id string, text string"}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
