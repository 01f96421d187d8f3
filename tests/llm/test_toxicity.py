import random

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm.tables import held_out
from eventlens.llm.toxicity import learned, scored, vote_posterior
from tests.llm.rows import words


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(5)
    # made-up insults: one stem with many endings, so that unseen forms occur among the held-out texts
    insult = lambda: rng.choice(["grolt", "vequ"]) + "".join(rng.choices("abcdefgh", k=3))
    texts, toxic = [], []
    for i in range(600):
        own = words(rng, rng.randint(5, 200)).split()
        toxic.append(int(i % 6 == 0))
        for _ in range(3 * toxic[-1]):
            own.insert(rng.randint(0, len(own)), insult())
        texts.append(" ".join(own))
    texts += [None, "", "word", words(rng, 20_000)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*enumerate(toxic), (5, None), (None, 1), (10_000, 1)], "doc_id long, toxic int")
    rows = (scored(docs, learned(docs, labels)).withColumn("out", held_out(F.col("doc_id"))).collect())
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    tested = [((r.score >= 0.5), toxic[r.doc_id]) for r in rows if r.out and r.doc_id < 600]
    assert sum(a == b for a, b in tested) >= 0.97 * len(tested) and sum(b for _, b in tested) > 10
    assert all(r.score < 0.5 for r in rows if r.doc_id >= 600)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert scored(docs, learned(docs, labels)).first().score < 0.5


def test_voters_that_repeat_each_other_count_once():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    call = lambda hit, false: np.where(truth, rng.random(4000) < hit, rng.random(4000) < false)
    good, noise = [call(0.8, 0.05) for _ in range(5)], call(0.35, 0.3)
    votes = np.stack([*good, *[noise] * 6], axis=1).astype(float)
    found = vote_posterior(votes, votes[:, :5].mean(axis=1)) >= 0.5
    assert (found == truth).mean() > 0.97
