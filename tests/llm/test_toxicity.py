"""Toxicity with few or no labels. The texts are made up for the test, with harmless words in place of insults."""

import random

from stratum.llm import toxicity

WORDS = [f"word{i}" for i in range(300)]


def texts(rng, n, share):
    rows = []
    for i in range(n):
        bad = rng.random() < share
        words = rng.choices(WORDS, k=rng.randint(20, 80)) + ["badword", "uglyword"] * bad
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_a_hundred_labels_are_enough(spark):
    rng = random.Random(2)
    rows = texts(rng, 400, 0.12)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, grade) for i, _, grade in rows[:90]] + [(91, None)], "doc_id long, toxic int")
    scored = toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).collect()
    rejected = {r["doc_id"] for r in scored if r["expected_severity"] >= toxicity.REJECT_FROM}
    assert rejected == {i for i, _, grade in rows if grade}


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, None)], [(77, 1)]):
        model = toxicity.fit_severity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r["expected_severity"] < 0.1 for r in toxicity.score_severity(docs, model).collect())
