"""The toxicity model: held-out accuracy, tolerance and odd rows. All texts, insults included, are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from cairn.llm.toxicity import fit_toxicity, toxicity_score

ROWS = "doc_id long, text string, toxic int, weights string"
INSULTS = ["blockhead", "nitwit", "dimwitted", "halfwit"]


def sentence(rng, insult=None):
    words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(5, 30))]
    if insult:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words).capitalize() + "."


def document(rng, toxic):
    sentences = [sentence(rng), sentence(rng), sentence(rng, rng.choice(INSULTS) if toxic else None)]
    rng.shuffle(sentences)
    return "\n".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, document(rng, i % 4 == 0), int(i % 4 == 0), "clash") for i in range(800)]
    docs = spark.createDataFrame([*rows, (None, None, 1, ""), (900, "", None, "")], ROWS)
    return fit_toxicity(docs, docs)


def scores(spark, model, texts):
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)], ROWS)
    return [r.s for r in docs.select("doc_id", toxicity_score(docs.text, model).alias("s")).orderBy("doc_id").collect()]


def test_held_out_accuracy(spark, model):
    rng = random.Random(2)
    toxic = scores(spark, model, [document(rng, True) for _ in range(200)])
    clean = scores(spark, model, [document(rng, False) for _ in range(200)])
    assert sum(s >= 0.5 for s in toxic) >= 190
    assert sum(s < 0.5 for s in clean) >= 190


def test_tolerates_inserted_characters(spark, model):
    rng = random.Random(3)
    text = f"{sentence(rng)} {{}} {sentence(rng)} {sentence(rng)}"
    spelled, gapped, none = scores(spark, model, [text.format(" ".join(w)) for w in (INSULTS, ["block-head", "nit.wit", "dim-witted", "half*wit"], ["house"])])
    assert spelled > 0.5 > none and gapped > 0.5


def test_odd_rows(spark, model):
    rng = random.Random(4)
    long = " ".join(sentence(rng) for _ in range(20_000))
    found = scores(spark, model, [None, "", "same", "same", "é" * 10, "x" * 3_000_000, long])
    assert all(0 <= s <= 1 for s in found) and found[0] == found[1] and found[2] == found[3]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "words", None, "")], ROWS)
    model = fit_toxicity(docs.limit(0), docs)
    assert scores(spark, model, ["words", None]) == [0.0, 0.0]
    assert docs.limit(0).select(toxicity_score(F.col("text"), model)).collect() == []
