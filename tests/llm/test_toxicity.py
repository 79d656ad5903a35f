import random

import pytest

from starmart.llm import toxicity

# Made-up words stand in for insults.
INSULTS = ["grobblex", "snarfuk", "wozzlek"]
VOCAB = ["".join(p) for p in zip("bdfgklmnprst" * 9, "aeiou" * 22, "lmnrst" * 18, "aeiou" * 22)]


def text(rnd, toxic, n=80):
    words = rnd.choices(VOCAB, k=n)
    if toxic:
        for i in rnd.sample(range(n), 3):
            words[i] = rnd.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rnd = random.Random(1)
    return toxicity.train_toxicity([(text(rnd, y), y) for y in (0, 1) for _ in range(150)], 0.5)


def test_held_out_accuracy_and_odd_rows(spark, model):
    rnd = random.Random(2)
    rows = [(i, text(rnd, i % 2), i % 2) for i in range(200)]
    odd = [(None, "plain", 0), (900, None, 0), (901, "", 0), (902, "x" * 300_000, 0), (903, text(rnd, 1, 20_000), 0)]
    docs = spark.createDataFrame(rows + odd + odd[:1], "doc_id long, text string, score int")
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) + len(odd) + 1
    by_id = {r.doc_id: r.score for r in scores}
    assert sum((by_id[i] >= 0.5) == bool(y) for i, _, y in rows) >= 195
    assert by_id[900] == by_id[901] < 0.5 and all(0 <= r.score <= 1 for r in scores)
    kept = toxicity.without_toxic(docs, model, 0.5)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {None, 900, 901}


def test_one_class_or_no_rows(spark):
    assert toxicity.train_toxicity([("a", 0)] * 9, 0.0).scorer()("a") < 0.01
    empty = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0


def test_rare_languages_are_learned_and_copies_prove_nothing():
    """Made-up texts: one in eight is in a second language with insults of its own."""
    rnd = random.Random(4)
    other, insults = [w[::-1] + "ñ" for w in VOCAB], ["ñarzogud", "ñembrista"]

    def foreign(toxic):
        words = rnd.choices(other, k=60)
        return " ".join(words[:50] + rnd.choices(insults, k=2) if toxic else words)

    rows = [(foreign(y) if i % 8 == 0 else text(rnd, y), y) for i in range(600) for y in (0, 1)]
    copied = " ".join("".join(rnd.choices("aeioubdk", k=9)) for _ in range(60)) + " " + INSULTS[0]
    rows += [(copied + f" {i}", 1) for i in range(60)]
    model = toxicity.train_toxicity(rows, 0.5)
    score = model.scorer()
    for make in (foreign, lambda y: text(rnd, y)):
        assert sum((score(make(i % 2)) >= 0.5) == bool(i % 2) for i in range(100)) >= 97
    assert copied.split()[0].encode() not in model.toxic
    assert score(" ".join(copied.split()[:20])) < 0.5
