import random

import numpy as np
import pytest

from starmart.llm import fitting, quality


def text(rnd, good, n=None):
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randrange(2, 8))) for _ in range(n or rnd.randrange(20, 80))]
    if not good:
        words = rnd.choice([[w + "***" for w in words], [w.upper() + "!!" for w in words], [w for w in words for _ in range(5)]])
    return " ".join(words) + "."


def test_held_out_accuracy_and_odd_rows(spark):
    rnd = random.Random(9)
    rows = [(i, text(rnd, i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, digits double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400], "doc_id long, quality int")
    rules = quality.fit_rules(docs, labels)
    assert 1 < len(rules) < 150
    odd = spark.createDataFrame([(None, "no id", 0.0), (900, None, 0.0), (901, "", 0.0), (902, "x" * 200_000, 0.0)], docs.schema)
    scores = quality.score_quality(docs.union(odd), rules).collect()
    by_id = {r.doc_id: r.score for r in scores}
    assert len(scores) == 604 and all(0 <= r.score <= 1 for r in scores) and by_id[900] == by_id[901]
    assert sum((by_id[i] >= 0.5) == bool(y) for i, _, y in rows[400:]) >= 190


def test_tree_paths():
    tree = """  Tree 0 (weight 1.0):
    If (feature 0 <= 5.0)
     Predict: 0.0
    Else (feature 0 > 5.0)
     If (feature 1 <= 1.0E-4)
      Predict: 1.0
     Else (feature 1 > 1.0E-4)
      Predict: 0.0
"""
    assert quality.tree_paths(tree) == ["capitals <= 1.0E-4D AND characters > 5.0D", "capitals > 1.0E-4D AND characters > 5.0D",
                                        "characters <= 5.0D"]


def test_one_class_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.score_quality(docs, quality.fit_rules(docs, labels)).first().score > 0.99
    assert quality.score_quality(docs.limit(0), quality.fit_rules(docs.limit(0), labels)).count() == 0


def test_statistics_of_texts(spark):
    docs = spark.createDataFrame([(1, "A a a b.\n1!"), (2, None), (3, "é|")], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.text_statistics(docs, "text", "doc_id").collect()}
    one = rows[1]
    assert (one.characters, one.capitals, one.digits, one.line_breaks) == (11, 1 / 11, 1 / 11, 1 / 11)
    assert (one.letters_per_word, one.distinct_words, one.repeated_words) == (11 / 5, 4 / 5, 1 / 5)
    assert set(rows[2][1:]) == {0.0} and rows[3].bars == 0.5


def test_lasso_meets_its_optimality_conditions():
    rnd = np.random.default_rng(4)
    x = rnd.random((400, 12)) < 0.5
    y = rnd.random(400) < np.where(x[:, 0], 0.9, 0.2)
    w = fitting.fit_lasso(np.column_stack([x, y]), penalty=0.02)
    slope = np.column_stack([np.ones(400), x]).T @ (1 / (1 + np.exp(-(w[0] + x @ w[1:]))) - y) / 400
    assert w[1] > 1 and 0 < (w[1:] == 0).sum() and abs(slope[0]) < 1e-4
    assert np.abs(slope[1:]).max() < 0.02 + 1e-4
    assert slope[1:][w[1:] != 0] == pytest.approx(-0.02 * np.sign(w[1:][w[1:] != 0]), abs=1e-4)
