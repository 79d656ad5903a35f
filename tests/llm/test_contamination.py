import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starmart.llm import contamination
from starmart.llm.contamination import find_passages, without_passages


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def brute_force(docs, items):
    """Pairs of which some window, as long as the item, is similar enough."""
    out = set()
    for doc, text in docs:
        words = re.findall(r"\w+", (text or "").lower())
        for item, wanted in items:
            own = re.findall(r"\w+", (wanted or "").lower())
            b = shingles(own)
            if 0 < len(own) < 5 and own in [words[s:s + len(own)] for s in range(len(words))]:
                out.add((doc, item))
            for s in range(max(1, len(words) - len(own) + 1)):
                a = shingles(words[s:s + len(own)])
                if b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                    out.add((doc, item))
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(8)
    vocab = [f"w{i}é" for i in range(300)]
    items = [(i, " ".join(rnd.choices(vocab, k=rnd.choice([30, 30, 60])))) for i in range(12)]
    items += [(50, "too short"), (51, None), (52, "echo " * 20), items[0]]
    docs = [(900, None), (901, ""), (902, "Echo, " * 40), (None, "no id " * 9), (903, "far too (short)."), (904, "too, Short"),
            (905, "long " * 5_000 + items[3][1])]
    for i in range(60):
        passage = rnd.choice(items[:12])[1].split()
        for _ in range(i % 4):                       # edits that push some copies under the limit
            at = rnd.randrange(len(passage))
            passage[at:at + 1] = rnd.choice([[], [rnd.choice(vocab)], [passage[at], "extra"]])
        around = [rnd.choices(vocab, k=rnd.randrange(80)) for _ in range(2)]
        docs.append((i, ", ".join(around[0] + passage + around[1]).upper()))
    d = spark.createDataFrame(docs + docs[5:7], "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS shingle")
    b = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS doc_id")
    got = find_passages(d, b).collect()
    assert {(r.doc_id, r.item_id) for r in got} == brute_force(docs, items) and len(got) > 20
    clean = without_passages(d, b)
    assert clean.columns == d.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {r.doc_id for r in got}


def test_unrelated_texts_are_no_candidates(spark):
    rnd = random.Random(3)
    rows = [(i, 34, [rnd.getrandbits(63) for _ in range(30)]) for i in range(600)]
    rows = spark.createDataFrame(rows, "id int, n int, own array<bigint>").withColumn(
        "fp", contamination._fingerprint(F.col("own"), F.lit(7)))
    same = contamination.candidates(rows.withColumnRenamed("fp", "window_fp"), rows.select(F.col("id").alias("item"), "n", "fp"))
    pairs = [(r.id, r.item) for r in same.select("id", "item").collect()]
    assert len(set(pairs)) == len(pairs) < 600 * 600 / 100 and {(i, i) for i in range(600)} <= set(pairs)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = none.withColumnRenamed("doc_id", "item_id")
    some = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert find_passages(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert without_passages(some, items).count() == 1
