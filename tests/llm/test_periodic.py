import hashlib
import random

import numpy as np

from starmart.llm.periodic import collapse_runs, find_runs, run_summary


def brute_runs(words, min_rounds=4, min_words=6):
    """Every maximal stretch for every period, kept when no smaller period fits it."""
    out = []
    n = len(words)
    for q in range(1, n // min_rounds + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            part = words[i:i + length]
            smallest = next(p for p in range(1, q + 1) if part[p:] == part[:-p])
            if length >= max(min_words, min_rounds * q) and smallest == q:
                out.append((i, length, q))
            i = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def looping_row(rnd):
    """A made-up row of words: noise from a small vocabulary with loops put in between."""
    row = []
    for _ in range(rnd.randrange(1, 6)):
        row += [rnd.randrange(rnd.choice([2, 3, 30])) for _ in range(rnd.randrange(12))]
        loop = [rnd.randrange(3) for _ in range(rnd.randrange(1, 9))]
        row += (loop * 9)[:rnd.randrange(1, len(loop) * 8)]
    return row


def test_runs_match_brute_force():
    rnd = random.Random(11)
    found = 0
    for _ in range(3000):
        row = looping_row(rnd)
        want = brute_runs(row)
        assert find_runs(np.array(row, np.int32)) == want, row
        found += len(want)
    assert found > 3000


def test_long_rows():
    assert find_runs(np.zeros(300_000, np.int32)) == [(0, 300_000, 1)]
    loop = np.arange(50_000)
    assert find_runs(np.tile(loop, 4)) == [(0, 200_000, 50_000)]
    assert find_runs(np.tile(loop, 4)[:-1]) == []
    noise = np.random.default_rng(1).integers(0, 50, 100_000)
    assert all(n < 60 for _, n, _ in find_runs(noise))


def test_summary_of_odd_texts(spark):
    # Made up for the test: a looping sentence, a stuck word, nulls, blanks only, repeated rows.
    docs = [(1, "so  it goes on " * 5 + "end"), (2, None), (3, " \n\t"), (None, "no no no no no no"), (1, "a b"), (1, "a b"),
            (4, "x y " * 6)]
    table = spark.createDataFrame([(i, t, "k", 3) for i, t in docs], "doc_id long, text string, runs string, id int")
    texts = {(r.doc_id, r.text) for r in collapse_runs(table).collect()}
    assert texts == {(1, "so it goes on end"), (2, ""), (3, ""), (None, "no"), (1, "a b"), (4, "x y")}
    rows = run_summary(table).collect()
    assert len(rows) == len(docs)
    first = next(r for r in rows if r.doc_id == 1 and r.n_runs)
    assert tuple(first)[1:6] == (1, 0, 20, 4, 5000)
    assert first.runs_sha256 == hashlib.sha256(b"0,20,4\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"so it goes on end").hexdigest()
    empty = next(r for r in rows if r.doc_id == 2)
    assert tuple(empty)[1:] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    assert run_summary(table.limit(0)).count() == 0
