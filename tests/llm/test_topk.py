import math

import numpy as np

from starmart.llm import topk


def brute_force(rows, queries, k):
    out = set()
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for q, a in usable:
        if q in queries:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(topk, "QUERY_VALUES_AT_ONCE", 35)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=5), 1)]) for i in range(400)]      # coarse: many ties
    rows += [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 5),
             (1003, [float("inf")] * 5), (1020, [0.0] * 5), (1040, [-30.0, 3.5, 0.0, 0.0, 1e3])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS id", "2 AS q")
    got = topk.top_k(df, df.where("vec_id % 20 = 0"), k=6).collect()
    assert {tuple(r) for r in got} == brute_force(rows, {i for i, _ in rows if i % 20 == 0}, 6)


def test_shorter_vectors_count_as_filled_with_zeros(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [-3.0]), (2, [1.0, 1.0, -9.0]), (3, [])], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id): r.score // 4096 for r in topk.top_k(df, df).collect()}
    assert got == {(0, 1): -3, (1, 0): -3, (0, 2): 3, (2, 0): 3, (1, 2): -3, (2, 1): -3} | {
        pair: 0 for i in range(3) for pair in ((i, 3), (3, i))}


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.top_k(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 64 * 128)]
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0
