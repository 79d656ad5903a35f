"""Distributed ranking and median operators against brute force on random rows."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators.quantiles import exact_median
from starmart.operators.ranking import count_smaller, top_k_with_ties

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.integers(-5, 12)), min_size=1, max_size=60)


@SETTINGS
@given(vals=values, buckets=st.integers(1, 9))
def test_count_smaller_matches_brute_force(spark, vals, buckets):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    out, n = count_smaller(df, "v", n_buckets=buckets)
    present = [v for v in vals if v is not None]
    assert n == len(present)
    got = {r.i: r.n_smaller for r in out.collect()}
    assert got == {i: (None if v is None else sum(w < v for w in present)) for i, v in enumerate(vals)}


@SETTINGS
@given(vals=values, k=st.integers(1, 6))
def test_top_k_with_ties_matches_brute_force(spark, vals, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    present = [v for v in vals if v is not None]
    want = {}
    for i, v in enumerate(vals):
        if v is None:
            continue
        rank = 1 + sum(w > v for w in present)
        if rank <= k:
            want[i] = rank
    assert {r.i: r.rank for r in top_k_with_ties(df, "v", k).collect()} == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.integers(0, 20))),
                     min_size=1, max_size=60))
def test_exact_median_matches_statistics(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vs = [v for h, v in rows if h == g and v is not None]
        if vs:
            want[g] = float(statistics.median(vs))
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), max_size=40),
       extra=st.lists(st.integers(0, 30), max_size=5))
def test_connected_components_match_union_find(spark, edges, extra):
    from starmart.operators.graph import connected_components

    def name(i):
        return f"n{i:02d}"
    nodes = sorted({name(i) for e in edges for i in e} | {name(i) for i in extra})
    if not nodes:
        return
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(name(a)), find(name(b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame([(name(a), name(b)) for a, b in edges] or [("x", "x")],
                                                     "a string, b string").where("a != 'x'"))
    assert {r.node: r.component for r in got.collect()} == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-3, 15)),
                     min_size=1, max_size=80),
       buckets=st.integers(1, 6))
def test_rank_within_groups_matches_brute_force(spark, rows, buckets):
    from starmart.operators.ranking import rank_desc_within

    df = spark.createDataFrame([(i, g, float(v)) for i, (g, v) in enumerate(rows)], "i int, g string, v double")
    got = {r.i: r.rank for r in rank_desc_within(df, ["g"], "v", n_buckets=buckets).collect()}
    want = {i: 1 + sum(1 for h, w in rows if h == g and w > v) for i, (g, v) in enumerate(rows)}
    assert got == want
