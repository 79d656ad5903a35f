"""Connected components checked against a union-find over the same links."""

import pytest

from starmart.operators.graph import connected_components
from starmart.plans import graph as graph_plans
from starmart.plans.graph import BUYER_SELLER_COMPONENTS_SQL, buyer_seller_components_job
from tests.conftest import data_root
from tests.oracle import assert_matches, duck


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_on_small_graph(spark):
    edges = [("b", "a"), ("c", "b"), ("e", "d"), ("f", "f"), ("z", "y"), ("y", "x"), ("x", "w"), ("w", "v")]
    nodes = sorted({n for e in edges for n in e} | {"q"})
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "a string, b string"))
    assert {r.node: r.component for r in got.collect()} == union_find(nodes, edges)


def test_components_long_chain_and_star(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    star = [("hub", f"s{i:03d}") for i in range(200)]
    edges = chain + star + [("n0150", "s007")]
    nodes = sorted({n for e in edges for n in e})
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "a string, b string"))
    assert {r.node: r.component for r in got.collect()} == union_find(nodes, edges)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_buyer_seller_components_match_union_find(spark, sf):
    root = data_root(sf)
    _, links = duck("""WITH o AS (SELECT DISTINCT order_id, customer_id FROM purchases),
                       po AS (SELECT o.order_id, b.customer_unique_id FROM o JOIN buyers b USING (customer_id))
                       SELECT DISTINCT po.customer_unique_id, i.seller_id FROM purchase_items i JOIN po USING (order_id)""",
                    root)
    _, persons = duck("""SELECT DISTINCT b.customer_unique_id FROM purchases o JOIN buyers b USING (customer_id)""", root)
    nodes = [(p, "person") for (p,) in persons] + list({(s, "seller") for _, s in links})
    want = union_find(nodes, [((p, "person"), (s, "seller")) for p, s in links])
    got = {(r.node_id, r.node_kind): r.component for r in buyer_seller_components_job(spark, root).collect()}
    assert got == {n: c[0] for n, c in want.items()}
    assert_matches(buyer_seller_components_job(spark, root), BUYER_SELLER_COMPONENTS_SQL, root)


def test_persons_are_not_nodes_of_the_group_search(spark, scratch, monkeypatch):
    """Made-up purchases: persons 0 to 8 buy from seller A, 8 from B too, 9 from C only, 10 without a line."""
    spark.range(11).selectExpr("'o' || id AS order_id", "'c' || id AS customer_id").write.parquet(f"{scratch}/purchases.parquet")
    spark.range(11).selectExpr("'c' || id AS customer_id", "'p' || id AS customer_unique_id").write.parquet(f"{scratch}/buyers.parquet")
    lines = [(f"o{i}", 1, "A") for i in range(9)] + [("o8", 2, "B"), ("o9", 1, "C")]
    spark.createDataFrame(lines, "order_id string, order_item_id int, seller_id string").write.parquet(f"{scratch}/purchase_items.parquet")
    seen, search = [], graph_plans.connected_components
    monkeypatch.setattr(graph_plans, "connected_components", lambda n, e: seen.append((n.distinct().count(), e.count())) or search(n, e))
    got = {r.node_id: r.component for r in graph_plans.buyer_seller_components_job(spark, scratch).collect()}
    assert got == {**{f"p{i}": "A" for i in range(9)}, "A": "A", "B": "A", "p9": "C", "C": "C", "p10": "p10"}
    assert seen == [(3, 1)]
