"""Approximate queries checked against exact answers within their stated error."""

import math

import pytest

from starmart.plans import approx
from tests.conftest import data_root
from tests.oracle import duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, sf):
    root = data_root(sf)
    _, exact = duck("""SELECT b.customer_state, COUNT(DISTINCT b.customer_unique_id)
                       FROM purchases o JOIN buyers b ON o.customer_id = b.customer_id GROUP BY 1""", root)
    got = {r.customer_state: r.est_persons for r in approx.approx_distinct_buyers_by_state_job(spark, root).collect()}
    assert set(got) == {s for s, _ in exact}
    for s, n in exact:
        assert abs(got[s] - n) <= 0.05 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_products_within_five_percent(spark, sf):
    root = data_root(sf)
    _, exact = duck("""SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE), COUNT(DISTINCT i.product_id)
                       FROM purchase_items i JOIN purchases o ON i.order_id = o.order_id GROUP BY 1""", root)
    got = {r.month: r.est_products for r in approx.approx_distinct_products_by_month_job(spark, root).collect()}
    assert set(got) == {m for m, _ in exact}
    for m, n in exact:
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_error(spark, sf):
    root = data_root(sf)
    _, rows = duck("""WITH o AS (SELECT DISTINCT * FROM purchases), b AS (SELECT DISTINCT * FROM buyers)
                      SELECT b.customer_state, list_sort(list(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                                    CAST(order_delivered_customer_date AS DATE))))
                      FROM o JOIN b ON o.customer_id = b.customer_id
                      WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1""", root)
    got = {r.customer_state: r for r in approx.approx_delay_quantiles_job(spark, root).collect()}
    assert set(got) == {s for s, _ in rows}
    for s, vals in rows:
        n = len(vals)
        assert got[s].n_delivered == n
        for q, est in [(0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)]:
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert est in set(vals[lo - 1:hi]), (s, q, est)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_hitter_sellers(spark, sf):
    root = data_root(sf)
    _, rows = duck("SELECT seller_id, COUNT(*) FROM purchase_items GROUP BY 1", root)
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r.seller_id: r.est_lines for r in approx.approx_top_sellers_job(spark, root).collect()}
    for s, c in exact.items():
        if c >= 0.02 * n:
            assert s in got
        if c < 0.01 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.005 * n
