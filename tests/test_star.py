"""Star-schema builders against their reference SQL on the sf0.01 exports."""

import pytest

from starmart.plans import star
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (star.silver_orders_job, star.SILVER_ORDERS_SQL),
    (star.fact_orders_job, star.FACT_ORDERS_SQL),
    (star.dim_customers_job, star.DIM_CUSTOMERS_SQL),
    (star.dim_products_job, star.DIM_PRODUCTS_SQL),
    (star.fact_items_job, star.FACT_ITEMS_SQL),
    (star.dim_sellers_job, star.DIM_SELLERS_SQL),
    (star.zip_centroids_job, star.ZIP_CENTROIDS_SQL),
    (star.dim_customers_geo_job, star.DIM_CUSTOMERS_GEO_SQL),
    (star.preview_orders_job, star.PREVIEW_ORDERS_SQL),
    (star.star_query_job, star.STAR_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, sf):
    root = data_root(sf)
    assert_matches(job(spark, root), sql, root)


def test_gold_row_counts_equal_inputs(spark):
    root = data_root("sf0.01")
    raw = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in
           ["purchases", "purchase_items", "buyers", "products", "sellers", "geolocation"]}
    g = star.gold_tables(raw)
    assert g["fact_orders"].count() == raw["purchases"].count()
    assert g["fact_items"].count() == raw["purchase_items"].count()
    assert g["dim_customers"].count() == raw["buyers"].count()
    assert g["dim_products"].count() == raw["products"].count()
    assert g["dim_sellers"].count() == raw["sellers"].count()


def test_schemas(spark):
    root = data_root("sf0.001")
    fo = star.fact_orders_job(spark, root)
    assert [f.simpleString() for f in fo.schema.fields] == [
        "order_id:string", "customer_id:string", "order_status:string", "order_purchase_timestamp:date",
        "order_approved_at:timestamp_ntz", "order_delivered_carrier_date:timestamp_ntz",
        "order_delivered_customer_date:timestamp_ntz", "order_estimated_delivery_date:timestamp_ntz",
        "delivery_delay_days:int"]
    ds = star.dim_sellers_job(spark, root)
    assert ds.columns == ["seller_id", "seller_city", "seller_state", "seller_lat", "seller_lng", "country"]
