"""Data-quality jobs against their reference SQL, and a hand-made spelling case."""

import pytest

from starmart.plans import quality
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (quality.null_profile_job, quality.NULL_PROFILE_SQL),
    (quality.duplicate_profile_job, quality.DUPLICATE_PROFILE_SQL),
    (quality.orphan_references_job, quality.ORPHAN_REFERENCES_SQL),
    (quality.orders_without_items_job, quality.ORDERS_WITHOUT_ITEMS_SQL),
    (quality.order_timeline_violations_job, quality.ORDER_TIMELINE_VIOLATIONS_SQL),
    (quality.quarantine_bad_item_amounts_job, quality.QUARANTINE_BAD_ITEM_AMOUNTS_SQL),
    (quality.geolocation_outliers_job, quality.GEOLOCATION_OUTLIERS_SQL),
    (quality.sellers_without_coordinates_job, quality.SELLERS_WITHOUT_COORDINATES_SQL),
    (quality.dedup_silver_items_job, quality.DEDUP_SILVER_ITEMS_SQL),
    (quality.dedup_silver_orders_job, quality.DEDUP_SILVER_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, sf):
    root = data_root(sf)
    assert_matches(job(spark, root), sql, root)


def test_bad_amounts_split_is_exact(spark):
    rows = [("o1", 1, "p", "s", None, "10.50", "2"),
            ("o1", 2, "p", "s", None, " 3.5 ", "0"),
            ("o2", 1, "p", "s", None, "abc", "1"),
            ("o3", 1, "p", "s", None, "-1", "1e3"),
            ("o4", 1, "p", "s", None, None, "-0.01"),
            ("o5", 1, "p", "s", None, "7.", ".5")]
    df = spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, seller_id string, "
                                     "shipping_limit_date timestamp_ntz, price string, freight_value string")
    clean, bad = quality.split_bad_amounts(df)
    reasons = {(r.order_id, r.order_item_id): r.reason for r in bad.collect()}
    assert reasons == {("o2", 1): "price", ("o3", 1): "both", ("o4", 1): "both"}
    assert clean.count() + bad.count() == df.count()


def test_city_spelling_variants_folds_case_accents_and_forms(spark, tmp_path):
    import unicodedata

    sp = "são paulo"
    decomposed = unicodedata.normalize("NFD", sp)
    buyers = spark.createDataFrame(
        [("c1", "u1", 1037, sp, "SP"), ("c2", "u2", 1037, "SAO PAULO", "SP"),
         ("c3", "u3", 1037, sp + " ", "SP"), ("c4", "u4", 2000, "rio", "RJ"), ("c5", "u5", None, "Sao Paulo", "SP"),
         ("c6", "u6", 1037, None, "SP")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, "
        "customer_state string")
    sellers = spark.createDataFrame([("s1", 1037, decomposed, "SP"), ("s2", 2000, "rio", "RJ")],
                                    "seller_id string, seller_zip_code_prefix int, seller_city string, "
                                    "seller_state string")
    geo = spark.createDataFrame([(1037, -23.5, -46.6, sp, "SP"), (2000, -22.9, -43.2, "Rio", "RJ")],
                                "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
                                "geolocation_city string, geolocation_state string")
    root = str(tmp_path)
    for name, df in [("buyers", buyers), ("sellers", sellers), ("geolocation", geo)]:
        df.write.parquet(f"{root}/{name}.parquet")
    got = {(r.zip_code, r.city_key): (tuple(r.variants), r.n_rows)
           for r in quality.city_spelling_variants_job(spark, root).collect()}
    assert got == {
        (1037, "sao paulo"): (tuple(sorted([sp, "SAO PAULO", sp + " ", decomposed], key=lambda s: s.encode())), 5),
        (2000, "rio"): (("Rio", "rio"), 3),
    }


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_city_spelling_variants_match_python_over_all_rows(spark, sf):
    from starmart.functions.text import fold_name
    from tests.oracle import duck

    root = data_root(sf)
    _, rows = duck("""SELECT customer_zip_code_prefix, customer_city FROM buyers
                      UNION ALL SELECT seller_zip_code_prefix, seller_city FROM sellers
                      UNION ALL SELECT geolocation_zip_code_prefix, geolocation_city FROM geolocation""", root)
    groups = {}
    for z, c in rows:
        if z is None or c is None:
            continue
        g = groups.setdefault((z, fold_name(c)), {})
        g[c] = g.get(c, 0) + 1
    want = {k: (tuple(sorted(v, key=lambda s: s.encode())), sum(v.values())) for k, v in groups.items() if len(v) >= 2}
    got = {(r.zip_code, r.city_key): (tuple(r.variants), r.n_rows)
           for r in quality.city_spelling_variants_job(spark, root).collect()}
    assert got == want
