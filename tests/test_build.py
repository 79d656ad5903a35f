"""The whole build on small hand-made CSV exports with edge cases.

Every row below is made up for the test: early, late-in-the-day, across
midnight, undelivered and duplicated orders; a lost leading zero; quoted
commas; empty, quoted-empty and blank categories; repeated coordinates.
"""

import os

import pytest

from starmart.plans.build import BuildOptions, build_star, gold_from_zone, infer_csv_schemas, star_query_over
from starmart.sources.csv import land_csv
from starmart.sources.zones import Zones, zone_path

ORDERS = """order_id,customer_id,order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,2018-01-02 10:56:33,2018-01-10 21:25:13,2018-01-18 00:00:00
o2,c2,2018-01-31 23:59:59,2018-02-15 23:59:59,2018-02-15 00:00:00
o3,c1,2018-02-01 00:00:00,2018-03-01 00:00:01,2018-02-28 23:59:59
o4,c3,2018-03-05 08:00:00,,2018-03-20 00:00:00
o5,c3,2020-02-10 12:00:00,2020-03-02 09:00:00,2020-02-27 00:00:00
o5,c3,2020-02-10 12:00:00,2020-03-02 09:00:00,2020-02-27 00:00:00
"""
CUSTOMERS = """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01037,são paulo,SP
c2,u1,20040,rio de janeiro,RJ
c3,u2,69005,"manaus, centro",AM
"""
PRODUCTS = """product_id,product_category_name,unused
p1,brinquedos,1
p2,,2
p3,"",3
p4," ",4
"""
ITEMS = """order_id,order_item_id,product_id,seller_id,price,freight_value,unused
o1,1,p1,s1,10.50,2,x
o1,2,p2,s2,20.25,3,x
o2,1,p1,s1,10.50,0,x
o3,1,p3,s3,99.00,,x
o4,1,p4,s4,5.00,1,x
"""
SELLERS = """seller_id,seller_zip_code_prefix,seller_city,seller_state
s1,01037,são paulo,SP
s2,20040,rio de janeiro,RJ
s3,99999,nowhere,RS
s4,,unknown,MG
"""
GEO = """geolocation_zip_code_prefix,geolocation_lat,geolocation_lng
01037,-23.0,-46.0
01037,-23.0,-46.0
1037,-26.0,-49.0
20040,-22.5,-43.0
20040,,-44.0
,-1.0,-1.0
30100,-19.5,-43.5
"""
FILES = {"purchases": ORDERS, "buyers": CUSTOMERS, "products": PRODUCTS, "purchase_items": ITEMS,
         "sellers": SELLERS, "geolocation": GEO}


def write_sources(folder, files=FILES, decoys=True):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    if decoys:
        with open(os.path.join(folder, "upper.CSV"), "w") as f:
            f.write("a\n1\n")
        with open(os.path.join(folder, "notes.txt"), "w") as f:
            f.write("a\n1\n")
        os.makedirs(os.path.join(folder, "nest"), exist_ok=True)
        with open(os.path.join(folder, "nest", "f.csv"), "w") as f:
            f.write("a\n1\n")
    return folder


def zones_in(folder):
    return Zones(raw=os.path.join(folder, "raw"), silver=os.path.join(folder, "silver"),
                 gold=os.path.join(folder, "gold"))


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_build_star_edge_cases(spark, scratch):
    src = write_sources(os.path.join(scratch, "src"))
    zones = zones_in(os.path.join(scratch, "zones"))
    report = {(r.layer, r.table_name): r.n_rows for r in build_star(spark, src, zones).collect()}
    assert report == {("silver", "orders"): 6, ("silver", "customers"): 3, ("silver", "products"): 4,
                      ("silver", "items"): 5, ("silver", "sellers"): 4, ("gold", "fact_orders"): 6,
                      ("gold", "dim_customers"): 3, ("gold", "dim_products"): 4, ("gold", "fact_items"): 5,
                      ("gold", "dim_sellers"): 4}
    g = gold_from_zone(spark, zones)
    assert rows(g["fact_orders"], ["order_id", "delivery_delay_days"]) == [
        ("o1", -8), ("o2", 0), ("o3", 1), ("o4", None), ("o5", 4), ("o5", 4)]
    assert str(g["fact_orders"].first()["order_purchase_timestamp"]) in {"2018-01-02", "2018-01-31", "2018-02-01",
                                                                         "2018-03-05", "2020-02-10"}
    assert rows(g["dim_customers"], ["customer_id", "zip_code", "city"]) == [
        ("c1", 1037, "são paulo"), ("c2", 20040, "rio de janeiro"), ("c3", 69005, "manaus, centro")]
    assert rows(g["dim_products"]) == [("p1", "brinquedos"), ("p2", "outros"), ("p3", "outros"), ("p4", " ")]
    assert rows(g["fact_items"], ["order_id", "order_item_id", "price", "freight_value"]) == [
        ("o1", 1, 10.5, 2.0), ("o1", 2, 20.25, 3.0), ("o2", 1, 10.5, 0.0), ("o3", 1, 99.0, None),
        ("o4", 1, 5.0, 1.0)]
    assert rows(g["dim_sellers"]) == [
        ("s1", "são paulo", "SP", -24.0, -47.0, "Brazil"), ("s2", "rio de janeiro", "RJ", -22.5, -43.5, "Brazil"),
        ("s3", "nowhere", "RS", None, None, "Brazil"), ("s4", "unknown", "MG", None, None, "Brazil")]
    assert star_query_over(spark, zones).count() > 0


def test_rerun_is_identical_and_never_doubles(spark, scratch):
    src = write_sources(os.path.join(scratch, "src"))
    zones = zones_in(os.path.join(scratch, "zones"))
    first = rows(build_star(spark, src, zones))
    before = {k: rows(v) for k, v in gold_from_zone(spark, zones).items()}
    assert rows(build_star(spark, src, zones)) == first
    assert {k: rows(v) for k, v in gold_from_zone(spark, zones).items()} == before


def test_dedup_option_keeps_one_copy(spark, scratch):
    src = write_sources(os.path.join(scratch, "src"))
    zones = zones_in(os.path.join(scratch, "zones"))
    report = {(r.layer, r.table_name): r.n_rows
              for r in build_star(spark, src, zones, options=BuildOptions(deduplicate=True)).collect()}
    assert report[("gold", "fact_orders")] == 5


def test_failure_raises_and_writes_no_later_table(spark, scratch):
    bad = dict(FILES, purchase_items=ITEMS.replace("20.25", "abc"))
    src = write_sources(os.path.join(scratch, "src"), bad)
    zones = zones_in(os.path.join(scratch, "zones"))
    with pytest.raises(Exception):
        build_star(spark, src, zones)
    assert not os.path.exists(zone_path(zones.silver, "sellers"))
    assert not os.path.exists(zones.gold)


def test_missing_source_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        build_star(spark, os.path.join(scratch, "nothing"), zones_in(os.path.join(scratch, "z")))
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        land_csv(spark, empty, os.path.join(scratch, "raw"))


def test_overlapping_locations_are_refused(spark, scratch):
    src = write_sources(os.path.join(scratch, "src"))
    with pytest.raises(ValueError):
        build_star(spark, src, Zones(raw=os.path.join(src, "raw"), silver=os.path.join(scratch, "s"),
                                     gold=os.path.join(scratch, "g")))
    with pytest.raises(ValueError):
        build_star(spark, src, Zones(raw=os.path.join(scratch, "r"), silver=os.path.join(scratch, "r", "s"),
                                     gold=os.path.join(scratch, "g")))


def test_landing_skips_decoys_and_keeps_text(spark, scratch):
    src = write_sources(os.path.join(scratch, "src"))
    raw = os.path.join(scratch, "raw")
    got = {r.file_name: r.n_rows for r in land_csv(spark, src, raw).collect()}
    assert got == {f"{t}.csv": text.count("\n") - 1 for t, text in FILES.items()}
    back = spark.read.option("header", True).csv(zone_path(raw, "products.csv"))
    assert sorted(tuple(r) for r in back.collect()) == [
        ("p1", "brinquedos", "1"), ("p2", None, "2"), ("p3", None, "3"), ("p4", " ", "4")]
    assert {r.file_name for r in land_csv(spark, src, raw).collect()} == set(got)


def test_header_only_and_ragged_rows(spark, scratch):
    folder = os.path.join(scratch, "src")
    os.makedirs(folder)
    with open(os.path.join(folder, "h.csv"), "w") as f:
        f.write("a,b\n")
    with open(os.path.join(folder, "r.csv"), "w") as f:
        f.write("a,b\n1\n2,3,4\n")
    schemas = {r.table_name + "." + r.column_name: r.data_type for r in
               infer_csv_schemas(spark, {"h": os.path.join(folder, "h.csv")}).collect()}
    assert schemas == {"h.a": "string", "h.b": "string"}
    got = {r.file_name: r.n_rows for r in land_csv(spark, folder, os.path.join(scratch, "raw")).collect()}
    assert got == {"h.csv": 0, "r.csv": 2}


def test_malformed_zone_root_is_refused():
    with pytest.raises(ValueError):
        zone_path("s3a.//bucket", "sellers")
    assert zone_path("s3a://bucket/", "sellers") == "s3a://bucket/sellers"


def test_declared_schemas_skip_inference_and_agree_with_it(spark, scratch):
    from starmart.sources.tables import EXPORT_SCHEMAS, RAW_TABLES

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for t in RAW_TABLES:
        parts = os.path.join(scratch, "parts", t)
        from starmart.sources.csv import write_csv
        write_csv(spark.read.parquet(f"{root}/{t}.parquet").coalesce(1), parts)
        part = [f for f in os.listdir(parts) if f.endswith(".csv")][0]
        os.link(os.path.join(parts, part), os.path.join(src, f"{t}.csv"))
    inferred = infer_csv_schemas(spark, {t: os.path.join(src, f"{t}.csv") for t in RAW_TABLES})
    declared = {t: [f.split()[1] for f in EXPORT_SCHEMAS[t].split(", ")] for t in RAW_TABLES}
    got = {}
    for r in inferred.orderBy("table_name", "column_position").collect():
        got.setdefault(r.table_name, []).append(r.data_type)
    assert got == declared
    a = build_star(spark, src, zones_in(os.path.join(scratch, "a")))
    b = build_star(spark, src, zones_in(os.path.join(scratch, "b")), options=BuildOptions(schemas=EXPORT_SCHEMAS))
    assert rows(a) == rows(b)
    ga, gb = gold_from_zone(spark, zones_in(os.path.join(scratch, "a"))), gold_from_zone(spark, zones_in(os.path.join(scratch, "b")))
    for name in ga:
        assert rows(ga[name]) == rows(gb[name]), name


def test_s3a_options_take_keys_from_the_caller():
    from starmart.sources.zones import s3a_options

    opts = s3a_options("http://store:9000", ssl=False)
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert not any("key" in k for k in opts)
    # Made-up keys for the test.
    keyed = s3a_options("http://store:9000", access_key="AK-TEST", secret_key="SK-TEST")
    assert keyed["spark.hadoop.fs.s3a.access.key"] == "AK-TEST"
    with pytest.raises(ValueError):
        s3a_options("http://store:9000", access_key="only-one")


def test_failed_warehouse_load_raises(spark, scratch):
    from starmart.sources.jdbc import JdbcTarget, write_jdbc

    df = spark.createDataFrame([(1,)], "x int")
    # A driver class that does not exist: the load must raise, not be logged and skipped.
    target = JdbcTarget(url="jdbc:nowhere://localhost/none", driver="org.example.NoSuchDriver",
                        user="u", password="made-up")
    assert "made-up" not in repr(target)
    with pytest.raises(Exception):
        write_jdbc(df, "t", target)


def test_orders_without_purchase_timestamp_pass_through(spark):
    from starmart.plans import star

    raw = spark.createDataFrame([("o1", "c1", "2018-01-10 21:25:13", "2018-01-18 00:00:00")],
                                "order_id string, customer_id string, order_delivered_customer_date string, "
                                "order_estimated_delivery_date string")
    silver = star.silver_orders(raw)
    assert silver.schema == raw.schema and silver.collect() == raw.collect()
    assert star.fact_orders(silver).first().delivery_delay_days == -8


def test_landing_keeps_quotes_commas_and_line_breaks(spark, scratch):
    from starmart.sources.csv import read_csv

    folder = os.path.join(scratch, "src")
    os.makedirs(folder)
    # Made-up rows: a doubled quote, a quoted comma, a quoted line break, blanks kept.
    with open(os.path.join(folder, "odd.csv"), "w", encoding="utf-8") as f:
        f.write('id,text\n1,"say ""hi"""\n2,"a, b"\n3,"line one\nline two"\n4, padded \n')
    raw = os.path.join(scratch, "raw")
    got = {r.file_name: r.n_rows for r in land_csv(spark, folder, raw, multi_line=True).collect()}
    assert got == {"odd.csv": 4}
    back = read_csv(spark, zone_path(raw, "odd.csv"), infer=False, multiLine=True)
    assert sorted(tuple(r) for r in back.collect()) == [
        ("1", 'say "hi"'), ("2", "a, b"), ("3", "line one\nline two"), ("4", " padded ")]


def test_same_rows_is_a_multiset_comparison(spark):
    from starmart.sources.jdbc import same_rows

    a = spark.createDataFrame([(1, "x", 1.5), (1, "x", 1.5), (2, None, None)], "k int, s string, v double")
    b = spark.createDataFrame([(2, None, None), (1, "x", 1.5), (1, "x", 1.5)], "k bigint, s string, v double")
    c = spark.createDataFrame([(1, "x", 1.5), (2, None, None)], "k int, s string, v double")
    assert same_rows(a, b).first().matches is True
    assert same_rows(a, c).first().matches is False
