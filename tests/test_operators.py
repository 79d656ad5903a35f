"""Small operators and column functions on hand-made rows, plus plan shape checks."""


import pytest
from pyspark.sql import functions as F

from starmart.functions import as_date, as_double, days_between, is_plain_decimal
from starmart.operators import (apply_if_present, count_smaller, derive, enrich, fill_nulls,
                                group_mean, left_join, preview, project, rename, rank_desc_within, row_count,
                                top_k_with_ties, with_constant)
from starmart.plans import star
from starmart.plans.build import star_sql
from tests.conftest import data_root


def test_projection_rename_derive(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert project(df, ["y", "x"]).columns == ["y", "x"]
    assert rename(df, {"y": "z"}).columns == ["x", "z"]
    with pytest.raises(ValueError):
        rename(df, {"missing": "z"})
    assert derive(df, {"x": F.col("x") + 1, "w": F.lit(2)}).columns == ["x", "y", "w"]
    assert with_constant(df, "country", "Brazil").first()["country"] == "Brazil"


def test_apply_if_present_is_case_sensitive(spark):
    df = spark.createDataFrame([(1,)], "Order_Purchase_Timestamp int")
    assert apply_if_present(df, "order_purchase_timestamp", lambda d: d.limit(0)).count() == 1


def test_fill_nulls_keeps_blank_text(spark):
    df = spark.createDataFrame([("a",), (None,), ("",), (" ",)], "c string")
    assert sorted(r.c for r in fill_nulls(df, {"c": "outros"}).collect()) == ["", " ", "a", "outros"]


def test_dates_strict_and_lenient(spark):
    df = spark.createDataFrame([("2020-02-28 23:59:59", "2020-03-01 00:00:01"), (None, "2020-01-01 00:00:00")],
                               "a string, b string")
    got = [r.d for r in df.select(days_between("b", "a").alias("d")).collect()]
    assert got == [2, None]
    bad = spark.createDataFrame([("nope",)], "t string")
    assert bad.select(as_date("t", strict=False).alias("d")).first().d is None
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="not a date: nope"):
                bad.select(as_date("t")).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_money_parsing(spark):
    df = spark.createDataFrame([("89.9",), ("89.90",), ("90",), (None,), ("abc",), (" 1.5\t",), ("1e3",)],
                               "p string")
    rows = df.select(as_double("p", strict=False).alias("d"), is_plain_decimal("p").alias("ok")).collect()
    assert [r.d for r in rows[:4]] == [89.9, 89.9, 90.0, None]
    assert [r.ok for r in rows] == [True, True, True, False, False, True, False]
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="not a number: abc"):
                spark.createDataFrame([("abc",)], "p string").select(as_double("p")).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_left_join_and_enrich_never_fan_out(spark):
    left = spark.createDataFrame([("s1", 1), ("s2", None), ("s3", 9)], "id string, k int")
    lookup = spark.createDataFrame([(1, 2.0), (1, 4.0), (None, 8.0), (9, None)], "key int, v double")
    out = enrich(left, lookup, {"k": "key"}, {"m": F.avg("v")})
    assert sorted(tuple(r) for r in out.collect()) == [("s1", 1, 3.0), ("s2", None, None), ("s3", 9, None)]
    assert left_join(left, lookup, {"k": "key"}).count() == 4
    means = {r.key: r.m for r in group_mean(lookup, ["key"], {"m": "v"}).collect()}
    assert means == {1: 3.0, None: 8.0, 9: None}


def test_preview_and_row_count(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 7, 2]], "x int")
    assert [r.x for r in preview(df, 3, order_by=["x"]).collect()] == [1, 2, 3]
    assert row_count(df).first().n_rows == 6


def test_count_smaller_and_ranks(spark):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    out, n = count_smaller(df, "v", n_buckets=3)
    assert n == len(vals)
    assert {r.i: r.n_smaller for r in out.collect()} == {i: sum(w < v for w in vals) for i, v in enumerate(vals)}
    top = top_k_with_ties(df, "v", 3).collect()
    assert sorted((r.v, r.rank) for r in top) == [(5, 3), (5, 3), (5, 3), (6, 2), (9, 1)]
    g = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 3.0), ("b", 2.0)], "g string, v double")
    assert sorted(tuple(r) for r in rank_desc_within(g, ["g"], "v").collect()) == [
        ("a", 1.0, 3), ("a", 3.0, 1), ("a", 3.0, 1), ("b", 2.0, 1)]


def test_builders_need_no_shuffle_and_no_python(spark):
    root = data_root("sf0.001")
    raw = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in
           ["purchases", "purchase_items", "buyers", "products", "sellers", "geolocation"]}
    for df in [star.silver_orders(raw["purchases"]), star.fact_orders(star.silver_orders(raw["purchases"])),
               star.dim_customers(raw["buyers"]), star.dim_products(raw["products"]),
               star.fact_items(raw["purchase_items"])]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "EvalPython" not in plan
    plan = star.dim_sellers(raw["sellers"], raw["geolocation"])._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def test_repartitioned_input_gives_same_rows(spark):
    root = data_root("sf0.01")
    raw = spark.read.parquet(f"{root}/purchases.parquet")
    a = sorted(map(tuple, star.fact_orders(star.silver_orders(raw)).collect()))
    b = sorted(map(tuple, star.fact_orders(star.silver_orders(raw.repartition(13))).collect()))
    assert a == b


def test_star_sql_over_gold_views(spark):
    root = data_root("sf0.001")
    raw = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in
           ["purchases", "purchase_items", "buyers", "products", "sellers", "geolocation"]}
    gold = star.gold_tables(raw)
    n = star_sql(spark, gold, "SELECT COUNT(*) AS n FROM fact_items i JOIN fact_orders o USING (order_id)").first().n
    assert n == gold["fact_items"].join(gold["fact_orders"], "order_id").count()


def test_time_differences_ignore_daylight_saving(spark):
    from starmart.functions import fractional_days_between, hours_between

    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.sql("SELECT timestamp_ntz'2018-11-03 12:00:00' AS a, timestamp_ntz'2018-11-04 12:00:00.5' AS b")
        r = df.select(hours_between("b", "a").alias("h"), fractional_days_between("a", "b").alias("d")).first()
        assert r.h == pytest.approx(24.0 + 0.5 / 3600)
        assert r.d == pytest.approx(-(1 + 0.5 / 86400))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_start_is_wall_clock(spark):
    from starmart.functions import hour_start

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        r = spark.sql("SELECT timestamp_ntz'2018-11-03 12:40:05' AS a").select(hour_start("a").alias("h")).first()
        assert str(r.h) == "2018-11-03 12:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
