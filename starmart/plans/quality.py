"""Data-quality profiles, referential checks and quarantines of the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.geo import inside_box
from starmart.functions.numbers import is_plain_decimal, strip_blanks
from starmart.functions.text import city_key, normalise_status
from starmart.plans.inputs import once
from starmart.plans.star import fact_items, silver_orders
from starmart.sources.parquet import read_parquet, write_parquet
from starmart.sources.tables import KEY_COLUMNS, RAW_TABLES, read_raw, work_root
from starmart.sources.zones import zone_path


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count and NULL count of every column of every raw export (one scan per table)."""
    parts = []
    for t in RAW_TABLES:
        df = read_raw(spark, root, t)
        counts = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(c)).alias(c) for c in df.columns])
        long = counts.unpivot("__n", df.columns, "column_name", "n_filled")
        parts.append(long.select(F.lit(t).alias("table_name"), "column_name",
                                 F.col("__n").alias("n_rows"),
                                 (F.col("__n") - F.col("n_filled")).alias("n_null")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and distinct non-NULL keys of every raw export.

    One aggregation per table: grouping on every column yields the distinct
    rows with their multiplicities, from which all three counts follow.
    """
    parts = []
    for t in RAW_TABLES:
        df = read_raw(spark, root, t)
        key = KEY_COLUMNS[t]
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
        parts.append(grouped.agg(
            F.sum("__c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
            F.countDistinct(key).alias("n_distinct_keys")).select(F.lit(t).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(name: str, refs: DataFrame, ref_col: str, target: DataFrame, target_col: str) -> DataFrame:
    keys = target.select(F.col(target_col).alias(ref_col)).distinct()
    missing = refs.select(ref_col).join(keys, ref_col, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(ref_col).alias("n_values")).select(
        F.lit(name).alias("check_name"), "n_rows", "n_values")


def orphan_references_job(spark: SparkSession, root: str) -> DataFrame:
    """References that point to no row: lines to orders, products, sellers; orders to customers."""
    items = read_raw(spark, root, "purchase_items")
    orders = read_raw(spark, root, "purchases")
    checks = [
        _orphans("items.order_id", items, "order_id", orders, "order_id"),
        _orphans("items.product_id", items, "product_id", read_raw(spark, root, "products"), "product_id"),
        _orphans("items.seller_id", items, "seller_id", read_raw(spark, root, "sellers"), "seller_id"),
        _orphans("orders.customer_id", orders, "customer_id", read_raw(spark, root, "buyers"), "customer_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def orders_without_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders that no order line names, with their normalised status."""
    orders = once(spark, root, "purchases", ["order_id", "order_status"])
    named = read_raw(spark, root, "purchase_items").select("order_id")
    return orders.join(named, "order_id", "left_anti").select(
        "order_id", normalise_status("order_status").alias("order_status"))


def timeline_violations(orders: DataFrame) -> DataFrame:
    """``(order_id, rule)`` for every broken timeline or status rule; NULL comparisons pass."""
    status = normalise_status("order_status")
    rules = [
        ("approved_before_purchase", F.col("order_approved_at") < F.col("order_purchase_timestamp")),
        ("carrier_before_approval", F.col("order_delivered_carrier_date") < F.col("order_approved_at")),
        ("delivered_before_purchase", F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")),
        ("delivered_without_date", (status == "delivered") & F.col("order_delivered_customer_date").isNull()),
        ("canceled_with_delivery", (status == "canceled") & F.col("order_delivered_customer_date").isNotNull()),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return orders.select("order_id", F.explode(broken).alias("rule")).distinct()


def order_timeline_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the broken timeline rules of the distinct orders as a quarantine table."""
    orders = read_raw(spark, root, "purchases").distinct()
    path = zone_path(work_root(spark, "order_timeline_violations") + "/quarantine", "order_timeline_violations")
    write_parquet(timeline_violations(orders), path)
    return read_parquet(spark, path)


def amount_failure(c: str) -> F.Column:
    """True when an amount is NULL, not a plain decimal once trimmed, or negative."""
    return (F.col(c).isNull() | ~is_plain_decimal(c)
            | F.coalesce(strip_blanks(c).try_cast("double") < 0, F.lit(False)))


def split_bad_amounts(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines with ``reason`` 'price', 'freight' or 'both')."""
    bp, bf = amount_failure("price"), amount_failure("freight_value")
    reason = F.when(bp & bf, "both").when(bp, "price").when(bf, "freight")
    tagged = items.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def quarantine_bad_item_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine lines with bad amounts; build the items fact from the clean ones only."""
    clean, bad = split_bad_amounts(read_raw(spark, root, "purchase_items"))
    out = work_root(spark, "quarantine_bad_item_amounts")
    q = zone_path(f"{out}/quarantine", "purchase_items")
    write_parquet(bad, q)
    write_parquet(fact_items(clean), zone_path(f"{out}/silver", "items"))
    return read_parquet(spark, q)


def geolocation_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Postal prefixes with points outside the country's bounding box, and their share."""
    geo = read_raw(spark, root, "geolocation")
    outside = (F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
               & ~inside_box("geolocation_lat", "geolocation_lng"))
    agg = geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code")).agg(
        F.count(F.lit(1)).alias("n_points"), F.count(F.when(outside, 1)).alias("n_outside"))
    return agg.where(F.col("n_outside") > 0).withColumn("share", F.col("n_outside") / F.col("n_points"))


def city_spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Prefixes whose city is spelled several ways that differ only in case, accents, form or blanks.

    Rows are first counted per (prefix, spelling), so the Unicode folding runs
    once per distinct spelling rather than once per row.
    """
    srcs = [("buyers", "customer_zip_code_prefix", "customer_city"),
            ("sellers", "seller_zip_code_prefix", "seller_city"),
            ("geolocation", "geolocation_zip_code_prefix", "geolocation_city")]
    names = None
    for t, z, c in srcs:
        part = read_raw(spark, root, t).select(F.col(z).alias("zip_code"), F.col(c).alias("city"))
        names = part if names is None else names.unionByName(part)
    spellings = (names.where(F.col("zip_code").isNotNull() & F.col("city").isNotNull())
                 .groupBy("zip_code", "city").agg(F.count(F.lit(1)).alias("n")))
    keyed = spellings.withColumn("city_key", city_key("city"))
    grouped = keyed.groupBy("zip_code", "city_key").agg(
        F.array_sort(F.collect_list("city")).alias("variants"), F.sum("n").cast("bigint").alias("n_rows"))
    return grouped.where(F.size("variants") >= 2).select("zip_code", "city_key", "variants", "n_rows")


def sellers_without_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    """Sellers whose prefix yields no coordinates, with the reason."""
    geo = read_raw(spark, root, "geolocation").groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
        F.count(F.lit(1)).alias("n"))
    sellers = read_raw(spark, root, "sellers").select("seller_id", "seller_zip_code_prefix")
    j = sellers.join(geo, sellers["seller_zip_code_prefix"] == geo["geolocation_zip_code_prefix"], "left")
    reason = (F.when(F.col("seller_zip_code_prefix").isNull(), "null_prefix")
              .when(F.col("n").isNull(), "unknown_prefix").otherwise("null_coordinates"))
    return (j.where(F.col("lat").isNull() | F.col("lng").isNull())
            .select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code"), reason.alias("reason")))


def dedup_silver_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Items fact from order lines kept once when repeated in every raw column; written to silver."""
    items = read_raw(spark, root, "purchase_items").dropDuplicates()
    path = zone_path(work_root(spark, "dedup_silver_items") + "/silver", "items")
    write_parquet(fact_items(items), path)
    return read_parquet(spark, path)


def dedup_silver_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders from order rows kept once when repeated in every column; written to silver."""
    orders = read_raw(spark, root, "purchases").dropDuplicates()
    path = zone_path(work_root(spark, "dedup_silver_orders") + "/silver", "orders")
    write_parquet(silver_orders(orders), path)
    return read_parquet(spark, path)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _null_profile_sql() -> str:
    cols = {
        "purchases": ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date"],
        "purchase_items": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                           "price", "freight_value"],
        "buyers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                   "customer_state"],
        "products": ["product_id", "product_category_name", "product_name_length", "product_description_length",
                     "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                     "product_width_cm"],
        "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
        "geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
                        "geolocation_state"],
    }
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_rows, "
             f"COUNT(*) - COUNT({c}) AS n_null FROM {t}" for t, cs in cols.items() for c in cs]
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS n_rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows, "
    f"(SELECT COUNT(DISTINCT {KEY_COLUMNS[t]}) FROM {t}) AS n_distinct_keys"
    for t in RAW_TABLES)

ORPHAN_REFERENCES_SQL = """
SELECT 'items.order_id' AS check_name, COUNT(*) AS n_rows, COUNT(DISTINCT order_id) AS n_values
FROM purchase_items WHERE order_id NOT IN (SELECT order_id FROM purchases)
UNION ALL
SELECT 'items.product_id', COUNT(*), COUNT(DISTINCT product_id)
FROM purchase_items WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'items.seller_id', COUNT(*), COUNT(DISTINCT seller_id)
FROM purchase_items WHERE seller_id NOT IN (SELECT seller_id FROM sellers)
UNION ALL
SELECT 'orders.customer_id', COUNT(*), COUNT(DISTINCT customer_id)
FROM purchases WHERE customer_id NOT IN (SELECT customer_id FROM buyers)
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT order_id, lower(trim(order_status)) AS order_status FROM purchases
WHERE order_id NOT IN (SELECT order_id FROM purchase_items)
"""

ORDER_TIMELINE_VIOLATIONS_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchases)
SELECT order_id, 'approved_before_purchase' AS rule FROM o WHERE order_approved_at < order_purchase_timestamp
UNION
SELECT order_id, 'carrier_before_approval' FROM o WHERE order_delivered_carrier_date < order_approved_at
UNION
SELECT order_id, 'delivered_before_purchase' FROM o
WHERE order_delivered_customer_date < order_purchase_timestamp
UNION
SELECT order_id, 'delivered_without_date' FROM o
WHERE lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL
UNION
SELECT order_id, 'canceled_with_delivery' FROM o
WHERE lower(trim(order_status)) = 'canceled' AND order_delivered_customer_date IS NOT NULL
"""

QUARANTINE_BAD_ITEM_AMOUNTS_SQL = r"""
WITH t AS (
  SELECT *,
    price IS NULL OR NOT regexp_matches(regexp_replace(price, '^\s+|\s+$', '', 'g'),
                                        '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
      OR COALESCE(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) < 0, false) AS bp,
    freight_value IS NULL OR NOT regexp_matches(regexp_replace(freight_value, '^\s+|\s+$', '', 'g'),
                                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
      OR COALESCE(TRY_CAST(regexp_replace(freight_value, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) < 0, false) AS bf
  FROM purchase_items)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CASE WHEN bp AND bf THEN 'both' WHEN bp THEN 'price' ELSE 'freight' END AS reason
FROM t WHERE bp OR bf
"""

GEOLOCATION_OUTLIERS_SQL = """
WITH g AS (
  SELECT geolocation_zip_code_prefix AS zip_code,
         geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
           AND NOT (geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34) AS outside
  FROM geolocation)
SELECT zip_code, COUNT(*) AS n_points, COUNT(*) FILTER (WHERE outside) AS n_outside,
       COUNT(*) FILTER (WHERE outside) / COUNT(*) AS share
FROM g GROUP BY 1 HAVING COUNT(*) FILTER (WHERE outside) > 0
"""

SELLERS_WITHOUT_COORDINATES_SQL = """
WITH g AS (SELECT geolocation_zip_code_prefix AS zip, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng,
                  COUNT(*) AS n FROM geolocation GROUP BY 1)
SELECT seller_id, seller_zip_code_prefix AS zip_code,
       CASE WHEN seller_zip_code_prefix IS NULL THEN 'null_prefix'
            WHEN g.n IS NULL THEN 'unknown_prefix' ELSE 'null_coordinates' END AS reason
FROM sellers LEFT JOIN g ON seller_zip_code_prefix = g.zip
WHERE g.lat IS NULL OR g.lng IS NULL
"""

DEDUP_SILVER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id,
       CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value
FROM (SELECT DISTINCT * FROM purchase_items)
"""

DEDUP_SILVER_ORDERS_SQL = """
SELECT * REPLACE (CAST(order_purchase_timestamp AS DATE) AS order_purchase_timestamp)
FROM (SELECT DISTINCT * FROM purchases)
"""
