"""The star schema: silver cleaning, two facts, three dimensions and the flagship query.

Each builder is a pure DataFrame -> DataFrame function; the ``*_job`` functions
read the raw exports from a folder, write the silver and gold tables the step
owns under a fresh folder of the session's checkpoint directory, and return the
gold table read back.  ``*_SQL`` constants state the same results as DuckDB SQL
over views named after the raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import as_date, days_between
from starmart.functions.numbers import as_double, as_money, as_type, money_to_double
from starmart.operators.basic import apply_if_present, fill_nulls, preview
from starmart.operators.joins import enrich
from starmart.sources.parquet import read_parquet, write_parquet
from starmart.sources.tables import read_raw, work_root
from starmart.sources.zones import zone_path

# Category given to products that have none ("others").
DEFAULT_CATEGORY = "outros"
# Country of every seller of the marketplace.
DEFAULT_COUNTRY = "Brazil"


# --------------------------------------------------------------------------- builders

def silver_orders(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Orders with ``order_purchase_timestamp`` as its calendar date, if the column exists.

    Every other column, and every row, passes through unchanged.
    """
    return apply_if_present(
        raw, "order_purchase_timestamp",
        lambda d: d.withColumn("order_purchase_timestamp", as_date("order_purchase_timestamp", strict)))


def fact_orders(silver: DataFrame, strict: bool = True) -> DataFrame:
    """Silver orders plus ``delivery_delay_days`` = date(delivered) - date(estimated).

    Positive is late, negative early, NULL when either date is missing.
    """
    return silver.withColumn(
        "delivery_delay_days",
        days_between("order_delivered_customer_date", "order_estimated_delivery_date", strict))


def dim_customers(raw: DataFrame) -> DataFrame:
    """Both customer ids, with postal prefix, city and state under short names."""
    return raw.select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"))


def dim_products(raw: DataFrame, default_category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Product id and category; a NULL category becomes ``default_category``.

    The category is cast to string first so that a column inferred as another
    type still takes the text default.
    """
    out = raw.select("product_id", F.col("product_category_name").cast("string").alias("category_name"))
    return fill_nulls(out, {"category_name": default_category})


def fact_items(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Four ids and the line number, with price and freight read from text as doubles."""
    return raw.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        as_double("price", strict).alias("price"),
        as_double("freight_value", strict).alias("freight_value"))


def fact_payments(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Every payment with its value read from text as a double."""
    return raw.withColumn("payment_value", as_double("payment_value", strict))


def fact_reviews(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Every review with its comment untouched, the score as a number and the day as a timestamp."""
    return raw.select(
        "review_id", "order_id", as_type("review_score", "int", strict).alias("review_score"), "review_comment_message",
        as_type("review_creation_date", "timestamp_ntz", strict).alias("review_creation_date"))


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean coordinate and point count of every postal prefix, the NULL prefix included."""
    return geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code")).agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.count(F.lit(1)).alias("n_points"))


def dim_sellers(sellers: DataFrame, geo: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Sellers with the mean coordinates of their postal prefix and a constant country.

    The geolocation points are reduced to one row per prefix before the join,
    so every seller appears exactly once; a NULL prefix matches nothing.
    """
    enriched = enrich(
        sellers, geo, on={"seller_zip_code_prefix": "geolocation_zip_code_prefix"},
        aggregates={"seller_lat": F.avg("geolocation_lat"), "seller_lng": F.avg("geolocation_lng")})
    return enriched.select(
        "seller_id", "seller_city", "seller_state", "seller_lat", "seller_lng",
        F.lit(country).alias("country"))


def dim_customers_geo(buyers: DataFrame, geo: DataFrame) -> DataFrame:
    """The customer dimension with the mean coordinates of each customer's prefix."""
    enriched = enrich(
        dim_customers(buyers), geo, on={"zip_code": "geolocation_zip_code_prefix"},
        aggregates={"customer_lat": F.avg("geolocation_lat"), "customer_lng": F.avg("geolocation_lng")})
    return enriched.select("customer_id", "customer_unique_id", "zip_code", "city", "state",
                           "customer_lat", "customer_lng")


def star_query(items: DataFrame, orders: DataFrame, customers: DataFrame,
               products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items, persons, revenue and lateness per seller state and product category.

    Inner joins of the items fact to the four other gold tables; every
    combination of matching rows counts.  Revenue is summed as DECIMAL(18, 2).
    """
    # Orders meet customers first (both order-sized), so the items, the largest
    # table, are shuffled once, by order_id; inner joins keep every combination.
    order_person = (orders.select("order_id", "customer_id", "delivery_delay_days")
                    .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))
    joined = (items.select("order_id", "product_id", "seller_id", "price")
              .join(order_person, "order_id")
              .join(products.select("product_id", "category_name"), "product_id")
              .join(sellers.select("seller_id", "seller_state"), "seller_id"))
    return joined.groupBy("seller_state", "category_name").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("customer_unique_id").alias("n_customers"),
        money_to_double(F.sum(as_money("price"))).alias("revenue"),
        F.count(F.when(F.col("delivery_delay_days") > 0, 1)).alias("n_late_items"),
        F.avg("delivery_delay_days").alias("avg_item_delay_days"))


def gold_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five gold tables built lazily from the raw exports (no I/O)."""
    return {
        "fact_orders": fact_orders(silver_orders(raw["purchases"])),
        "fact_items": fact_items(raw["purchase_items"]),
        "dim_customers": dim_customers(raw["buyers"]),
        "dim_products": dim_products(raw["products"]),
        "dim_sellers": dim_sellers(raw["sellers"], raw["geolocation"]),
    }


# --------------------------------------------------------------------------- jobs

def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return read_parquet(spark, path)


def silver_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Write silver orders from the raw export; return the silver table."""
    out = work_root(spark, "silver_orders")
    return _write_and_read(spark, silver_orders(read_raw(spark, root, "purchases")),
                           zone_path(f"{out}/silver", "orders"))


def fact_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Write silver orders, read them back, publish the orders fact (as Parquet)."""
    out = work_root(spark, "fact_orders")
    silver = _write_and_read(spark, silver_orders(read_raw(spark, root, "purchases")),
                             zone_path(f"{out}/silver", "orders"))
    return _write_and_read(spark, fact_orders(silver), zone_path(f"{out}/gold", "fact_orders"))


def _silver_then_gold(spark: SparkSession, job: str, silver_name: str, gold_name: str, df: DataFrame) -> DataFrame:
    out = work_root(spark, job)
    silver = _write_and_read(spark, df, zone_path(f"{out}/silver", silver_name))
    return _write_and_read(spark, silver, zone_path(f"{out}/gold", gold_name))


def dim_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Write silver customers and publish the customer dimension."""
    return _silver_then_gold(spark, "dim_customers", "customers", "dim_customers",
                             dim_customers(read_raw(spark, root, "buyers")))


def dim_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Write silver products and publish the product dimension."""
    return _silver_then_gold(spark, "dim_products", "products", "dim_products",
                             dim_products(read_raw(spark, root, "products")))


def fact_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Write silver items and publish the order-items fact."""
    return _silver_then_gold(spark, "fact_items", "items", "fact_items",
                             fact_items(read_raw(spark, root, "purchase_items")))


def dim_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    """Write silver sellers and publish the seller dimension."""
    return _silver_then_gold(spark, "dim_sellers", "sellers", "dim_sellers",
                             dim_sellers(read_raw(spark, root, "sellers"), read_raw(spark, root, "geolocation")))


def zip_centroids_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean coordinate and point count per postal prefix."""
    return zip_centroids(read_raw(spark, root, "geolocation"))


def dim_customers_geo_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with postal-prefix coordinates."""
    return dim_customers_geo(read_raw(spark, root, "buyers"), read_raw(spark, root, "geolocation"))


def star_query_job(spark: SparkSession, root: str) -> DataFrame:
    """The flagship query over the five gold tables built from the raw exports."""
    from starmart.sources.tables import read_raw_tables

    g = gold_tables(read_raw_tables(spark, root))
    return star_query(g["fact_items"], g["fact_orders"], g["dim_customers"], g["dim_products"], g["dim_sellers"])


def preview_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Five rows of the orders fact with the smallest order ids, repeats counted."""
    fact = fact_orders(silver_orders(read_raw(spark, root, "purchases")))
    cols = ["order_id", "order_delivered_customer_date", "order_estimated_delivery_date", "delivery_delay_days"]
    return preview(fact.select(*cols), 5, order_by=["order_id"])


# --------------------------------------------------------------------------- reference SQL (DuckDB)

SILVER_ORDERS_SQL = """
SELECT * REPLACE (CAST(order_purchase_timestamp AS DATE) AS order_purchase_timestamp)
FROM purchases
"""

FACT_ORDERS_SQL = """
SELECT * REPLACE (CAST(order_purchase_timestamp AS DATE) AS order_purchase_timestamp),
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INT) AS delivery_delay_days
FROM purchases
"""

DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
       customer_city AS city, customer_state AS state
FROM buyers
"""

DIM_PRODUCTS_SQL = """
SELECT product_id, COALESCE(product_category_name, 'outros') AS category_name FROM products
"""

FACT_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id,
       CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value
FROM purchase_items
"""

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code, AVG(geolocation_lat) AS lat,
       AVG(geolocation_lng) AS lng, COUNT(*) AS n_points
FROM geolocation GROUP BY 1
"""

DIM_SELLERS_SQL = """
SELECT seller_id, seller_city, seller_state, g.lat AS seller_lat, g.lng AS seller_lng,
       'Brazil' AS country
FROM sellers
LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, AVG(geolocation_lat) AS lat,
                  AVG(geolocation_lng) AS lng
           FROM geolocation GROUP BY 1) g ON seller_zip_code_prefix = g.zip
"""

DIM_CUSTOMERS_GEO_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
       customer_city AS city, customer_state AS state,
       g.lat AS customer_lat, g.lng AS customer_lng
FROM buyers
LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, AVG(geolocation_lat) AS lat,
                  AVG(geolocation_lng) AS lng
           FROM geolocation GROUP BY 1) g ON customer_zip_code_prefix = g.zip
"""

PREVIEW_ORDERS_SQL = """
SELECT order_id, order_delivered_customer_date, order_estimated_delivery_date,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INT) AS delivery_delay_days
FROM purchases ORDER BY order_id LIMIT 5
"""

STAR_QUERY_SQL = """
WITH fact_items AS (
  SELECT order_id, product_id, seller_id, CAST(price AS DOUBLE) AS price FROM purchase_items),
fact_orders AS (
  SELECT order_id, customer_id,
         date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                   CAST(order_delivered_customer_date AS DATE)) AS delivery_delay_days
  FROM purchases),
dim_products AS (
  SELECT product_id, COALESCE(product_category_name, 'outros') AS category_name FROM products)
SELECT s.seller_state, p.category_name,
       COUNT(*) AS n_items,
       COUNT(DISTINCT c.customer_unique_id) AS n_customers,
       CAST(SUM(CAST(i.price AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       COUNT(CASE WHEN o.delivery_delay_days > 0 THEN 1 END) AS n_late_items,
       CAST(SUM(o.delivery_delay_days) AS DOUBLE)
         / NULLIF(COUNT(o.delivery_delay_days), 0) AS avg_item_delay_days
FROM fact_items i
JOIN fact_orders o ON i.order_id = o.order_id
JOIN buyers c ON o.customer_id = c.customer_id
JOIN dim_products p ON i.product_id = p.product_id
JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY s.seller_state, p.category_name
"""
