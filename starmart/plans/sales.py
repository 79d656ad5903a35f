"""Sales analytics over orders, order lines, customers, products and sellers.

Money is summed as DECIMAL(18, 2) (exact to the cent) and reported as double.
Line aggregates are computed per order before joining to orders, so the join
sees one row per order and both sides share the order_id partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.numbers import as_money, money_to_double
from starmart.operators.bands import band_lower
from starmart.operators.ranking import rank_desc_within, top_k_with_ties
from starmart.plans.inputs import buyer_columns, lines, once, sum_or_zero
from starmart.plans.star import DEFAULT_CATEGORY
from starmart.sources.tables import checkpointed

# Order value bands, lower bounds in currency units.
ORDER_VALUE_BANDS = [0.0, 50.0, 100.0, 200.0, 500.0, 1000.0]
# Package weight bands, lower bounds in grams.
WEIGHT_BANDS_G = [0, 500, 2000, 10000]


def _per_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per order that has lines: line count and exact price/freight sums."""
    return lines(spark, root, ["price", "freight_value"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(as_money("price")).alias("price_sum"),
        F.sum(as_money("freight_value")).alias("freight_sum"))


def _order_months(spark: SparkSession, root: str) -> DataFrame:
    return once(spark, root, "purchases", ["order_id", "order_purchase_timestamp"]).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"))


def _categories(spark: SparkSession, root: str) -> DataFrame:
    return once(spark, root, "products", ["product_id", "product_category_name"]).select(
        "product_id", F.coalesce(F.col("product_category_name"), F.lit(DEFAULT_CATEGORY)).alias("category_name"))


def monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, revenue and freight per calendar month of purchase."""
    per_order = _per_order_lines(spark, root)
    return (_order_months(spark, root).join(per_order, "order_id", "left")
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("n_orders"),
                sum_or_zero(F.col("n_lines")).cast("bigint").alias("n_items"),
                money_to_double(sum_or_zero(F.col("price_sum"))).alias("revenue"),
                money_to_double(sum_or_zero(F.col("freight_sum"))).alias("freight")))


def seller_monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue per seller and calendar month of purchase."""
    li = lines(spark, root, ["seller_id", "price"])
    return (li.join(_order_months(spark, root), "order_id")
            .groupBy("seller_id", "month").agg(
                F.count(F.lit(1)).alias("n_items"),
                money_to_double(sum_or_zero(as_money("price"))).alias("revenue")))


def order_value_bands_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their total value per fixed value band."""
    priced = (lines(spark, root, ["price"]).where(F.col("price").isNotNull())
              .groupBy("order_id").agg(F.sum(as_money("price")).alias("value")))
    orders = once(spark, root, "purchases", ["order_id"])
    return (priced.join(orders, "order_id", "left_semi")
            .withColumn("band_lower", band_lower(F.col("value"), ORDER_VALUE_BANDS).cast("double"))
            .where(F.col("band_lower").isNotNull())
            .groupBy("band_lower").agg(
                F.count(F.lit(1)).alias("n_orders"),
                money_to_double(F.sum("value")).alias("total_value")))


def _seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    return lines(spark, root, ["seller_id", "price"]).groupBy("seller_id").agg(
        money_to_double(sum_or_zero(as_money("price"))).alias("revenue"),
        F.count(F.lit(1)).alias("n_items"))


def top_sellers_by_revenue_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest revenue, ties at the k-th place included."""
    # One row per seller, read twice by the top-k (threshold, then rows): materialised once.
    ranked = top_k_with_ties(checkpointed(_seller_revenue(spark, root)), "revenue", k)
    return ranked.select("seller_id", "revenue", "n_items", "rank")


def seller_rank_in_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Every seller with its revenue and its rank by revenue within its state."""
    sellers = once(spark, root, "sellers", ["seller_id", "seller_state"])
    rev = _seller_revenue(spark, root)
    joined = sellers.join(rev, "seller_id", "left").select(
        "seller_id", "seller_state",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"))
    return rank_desc_within(joined, ["seller_state"], "revenue", "rank_in_state")


def _lines_with_state(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """Lines joined to their order and the order's buyer (customer_state)."""
    orders = once(spark, root, "purchases", ["order_id", "customer_id"])
    buyers = buyer_columns(spark, root, ["customer_state"])
    order_state = orders.join(buyers, "customer_id").select("order_id", "customer_state")
    return lines(spark, root, cols).join(order_state, "order_id")


def top_categories_per_state_job(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` categories with the highest revenue in each customer state, ties included."""
    li = _lines_with_state(spark, root, ["product_id", "price"]).join(_categories(spark, root), "product_id")
    rev = li.groupBy("customer_state", "category_name").agg(
        money_to_double(sum_or_zero(as_money("price"))).alias("revenue"))
    ranked = rank_desc_within(rev, ["customer_state"], "revenue", "rank")
    return ranked.where(F.col("rank") <= k)


def state_flow_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue from each seller state to each customer state."""
    sellers = once(spark, root, "sellers", ["seller_id", "seller_state"])
    li = _lines_with_state(spark, root, ["seller_id", "price"]).join(sellers, "seller_id")
    return li.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_to_double(sum_or_zero(as_money("price"))).alias("revenue"),
    ).withColumn("same_state", F.col("seller_state") == F.col("customer_state"))


def freight_ratio_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Price and freight totals and their ratio per customer state."""
    li = (_lines_with_state(spark, root, ["price", "freight_value"])
          .where(F.col("price").isNotNull() & F.col("freight_value").isNotNull()))
    agg = li.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(as_money("price")).alias("p"), F.sum(as_money("freight_value")).alias("f"))
    return agg.select(
        "customer_state", "n_items",
        money_to_double(F.col("p")).alias("total_price"),
        money_to_double(F.col("f")).alias("total_freight"),
        F.when(F.col("p") != 0, money_to_double(F.col("f")) / money_to_double(F.col("p"))).alias("freight_ratio"))


def product_price_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """Per product: priced lines, distinct price values, minimum and maximum price."""
    li = lines(spark, root, ["product_id", "price"]).where(F.col("price").isNotNull()).withColumn(
        "p", as_money("price"))
    return li.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("p").alias("n_prices"),
        money_to_double(F.min("p")).alias("min_price"),
        money_to_double(F.max("p")).alias("max_price"))


def category_price_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per category: line count, minimum, maximum, mean and exact median price."""
    from starmart.operators.quantiles import exact_median

    li = (lines(spark, root, ["product_id", "price"]).where(F.col("price").isNotNull())
          .join(_categories(spark, root), "product_id")
          .select("category_name", as_money("price").alias("p")))
    stats = li.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_to_double(F.min("p")).alias("min_price"),
        money_to_double(F.max("p")).alias("max_price"),
        (money_to_double(F.sum("p")) / F.count(F.lit(1))).alias("avg_price"))
    med = exact_median(li, ["category_name"], "p", "median_price")
    return stats.join(med, "category_name").select(
        "category_name", "n_lines", "min_price", "max_price", "avg_price",
        F.col("median_price").cast("double").alias("median_price"))


def product_pairs_job(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    A product in fewer than ``min_orders`` orders cannot be in a frequent pair,
    so such products are dropped before the self-join on order_id.
    """
    op = lines(spark, root, ["product_id"]).select("order_id", "product_id").distinct()
    frequent = (op.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_orders).select("product_id"))
    op = op.join(frequent, "product_id", "left_semi")
    a = op.select("order_id", F.col("product_id").alias("product_a"))
    b = op.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
            .where(F.col("n_orders") >= min_orders))


def basket_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of orders per count of distinct lines, orders without lines as 0."""
    sizes = (lines(spark, root, []).groupBy("order_id")
             .agg(F.countDistinct("order_item_id").alias("size")))
    orders = once(spark, root, "purchases", ["order_id"])
    return (orders.join(sizes, "order_id", "left")
            .groupBy(F.coalesce("size", F.lit(0)).cast("int").alias("n_lines"))
            .agg(F.count(F.lit(1)).alias("n_orders")))


def freight_by_weight_band_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines, mean freight and freight-to-price ratio per package weight band."""
    products = once(spark, root, "products", ["product_id", "product_weight_g"])
    li = (lines(spark, root, ["product_id", "price", "freight_value"])
          .join(products, "product_id")
          .where(F.col("product_weight_g").isNotNull() & F.col("price").isNotNull()
                 & F.col("freight_value").isNotNull())
          .withColumn("band_lower_g", band_lower(F.col("product_weight_g"), WEIGHT_BANDS_G).cast("int"))
          .where(F.col("band_lower_g").isNotNull()))
    agg = li.groupBy("band_lower_g").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (money_to_double(F.sum(as_money("freight_value"))) / F.count(F.lit(1))).alias("avg_freight"),
        F.sum(as_money("freight_value")).alias("f"), F.sum(as_money("price")).alias("p"))
    return agg.select("band_lower_g", "n_lines", "avg_freight",
                      F.when(F.col("p") != 0, money_to_double(F.col("f")) / money_to_double(F.col("p")))
                      .alias("freight_ratio"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_DISTINCT = """
o AS (SELECT DISTINCT * FROM purchases),
i AS (SELECT DISTINCT * FROM purchase_items),
b AS (SELECT DISTINCT * FROM buyers),
pr AS (SELECT DISTINCT * FROM products),
s AS (SELECT DISTINCT * FROM sellers)
"""

MONTHLY_SALES_SQL = f"""
WITH {_DISTINCT},
per AS (SELECT order_id, COUNT(*) AS n, SUM(CAST(price AS DECIMAL(18,2))) AS p,
               SUM(CAST(freight_value AS DECIMAL(18,2))) AS f FROM i GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       COUNT(DISTINCT o.order_id) AS n_orders,
       CAST(COALESCE(SUM(per.n), 0) AS BIGINT) AS n_items,
       CAST(COALESCE(SUM(per.p), 0) AS DOUBLE) AS revenue,
       CAST(COALESCE(SUM(per.f), 0) AS DOUBLE) AS freight
FROM o LEFT JOIN per ON o.order_id = per.order_id
GROUP BY 1
"""

SELLER_MONTHLY_REVENUE_SQL = f"""
WITH {_DISTINCT}
SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       COUNT(*) AS n_items,
       CAST(COALESCE(SUM(CAST(i.price AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
FROM i JOIN o ON i.order_id = o.order_id
GROUP BY 1, 2
"""

ORDER_VALUE_BANDS_SQL = f"""
WITH {_DISTINCT},
v AS (SELECT i.order_id, SUM(CAST(price AS DECIMAL(18,2))) AS value FROM i
      WHERE price IS NOT NULL AND i.order_id IN (SELECT order_id FROM o) GROUP BY 1)
SELECT CAST(CASE WHEN value >= 1000 THEN 1000 WHEN value >= 500 THEN 500 WHEN value >= 200 THEN 200
                 WHEN value >= 100 THEN 100 WHEN value >= 50 THEN 50 WHEN value >= 0 THEN 0 END AS DOUBLE)
         AS band_lower,
       COUNT(*) AS n_orders, CAST(SUM(value) AS DOUBLE) AS total_value
FROM v WHERE value >= 0 GROUP BY 1
"""

TOP_SELLERS_BY_REVENUE_SQL = f"""
WITH {_DISTINCT},
r AS (SELECT seller_id, CAST(COALESCE(SUM(CAST(price AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue,
             COUNT(*) AS n_items FROM i GROUP BY 1),
k AS (SELECT *, CAST(RANK() OVER (ORDER BY revenue DESC) AS INT) AS rank FROM r)
SELECT seller_id, revenue, n_items, rank FROM k WHERE rank <= 10
"""

SELLER_RANK_IN_STATE_SQL = f"""
WITH {_DISTINCT},
r AS (SELECT seller_id, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
             COUNT(*) AS n_items FROM i GROUP BY 1),
j AS (SELECT s.seller_id, s.seller_state, COALESCE(r.revenue, 0.0) AS revenue,
             CAST(COALESCE(r.n_items, 0) AS BIGINT) AS n_items
      FROM s LEFT JOIN r ON s.seller_id = r.seller_id)
SELECT *, CAST(RANK() OVER (PARTITION BY seller_state ORDER BY revenue DESC) AS INT) AS rank_in_state FROM j
"""

TOP_CATEGORIES_PER_STATE_SQL = f"""
WITH {_DISTINCT},
r AS (SELECT b.customer_state, COALESCE(pr.product_category_name, 'outros') AS category_name,
             CAST(COALESCE(SUM(CAST(i.price AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
      FROM i JOIN o ON i.order_id = o.order_id JOIN b ON o.customer_id = b.customer_id
      JOIN pr ON i.product_id = pr.product_id GROUP BY 1, 2),
k AS (SELECT *, CAST(RANK() OVER (PARTITION BY customer_state ORDER BY revenue DESC) AS INT) AS rank FROM r)
SELECT * FROM k WHERE rank <= 3
"""

STATE_FLOW_MATRIX_SQL = f"""
WITH {_DISTINCT}
SELECT s.seller_state, b.customer_state, COUNT(*) AS n_lines,
       CAST(COALESCE(SUM(CAST(i.price AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue,
       s.seller_state = b.customer_state AS same_state
FROM i JOIN s ON i.seller_id = s.seller_id JOIN o ON i.order_id = o.order_id
JOIN b ON o.customer_id = b.customer_id
GROUP BY 1, 2
"""

FREIGHT_RATIO_BY_STATE_SQL = f"""
WITH {_DISTINCT},
a AS (SELECT b.customer_state, COUNT(*) AS n_items, SUM(CAST(price AS DECIMAL(18,2))) AS p,
             SUM(CAST(freight_value AS DECIMAL(18,2))) AS f
      FROM i JOIN o ON i.order_id = o.order_id JOIN b ON o.customer_id = b.customer_id
      WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1)
SELECT customer_state, n_items, CAST(p AS DOUBLE) AS total_price, CAST(f AS DOUBLE) AS total_freight,
       CASE WHEN p <> 0 THEN CAST(f AS DOUBLE) / CAST(p AS DOUBLE) END AS freight_ratio
FROM a
"""

PRODUCT_PRICE_SPREAD_SQL = f"""
WITH {_DISTINCT}
SELECT product_id, COUNT(*) AS n_lines, COUNT(DISTINCT CAST(price AS DECIMAL(18,2))) AS n_prices,
       CAST(MIN(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS min_price,
       CAST(MAX(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS max_price
FROM i WHERE price IS NOT NULL GROUP BY 1
"""

CATEGORY_PRICE_STATS_SQL = f"""
WITH {_DISTINCT},
l AS (SELECT COALESCE(pr.product_category_name, 'outros') AS category_name,
             CAST(price AS DECIMAL(18,2)) AS p
      FROM i JOIN pr ON i.product_id = pr.product_id WHERE price IS NOT NULL)
SELECT category_name, COUNT(*) AS n_lines, CAST(MIN(p) AS DOUBLE) AS min_price,
       CAST(MAX(p) AS DOUBLE) AS max_price, AVG(CAST(p AS DOUBLE)) AS avg_price,
       quantile_cont(CAST(p AS DOUBLE), 0.5) AS median_price
FROM l GROUP BY 1
"""

PRODUCT_PAIRS_SQL = f"""
WITH {_DISTINCT},
op AS (SELECT DISTINCT order_id, product_id FROM i)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n_orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_DISTINCT},
sz AS (SELECT order_id, COUNT(DISTINCT order_item_id) AS size FROM i GROUP BY 1),
od AS (SELECT DISTINCT order_id FROM o)
SELECT CAST(COALESCE(sz.size, 0) AS INT) AS n_lines, COUNT(*) AS n_orders
FROM od LEFT JOIN sz ON od.order_id = sz.order_id GROUP BY 1
"""

FREIGHT_BY_WEIGHT_BAND_SQL = f"""
WITH {_DISTINCT},
l AS (SELECT CAST(CASE WHEN product_weight_g >= 10000 THEN 10000 WHEN product_weight_g >= 2000 THEN 2000
                       WHEN product_weight_g >= 500 THEN 500 WHEN product_weight_g >= 0 THEN 0 END AS INT)
               AS band_lower_g,
             CAST(price AS DECIMAL(18,2)) AS p, CAST(freight_value AS DECIMAL(18,2)) AS f
      FROM i JOIN pr ON i.product_id = pr.product_id
      WHERE product_weight_g IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL)
SELECT band_lower_g, COUNT(*) AS n_lines, AVG(CAST(f AS DOUBLE)) AS avg_freight,
       CASE WHEN SUM(p) <> 0 THEN CAST(SUM(f) AS DOUBLE) / CAST(SUM(p) AS DOUBLE) END AS freight_ratio
FROM l WHERE band_lower_g IS NOT NULL GROUP BY 1
"""


# Months without lines after which a seller counts as churned.
CHURN_GAP_MONTHS = 3


def seller_activity_churn_job(spark: SparkSession, root: str, gap: int = CHURN_GAP_MONTHS) -> DataFrame:
    """Per seller: first and last month with lines, active months, and whether it has churned.

    Lines are dated by their order's purchase month; a seller has churned when
    its last active month lies ``gap`` or more months before the last month of
    the data.
    """
    active = (lines(spark, root, ["seller_id"]).join(_order_months(spark, root), "order_id")
              .select("seller_id", "month").distinct())
    # One row per seller, materialised once: the last month of the data is read from it.
    per = checkpointed(active.groupBy("seller_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("active_months")))
    last = per.agg(F.max("last_month").alias("m")).first()["m"]
    since = F.months_between(F.lit(last), F.col("last_month")).cast("int")
    return per.select("seller_id", "first_month", "last_month", "active_months",
                      since.alias("months_since_last"), (since >= gap).alias("churned"))


SELLER_ACTIVITY_CHURN_SQL = f"""
WITH {_DISTINCT},
a AS (SELECT DISTINCT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
      FROM i JOIN o ON i.order_id = o.order_id),
last AS (SELECT MAX(month) AS m FROM a),
p AS (SELECT seller_id, MIN(month) AS first_month, MAX(month) AS last_month, COUNT(*) AS active_months
      FROM a GROUP BY 1)
SELECT seller_id, first_month, last_month, active_months,
       CAST(date_diff('month', last_month, m) AS INT) AS months_since_last,
       date_diff('month', last_month, m) >= 3 AS churned
FROM p, last
"""
