"""Person-level analytics: value, repeat buying, RFM scores and monthly cohorts.

A person is a ``customer_unique_id``; one person may have several customer
records (one per order), so orders reach persons through the buyers export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.numbers import as_money, money_to_double
from starmart.operators.ranking import count_smaller
from starmart.operators.runs import unbroken_runs
from starmart.plans.inputs import lines, once, persons
from starmart.plans.logistics import END_OF_DATA
from starmart.sources.tables import checkpointed

# Number of score classes of the RFM segmentation.
RFM_CLASSES = 5


def person_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders with their person: order_id, customer_unique_id, purchase time."""
    orders = once(spark, root, "purchases", ["order_id", "customer_id", "order_purchase_timestamp"])
    return orders.join(persons(spark, root), "customer_id").select(
        "order_id", "customer_unique_id", "order_purchase_timestamp")


def _per_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines(spark, root, ["price", "freight_value"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(as_money("price")).alias("p"), F.sum(as_money("freight_value")).alias("f"))


def customer_value_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, spend and first and last purchase per person."""
    po = person_orders(spark, root).join(_per_order_lines(spark, root), "order_id", "left")
    agg = po.groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("n_orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce(F.sum("p"), F.lit(0)).alias("p"), F.coalesce(F.sum("f"), F.lit(0)).alias("f"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"))
    return agg.select("customer_unique_id", "n_orders", "n_items",
                      money_to_double(F.col("p") + F.col("f")).alias("spent"),
                      "first_purchase", "last_purchase")


def repeat_buyer_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Persons with an order, persons with two or more orders, and their share."""
    per = person_orders(spark, root).groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("k"))
    agg = per.agg(F.count(F.lit(1)).alias("n_persons"), F.count(F.when(F.col("k") >= 2, 1)).alias("n_repeat"))
    return agg.withColumn("repeat_share", F.col("n_repeat") / F.col("n_persons"))


def _score(n_smaller: str, n: int) -> F.Column:
    return (1 + F.floor(F.lit(RFM_CLASSES) * F.col(n_smaller) / F.lit(max(n, 1)))).cast("int")


def rfm_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per person, each scored 1 to 5.

    A score is 1 + floor(5 x persons with a strictly worse value / all persons);
    the counts of worse values come from a bucketed distributed prefix count,
    not a global sort.
    """
    po = person_orders(spark, root).join(_per_order_lines(spark, root).select("order_id", "p"), "order_id", "left")
    base = po.groupBy("customer_unique_id").agg(
        F.datediff(F.lit(END_OF_DATA), F.to_date(F.max("order_purchase_timestamp"))).alias("recency_days"),
        F.countDistinct("order_id").alias("frequency"),
        money_to_double(F.coalesce(F.sum("p"), F.lit(0))).alias("monetary"))
    base = checkpointed(base)
    base = base.withColumn("__neg_recency", -F.col("recency_days"))
    scored, n = count_smaller(base, "frequency", "__f")
    scored, _ = count_smaller(scored, "monetary", "__m")
    scored, _ = count_smaller(scored, "__neg_recency", "__r")
    return scored.select(
        "customer_unique_id", F.col("recency_days").cast("int"), "frequency", "monetary",
        _score("__r", n).alias("r_score"), _score("__f", n).alias("f_score"), _score("__m", n).alias("m_score"))


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Persons of each first-purchase month cohort buying again in each later month."""
    pm = (person_orders(spark, root)
          .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month")).distinct())
    cohort = pm.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = pm.join(cohort, "customer_unique_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customer_unique_id")
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("n_persons"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "n_persons", "cohort_size")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_PERSON_ORDERS = """
o AS (SELECT DISTINCT * FROM purchases),
i AS (SELECT DISTINCT * FROM purchase_items),
b AS (SELECT DISTINCT * FROM buyers),
po AS (SELECT o.order_id, b.customer_unique_id, o.order_purchase_timestamp
       FROM o JOIN b ON o.customer_id = b.customer_id),
per AS (SELECT order_id, COUNT(*) AS n, SUM(CAST(price AS DECIMAL(18,2))) AS p,
               SUM(CAST(freight_value AS DECIMAL(18,2))) AS f FROM i GROUP BY 1)
"""

CUSTOMER_VALUE_SQL = f"""
WITH {_PERSON_ORDERS}
SELECT customer_unique_id, COUNT(DISTINCT po.order_id) AS n_orders,
       CAST(COALESCE(SUM(per.n), 0) AS BIGINT) AS n_items,
       CAST(COALESCE(SUM(per.p), 0) + COALESCE(SUM(per.f), 0) AS DOUBLE) AS spent,
       MIN(order_purchase_timestamp) AS first_purchase, MAX(order_purchase_timestamp) AS last_purchase
FROM po LEFT JOIN per ON po.order_id = per.order_id GROUP BY 1
"""

REPEAT_BUYER_SHARE_SQL = f"""
WITH {_PERSON_ORDERS},
k AS (SELECT customer_unique_id, COUNT(DISTINCT order_id) AS k FROM po GROUP BY 1)
SELECT COUNT(*) AS n_persons, COUNT(*) FILTER (WHERE k >= 2) AS n_repeat,
       COUNT(*) FILTER (WHERE k >= 2) / COUNT(*) AS repeat_share
FROM k
"""

RFM_SEGMENTS_SQL = f"""
WITH {_PERSON_ORDERS},
base AS (SELECT customer_unique_id,
                CAST(date_diff('day', CAST(MAX(order_purchase_timestamp) AS DATE), DATE '2024-01-01') AS INT)
                  AS recency_days,
                COUNT(DISTINCT po.order_id) AS frequency,
                CAST(COALESCE(SUM(per.p), 0) AS DOUBLE) AS monetary
         FROM po LEFT JOIN per ON po.order_id = per.order_id GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM base)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) / n) AS INT) AS r_score,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY frequency) - 1) / n) AS INT) AS f_score,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY monetary) - 1) / n) AS INT) AS m_score
FROM base, n
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_PERSON_ORDERS},
pm AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
       FROM po),
c AS (SELECT customer_unique_id, MIN(month) AS cohort_month FROM pm GROUP BY 1),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, pm.month) AS INT) AS months_since,
       COUNT(*) AS n_persons, sz.cohort_size
FROM pm JOIN c ON pm.customer_unique_id = c.customer_unique_id JOIN sz ON c.cohort_month = sz.cohort_month
GROUP BY 1, 2, 4
"""


def dim_customers_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Each person's successive addresses with the period in which each was valid.

    An address lasts as long as the person's orders, by time of purchase, go to the
    same postal prefix; another spelling of the city is no move.
    """
    orders = once(spark, root, "purchases", ["order_id", "customer_id", "order_purchase_timestamp"])
    buyers = persons(spark, root, ["customer_zip_code_prefix", "customer_city", "customer_state"])
    placed = orders.join(buyers, "customer_id").withColumn("month", month_start("order_purchase_timestamp"))
    moves = unbroken_runs(placed, ["customer_unique_id"], ["order_purchase_timestamp", "order_id"],
                          "customer_zip_code_prefix", "n_orders", slices="month")
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    next_move = F.lead("order_purchase_timestamp").over(w)
    return moves.select(
        "customer_unique_id", F.row_number().over(w).alias("version"), F.col("customer_zip_code_prefix").alias("zip_code"),
        F.col("customer_city").alias("city"), F.col("customer_state").alias("state"),
        F.col("order_purchase_timestamp").alias("valid_from"), next_move.alias("valid_to"),
        F.lead("order_id").over(w).isNull().alias("is_current"), "n_orders")


DIM_CUSTOMERS_HISTORY_SQL = """
WITH o AS (
  SELECT customer_unique_id AS person, customer_zip_code_prefix AS zip, customer_city, customer_state,
         order_purchase_timestamp AS t, order_id
  FROM (SELECT DISTINCT * FROM purchases) JOIN (SELECT DISTINCT * FROM buyers) USING (customer_id)),
m AS (SELECT *, CASE WHEN zip IS NOT DISTINCT FROM LAG(zip) OVER w AND ROW_NUMBER() OVER w > 1 THEN 0 ELSE 1 END AS moved
      FROM o WINDOW w AS (PARTITION BY person ORDER BY t, order_id)),
r AS (SELECT *, SUM(moved) OVER (PARTITION BY person ORDER BY t, order_id) AS version FROM m),
f AS (SELECT person, version, arg_min(struct_pack(zip, customer_city, customer_state, t), (t, order_id)) AS first,
             COUNT(*) AS n_orders FROM r GROUP BY 1, 2)
SELECT person AS customer_unique_id, CAST(version AS INT) AS version, first.zip AS zip_code, first.customer_city AS city,
       first.customer_state AS state, first.t AS valid_from,
       LEAD(first.t) OVER (PARTITION BY person ORDER BY version) AS valid_to,
       LEAD(version) OVER (PARTITION BY person ORDER BY version) IS NULL AS is_current, n_orders
FROM f
"""
