"""How buyers pay, and when the money falls due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.numbers import as_money, money_to_double
from starmart.functions.text import normalise_status
from starmart.plans.inputs import lines, once
from starmart.sources.parquet import write_parquet
from starmart.sources.tables import read_raw, stored, work_root
from starmart.sources.zones import zone_path


def _dated_payments(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payments with the purchase month of their order; payments without an order are left out."""
    payments = read_raw(spark, root, "payments").select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value").distinct()
    orders = once(spark, root, "purchases", ["order_id", "order_purchase_timestamp"]).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"))
    return payments.join(orders, "order_id")


def payment_mix_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, payments, value, share of value and mean instalments per purchase month and payment type."""
    paid = _dated_payments(spark, root).select(
        "month", normalise_status("payment_type").alias("payment_type"), "order_id", "payment_installments",
        as_money("payment_value").alias("value"))
    # One row per order, month and type first: a plain count of orders then needs no distinct shuffle.
    per_order = paid.groupBy("month", "payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"),
        F.sum("payment_installments").alias("parts"), F.count("payment_installments").alias("with_parts"))
    mix = per_order.groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("n").alias("n_payments"),
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"), F.sum("parts").alias("parts"), F.sum("with_parts").alias("with_parts"))
    months = mix.groupBy("month").agg(F.sum("value").alias("all_types"))
    value, all_types = money_to_double("value"), money_to_double("all_types")
    return mix.join(months, "month").select(
        "month", "payment_type", "n_orders", "n_payments", value.alias("total_value"),
        F.when(F.col("all_types") != 0, value / all_types).alias("value_share"),
        F.when(F.col("with_parts") > 0, F.col("parts") / F.col("with_parts")).alias("avg_installments"))


PAYMENT_MIX_BY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM purchases),
p AS (SELECT month, lower(trim(payment_type)) AS payment_type, p.order_id, payment_installments,
             CAST(trim(payment_value) AS DECIMAL(18, 2)) AS v
      FROM (SELECT DISTINCT * FROM payments) p JOIN o ON p.order_id = o.order_id),
m AS (SELECT month, payment_type, COUNT(DISTINCT order_id) AS n_orders, COUNT(*) AS n_payments,
             COALESCE(SUM(v), 0) AS v, AVG(payment_installments) AS avg_installments FROM p GROUP BY 1, 2)
SELECT month, payment_type, n_orders, n_payments, CAST(v AS DOUBLE) AS total_value,
       CAST(v AS DOUBLE) / NULLIF(CAST(SUM(v) OVER (PARTITION BY month) AS DOUBLE), 0) AS value_share, avg_installments
FROM m
"""


def instalment_receivables_job(spark: SparkSession, root: str) -> DataFrame:
    """Instalments and money falling due per calendar month, the first part in the month of purchase."""
    # Payments of one month, value and number of parts are summed before they are spread over the months.
    parts = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1))
    paid = (_dated_payments(spark, root).where(F.col("payment_value").isNotNull())
            .groupBy("month", parts.alias("parts"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(as_money("payment_value")).alias("value")))
    due = paid.select(F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("later"), "month", "n",
                      (money_to_double("value") / F.col("parts")).alias("part"))
    return due.groupBy(F.add_months("month", F.col("later")).alias("due_month")).agg(
        F.sum("n").alias("n_parts"), F.sum("part").alias("amount_due"))


INSTALMENT_RECEIVABLES_SQL = """
WITH o AS (SELECT DISTINCT order_id, date_trunc('month', order_purchase_timestamp) AS month FROM purchases),
p AS (SELECT month, GREATEST(COALESCE(payment_installments, 1), 1) AS n, CAST(trim(payment_value) AS DOUBLE) AS v
      FROM (SELECT DISTINCT * FROM payments) p JOIN o ON p.order_id = o.order_id WHERE payment_value IS NOT NULL),
d AS (SELECT month, v / n AS part, unnest(range(n)) AS later FROM p)
SELECT CAST(month + to_months(CAST(later AS INT)) AS DATE) AS due_month, COUNT(*) AS n_parts, SUM(part) AS amount_due
FROM d GROUP BY 1
"""


def _complete_sum(amount: Column) -> Column:
    """Exact sum over a group, or null if any amount of it is null."""
    return F.when(F.count(F.lit(1)) == F.count(amount), F.sum(amount))


def order_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every order id of any export with what was due, what was paid and how the two compare.

    Lines and payments are summed per order first, so one row per order and export meets the others.
    """
    orders = once(spark, root, "purchases", ["order_id"]).withColumn("ordered", F.lit(True))
    due = lines(spark, root, ["price", "freight_value"]).groupBy("order_id").agg(
        _complete_sum(as_money("price") + as_money("freight_value")).alias("due"),
        F.lit(True).alias("has_lines"))
    paid = once(spark, root, "payments", ["payment_value"]).groupBy("order_id").agg(
        _complete_sum(as_money("payment_value")).alias("paid"), F.lit(True).alias("has_payments"))
    difference = F.col("paid") - F.col("due")
    status = (F.when(F.col("ordered").isNull(), "no_order").when(F.col("has_lines").isNull(), "no_lines")
              .when(F.col("has_payments").isNull(), "no_payment").when(difference.isNull(), "unknown")
              .when(difference == 0, "balanced").when(difference < 0, "underpaid").otherwise("overpaid"))
    return orders.join(due, "order_id", "full").join(paid, "order_id", "full").select(
        "order_id", money_to_double("due").alias("due"), money_to_double("paid").alias("paid"),
        money_to_double(difference).alias("difference"), status.alias("status"))


def reconcile_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Balances of all orders; those that do not balance are also written as their own gold table."""
    balances = stored(order_balances(spark, root), "order-balances")
    write_parquet(balances.where("status != 'balanced'"),
                  zone_path(f"{work_root(spark, 'reconcile_payments')}/gold", "unbalanced_orders"))
    return balances


RECONCILE_PAYMENTS_SQL = """
WITH d AS (SELECT order_id, CASE WHEN COUNT(*) = COUNT(price || freight_value) THEN
                  SUM(CAST(price AS DECIMAL(18, 2)) + CAST(freight_value AS DECIMAL(18, 2))) END AS due
           FROM (SELECT DISTINCT * FROM purchase_items) GROUP BY 1),
p AS (SELECT order_id, CASE WHEN COUNT(*) = COUNT(payment_value) THEN SUM(CAST(payment_value AS DECIMAL(18, 2))) END AS paid
      FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
k AS (SELECT order_id FROM purchases UNION SELECT order_id FROM d UNION SELECT order_id FROM p)
SELECT k.order_id, CAST(due AS DOUBLE) AS due, CAST(paid AS DOUBLE) AS paid, CAST(paid - due AS DOUBLE) AS difference,
       CASE WHEN k.order_id NOT IN (SELECT order_id FROM purchases) THEN 'no_order' WHEN d.order_id IS NULL THEN 'no_lines'
            WHEN p.order_id IS NULL THEN 'no_payment' WHEN paid - due IS NULL THEN 'unknown' WHEN paid = due THEN 'balanced'
            WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS status
FROM k LEFT JOIN d ON d.order_id = k.order_id LEFT JOIN p ON p.order_id = k.order_id
"""
