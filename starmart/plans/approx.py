"""Approximate distinct counts, quantiles and heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), so each task keeps a
small fixed-size state per group and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.plans.inputs import buyer_columns, orders_with_delay
from starmart.sources.tables import checkpointed, read_raw

# Relative standard deviation of the distinct-count sketches (well inside 5%).
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Heavy hitters: report keys holding at least this share of rows ...
HEAVY_SHARE = 0.02
# ... allowing keys down to this share to be reported as well.
HEAVY_SLACK = 0.01


def approx_distinct_buyers_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct persons with an order, per customer state."""
    # Repeated rows cannot change a distinct count, so neither side is de-duplicated.
    orders = read_raw(spark, root, "purchases").select("customer_id")
    buyers = read_raw(spark, root, "buyers").select("customer_id", "customer_state", "customer_unique_id")
    return (orders.join(buyers, "customer_id").groupBy("customer_state")
            .agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("double").alias("est_persons")))


def approx_distinct_products_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products sold per calendar month of purchase."""
    # Repeated rows cannot change a distinct count, so neither side is de-duplicated.
    orders = read_raw(spark, root, "purchases").select(
        "order_id", month_start("order_purchase_timestamp").alias("month"))
    items = read_raw(spark, root, "purchase_items").select("order_id", "product_id")
    return (items.join(orders, "order_id").groupBy("month")
            .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("est_products")))


def approx_delay_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact delivered count and approximate median, p90 and p99 of delay per customer state."""
    orders = orders_with_delay(spark, root, ["customer_id"]).where(F.col("delay").isNotNull())
    buyers = buyer_columns(spark, root, ["customer_state"])
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = orders.join(buyers, "customer_id").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_delivered"), q.alias("q"))
    return agg.select("customer_state", "n_delivered",
                      F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99"))


def heavy_hitters(df: DataFrame, key: str, share: float = HEAVY_SHARE, slack: float = HEAVY_SLACK,
                  out: str = "n") -> DataFrame:
    """Keys holding at least ``share`` of the rows (and possibly some down to ``share - slack``).

    Counting is a partial-then-final aggregation, so the hot keys are combined
    inside each task before the shuffle; only the total row count (one number)
    reaches the Spark driver.  Reported counts are exact.
    """
    counts = checkpointed(df.groupBy(key).agg(F.count(F.lit(1)).alias(out)))
    total = counts.agg(F.sum(out).alias("t")).first()["t"] or 0
    threshold = (share - slack / 2.0) * total
    return counts.where(F.col(out) >= F.lit(threshold))


def approx_top_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    """Sellers holding a large share of order lines, with their line counts."""
    items = read_raw(spark, root, "purchase_items").select("seller_id")
    return heavy_hitters(items, "seller_id", out="est_lines")
