"""Month-by-month load of the orders fact into a keyed target.

The export is cut into monthly batches by calendar month of purchase.  Each batch
is merged into the target by order_id as its own version (partition
``_version=<yyyymm>``), and later months take precedence on read.  One job writes
all months that are missing, so a backfill of years scans the export once.
The committed version partitions are the record of finished batches: a restart
skips them, and rerunning a batch replaces its partition instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.plans.star import fact_orders, silver_orders
from starmart.sources.tables import read_raw, work_root
from starmart.streaming.keyed import VERSION_COLUMN, KeyedTable

FACT_ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date", "delivery_delay_days"]


def _month_number() -> Column:
    return F.date_format(month_start("order_purchase_timestamp"), "yyyyMM").cast("int")


def month_batches(raw: DataFrame) -> list[int]:
    """Batch ids (yyyymm) of the months present, oldest first (one row per month reaches the Spark driver)."""
    return sorted(r["m"] for r in raw.select(_month_number().alias("m")).distinct().collect())


def month_slices(raw: DataFrame, batches: list[int]) -> DataFrame:
    """The orders of the given months.  Row groups outside their span are skipped at the scan."""
    def first_day(batch: int, months_later: int = 0) -> Column:
        year, month = divmod(batch // 100 * 12 + batch % 100 - 1 + months_later, 12)
        return F.make_timestamp_ntz(F.lit(year), F.lit(month + 1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))

    ts = F.col("order_purchase_timestamp")
    span = raw.where((ts >= first_day(min(batches))) & (ts < first_day(max(batches), 1)))
    return span if len(batches) == 1 else span.where(_month_number().isin(batches))


class MonthlyLoader:
    """Loads monthly batches of orders into ``target``; finished batches are its versions."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.table = KeyedTable(spark, f"{target}/fact_orders", ["order_id"])

    def loaded(self) -> set[int]:
        """Batches whose partition has been committed."""
        return set(self.table.versions())

    def load(self, raw: DataFrame, *batches: int) -> None:
        """Write the orders of some months in one job, each month to its own version."""
        # Copies of an order inside a batch are equal, and reading keeps one row
        # per order, so batches are written as they come.  Rebalancing gives each
        # month few files, and a large month several tasks.
        rows = month_slices(raw, list(batches)).withColumn(VERSION_COLUMN, _month_number().cast("bigint"))
        fact = fact_orders(silver_orders(rows)).select(*FACT_ORDER_COLUMNS, VERSION_COLUMN)
        self.table.upsert_all(fact.hint("rebalance", VERSION_COLUMN))

    def run(self, raw: DataFrame, batches: list[int] | None = None, stop_after: int | None = None) -> list[int]:
        """Load every batch that is not in the target yet; returns the batches loaded now."""
        done = self.loaded()
        todo = [b for b in (batches or month_batches(raw)) if b not in done]
        if stop_after is not None:
            todo = todo[:stop_after]
        if todo:
            self.load(raw, *todo)
        return todo

    def read(self) -> DataFrame:
        return self.table.read().select(*FACT_ORDER_COLUMNS)


def incremental_fact_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the orders fact month by month into a keyed target; return its current rows."""
    loader = MonthlyLoader(spark, work_root(spark, "incremental_fact_orders"))
    loader.run(read_raw(spark, root, "purchases"))
    return loader.read()


INCREMENTAL_FACT_ORDERS_SQL = """
SELECT DISTINCT * REPLACE (CAST(order_purchase_timestamp AS DATE) AS order_purchase_timestamp),
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INT) AS delivery_delay_days
FROM purchases
"""
