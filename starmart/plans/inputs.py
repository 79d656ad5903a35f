"""Raw exports prepared for analytics: projected first, repeats removed once.

Analytics count a row repeated in every column once.  Rows of the order,
order-line and customer exports that agree on their copy key are full copies,
so removing repeats on the key after projecting gives the same rows as
comparing whole rows, while the scan reads only the needed columns.  Products
and sellers never repeat their key, so they are read as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import days_between
from starmart.sources.tables import COPY_KEYS, UNIQUE_TABLES, read_raw


def once(spark: SparkSession, root: str, table: str, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of ``table`` restricted to ``columns`` (copy key added if missing).

    With the copy key among the projected columns, rows of different keys stay
    apart and copies collapse, so a plain ``distinct`` (a hash aggregate on
    all projected columns, combined map-side) equals removing repeats on the
    key; it avoids the sort-based aggregation that keeping the first of
    several string columns would need.
    """
    key = COPY_KEYS.get(table)
    df = read_raw(spark, root, table)
    if table in UNIQUE_TABLES:
        return df.select(*columns)
    if key is None:
        return df.dropDuplicates().select(*columns)
    cols = list(dict.fromkeys([*key, *columns]))
    return df.select(*cols).distinct()


def delay_days() -> Column:
    """``delivery_delay_days`` as in the orders fact."""
    return days_between("order_delivered_customer_date", "order_estimated_delivery_date")


def orders_with_delay(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct orders with their delay (and any extra columns)."""
    cols = ["order_id", "order_delivered_customer_date", "order_estimated_delivery_date", *extra]
    return once(spark, root, "purchases", list(dict.fromkeys(cols))).withColumn("delay", delay_days())


def persons(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct buyers: customer_id -> customer_unique_id (and extra columns)."""
    return once(spark, root, "buyers", ["customer_id", "customer_unique_id", *extra])


def buyer_columns(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Distinct buyers restricted to customer_id and ``columns``."""
    return once(spark, root, "buyers", ["customer_id", *columns])


def lines(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Distinct order lines restricted to ``columns``."""
    return once(spark, root, "purchase_items", ["order_id", "order_item_id", *columns])


def sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))
