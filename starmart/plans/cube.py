"""Sales figures for dashboards at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.numbers import as_money, money_to_double
from starmart.plans.inputs import lines, once, persons
from starmart.plans.star import DEFAULT_CATEGORY
from starmart.sources.tables import stored

DIMENSIONS = ("month", "customer_state", "category_name")
# Orders in which a person's cells are sorted; each covers the groupings that are a prefix of it.
_SORTS = ((0, 1, 2), (1, 2, 0), (2, 0, 1))


def _groupings() -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Every grouping once (as positions in ``DIMENSIONS``), with the positions left to sort by."""
    found = {frozenset(s[:n]): (s[:n], s[n:]) for s in _SORTS for n in range(len(DIMENSIONS))}
    return list(found.values())


def _name(kept) -> str:
    return "persons_" + "".join(str(int(i in kept)) for i in range(len(DIMENSIONS)))


def dashboard_sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, persons, lines and revenue per month, customer state and category, with every subtotal.

    Null stands for all values of a column.  Lines are reduced to one row per order
    and category before anything is counted.  A person counts in a subtotal at
    the first of their cells there, which makes distinct counts add up: all
    subtotals then come from the small table of cells.
    """
    orders = once(spark, root, "purchases", ["order_id", "customer_id", "order_purchase_timestamp"])
    placed = orders.join(persons(spark, root, ["customer_state"]), "customer_id").select(
        "order_id", "customer_unique_id", "customer_state", month_start("order_purchase_timestamp").alias("month"))
    products = once(spark, root, "products", ["product_id", "product_category_name"])
    category = F.coalesce("product_category_name", F.lit(DEFAULT_CATEGORY)).alias("category_name")
    sold = lines(spark, root, ["product_id", "price"]).join(products, "product_id", "left").select("order_id", category, "price")
    per_order = (sold.groupBy("order_id", "category_name").agg(F.count(F.lit(1)).alias("n"), F.sum(as_money("price")).alias("p"))
                 .withColumn("first", (F.row_number().over(Window.partitionBy("order_id").orderBy("category_name")) == 1)
                             .cast("int")))
    base = stored(placed.join(per_order, "order_id"), "sales-cube")

    sales = base.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("orders_by_category"), F.sum("first").alias("orders"), F.sum("n").alias("n"), F.sum("p").alias("p"))
    cells = base.select("customer_unique_id", *DIMENSIONS).distinct()
    for kept, rest in _groupings():
        w = Window.partitionBy("customer_unique_id", *[DIMENSIONS[i] for i in kept]).orderBy(*[DIMENSIONS[i] for i in rest])
        cells = cells.withColumn(_name(kept), (F.row_number().over(w) == 1).cast("int"))
    cells = cells.withColumn(_name(range(len(DIMENSIONS))), F.lit(1))
    counted = [c for c in cells.columns if c.startswith("persons_")]
    people = cells.groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in counted])

    level = F.concat(*[(1 - F.grouping(d)).cast("string") for d in DIMENSIONS])
    cube = sales.join(people, list(DIMENSIONS)).cube(*DIMENSIONS).agg(
        level.alias("level"), *[F.sum(c).alias(c) for c in ("orders_by_category", "orders", "n", "p", *counted)])
    n_persons = F.coalesce(*[F.when(F.col("level") == c.removeprefix("persons_"), F.col(c)) for c in counted])
    return cube.where("n IS NOT NULL").select(
        *DIMENSIONS, F.when(F.substring("level", 3, 1) == "1", F.col("orders_by_category")).otherwise(F.col("orders")).alias("n_orders"),
        n_persons.alias("n_persons"), F.col("n").alias("n_items"),
        F.coalesce(money_to_double("p"), F.lit(0.0)).alias("revenue"))


DASHBOARD_SALES_CUBE_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, customer_state,
       COALESCE(product_category_name, 'outros') AS category_name, COUNT(DISTINCT order_id) AS n_orders,
       COUNT(DISTINCT customer_unique_id) AS n_persons, COUNT(*) AS n_items,
       CAST(COALESCE(SUM(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM purchase_items) JOIN (SELECT DISTINCT * FROM purchases) USING (order_id)
JOIN (SELECT DISTINCT * FROM buyers) USING (customer_id) LEFT JOIN products USING (product_id)
GROUP BY CUBE (1, 2, 3)
HAVING COUNT(*) > 0
"""
