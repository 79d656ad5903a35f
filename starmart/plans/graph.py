"""Connected groups of persons and sellers linked by purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.plans.inputs import once, persons
from starmart.sources.tables import stored


def buyer_seller_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Every person and seller with the smallest id of its connected group.

    Persons are ``customer_unique_id`` values with an order; sellers are those
    on the lines of such orders; a line links its order's person to its seller.

    The groups are found among the sellers, who are far fewer: persons only link
    sellers to each other, so each links its first seller to its others and then
    joins that seller's group.  Missing ids link nothing and give one row of nulls.
    """
    orders = once(spark, root, "purchases", ["order_id", "customer_id"])
    person_orders = orders.join(persons(spark, root), "customer_id").select("order_id", F.col("customer_unique_id").alias("person"))
    lines = once(spark, root, "purchase_items", ["order_id", "seller_id"]).select(
        "order_id", F.col("seller_id").alias("seller"), F.lit(True).alias("sold"))
    bought = stored(person_orders.join(lines, "order_id", "left").select("person", "seller", "sold").distinct(), "bought")
    links = bought.where("person IS NOT NULL AND seller IS NOT NULL").select("person", "seller")
    first = links.groupBy("person").agg(F.min("seller").alias("first"))
    shared = links.join(first, "person").where("seller != first").select(F.col("seller").alias("a"), F.col("first").alias("b"))
    groups = stored(connected_components(links.select(F.col("seller").alias("node")), shared), "seller-groups")

    buyers = bought.where("person IS NOT NULL").groupBy("person").agg(F.min("seller").alias("node")).select(
        F.col("person").alias("node_id"), F.lit("person").alias("node_kind"), "node")
    sellers = bought.where("seller IS NOT NULL").select("seller").distinct().select(
        F.col("seller").alias("node_id"), F.lit("seller").alias("node_kind"), F.col("seller").alias("node"))
    nodes = buyers.unionByName(sellers).join(groups.withColumnRenamed("component", "group"), "node", "left").drop("node")
    smallest = nodes.where("group IS NOT NULL").groupBy("group").agg(F.min("node_id").alias("smallest"))
    missing = bought.where("person IS NULL OR (sold AND seller IS NULL)").limit(1).select(
        *[F.lit(None).cast("string").alias(c) for c in ("node_id", "node_kind", "component")])
    return nodes.join(smallest, "group", "left").select(
        "node_id", "node_kind", F.coalesce("smallest", "node_id").alias("component")).unionByName(missing)


BUYER_SELLER_COMPONENTS_SQL = """
WITH RECURSIVE
o AS (SELECT DISTINCT order_id, customer_id FROM purchases),
po AS (SELECT o.order_id, b.customer_unique_id FROM o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM buyers) b
       ON o.customer_id = b.customer_id),
l AS (SELECT DISTINCT po.customer_unique_id, i.seller_id FROM purchase_items i JOIN po ON i.order_id = po.order_id),
nodes AS (SELECT DISTINCT customer_unique_id AS id, 'person' AS kind FROM po
          UNION SELECT DISTINCT seller_id, 'seller' FROM l),
e AS (SELECT customer_unique_id AS sid, 'person' AS skind, seller_id AS did, 'seller' AS dkind FROM l
      UNION ALL SELECT seller_id, 'seller', customer_unique_id, 'person' FROM l),
cc(id, kind, comp) USING KEY (id, kind) AS (
  SELECT id, kind, id FROM nodes
  UNION
  SELECT e.did, e.dkind, MIN(cc.comp) FROM recurring.cc AS cc JOIN e ON cc.id = e.sid AND cc.kind = e.skind
  JOIN recurring.cc AS cur ON cur.id = e.did AND cur.kind = e.dkind
  GROUP BY e.did, e.dkind HAVING MIN(cc.comp) < MIN(cur.comp))
SELECT id AS node_id, kind AS node_kind, comp AS component FROM cc
"""
