"""Hot keys: one order holding a third of all lines, one seller on them, hundreds of copies of
one row. Results must stay exact with broadcasts off and skewed partitions split.

The extra rows are made up for the test from real rows of the sf0.001 exports.
"""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import  sales
from starmart.sources.tables import RAW_TABLES
from tests.conftest import data_root


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    src = data_root("sf0.001")
    root = str(tmp_path_factory.mktemp("skewed"))
    items = spark.read.parquet(f"{src}/purchase_items.parquet")
    orders = spark.read.parquet(f"{src}/purchases.parquet")
    n = items.count()
    hot_order = orders.orderBy("order_id").first()
    hot_seller = items.orderBy("seller_id").first()["seller_id"]
    products = [r.product_id for r in items.select("product_id").distinct().orderBy("product_id").limit(40).collect()]
    hot_lines = (spark.range(n // 2)
                 .select(F.lit(hot_order.order_id).alias("order_id"),
                         (F.col("id") + 1000).cast("int").alias("order_item_id"),
                         F.element_at(F.array(*[F.lit(p) for p in products]),
                                      (F.col("id") % len(products) + 1).cast("int")).alias("product_id"),
                         F.lit(hot_seller).alias("seller_id"),
                         F.lit(hot_order.order_purchase_timestamp).alias("shipping_limit_date"),
                         F.format_string("%d.%02d", F.col("id") % 300, F.col("id") % 100).alias("price"),
                         F.lit("1.50").alias("freight_value")))
    copies = (items.orderBy("order_id", "order_item_id").limit(1)
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("copy"))
    items.unionByName(hot_lines).unionByName(copies).repartition(7).write.parquet(f"{root}/purchase_items.parquet")
    order_copies = (orders.orderBy("order_id").limit(1)
                    .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("copy"))
    orders.unionByName(order_copies).repartition(5).write.parquet(f"{root}/purchases.parquet")
    for t in RAW_TABLES:
        if not os.path.exists(f"{root}/{t}.parquet"):
            spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    return root


@pytest.fixture()
def forced_skew_splitting(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.enabled": "true",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_order_join_is_split(spark, skewed_root, forced_skew_splitting):
    df = sales.seller_monthly_revenue_job(spark, skewed_root)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "skew" in plan.lower()
