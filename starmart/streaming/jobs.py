"""Streaming loads: silver orders, hourly counts, de-duplication, delivery counts,
enriched order lines, an upserted orders fact and running seller revenue.

Each ``start_*`` function wires a stream from a source folder to a sink and a
checkpoint location and returns the running query; ``*_job`` functions run the
stream over the raw export of a folder until all of it is processed and
return the sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import hour_start
from starmart.functions.numbers import as_double, as_money, money_to_double
from starmart.plans.star import DEFAULT_CATEGORY, fact_orders, silver_orders
from starmart.sources.tables import table_path, work_root
from starmart.sources.zones import hadoop_path
from starmart.streaming.keyed import KeyedTable

# Bytes of files that one micro-batch takes from a backlog.  Every micro-batch opens and commits all state,
# reads the dimensions and rewrites changed totals, so a backlog of many small files is read in few of them.
BACKLOG_BYTES_PER_BATCH = 1 << 30

# Bytes of an export for each partition of a job's streaming state.  Every micro-batch commits files for each
# partition and stateful step, which takes longer than the counting when the partitions hold few rows.
EXPORT_BYTES_PER_STATE_PARTITION = 16 << 20


def read_stream(spark: SparkSession, source: str, glob: str | None = None,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source`` as a stream, oldest first.

    The schema is taken from the files already present (footers only).  A
    micro-batch can be limited by files or by bytes (at least one file), not both.
    """
    batch = spark.read
    if glob:
        batch = batch.option("pathGlobFilter", glob)
    schema = batch.parquet(source).schema
    r = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        r = r.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return r.parquet(source)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def _append_parquet(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _trigger(w, available_now, processing_time).start()


def _upsert_into(table: KeyedTable, df: DataFrame, checkpoint: str, mode: str = "update",
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(w, available_now, processing_time).start()


# --------------------------------------------------------------------------- streams

def start_silver_orders(stream: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append cleaned order rows (repeats kept) to the silver orders table."""
    return _append_parquet(silver_orders(stream), sink, checkpoint, **trigger)


def start_dedup_orders(stream: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each order once; seen order ids are kept in checkpointed state.

    No watermark: a repeat arriving months later is still removed, so the state
    holds every order id (use the RocksDB state store provider at scale).
    """
    return _append_parquet(silver_orders(stream.dropDuplicates(["order_id"])), sink, checkpoint, **trigger)


def start_orders_per_hour(stream: DataFrame, table: KeyedTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Rows and distinct orders per hour of purchase, late rows included.

    All rows feed the row count; rows de-duplicated on (hour, order) feed the
    order count; one aggregation per hour combines both.  Changed hours are
    upserted into ``table`` after each micro-batch.
    """
    hour = hour_start("order_purchase_timestamp")
    s = stream.select(hour.alias("window_start"), "order_id")
    rows = s.select("window_start", F.lit(1).alias("r"), F.lit(0).alias("o"))
    firsts = s.dropDuplicates(["window_start", "order_id"]).select(
        "window_start", F.lit(0).alias("r"), F.lit(1).alias("o"))
    agg = rows.unionByName(firsts).groupBy("window_start").agg(
        F.sum("r").cast("bigint").alias("n_rows"), F.sum("o").cast("bigint").alias("n_orders"))
    return _upsert_into(table, agg, checkpoint, **trigger)


def start_daily_deliveries(stream: DataFrame, table: KeyedTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Running delivered and late order counts per delivery day, updated in place."""
    fact = fact_orders(silver_orders(stream.dropDuplicates(["order_id"])))
    agg = (fact.where(F.col("order_delivered_customer_date").isNotNull())
           .groupBy(F.to_date("order_delivered_customer_date").alias("delivery_day"))
           .agg(F.count(F.lit(1)).alias("n_delivered"),
                F.count(F.when(F.col("delivery_delay_days") > 0, 1)).alias("n_late")))
    return _upsert_into(table, agg, checkpoint, **trigger)


def enrich_lines(stream: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order lines with the product's category and the seller's state (stream-static joins)."""
    cats = products.select("product_id", F.coalesce(F.col("product_category_name").cast("string"),
                                                    F.lit(DEFAULT_CATEGORY)).alias("category_name"))
    states = sellers.select("seller_id", "seller_state")
    return (stream.select("order_id", "order_item_id", "seller_id", "product_id", as_double("price").alias("price"))
            .join(cats, "product_id", "left").join(states, "seller_id", "left")
            .select("order_id", "order_item_id", "seller_id", "product_id", "price", "category_name", "seller_state"))


def start_items_enriched(stream: DataFrame, products: DataFrame, sellers: DataFrame, sink: str,
                         checkpoint: str, **trigger) -> StreamingQuery:
    return _append_parquet(enrich_lines(stream, products, sellers), sink, checkpoint, **trigger)


def start_upsert_fact_orders(stream: DataFrame, table: KeyedTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Merge each micro-batch of orders into the keyed orders fact."""
    fact = fact_orders(silver_orders(stream))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.distinct(), batch_id)

    w = fact.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(w, trigger.get("available_now", True), trigger.get("processing_time")).start()


def start_seller_running_revenue(stream: DataFrame, table: KeyedTable, checkpoint: str,
                                 **trigger) -> StreamingQuery:
    """Running line count and exact revenue per seller, every arriving line counted."""
    agg = stream.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(as_money("price")).alias("revenue_exact"))
    out = agg.select("seller_id", "n_items",
                     money_to_double(F.coalesce("revenue_exact", F.lit(0))).alias("revenue"))
    return _upsert_into(table, out, checkpoint, **trigger)


# --------------------------------------------------------------------------- jobs over a folder of exports

def _run(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _session_for_state(spark: SparkSession, root: str, table: str) -> SparkSession:
    """A session like ``spark`` whose streams keep no more state partitions than an export of this size needs.

    Spark gives every stateful step ``spark.sql.shuffle.partitions`` partitions for good.  A job starts its own
    checkpoint and knows its whole input, so it can take fewer: at least one a core, never more than ``spark`` has.
    """
    fs, path = hadoop_path(spark, table_path(root, table))
    needed = -(-fs.getContentSummary(path).getLength() // EXPORT_BYTES_PER_STATE_PARTITION)
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", min(most, max(needed, spark.sparkContext.defaultParallelism)))
    return session


def _stream_of(spark: SparkSession, root: str, table: str, **limit: int) -> DataFrame:
    """An export as a stream, stored as one file or as a folder of part files."""
    limit = limit or {"max_bytes_per_trigger": BACKLOG_BYTES_PER_BATCH}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.parquet")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_stream(spark, path.toString(), **limit)
    return read_stream(spark, root, glob=f"{table}.parquet", **limit)


def stream_silver_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the orders export into silver orders (repeats kept); return the silver table."""
    out = work_root(spark, "stream_silver_orders")
    _run(start_silver_orders(_stream_of(spark, root, "purchases"), f"{out}/silver/orders", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/silver/orders")


def stream_dedup_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the orders export into silver with every order once; return the silver table."""
    out = work_root(spark, "stream_dedup_orders")
    stream = _stream_of(_session_for_state(spark, root, "purchases"), root, "purchases")
    _run(start_dedup_orders(stream, f"{out}/silver/orders", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/silver/orders")


def stream_orders_per_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the orders export into hourly row and order counts; return the counts."""
    out = work_root(spark, "stream_orders_per_hour")
    table = KeyedTable(spark, f"{out}/gold/orders_per_hour", ["window_start"])
    stream = _stream_of(_session_for_state(spark, root, "purchases"), root, "purchases")
    _run(start_orders_per_hour(stream, table, f"{out}/checkpoint"))
    return table.read()


def stream_daily_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the orders export into delivered and late counts per delivery day."""
    out = work_root(spark, "stream_daily_deliveries")
    table = KeyedTable(spark, f"{out}/gold/daily_deliveries", ["delivery_day"])
    stream = _stream_of(_session_for_state(spark, root, "purchases"), root, "purchases")
    _run(start_daily_deliveries(stream, table, f"{out}/checkpoint"))
    return table.read()


def stream_items_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream order lines, enriched with category and seller state, into a table."""
    out = work_root(spark, "stream_items_enriched")
    products = spark.read.parquet(f"{root}/products.parquet")
    sellers = spark.read.parquet(f"{root}/sellers.parquet")
    _run(start_items_enriched(_stream_of(spark, root, "purchase_items"), products, sellers,
                              f"{out}/gold/items_enriched", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/gold/items_enriched")


def stream_upsert_fact_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the orders export into a keyed orders fact (upserts); return its current rows.

    Each file is a micro-batch of its own, so a later file's row replaces an earlier one's.
    """
    out = work_root(spark, "stream_upsert_fact_orders")
    table = KeyedTable(spark, f"{out}/gold/fact_orders", ["order_id"])
    stream = _stream_of(spark, root, "purchases", max_files_per_trigger=1)
    _run(start_upsert_fact_orders(stream, table, f"{out}/checkpoint"))
    cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
            "delivery_delay_days"]
    return table.read().select(*cols)


def stream_seller_running_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream order lines into running line counts and revenue per seller."""
    out = work_root(spark, "stream_seller_running_revenue")
    table = KeyedTable(spark, f"{out}/gold/seller_revenue", ["seller_id"])
    stream = _stream_of(_session_for_state(spark, root, "purchase_items"), root, "purchase_items")
    _run(start_seller_running_revenue(stream, table, f"{out}/checkpoint"))
    return table.read().select("seller_id", "n_items", "revenue")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

STREAM_ORDERS_PER_HOUR_SQL = """
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start, COUNT(*) AS n_rows,
       COUNT(DISTINCT order_id) AS n_orders
FROM purchases GROUP BY 1
"""

STREAM_DAILY_DELIVERIES_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchases)
SELECT CAST(order_delivered_customer_date AS DATE) AS delivery_day, COUNT(DISTINCT order_id) AS n_delivered,
       COUNT(DISTINCT order_id) FILTER (WHERE date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                                   CAST(order_delivered_customer_date AS DATE)) > 0) AS n_late
FROM o WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1
"""

STREAM_ITEMS_ENRICHED_SQL = """
SELECT i.order_id, i.order_item_id, i.seller_id, i.product_id, CAST(i.price AS DOUBLE) AS price,
       CASE WHEN p.product_id IS NOT NULL THEN COALESCE(p.product_category_name, 'outros') END AS category_name,
       s.seller_state
FROM purchase_items i LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN sellers s ON i.seller_id = s.seller_id
"""

STREAM_SELLER_RUNNING_REVENUE_SQL = """
SELECT seller_id, COUNT(*) AS n_items,
       CAST(COALESCE(SUM(CAST(price AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
FROM purchase_items GROUP BY 1
"""
