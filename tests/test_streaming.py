"""Streaming loads: final sink content, and restarts from the checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import incremental, star
from starmart.streaming import jobs
from starmart.streaming.keyed import KeyedTable
from tests.conftest import data_root
from tests.oracle import assert_matches, assert_same_rows, rows_of

FACT_ORDERS_ONCE_SQL = incremental.INCREMENTAL_FACT_ORDERS_SQL
SILVER_ONCE_SQL = """
SELECT DISTINCT * REPLACE (CAST(order_purchase_timestamp AS DATE) AS order_purchase_timestamp) FROM purchases
"""

CASES = [
    (jobs.stream_silver_orders_job, star.SILVER_ORDERS_SQL),
    (jobs.stream_dedup_orders_job, SILVER_ONCE_SQL),
    (jobs.stream_orders_per_hour_job, jobs.STREAM_ORDERS_PER_HOUR_SQL),
    (jobs.stream_daily_deliveries_job, jobs.STREAM_DAILY_DELIVERIES_SQL),
    (jobs.stream_items_enriched_job, jobs.STREAM_ITEMS_ENRICHED_SQL),
    (jobs.stream_upsert_fact_orders_job, FACT_ORDERS_ONCE_SQL),
    (jobs.stream_seller_running_revenue_job, jobs.STREAM_SELLER_RUNNING_REVENUE_SQL),
    (incremental.incremental_fact_orders_job, FACT_ORDERS_ONCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_final_content_matches_reference_sql(spark, job, sql, sf):
    root = data_root(sf)
    assert_matches(job(spark, root), sql, root)


def _split_into_files(spark, src, dest, n):
    """Cut a table into ``n`` files arriving one by one, repeats placed in later files."""
    df = spark.read.parquet(src).withColumn("__k", F.monotonically_increasing_id() % n)
    paths = []
    for k in range(n):
        p = os.path.join(dest, f"part-{k:03d}")
        df.where(F.col("__k") == k).drop("__k").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _arrive(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(folder, os.path.basename(p) + ".parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


@pytest.mark.parametrize("kind", ["silver", "dedup", "hourly", "upsert"])
def test_restart_from_checkpoint_counts_every_row_once(spark, scratch, kind):
    root = data_root("sf0.001")
    parts = _split_into_files(spark, f"{root}/purchases.parquet", os.path.join(scratch, "parts"), 4)
    src, sink, ckpt = (os.path.join(scratch, x) for x in ("src", "sink", "ckpt"))
    table = KeyedTable(spark, sink, ["window_start"] if kind == "hourly" else ["order_id"])

    def run():
        stream = jobs.read_stream(spark, src, max_files_per_trigger=1)
        if kind == "silver":
            q = jobs.start_silver_orders(stream, sink, ckpt)
        elif kind == "dedup":
            q = jobs.start_dedup_orders(stream, sink, ckpt)
        elif kind == "hourly":
            q = jobs.start_orders_per_hour(stream, table, ckpt)
        else:
            q = jobs.start_upsert_fact_orders(stream, table, ckpt)
        q.awaitTermination()

    for upto in (1, 2, 2, 4):
        _arrive(parts, src, upto)
        run()
    got = spark.read.parquet(sink) if kind in ("silver", "dedup") else table.read()
    sql = {"silver": star.SILVER_ORDERS_SQL, "dedup": SILVER_ONCE_SQL,
           "hourly": jobs.STREAM_ORDERS_PER_HOUR_SQL, "upsert": FACT_ORDERS_ONCE_SQL}[kind]
    if kind == "upsert":
        got = got.select(*incremental.FACT_ORDER_COLUMNS)
    assert_matches(got, sql, root)


def _small_exports(spark, root, files):
    """Made-up exports of a few rows each; the streamed ones arrived in ``files`` files."""
    dates = [f"timestamp_ntz'2024-01-02 03:04:05' + make_dt_interval(cast(id % 3 AS int)) AS {c}" for c in (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")]
    ids = spark.range(0, 4 * files, 1, files)
    ids.selectExpr("'o' || id AS order_id", "'c' || id AS customer_id", "'delivered' AS order_status",
                   *dates).write.parquet(f"{root}/purchases.parquet")
    ids.selectExpr("'o' || id AS order_id", "1 AS order_item_id", "'p' || id % 3 AS product_id",
                   "'s' || id % 2 AS seller_id", "'1.50' AS price").write.parquet(f"{root}/purchase_items.parquet")
    spark.sql("SELECT 'p1' AS product_id, 'toys' AS product_category_name").write.parquet(f"{root}/products.parquet")
    spark.sql("SELECT 's1' AS seller_id, 'SP' AS seller_state").write.parquet(f"{root}/sellers.parquet")


@pytest.mark.parametrize("job,rows", [
    (jobs.stream_daily_deliveries_job, 3),
    (jobs.stream_orders_per_hour_job, 3),
    (jobs.stream_items_enriched_job, 20),
    (jobs.stream_dedup_orders_job, 20),
    (jobs.stream_seller_running_revenue_job, 2),
])
def test_backlog_of_small_files_is_one_micro_batch(spark, scratch, monkeypatch, job, rows):
    _small_exports(spark, scratch, 5)
    ran, run = [], jobs._run
    monkeypatch.setattr(jobs, "_run", lambda q: (run(q), ran.append(q)))
    assert job(spark, scratch).count() == rows
    assert sum(p.numInputRows > 0 for p in ran[0].recentProgress) == 1


@pytest.mark.parametrize("job", [jobs.stream_orders_per_hour_job, jobs.stream_dedup_orders_job,
                                 jobs.stream_daily_deliveries_job, jobs.stream_seller_running_revenue_job])
def test_small_export_keeps_few_state_partitions(spark, scratch, monkeypatch, job):
    _small_exports(spark, scratch, 1)
    ran, run = [], jobs._run
    monkeypatch.setattr(jobs, "_run", lambda q: (run(q), ran.append(q)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        job(spark, scratch).count()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = ran[0].lastProgress.stateOperators
    assert state and all(s.numShufflePartitions == spark.sparkContext.defaultParallelism for s in state)


def test_monthly_load_restart_and_rerun_leave_target_unchanged(spark, scratch):
    root = data_root("sf0.001")
    raw = spark.read.parquet(f"{root}/purchases.parquet")
    loader = incremental.MonthlyLoader(spark, os.path.join(scratch, "target"))
    first = loader.run(raw, stop_after=5)
    assert len(first) == 5
    rest = loader.run(raw)
    assert set(first).isdisjoint(rest)
    before = rows_of(loader.read())
    loader.load(raw, first[2])
    assert loader.run(raw) == []
    after = rows_of(loader.read())
    assert_same_rows(*after, *before)
    assert_matches(loader.read(), FACT_ORDERS_ONCE_SQL, root)


def test_keyed_table_upsert_replay_and_compaction(spark, scratch):
    t = KeyedTable(spark, os.path.join(scratch, "t"), ["k"])
    t.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    t.upsert(spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int"), 1)
    t.upsert(spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int"), 1)
    want = [("a", 1), ("b", 2), ("c", 2)]
    assert sorted(tuple(r) for r in t.read().collect()) == want
    c = t.compact_into(os.path.join(scratch, "compacted"))
    assert c.versions() == [1]
    assert sorted(tuple(r) for r in c.read().collect()) == want
    c.upsert(spark.createDataFrame([("a", 3)], "k string, v int"), 2)
    assert sorted(tuple(r) for r in c.read().collect()) == [("a", 3), ("b", 2), ("c", 2)]


def test_dedup_restart_with_rocksdb_state(spark, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        root = data_root("sf0.001")
        parts = _split_into_files(spark, f"{root}/purchases.parquet", os.path.join(scratch, "parts"), 3)
        src, sink, ckpt = (os.path.join(scratch, x) for x in ("src", "sink", "ckpt"))
        for upto in (1, 3):
            _arrive(parts, src, upto)
            jobs.start_dedup_orders(jobs.read_stream(spark, src, max_files_per_trigger=1), sink, ckpt).awaitTermination()
        assert_matches(spark.read.parquet(sink), SILVER_ONCE_SQL, root)
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
