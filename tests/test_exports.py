"""Exports that change, come in several files, or hold odd values."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from starmart.functions.text import normalise_status
from starmart.plans import customers, quality, star
from starmart.sources.csv import list_landable
from starmart.streaming import jobs as streams
from tests.conftest import data_root


def copy_export(scratch, name, sf="sf0.001"):
    os.makedirs(f"{scratch}/{name}.parquet")
    shutil.copyfile(f"{data_root(sf)}/{name}.parquet", f"{scratch}/{name}.parquet/part-0.parquet")


def test_files_added_later_are_read(spark, scratch):
    copy_export(scratch, "purchases")
    before = star.silver_orders_job(spark, scratch).count()
    shutil.copyfile(f"{data_root('sf0.001')}/purchases.parquet", f"{scratch}/purchases.parquet/part-1.parquet")
    assert star.silver_orders_job(spark, scratch).count() == 2 * before


def test_streams_read_a_folder_of_part_files(spark, scratch):
    spark.read.parquet(f"{data_root('sf0.001')}/purchases.parquet").repartition(3).write.parquet(f"{scratch}/purchases.parquet")
    one = streams.stream_dedup_orders_job(spark, data_root("sf0.001"))
    assert streams.stream_dedup_orders_job(spark, scratch).exceptAll(one).isEmpty() and one.count() > 0


def test_status_and_amount_clauses(spark):
    df = spark.createDataFrame([(" Shipped\t",), ("\ncanceled ",)], "s string")
    assert [r[0] for r in df.select(normalise_status("s")).collect()] == ["shipped", "canceled"]
    amounts = ["-0.001", "-99999999999999999999", " -1 ", "0", "-0", "12.5", None, "x"]
    bad = spark.createDataFrame([(a,) for a in amounts], "a string").select(quality.amount_failure("a")).collect()
    assert [r[0] for r in bad] == [True, True, True, False, False, False, True, True]


def test_hidden_csv_names_are_refused(spark, scratch):
    for name in ("a.csv", "_orders.csv"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write("x\n1\n")
    with pytest.raises(ValueError, match="_orders.csv"):
        list_landable(spark, scratch)


def test_segments_do_not_depend_on_the_number_of_partitions(spark):
    few = customers.rfm_segments_job(spark, data_root("sf0.001"))
    rows = sorted(map(tuple, few.collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert sorted(map(tuple, customers.rfm_segments_job(spark, data_root("sf0.001")).collect()), key=str) == rows
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
