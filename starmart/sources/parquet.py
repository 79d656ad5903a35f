"""Parquet zone tables: full-refresh writes and vectorised reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.replace import replace_table


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, max_records_per_file: int | None = None) -> None:
    """Write a table, replacing the whole folder by default.

    The write is one distributed job; each task writes its own files and the
    commit protocol publishes them, so a lost executor only re-runs its tasks.
    A replaced table stays readable until the new one is complete.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    if mode == "overwrite":
        replace_table(df.sparkSession, path, w.parquet)
    else:
        w.parquet(path)
