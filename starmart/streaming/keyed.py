"""A keyed table maintained by upserts, merged on read.

Each upsert writes its rows into its own partition ``_version=<n>`` of the
table folder, replacing that partition if the same version is written again,
so replaying a micro-batch or rerunning a monthly load is idempotent and costs
only the size of the batch.  Reading keeps, for every key, the row of the
highest version.  ``compact_into`` writes the current rows as a new table with
a single version, so a long-running stream can move to a compacted table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMN = "_version"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert new keys and replace known ones with the rows of ``df`` (one row per key)."""
        self.upsert_all(df.withColumn(VERSION_COLUMN, F.lit(int(version)).cast("bigint")))

    def upsert_all(self, df: DataFrame) -> None:
        """Write several versions in one job; ``df`` names each row's version in ``VERSION_COLUMN``."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(VERSION_COLUMN).parquet(self.path))

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def read(self) -> DataFrame:
        """The current rows: per key, the row of the highest version."""
        log = self.spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in self.keys and c != VERSION_COLUMN]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(VERSION_COLUMN)).alias("__row"))
        return latest.select(*self.keys, *[F.col("__row")[c].alias(c) for c in values])

    def compact_into(self, path: str) -> "KeyedTable":
        """Write the current rows to ``path`` as one version (the highest one); returns that table.

        The source table is left as it is; point readers and writers at the new
        one once it is written.
        """
        top = max(self.versions(), default=0)
        target = KeyedTable(self.spark, path, self.keys)
        target.upsert(self.read(), top)
        return target

    def versions(self) -> list[int]:
        """Versions present in the table (metadata only: one row per partition)."""
        if not self.exists():
            return []
        return sorted(r[0] for r in self.spark.read.parquet(self.path).select(VERSION_COLUMN).distinct().collect())
