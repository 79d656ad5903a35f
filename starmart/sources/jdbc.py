"""JDBC warehouse sink: drop-and-recreate loads with a read-back check.

Connection settings come from the caller; nothing here stores credentials.
An overwrite drops the table before loading it, so a failed load leaves it
empty or partial: the error is raised, never swallowed, and the caller reruns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Where and how to connect.  ``password`` is excluded from ``repr``."""

    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: dict = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = {k: str(v) for k, v in self.options.items()}
        if self.driver:
            props["driver"] = self.driver
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        return props


def write_jdbc(df: DataFrame, table: str, target: JdbcTarget, mode: str = "overwrite",
               batch_size: int | None = None, num_partitions: int | None = None,
               truncate: bool = False) -> None:
    """Load ``df`` into ``table``.  ``num_partitions`` caps concurrent connections."""
    w = df.write.format("jdbc").option("url", target.url).option("dbtable", table)
    for k, v in target.properties().items():
        w = w.option(k, v)
    w = w.option("truncate", str(bool(truncate)).lower())
    if batch_size:
        w = w.option("batchsize", int(batch_size))
    if num_partitions:
        w = w.option("numPartitions", int(num_partitions))
    w.mode(mode).save()


def read_jdbc(spark: SparkSession, table: str, target: JdbcTarget, **options) -> DataFrame:
    r = (spark.read.format("jdbc").option("url", target.url).option("dbtable", table)
         .option("preferTimestampNTZ", "true"))
    for k, v in {**target.properties(), **options}.items():
        r = r.option(k, v)
    return r.load()


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One boolean row: True when ``a`` and ``b`` hold the same multiset of rows."""
    from pyspark.sql import functions as F

    # The warehouse may hand types back in another form (a timestamp without
    # zone, a wider integer); compare values in the types that were written.
    b = b.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in a.schema.fields])
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return diff.agg((F.count(F.lit(1)) == 0).alias("matches"))


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], target: JdbcTarget,
                   **write_options) -> DataFrame:
    """Drop, recreate and load each table, then read it back and compare.

    Returns ``(table_name, n_rows, matches)``; ``matches`` is a multiset
    comparison computed on the cluster (``exceptAll`` both ways).
    """
    out = []
    for name, df in tables.items():
        write_jdbc(df, name, target, mode="overwrite", **write_options)
        back = read_jdbc(spark, name, target)
        n = back.count()
        matches = same_rows(df, back).first()["matches"]
        out.append((name, int(n), bool(matches)))
    return spark.createDataFrame(out, "table_name string, n_rows bigint, matches boolean")
