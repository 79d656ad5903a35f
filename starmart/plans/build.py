"""The whole build: raw exports -> raw zone -> silver tables -> gold tables.

Six exports give five silver and five gold tables; payments and reviews each add one.

One job in one session.  Steps run in dependency order and stop at the first
failure: an exception propagates and no later table is written.  Every write
replaces its table, so a rerun (or a restart after a failure) leaves the same
tables, never doubled.  Row counts are gathered with ``Observation`` during the
writes, not by extra passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.basic import deduplicate
from starmart.plans import star
from starmart.sources.csv import land_csv, read_csv, read_text_csv
from starmart.sources.jdbc import JdbcTarget, publish_tables
from starmart.sources.parquet import read_parquet, write_parquet
from starmart.sources.tables import RAW_TABLES
from starmart.sources.zones import Zones

# Silver table name -> gold table name, in build order.
SILVER_TO_GOLD = {
    "orders": "fact_orders",
    "customers": "dim_customers",
    "products": "dim_products",
    "items": "fact_items",
    "sellers": "dim_sellers",
}
# The same for exports that a build may add.
EXTRA_TO_GOLD = {"payments": "fact_payments", "reviews": "fact_reviews"}

# Exports a build may add, with the silver table that each becomes.
EXTRA_TABLES = {"payments": "payments", "order_reviews": "reviews"}


@dataclass
class BuildOptions:
    """How the raw exports are found and read.

    ``files`` maps each dataset to its file name in the source folder; if it is
    given, only these files are landed.  With ``payments`` or ``order_reviews``
    in it, their tables are built too.  ``schemas`` (optional) replaces type
    inference per dataset; ``multi_line`` names datasets whose records may hold
    line breaks (reviews always may); ``deduplicate`` removes rows repeated in every column on the
    way to silver (never for the coordinates, whose repeats weigh the means).
    """

    files: dict[str, str] | None = None
    schemas: dict[str, StructType | str] = field(default_factory=dict)
    multi_line: frozenset[str] = frozenset()
    deduplicate: bool = False
    csv_options: dict[str, str] = field(default_factory=dict)


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    obs = Observation(name)
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("n")), path)
    return int(obs.get["n"])


def build_star(spark: SparkSession, source: str, zones: Zones, warehouse: JdbcTarget | None = None,
               options: BuildOptions | None = None) -> DataFrame:
    """Run the whole build; returns ``(layer, table_name, n_rows)`` for every table written.

    ``source`` is the folder of raw CSV exports; ``zones`` gives the raw, silver
    and gold roots (gold is the Parquet warehouse zone); ``warehouse``, if
    given, also receives the gold tables over JDBC.  Locations that overlap each
    other or the source, and missing files, are refused before anything is written.
    """
    opts = options or BuildOptions()
    files = opts.files or {t: f"{t}.csv" for t in RAW_TABLES}
    unknown = set(files) - {*RAW_TABLES, *EXTRA_TABLES}
    if unknown or set(RAW_TABLES) - set(files):
        raise ValueError(f"files must name {', '.join(RAW_TABLES)} and may name {', '.join(EXTRA_TABLES)}")
    zones.check(spark, source=source)
    spanning = {*opts.multi_line, "order_reviews"}
    land_csv(spark, source, zones.raw, multi_line={files[t] for t in spanning if t in files},
             names=opts.files and files.values())

    def raw(name: str) -> DataFrame:
        path = zones.path("raw", files[name])
        df = (read_text_csv(spark, path) if name == "order_reviews" else
              read_csv(spark, path, schema=opts.schemas.get(name),
                       **({"multiLine": True} if name in spanning else {}), **opts.csv_options))
        return deduplicate(df) if opts.deduplicate and name != "geolocation" else df

    silver_plans = {
        "orders": lambda: star.silver_orders(raw("purchases")),
        "customers": lambda: star.dim_customers(raw("buyers")),
        "products": lambda: star.dim_products(raw("products")),
        "items": lambda: star.fact_items(raw("purchase_items")),
        "sellers": lambda: star.dim_sellers(raw("sellers"), raw("geolocation")),
    }
    if "payments" in files:
        silver_plans["payments"] = lambda: star.fact_payments(raw("payments"))
    if "order_reviews" in files:
        silver_plans["reviews"] = lambda: star.fact_reviews(raw("order_reviews"))
    counts: list[tuple[str, str, int]] = []
    for name, plan in silver_plans.items():
        counts.append(("silver", name, _write_counted(plan(), zones.path("silver", name), f"silver_{name}")))

    gold: dict[str, DataFrame] = {}
    for name in silver_plans:
        gold_name = {**SILVER_TO_GOLD, **EXTRA_TO_GOLD}[name]
        silver = read_parquet(spark, zones.path("silver", name))
        table = star.fact_orders(silver) if name == "orders" else silver
        path = zones.path("gold", gold_name)
        counts.append(("gold", gold_name, _write_counted(table, path, f"gold_{gold_name}")))
        gold[gold_name] = read_parquet(spark, path)

    if warehouse is not None:
        publish_tables(spark, gold, warehouse)
    return spark.createDataFrame(counts, "layer string, table_name string, n_rows bigint")


def build_reviews(spark: SparkSession, source: str, file_name: str, zones: Zones) -> DataFrame:
    """Land one reviews export and rebuild its silver and gold tables; returns ``fact_reviews``."""
    zones.check(spark, source=source)
    land_csv(spark, source, zones.raw, multi_line=True, names=[file_name])
    write_parquet(star.fact_reviews(read_text_csv(spark, zones.path("raw", file_name))), zones.path("silver", "reviews"))
    gold = zones.path("gold", "fact_reviews")
    write_parquet(read_parquet(spark, zones.path("silver", "reviews")), gold)
    return read_parquet(spark, gold)


def gold_from_zone(spark: SparkSession, zones: Zones) -> dict[str, DataFrame]:
    """The five gold tables of a finished build."""
    return {g: read_parquet(spark, zones.path("gold", g)) for g in SILVER_TO_GOLD.values()}


def star_query_over(spark: SparkSession, zones: Zones) -> DataFrame:
    """The flagship query over the gold zone of a finished build."""
    g = gold_from_zone(spark, zones)
    return star.star_query(g["fact_items"], g["fact_orders"], g["dim_customers"], g["dim_products"],
                           g["dim_sellers"])


def star_sql(spark: SparkSession, gold: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run Spark SQL over the gold tables, registered as temporary views under their names."""
    for name, df in gold.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def infer_csv_schemas(spark: SparkSession, files: dict[str, str], **options) -> DataFrame:
    """Types that header-and-inference reading gives each CSV: one row per column.

    Returns ``(table_name, column_position, column_name, data_type)``; the rows
    come from the inferred schemas (metadata), not from the data.
    """
    rows = []
    for name, path in files.items():
        schema = read_csv(spark, path, **options).schema
        for i, f in enumerate(schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_position int, column_name string, data_type string")


def publish_gold(spark: SparkSession, zones: Zones, warehouse: JdbcTarget) -> DataFrame:
    """Drop, recreate and load the five gold tables in a warehouse; confirm by read-back."""
    return publish_tables(spark, gold_from_zone(spark, zones), warehouse)


__all__ = ["BuildOptions", "build_star", "build_reviews", "gold_from_zone", "star_query_over", "star_sql", "infer_csv_schemas",
           "publish_gold", "SILVER_TO_GOLD"]
