"""The six raw exports and where jobs keep their intermediate tables.

Raw exports are one Parquet table per dataset under a root folder
(``<root>/<name>.parquet``).  ``COPY_KEYS`` records, per export, the columns
whose equality implies that two rows are full copies of each other; removing
repeats on those keys is the same as removing rows equal in every column, but
lets a query read only the columns it needs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.zones import hadoop_path

# The raw exports of the marketplace, in build order.
RAW_TABLES = ("purchases", "purchase_items", "buyers", "products", "sellers", "geolocation")

# Columns that identify a row up to exact copies (None: only whole rows do).
COPY_KEYS: dict[str, tuple[str, ...] | None] = {
    "purchases": ("order_id",),
    "purchase_items": ("order_id", "order_item_id"),
    "buyers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "geolocation": None,
    "payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
}

# Declared schemas of the CSV exports, as header-and-inference reading types
# them.  Passing them to the CSV scan skips the inference pass over the data.
EXPORT_SCHEMAS = {
    "purchases": "order_id string, customer_id string, order_status string, "
                 "order_purchase_timestamp timestamp, order_approved_at timestamp, "
                 "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, "
                 "order_estimated_delivery_date timestamp",
    "purchase_items": "order_id string, order_item_id int, product_id string, seller_id string, "
                      "shipping_limit_date timestamp, price double, freight_value double",
    "buyers": "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
              "customer_city string, customer_state string",
    "products": "product_id string, product_category_name string, product_name_length int, "
                "product_description_length int, product_photos_qty int, product_weight_g int, "
                "product_length_cm int, product_height_cm int, product_width_cm int",
    "sellers": "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    "geolocation": "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
                   "geolocation_city string, geolocation_state string",
}

# Exports whose first column never repeats, so no row is ever repeated.
UNIQUE_TABLES = frozenset({"products", "sellers"})

# First column of each export, the one that names the row.
KEY_COLUMNS = {
    "purchases": "order_id",
    "purchase_items": "order_id",
    "buyers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "geolocation": "geolocation_zip_code_prefix",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw export as a DataFrame (lazy; columns are pruned at the scan).

    The files are listed anew on every call, so a query sees files added or
    replaced since the last one.
    """
    return spark.read.parquet(table_path(root, name))


def read_raw_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in names}


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    On a cluster this is the shared folder named in ``spark.checkpoint.dir``
    (or set with ``SparkContext.setCheckpointDir``).  Only a local-mode session
    without one gets a fresh temporary folder; elsewhere a missing setting is
    an error, since executors could not share a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a shared folder "
        "(or call SparkContext.setCheckpointDir) before running this job")


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint directory.

    Jobs write their intermediate and output tables there, so lineage can be cut
    and finished work survives the loss of an executor.
    """
    return f"{checkpoint_base(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_base(spark))
    return df.checkpoint()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Like ``checkpointed``, but columnar and compressed: later readers scan only
    the columns they need, and both sides of a later join start from files, so
    adaptive execution can split a hot key on either side.
    """
    return _stored_at(df, work_root(df.sparkSession, job))


def _stored_at(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are removed when the block ends.

    Whatever is computed from them must be written by then.
    """
    folder = work_root(spark, job)
    try:
        yield lambda df, name: _stored_at(df, f"{folder}/{name}")
    finally:
        fs, path = hadoop_path(spark, folder)
        fs.delete(path, True)
