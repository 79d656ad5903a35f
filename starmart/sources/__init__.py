"""Sources and sinks: raw exports, CSV landing, Parquet zones, JDBC warehouse."""

from starmart.sources.tables import (RAW_TABLES, COPY_KEYS, EXPORT_SCHEMAS, UNIQUE_TABLES, read_raw, checkpointed, stored,
                                     read_raw_tables, work_root)
from starmart.sources.zones import Zones, zone_path, s3a_options, check_disjoint
from starmart.sources.parquet import read_parquet, write_parquet
from starmart.sources.csv import read_csv, write_csv, land_csv, list_landable
from starmart.sources.jdbc import JdbcTarget, write_jdbc, read_jdbc, publish_tables

__all__ = [
    "RAW_TABLES", "COPY_KEYS", "EXPORT_SCHEMAS", "UNIQUE_TABLES", "read_raw", "checkpointed", "stored", "read_raw_tables",
    "work_root",
    "Zones", "zone_path", "s3a_options", "check_disjoint",
    "read_parquet", "write_parquet",
    "read_csv", "write_csv", "land_csv", "list_landable",
    "JdbcTarget", "write_jdbc", "read_jdbc", "publish_tables",
]
