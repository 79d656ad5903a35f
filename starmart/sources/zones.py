"""Zone layout (raw, silver, gold) and object-store connector settings.

Every path is built here, from a root URI and a table name, so that a typo in
one job cannot send a table somewhere else.  Roots may be any Hadoop URI
(``file:``, ``hdfs:``, ``s3a:``...).
"""

from __future__ import annotations

import os
import posixpath
from dataclasses import dataclass

from pyspark.sql import SparkSession


def zone_path(root: str, table: str) -> str:
    """``<root>/<table>``.  A ``//`` in the root must follow a scheme (``s3a://``)."""
    if not root:
        raise ValueError("empty zone root")
    head, sep, _ = root.partition("//")
    if sep and not head.endswith(":"):
        raise ValueError(f"malformed zone root {root!r}: '//' must follow a scheme such as 's3a:'")
    if not table or "/" in table:
        raise ValueError(f"bad table name: {table!r}")
    return f"{root.rstrip('/')}/{table}"


# Schemes that different connectors use for the same object store.
SAME_STORE = {"s3": "s3a", "s3n": "s3a"}


def hadoop_path(spark: SparkSession, location: str):
    """The file system of a location, and the location as a path of it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def resolve(spark: SparkSession, location: str) -> str:
    """One spelling per place: absolute, with a scheme, without ``..``, doubled slashes or local links."""
    uri = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location).toUri()
    scheme = uri.getScheme()
    if scheme is None or (scheme not in SAME_STORE and uri.getAuthority() is None):
        fs, path = hadoop_path(spark, location)         # adds the working folder and the default file system
        uri = fs.makeQualified(path).toUri()
        scheme = uri.getScheme()
    path = posixpath.normpath("/" + uri.getPath().lstrip("/"))
    if scheme == "file":
        path = os.path.realpath(path)
    return f"{SAME_STORE.get(scheme, scheme)}://{(uri.getAuthority() or '').lower()}{path.rstrip('/')}/"


def check_disjoint(spark: SparkSession, **paths: str) -> None:
    """Raise if any two locations are equal or nested in one another, however they are spelled.

    Overwriting a folder that the same plan reads deletes the input before it is
    read, so output zones must never overlap the sources or each other.
    """
    items = [(k, resolve(spark, v)) for k, v in paths.items() if v]
    for i, (ka, a) in enumerate(items):
        for kb, b in items[i + 1:]:
            if a.startswith(b) or b.startswith(a):
                raise ValueError(f"locations overlap: {ka}={paths[ka]!r} and {kb}={paths[kb]!r}")


@dataclass(frozen=True)
class Zones:
    """Roots of the three zones."""

    raw: str
    silver: str
    gold: str

    def path(self, layer: str, table: str) -> str:
        return zone_path(getattr(self, layer), table)

    def check(self, spark: SparkSession, **inputs: str) -> None:
        check_disjoint(spark, raw=self.raw, silver=self.silver, gold=self.gold, **inputs)


def s3a_options(endpoint: str, *, path_style: bool = True, ssl: bool = True,
                credentials_provider: str | None = None,
                access_key: str | None = None, secret_key: str | None = None,
                connection_timeout_ms: int | None = None,
                multipart_size_bytes: int | None = None) -> dict[str, str]:
    """``spark.hadoop.fs.s3a.*`` settings for an S3-compatible object store.

    Keys are passed in by the caller (from its secret store), never kept here.
    Without keys, the provider chain of the cluster (instance roles, environment)
    is used.  Apply with ``SparkSession.builder.config(map=...)``.
    """
    p = "spark.hadoop.fs.s3a."
    opts = {
        p + "endpoint": endpoint,
        p + "path.style.access": str(path_style).lower(),
        p + "connection.ssl.enabled": str(ssl).lower(),
        p + "impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if access_key is not None or secret_key is not None:
        if not (access_key and secret_key):
            raise ValueError("give both access_key and secret_key, or neither")
        opts[p + "access.key"] = access_key
        opts[p + "secret.key"] = secret_key
        opts[p + "aws.credentials.provider"] = (
            credentials_provider or "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider")
    elif credentials_provider:
        opts[p + "aws.credentials.provider"] = credentials_provider
    if connection_timeout_ms is not None:
        opts[p + "connection.timeout"] = str(int(connection_timeout_ms))
    if multipart_size_bytes is not None:
        opts[p + "multipart.size"] = str(int(multipart_size_bytes))
    return opts
