"""Every job of the library by name, for the command line.

Each job takes ``(spark, root)`` where ``root`` holds the raw exports as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import approx, cube, customers, graph, incremental, logistics, models, payments, quality, reviews, sales, star
from starmart.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    modules = [star, sales, cube, logistics, customers, quality, payments, reviews, approx, graph, incremental, models, streams]
    found: dict[str, Job] = {}
    for m in modules:
        for name in dir(m):
            if name.endswith("_job") and callable(getattr(m, name)):
                found[name[: -len("_job")]] = getattr(m, name)
    return dict(sorted(found.items()))
