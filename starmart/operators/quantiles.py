"""Exact per-group median without holding a group's values in one task.

Values are first counted per (group, value); positions within each group come
from running counts over value ranges of the group (see
``ranking.positions_within``), which locate the one or two middle positions,
whose values are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group: Sequence[str], value: str, out: str = "median",
                 n_buckets: int = 16) -> DataFrame:
    """``group..., out``: the middle value, or the mean of the two middle values."""
    from starmart.operators.ranking import positions_within

    group = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c"))
    totals = counts.groupBy(*group).agg(F.sum("__c").alias("__n"))
    pos = (positions_within(counts, group, value, "__c", n_buckets).join(totals, group)
           .withColumn("__lo", F.col("__before") + 1)
           .withColumn("__hi", F.col("__before") + F.col("__c")))
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.floor(F.col("__n") / 2) + 1
    covers1 = (F.col("__lo") <= k1) & (k1 <= F.col("__hi"))
    covers2 = (F.col("__lo") <= k2) & (k2 <= F.col("__hi"))
    mids = pos.where(covers1 | covers2).select(
        *group, value, (F.when(covers1, 1).otherwise(0) + F.when(covers2, 1).otherwise(0)).alias("__m"))
    return mids.groupBy(*group).agg(
        (F.sum(F.col(value).cast("double") * F.col("__m")) / F.sum("__m")).alias(out))
