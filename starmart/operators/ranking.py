"""Ranks and counts of smaller values without a single-partition window.

A window with no PARTITION BY runs in one task.  These operators instead
collapse the input to its distinct values first, then split the values into
ranges so that running counts are computed by many tasks and only one total per
range is summed in a single one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import stored


def count_smaller(df: DataFrame, value: str, out: str = "n_smaller",
                  n_buckets: int | None = None) -> tuple[DataFrame, int]:
    """Add ``out`` = number of rows of ``df`` whose ``value`` is strictly smaller.

    Returns the DataFrame and the total row count N (rows with a non-NULL value).
    Ties share one count, so ``1 + out`` is the ascending rank with gaps.  The
    distinct values are sorted into ranges, one per partition (``n_buckets`` of
    them if given), and a small table holds the rows before each range.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__c"))
    ranges = counts.repartitionByRange(n_buckets, value) if n_buckets else counts.repartitionByRange(value)
    ranged = stored(ranges.withColumn("__b", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)      # one row per range
    totals = ranged.groupBy("__b").agg(F.sum("__c").alias("__t"))
    offsets = totals.select("__b", F.coalesce(F.sum("__t").over(earlier), F.lit(0)).alias("__o"))
    w = Window.partitionBy("__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    smaller = (ranged.withColumn("__s", F.coalesce(F.sum("__c").over(w), F.lit(0))).join(offsets, "__b")
               .select(value, (F.col("__o") + F.col("__s")).cast("bigint").alias(out)))
    return df.join(smaller, value, "left"), int(ranged.agg(F.sum("__c")).first()[0] or 0)


def positions_within(counts: DataFrame, group: Sequence[str], value: str, count: str,
                     n_buckets: int = 16) -> DataFrame:
    """Add ``__before``: the count of rows of the same group with a smaller ``value``.

    ``counts`` holds one row per (group, value) with its multiplicity in
    ``count``.  Each group's values are cut into ``n_buckets`` ranges at
    approximate quantiles (one small row of bounds per group); running counts
    are taken per (group, range) and per-range offsets come from a window over
    the few ranges of each group, so a hot group is spread over many tasks.
    """
    group = list(group)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    if probs:
        bounds = counts.groupBy(*group).agg(F.percentile_approx(value, probs, 4 * n_buckets).alias("__bounds"))
        bucketed = counts.join(bounds, group).withColumn(
            "__b", F.size(F.filter("__bounds", lambda b: b < F.col(value)))).drop("__bounds")
    else:
        bucketed = counts.withColumn("__b", F.lit(0))
    totals = bucketed.groupBy(*group, "__b").agg(F.sum(count).alias("__t"))
    before = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "__b", F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__o"))
    within = Window.partitionBy(*group, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (bucketed.join(offsets, [*group, "__b"])
            .withColumn("__before", F.col("__o") + F.coalesce(F.sum(count).over(within), F.lit(0)))
            .drop("__b", "__o"))


def rank_desc_within(df: DataFrame, group: Sequence[str], value: str, out: str = "rank",
                     n_buckets: int = 16) -> DataFrame:
    """``out`` = 1 + rows of the same group with a strictly higher ``value`` (NULL for NULL values).

    Computed on the negated values with ``positions_within``, so a hot group is
    ranked by many tasks rather than one window partition.
    """
    group = list(group)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*group, F.negate(F.col(value)).alias("__v"))
              .agg(F.count(F.lit(1)).alias("__c")))
    ranks = positions_within(counts, group, "__v", "__c", n_buckets).select(
        *group, F.negate(F.col("__v")).alias(value), (1 + F.col("__before")).cast("int").alias(out))
    return df.join(ranks, [*group, value], "left").select(*df.columns, out)


def top_k_with_ties(df: DataFrame, value: str, k: int, out: str = "rank") -> DataFrame:
    """Rows whose rank by descending ``value`` is at most ``k``, ties included.

    The k-th largest value is found with a distributed top-k (each task keeps
    its best k); rows at or above it hold at most k distinct values, so their
    ranks come from a window over at most k rows.
    """
    top = df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k).agg(
        F.min(value).alias("t")).first()
    if top is None or top["t"] is None:
        return df.limit(0).withColumn(out, F.lit(None).cast("int"))
    kept = df.where(F.col(value) >= F.lit(top["t"]))
    counts = kept.groupBy(value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (1 + F.coalesce(F.sum("__c").over(w), F.lit(0))).cast("int").alias(out))
    return kept.join(F.broadcast(ranks), value)
