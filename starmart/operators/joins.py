"""Equi-joins and lookups that never fan out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _condition(left: DataFrame, right: DataFrame, on: Mapping[str, str]) -> Column:
    cond = None
    for lk, rk in on.items():
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def left_join(left: DataFrame, right: DataFrame, on: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Left outer equi-join.  Unmatched rows and NULL keys keep NULLs on the right.

    No strategy hint: with adaptive execution Spark broadcasts the right side
    only when its runtime size is below the broadcast threshold, and otherwise
    shuffles both sides, splitting skewed partitions.
    """
    if not isinstance(on, Mapping):
        return left.join(right, list(on), "left")
    return left.join(right, _condition(left, right, on), "left")


def group_mean(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Mean per group (output name -> input column); each mean skips its own NULLs
    and NULL keys form a group.  Planned as partial + final hash aggregation, so a
    hot key is mostly combined before the shuffle."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(n) for n, c in columns.items()])


def enrich(df: DataFrame, lookup: DataFrame, on: Mapping[str, str],
           aggregates: Mapping[str, Column]) -> DataFrame:
    """Attach aggregated lookup values without changing the row count of ``df``.

    The lookup is first reduced to one row per key, then left-joined; the key
    columns of the reduced lookup are dropped from the result.
    """
    rkeys = list(on.values())
    reduced = lookup.groupBy(*rkeys).agg(*[a.alias(n) for n, a in aggregates.items()])
    tmp = {rk: f"__lookup_{i}" for i, rk in enumerate(rkeys)}
    reduced = reduced.withColumnsRenamed(tmp)
    joined = left_join(df, reduced, {lk: tmp[rk] for lk, rk in on.items()})
    return joined.drop(*tmp.values())
