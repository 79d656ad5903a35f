"""Unbroken runs of equal values in ordered events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _run_starts(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, count: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    marked = df.withColumns({
        "__before": F.coalesce(F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "__starts": (F.row_number().over(w) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(w)),
        "__all": F.sum(count).over(Window.partitionBy(*group))})
    until = F.coalesce(F.lead("__before").over(w), F.col("__all"))
    return (marked.where("__starts").withColumn(count, until - F.col("__before"))
            .drop("__before", "__starts", "__all"))


def unbroken_runs(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, count: str,
                  slices: str | None = None) -> DataFrame:
    """The first row of every unbroken run of equal ``value``, with the run's length in ``count``.

    Rows of one ``group`` are read in ``order``, which must tell them apart; null
    equals null.  ``slices`` names a column that never falls in that order (such
    as the month of the event): runs are then first shortened within each slice,
    so a group that holds much of the table is spread over tasks and only its
    slices' runs meet in one.
    """
    df = df.withColumn(count, F.lit(1).cast("bigint"))
    if slices:
        df = _run_starts(df, [*group, slices], order, value, count)
    return _run_starts(df, group, order, value, count)
