"""Exact running totals over a whole table in a given order, without a single-task window."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import stored


def running_totals(df: DataFrame, order: Sequence[str], weights: dict[str, str]) -> DataFrame:
    """``df`` with, for every ``{new column: weight column}``, the weight of all rows that come earlier.

    ``order`` must tell all rows apart; nulls come first.  The rows are sorted in
    ranges, so a value that many rows share is spread over tasks, and each task
    sums its own range.  Only one total per task is summed in one place, and that
    small table is broadcast.  ``df`` should be a stored table: it is read twice.
    """
    columns = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, so_far = TaskContext.get().partitionId(), [0] * len(weights)
        for batch in batches:
            if not batch.num_rows:
                continue
            arrays = list(batch.columns)
            for i, weight in enumerate(weights.values()):
                own = arrays[columns.index(weight)].to_numpy()
                ends = np.cumsum(own) + so_far[i]
                arrays.append(pa.array(ends - own))
                so_far[i] = int(ends[-1])
            arrays.append(pa.array(np.full(batch.num_rows, part, np.int32)))
            yield pa.RecordBatch.from_arrays(arrays, [*columns, *weights, "_task"])

    schema = df.schema.simpleString()[len("struct<"):-1] + "".join(f",{w}:bigint" for w in weights) + ",_task:int"
    ranged = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema), "running-totals")
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)        # one row per task
    offsets = (ranged.groupBy("_task").agg(*[F.sum(w).alias(f"_of_{out}") for out, w in weights.items()])
               .select("_task", *[F.coalesce(F.sum(f"_of_{out}").over(earlier), F.lit(0)).alias(f"_to_{out}")
                                  for out in weights]))
    return ranged.join(F.broadcast(offsets), "_task").select(
        *columns, *[(F.col(out) + F.col(f"_to_{out}")).alias(out) for out in weights])
