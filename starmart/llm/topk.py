"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to whole numbers.  The index keeps, for every block of
rows, one bitmap per component and bit, and is built once.  A query's scores for
a whole block are built with bitmap arithmetic alone: each set bit of a query
component adds that component's bitmaps at the right weight, and full adders
reduce them to one bitmap per bit of the score.  The best rows are then selected
from the most significant bitmap downward; rows that tie at the boundary are
resolved by their id, and the selected rows' scores are computed exactly.

Queries are sent to the index in bounded groups, so the index is never shuffled
and neither side is ever held whole by one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import stored

ROWS_PER_BLOCK = 32_768
# Components of queries that are sent to every executor at once, 8 bytes each.
QUERY_VALUES_AT_ONCE = 4_000_000


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``(id, v)``: floor(scale * x) of every component; vectors with a null or non-finite one are left out."""
    usable = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
            .where(F.col("id").isNotNull() & F.col("x").isNotNull() & usable)
            .select("id", F.transform("x", lambda x: F.floor(x * F.lit(float(scale)))).alias("v")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; a shorter vector is filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column):
        out[i, :len(v)] = v.values.to_numpy()
    return out


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """Booleans along the last axis packed into 64-bit words."""
    rows = bits.shape[-1]
    padded = np.zeros((*bits.shape[:-1], -(-rows // 64) * 64), bool)
    padded[..., :rows] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


class SlicedBlock:
    """Bitmaps of one block of rows, ordered by id: ``slices[component, bit]`` of the values less ``lowest``."""

    def __init__(self, ids: np.ndarray, lowest: int, slices: np.ndarray):
        self.ids, self.lowest, self.bits = ids, lowest, slices.shape[1]
        self.every = _bitmap(np.ones(len(ids), bool))
        # A negative weight adds the complement instead: every score moves by the same amount.
        self.slices = np.stack([slices, ~slices & self.every])

    @staticmethod
    def build(ids: np.ndarray, values: np.ndarray) -> SlicedBlock:
        order = np.argsort(ids, kind="stable")
        lowest = int(values.min(initial=0))
        shifted = (values[order] - lowest).T
        bits = max(1, int(shifted.max(initial=0)).bit_length())
        return SlicedBlock(ids[order], lowest, np.stack([_bitmap((shifted >> b & 1).astype(bool)) for b in range(bits)], axis=1))

    def values(self, rows: np.ndarray) -> np.ndarray:
        """The vectors of some rows, put together from their bits."""
        bits = self.slices[0][:, :, rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
        return (bits.astype(np.int64) << np.arange(self.bits)[:, None]).sum(axis=1).T + self.lowest

    def score_bitmaps(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the scores, the lowest bit first, up to a shift common to all rows."""
        size = np.abs(query)
        component, weight = np.nonzero(size[:, None] >> np.arange(int(size.max(initial=0)).bit_length() or 1) & 1)
        negative = (query[component] < 0).astype(int)
        out, carried, position = [], [], 0
        while carried or position < self.bits + (int(weight.max()) + 1 if len(weight) else 0):
            b = position - weight
            here = (b >= 0) & (b < self.bits)
            planes = np.concatenate([self.slices[negative[here], component[here], b[here]], *carried])
            carried = []
            while len(planes) > 1:          # full adders: three bitmaps become a sum and a carry
                if len(planes) == 2:
                    planes = np.concatenate([planes, np.zeros_like(planes[:1])])
                n = len(planes) // 3
                x, y, z = planes[:n], planes[n:2 * n], planes[2 * n:3 * n]
                either = x ^ y
                carried.append(x & y | either & z)
                planes = np.concatenate([either ^ z, planes[3 * n:]])
            out.append(planes[0] if len(planes) else np.zeros_like(self.every))
            position += 1
        return out

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the block's k best rows other than the query's own."""
        sure = np.zeros_like(self.every)
        tied = _bitmap(self.ids != query_id)
        for plane in reversed(self.score_bitmaps(query)):
            high = tied & plane
            n = int(np.bitwise_count(sure | high).sum())
            if n > k:
                tied = high
            else:
                sure, tied = sure | high, tied & ~plane
                if n == k:
                    tied = np.zeros_like(tied)
                    break
        rows = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
        ties = np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))[:k - len(rows)]
        rows = np.concatenate([rows, ties])
        return self.ids[rows], self.values(rows) @ query


def sliced_index(rows: DataFrame) -> DataFrame:
    """The index of quantised vectors ``(id, v)``, one row per block of about ``ROWS_PER_BLOCK`` vectors.

    ``rows`` should be a stored table: it is read twice.
    """
    def build(block: pa.Table) -> pa.Table:
        width = max(map(len, block["v"]))
        index = SlicedBlock.build(block["id"].to_numpy(), _matrix(block["v"], width))
        return pa.table([[index.ids.tobytes()], [index.lowest], [width], [index.bits], [index.slices[0].tobytes()]],
                        schema=pa.schema([("ids", pa.binary()), ("lowest", pa.int64()), ("width", pa.int32()),
                                          ("bits", pa.int32()), ("slices", pa.binary())]))

    blocks = rows.count() // ROWS_PER_BLOCK + 1
    # Repeated ids are spread as well, so no block outgrows its bound by much.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(build, "ids binary, lowest bigint, width int, bits int, slices binary")


def search(index: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """``(query_id, id, score)``: for every task over the index, the ``k`` best of its rows for each query."""
    width = max(map(len, queries["v"]), default=0)
    sent = index.sparkSession.sparkContext.broadcast((queries["id"].to_numpy(), _matrix(queries["v"], width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, asked = sent.value
        best: list[tuple | None] = [None] * len(query_ids)
        for row in (row for batch in batches for row in batch.to_pylist()):
            slices = np.frombuffer(row["slices"], np.uint64).reshape(row["width"], row["bits"], -1)
            # Components that only one side has add nothing to a score.
            block = SlicedBlock(np.frombuffer(row["ids"], np.int64), row["lowest"], slices[:asked.shape[1]])
            for i, query in enumerate(asked[:, :row["width"]]):
                found = block.top(query_ids[i], query, k)
                if best[i]:
                    ids, scores = map(np.concatenate, zip(best[i], found))
                    first = np.lexsort((ids, -scores))[:k]
                    found = ids[first], scores[first]
                best[i] = found
        for query_id, found in zip(query_ids, best):
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found[0]), query_id)), *map(pa.array, found)],
                                                 ["query_id", "id", "score"])

    return index.mapInArrow(run, "query_id bigint, id bigint, score bigint")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id_col, score)``: each query's ``k`` best rows by inner product.

    Ties go to the smaller id.  A row with the query's own id is no candidate.
    Null vectors and vectors with a null or non-finite component take no part; a
    shorter vector counts as filled up with zeros.  Fewer than ``k`` candidates are
    all returned.  Repeated rows count one by one.
    """
    index = stored(sliced_index(stored(quantised(vectors, id_col, vector_col, scale), "topk-rows")), "topk-index")
    asked = stored(quantised(queries, id_col, vector_col, scale), "topk-queries")
    groups = (asked.agg(F.sum(F.size("v"))).first()[0] or 0) // QUERY_VALUES_AT_ONCE + 1
    dealt = asked.withColumn("group", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(groups)))
    if groups > 1:          # sorted, so that reading one group skips the others
        dealt = stored(dealt.repartitionByRange("group").sortWithinPartitions("group"), "topk-query-groups")
    near = reduce(DataFrame.unionByName, [
        stored(search(index, dealt.where(F.col("group") == g).select("id", "v").toArrow(), k), "topk-found")
        for g in range(groups)])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
