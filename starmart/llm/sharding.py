"""Cut a corpus into shards of nearly equal bytes that each hold similar documents: a k-d tree.

The table starts as one box.  Every box that still has to yield several shards is
cut in two along its widest metadata dimension, at the point where the bytes on
both sides match the numbers of shards they have to fill (the weighted median for
an even number).  Documents of one source, language or length thus end up in the
same shards, which helps readers that need only a part of the corpus.

All boxes of one depth are cut together: one pass measures them, one range sort
gives every document the exact bytes before it, so a source that holds a third
of the corpus is cut like any other.  Only sizes and metadata are moved, no texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starmart.llm.ordering import running_totals
from starmart.sources.tables import stored


def _extents(numbers: Sequence[str], words: Sequence[str]) -> list[Column]:
    """How far a set of rows reaches in each dimension: a range of numbers, or how many different words."""
    return ([(F.max(c) - F.min(c)).alias(f"w_{c}") for c in numbers]
            + [(F.approx_count_distinct(c) - 1).cast("double").alias(f"w_{c}") for c in words])


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                    dimensions: Sequence[str] = ("source", "lang", "n_chars"), id_col: str = "doc_id",
                    text_col: str = "text", row_bytes: int = 16) -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Give the number of ``shards``, or the ``target_bytes`` that a shard may hold.
    ``size`` is the text's UTF-8 length plus ``row_bytes``; ``slot`` numbers the rows
    of a shard from 0.  A shard misses its share by less than the longest document.
    Numeric dimensions are cut by value and all others by their text.  Rows that
    agree in the dimension being cut stay together by text, so copies are seldom parted.

    A null text counts as empty, null metadata come before all values, repeated rows
    are placed one by one, other columns are ignored, and an empty table gives no rows.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes) < 1:
        raise ValueError("give either a positive number of shards or positive target bytes")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    numbers = [f"d{i}" for i, d in enumerate(dimensions) if isinstance(docs.schema[d].dataType, NumericType)]
    words = [f"d{i}" for i in range(len(dimensions)) if f"d{i}" not in numbers]
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        (F.octet_length(text) + row_bytes).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        *[F.col(d).cast("double" if f"d{i}" in numbers else "string").alias(f"d{i}") for i, d in enumerate(dimensions)],
        F.lit(1).cast("bigint").alias("one")), "shard-metadata")
    whole = rows.agg(F.sum("size").alias("size"), *_extents(numbers, words)).first()
    if shards is None:
        shards = max(1, -(-(whole["size"] or 0) // target_bytes))
    rows = rows.withColumn("shard", F.lit(0)).withColumn("left_to_cut", F.lit(shards))

    # A box is named by its first shard; it has to be cut into `left_to_cut` shards.
    widest = shards
    while True:
        boxes = rows.groupBy("shard").agg(F.sum("size").alias("bytes"), *_extents(numbers, words))
        width = [F.coalesce(F.col(f"w_{c}") / F.lit(float(whole[f"w_{c}"] or 1)), F.lit(0.0)) for c in numbers + words]
        top = F.greatest(*width) if len(width) > 1 else width[0]
        pick = F.coalesce(*[F.when(w == top, F.lit(c)) for c, w in zip(numbers + words, width)])
        # One row per box, and never more boxes than shards.
        cut = rows.join(F.broadcast(boxes.select("shard", "bytes", pick.alias("along"))), "shard").select(
            *rows.columns, "bytes",
            F.coalesce(F.lit(None).cast("double"), *[F.when(F.col("along") == c, F.col(c)) for c in numbers]).alias("number"),
            F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("along") == c, F.col(c)) for c in words]).alias("word"))
        placed = running_totals(cut, ["shard", "number", "word", "text_crc32", "row"],
                                {"bytes_before": "size", "rows_before": "one"})
        starts = placed.groupBy("shard").agg(F.min("bytes_before").alias("start"))
        half = F.floor(F.col("left_to_cut") / 2).cast("int")
        middle = F.col("bytes_before") - F.col("start") + F.col("size") / 2
        right = (F.col("left_to_cut") > 1) & (middle > F.col("bytes") * half / F.col("left_to_cut"))
        rows = placed.join(F.broadcast(starts), "shard").select(
            "row", "id", "size", "text_crc32", *numbers, *words, "one", "rows_before",
            F.when(right, F.col("shard") + half).otherwise(F.col("shard")).alias("shard"),
            F.when(right, F.col("left_to_cut") - half).otherwise(F.greatest(half, F.lit(1))).alias("left_to_cut"))
        widest -= widest // 2
        if widest == 1:
            break
        rows = rows.drop("rows_before")

    # The last sort left the rows of each shard next to each other.
    firsts = rows.groupBy("shard").agg(F.min("rows_before").alias("first"))
    return rows.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first")).alias("slot"))
