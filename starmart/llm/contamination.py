"""Documents that contain passages of a benchmark, found with SimHash windows.

Every benchmark item is compared with windows of its own length in words.  A
window can only be similar to an item if they share a word shingle, so windows
are placed where a document's shingles meet an item's: the window starts where
the item would start.

Windows and items get a SimHash fingerprint made of blocks.  Each shingle votes
in one block only, chosen by its hash, so every shingle that two texts do not
share changes one block at most.  The number of such shingles is bounded by the
smallest similarity; with one block more than that radius, a window and an item
that are similar enough have an equal block, and an equi-join on (length, block,
value) finds every one.  Unrelated texts hardly ever share a block.  Each pair
found is then verified with the exact similarity of the shingles weighted by how
often they occur.

Everything is built from Spark's own functions, so it stays in the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import stored

BLOCK_BITS = 32
# Shingles of the benchmark that are sent to every executor at once; a larger
# benchmark is searched in several passes.
SHINGLES_AT_ONCE = 1_000_000


def _words(text: str) -> F.Column:
    """A text's words: letters and digits, lower-cased."""
    text = F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _shingles(length: int) -> F.Column:
    """Hashes of the runs of ``length`` words in the column ``words``; null for a shorter text."""
    starts = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - (length - 1)))
    return F.transform(starts, lambda i: F.xxhash64(*[F.element_at("words", i + k) for k in range(length)]))


def _radius(shingles: F.Column, min_similarity: float) -> F.Column:
    """Most shingles that only one of two texts has, if they are similar enough and neither has more than ``shingles``."""
    return F.floor(shingles * (2 * (1 - min_similarity) / (1 + min_similarity)) + 1e-9).cast("int")


def _fingerprint(shingles: F.Column, blocks: F.Column) -> F.Column:
    """One SimHash per block, of the shingles that fall into it; a repeated shingle counts each time."""
    def simhash(own: F.Column) -> F.Column:
        def bit(acc: F.Column, b: F.Column) -> F.Column:
            ones = F.aggregate(own, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
            return acc * 2 + (ones * 2 > F.size(own)).cast("bigint")
        return F.aggregate(F.sequence(F.lit(0), F.lit(BLOCK_BITS - 1)), F.lit(0).cast("bigint"), bit)
    # The vote uses the low bits of a hash, the choice of its block the high ones.
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: simhash(
        F.filter(shingles, lambda h: F.pmod(F.shiftright(h, BLOCK_BITS), blocks) == i)))


def _weighted_similarity(a: F.Column, b: F.Column) -> F.Column:
    """Sum of the smaller over sum of the larger occurrence counts of all shingles."""
    def times(values: F.Column, v: F.Column) -> F.Column:
        return F.size(F.filter(values, lambda x: x == v))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, v: n + F.least(times(a, v), times(b, v)))
    return shared / (F.size(a) + F.size(b) - shared)


def candidates(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of rows with the same ``n`` that have an equal fingerprint block, each pair once.

    ``windows`` has a fingerprint column ``window_fp`` and ``items`` one named ``fp``.
    """
    left = windows.select("*", F.posexplode("window_fp").alias("block", "bits"))
    right = items.select("*", F.posexplode("fp").alias("block", "bits"))
    first = F.array_position(F.zip_with("window_fp", "fp", lambda x, y: x == y), True) - 1
    return left.join(right, ["n", "block", "bits"]).where(F.col("block") == first).drop("block", "bits")


def _meetings(texts: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """``marks`` with the documents that have their ``shingle`` of ``length`` words, and its place ``pos``."""
    # The outer form: for the plain one Spark would add a filter on the array and,
    # pushing it down, split the text anew for every shingle.
    shingles = (texts.select("doc", _words("text").alias("words")).select("doc", _shingles(length).alias("all"))
                .select("doc", F.posexplode_outer("all").alias("pos", "shingle")))
    passes = marks.count() // SHINGLES_AT_ONCE + 1
    return reduce(DataFrame.unionByName, [
        shingles.join(F.broadcast(marks.where(F.pmod(F.xxhash64("shingle"), F.lit(passes)) == i)), "shingle")
        for i in range(passes)])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                  text_col: str = "text", shingle_words: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """``(id_col, item_col, similarity, first_word, n_words)`` per document and benchmark item found in it.

    The best window of each pair is reported; ``first_word`` counts from 0.
    Whole texts are searched.  Null texts count as empty.  Items with fewer than
    ``shingle_words`` words are found where all their words stand in a row; items
    without words are never found.  Repeated documents and items are reported once
    per id; documents without an id are not reported.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where(F.col("doc").isNotNull())
    wanted = stored(benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
                    .select("item", _words("text").alias("words")).select("*", F.size("words").alias("n"))
                    .where("n > 0").distinct(), "contamination-items")

    blocks = _radius(F.col("n") - (shingle_words - 1), min_similarity) + 1
    items = stored(wanted.where(F.col("n") >= shingle_words).select("item", "n", _shingles(shingle_words).alias("own"))
                   .withColumn("fp", _fingerprint(F.col("own"), blocks)), "contamination-fingerprints")
    marks = stored(items.select("n", F.posexplode("own").alias("at", "shingle")).distinct(), "contamination-shingles")
    starts = stored(_meetings(texts, marks, shingle_words)
                    .select("doc", "n", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start")).distinct(),
                    "contamination-starts")
    windows = (texts.join(starts, "doc").select("doc", "n", "start", _words("text").alias("words"))
               .select("doc", "n", "start", _shingles(shingle_words).alias("all"))
               .select("doc", "n", "start", F.slice("all", F.col("start") + 1, F.col("n") - (shingle_words - 1)).alias("window"))
               .distinct().repartition(tasks).withColumn("window_fp", _fingerprint(F.col("window"), blocks)))
    found = (candidates(stored(windows, "contamination-windows"), items)
             .withColumn("similarity", _weighted_similarity(F.col("window"), F.col("own")))
             .where(F.col("similarity") >= min_similarity).select("doc", "item", "similarity", "start", "n"))

    for (n,) in wanted.where(F.col("n") < shingle_words).select("n").distinct().collect():
        phrases = stored(wanted.where(F.col("n") == n).select("item", "n", F.explode(_shingles(n)).alias("shingle")),
                         "contamination-phrases")
        found = found.unionByName(_meetings(texts, phrases, n).select(
            "doc", "item", F.lit(1.0).alias("similarity"), F.col("pos").alias("start"), "n"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n")).alias("best")
    return found.groupBy("doc", "item").agg(best).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), F.col("best.similarity").alias("similarity"),
        (-F.col("best.back")).alias("first_word"), F.col("best.n").alias("n_words"))


def without_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, all columns as they are."""
    return docs.join(find_passages(docs, benchmark, id_col, **options).select(id_col).distinct(), id_col, "left_anti") \
        .select(docs.columns)
