"""Near-duplicate documents by SimHash, found with deletion-variant signatures.

A text's fingerprint has one bit per hash bit of its word shingles, set when
more than half of the shingles set it.  Two texts are linked when their
fingerprints differ in at most ``radius`` bits; the groups are the connected
components of those links.

Candidate search.  The 64 bits are cut into ``radius + 2`` blocks, so two linked
fingerprints have at least two equal blocks.  Every variant of a fingerprint with
all but two blocks deleted is an index key (15 keys at radius 4); linked
fingerprints share a key, and an equi-join finds them.  The join tests the true
distance and keeps a pair only under the first key it shares, so a link appears
once.

Dense groups.  A key that many fingerprints share is first resolved against one
pivot (its smallest fingerprint), which costs one link per member; the pair join
then only looks for links between groups that are still separate, so a group of
near copies never yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.sources.tables import stored

HASH_SEED = 42
BITS = 64

# Keys shared by more fingerprints than this are resolved against a pivot first.
CROWDED_KEY = 32


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of one text; 0 for a null text or one without words.

    Words are runs of characters other than space and the ASCII control blanks,
    with A-Z lower-cased.  A text shorter than one shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, HASH_SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 255):        # 255 rows fit an 8-bit counter
        ones += np.unpackbits(hashes[start:start + 255], axis=1).sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(id_col, fp)`` per row: the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, fp bigint").withColumnRenamed("id", id_col))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _kept_bits(radius: int) -> list[int]:
    """The bits that each deletion variant keeps, as masks; linked fingerprints agree on one of them.

    From radius 12 on a variant keeps one block: pairs of such short blocks would
    give many more keys, which tell fingerprints apart hardly better.
    """
    kept = 2 if radius < 12 else 1
    n = radius + kept
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return list(dict.fromkeys(sum(c) for c in combinations(blocks, kept)))


def _variants(fps: DataFrame, radius: int) -> DataFrame:
    """One row per fingerprint and deletion variant: ``(bit, rest, ...)``; equal rows share a key.

    ``bit`` is the variant's place in ``_kept_bits`` and ``rest`` what it keeps.
    The rows are many times those of ``fps``, which Spark's size estimates do not
    see: the fingerprints are spread over all tasks first, and joins of the index
    must ask for a sort-merge join, or Spark would broadcast it.
    """
    keys = [F.struct(F.lit(i).cast("tinyint").alias("bit"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("rest"))
            for i, mask in enumerate(_kept_bits(radius))]
    spread = fps.repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.select("*", F.explode(F.array(*keys)).alias("k")).select(
        F.col("k.bit").alias("bit"), F.col("k.rest").alias("rest"), *fps.columns)


def _distance(a: str, b: str) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _first_shared_key(a: str, b: str, radius: int) -> F.Column:
    """The place of the first variant that both fingerprints share, under which a pair counts."""
    diff = F.col(a).bitwiseXOR(F.col(b))
    return F.coalesce(*[F.when(diff.bitwiseAND(F.lit(_signed(mask))) == 0, F.lit(i))
                        for i, mask in enumerate(_kept_bits(radius))])


def _links_to_pivots(fps: DataFrame, crowded: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between the members of crowded keys and the pivot of each."""
    return (_variants(fps, radius).join(crowded.hint("merge"), ["bit", "rest"])
            .where((F.col("fp") != F.col("pivot")) & (_distance("fp", "pivot") <= radius))
            .select(F.col("fp").alias("a"), F.col("pivot").alias("b")).distinct())


def _links_between(grouped: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between fingerprints ``fp`` of different groups ``grp``."""
    left = _variants(grouped, radius)
    right = left.select("bit", "rest", F.col("fp").alias("fp2"), F.col("grp").alias("grp2"))
    return (left.join(right.hint("merge"), ["bit", "rest"])
            .where((F.col("grp") < F.col("grp2")) & (_distance("fp", "fp2") <= radius)
                   & (F.col("bit") == _first_shared_key("fp", "fp2", radius)))
            .select(F.col("fp").alias("a"), F.col("fp2").alias("b")))


def linked_groups(fps: DataFrame, radius: int = 4) -> DataFrame:
    """``(fp, component)`` for distinct fingerprints: the smallest fingerprint reachable by links.

    ``fps`` has a column ``fp`` without repeats.  Needs a shared checkpoint folder.
    """
    if not 0 <= radius < 2 * BITS:
        raise ValueError("radius must be between 0 and 127")
    crowded = stored(_variants(fps, radius).groupBy("bit", "rest")
                     .agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("pivot"))
                     .where(F.col("n") > CROWDED_KEY).drop("n"), "simhash-pivots")
    to_pivots = stored(_links_to_pivots(fps, crowded, radius), "simhash-pivot-links")
    grouped = fps.withColumn("grp", F.col("fp"))
    if not to_pivots.isEmpty():
        grouped = stored(connected_components(fps.withColumnRenamed("fp", "node"), to_pivots)
                         .select(F.col("node").alias("fp"), F.col("component").alias("grp")), "simhash-groups")
    links = to_pivots.unionByName(_links_between(grouped, radius))
    return (connected_components(fps.withColumnRenamed("fp", "node"), links)
            .withColumnRenamed("node", "fp"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits and ``component_id`` the smallest
    id reachable over links, the row's own included.  Rows without words (null
    or empty texts) have fingerprint zero and are linked like any other; a null
    id keeps its row and is never chosen as the smallest while another id is in
    the group.  Repeated rows are kept.  An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash-fingerprints")
    heads = marked.groupBy("fp").agg(F.min(id_col).alias("head"))
    groups = stored(linked_groups(heads.select("fp"), radius), "simhash-components")
    smallest = (groups.join(heads, "fp").groupBy("component").agg(F.min("head").alias("component_id")))
    labels = stored(groups.join(smallest, "component").select("fp", "component_id"), "simhash-labels")
    return marked.join(labels, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest id.

    All columns are kept as they are.  A row with a null id is only chosen when
    no row of its group has an id.  Of rows with the same id, one text is chosen,
    and of rows that also have the same text, any one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("digest"))
    marked = stored(fingerprints(docs.select(key.alias("_row"), text.alias("text")), "_row", "text", shingle_words),
                    "simhash-fingerprints")
    rows = marked.groupBy("fp", "_row").agg(F.count(F.lit(1)).alias("n"))
    heads = stored(rows.groupBy("fp").agg(F.min(F.struct("_row", "n")).alias("head")), "simhash-heads")
    groups = stored(linked_groups(heads.select("fp"), radius), "simhash-components")
    chosen = stored(groups.join(heads, "fp").groupBy("component").agg(F.min("head").alias("head")).select("head.*"),
                    "simhash-chosen")
    keyed = docs.withColumn("_row", key)
    kept = keyed.join(chosen.where("n = 1"), "_row", "left_semi")
    repeated = chosen.where("n > 1")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.drop("_row")
