"""A Merkle tree over a corpus, and the proof of every document in it.

Each document is a leaf.  The leaves of one source, ordered by id, are hashed in
runs of three, and so are the results, until one digest is left: the source's
subroot.  The subroots, ordered by source, are hashed the same way to the root.
Whoever knows the root can check any one document with its proof, the digests of
its siblings on the way up, without seeing the rest.

The levels are built bottom-up, two at a time, and kept as node rows that name their parent.  A
recursive query then climbs from every leaf at once: each step looks up the
parent, appends the siblings to the proof and folds the received document's digest
with them.  A changed document ends at a different root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.ordering import running_totals
from starmart.sources.tables import stored, work_root

# Nodes that are hashed together.
RUN = 3
# A stored node row spans two levels, so it has this many children and a climb takes half the steps.
SPAN = RUN * RUN


def _fold(run: str, place: str, own: str) -> str:
    """SQL: the digest of a run of 32-byte digests with ``own`` in its place."""
    return (f"unhex(sha2(lower(hex(concat(substring({run}, 1, 32 * {place}), {own}, "
            f"substring({run}, 32 * {place} + 33)))), 256))")


def _others(run: str, place: str) -> str:
    """SQL: a run of digests without the one at ``place``."""
    return f"concat(substring({run}, 1, 32 * {place}), substring({run}, 32 * {place} + 33))"


# One row per leaf and step.  `children` holds the digests below a node row and `middle` the digests of
# their runs, or null where the children are hashed straight to the node.
CLIMB_SQL = f"""
WITH RECURSIVE climb (row, step, parent, place, folded, siblings) AS (
  SELECT row, 0, parent, place, received, CAST('' AS BINARY) FROM {{leaves}}
  UNION ALL
  SELECT row, step + 1, parent, place,
         CASE WHEN middle IS NULL THEN low ELSE {_fold("middle", "at_run", "low")} END,
         CASE WHEN middle IS NULL THEN beside ELSE concat(beside, {_others("middle", "at_run")}) END
  FROM (SELECT row, step, parent, place, middle, at_run, {_fold("run", "at", "folded")} AS low,
               {_others("run", "at")} AS beside
        FROM (SELECT c.row, c.step, c.folded, n.parent, n.place, n.middle, c.place % {RUN} AS at,
                     c.place div {RUN} AS at_run, substring(n.children, {32 * RUN} * (c.place div {RUN}) + 1, {32 * RUN}) AS run
              FROM climb c JOIN {{nodes}} n ON n.node = c.parent))
)
SELECT row, max(CASE WHEN parent IS NULL THEN folded END) AS folded_root,
       unhex(sha2(array_join(transform(array_sort(collect_list(struct(step, siblings))), s -> lower(hex(s.siblings))), ''),
                  256)) AS proof
FROM climb GROUP BY row
"""


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def leaf_digest(columns: Sequence[str]) -> Column:
    """Digest of one row: every value as its UTF-8 length, a colon and its text, or ``-`` when null."""
    values = [F.col(c).cast("string") for c in columns]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                              for v in values]))


def _kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _link(df: DataFrame) -> DataFrame:
    """Add ``parent`` and ``place``: where each node of a level belongs in the level above."""
    alone = F.col("n") == 1
    return df.select(
        "*", F.when(alone, F.col("up")).otherwise(F.col("base") + F.floor(F.col("at") / SPAN)).alias("parent"),
        F.when(alone, F.col("up_place")).otherwise((F.col("at") % SPAN).cast("int")).alias("place"))


def _build(leaves: DataFrame, path: str) -> tuple[list[str], DataFrame]:
    """Write the nodes above ``leaves`` level by level; returns their folders and each tree's top digest.

    A leaf has its ``tree``, its position ``at`` among the tree's ``n`` leaves, its
    ``digest``, the number ``base`` of the first node above it, and ``up`` and
    ``up_place``, where the top of the tree belongs.  The nodes of a tree with n
    leaves take fewer than n numbers.
    """
    level, written = leaves, []
    tops = level.where("n = 1").select("tree", "digest")
    height = level.agg(F.max("n")).first()[0] or 1
    while height > 1:
        height = -(-height // SPAN)
        spans = (level.where("n > 1").groupBy("tree", F.floor(F.col("at") / SPAN).alias("at"), "n", "base", "up", "up_place")
                 .agg(F.array_sort(F.collect_list(F.struct(F.col("at").alias("i"), "digest"))).alias("c")))
        child = [F.coalesce(F.get("c", F.lit(i))["digest"], F.lit(b"")) for i in range(SPAN)]
        runs = [F.concat(*child[i:i + RUN]) for i in range(0, SPAN, RUN)]
        middle = F.concat(*[F.when(F.octet_length(r) > 0, _digest(_hex(r))).otherwise(F.lit(b"")) for r in runs])
        above = F.ceil(F.col("n") / SPAN)
        parents = _link(spans.select(
            "tree", "at", (F.col("base") + F.col("at")).alias("node"), F.concat(*child).alias("children"),
            F.when(F.col("n") > RUN, middle).alias("middle"), above.alias("n"), (F.col("base") + above).alias("base"),
            "up", "up_place").withColumn("digest", _digest(_hex(F.coalesce("middle", "children")))))
        written.append(f"{path}/{len(written)}")
        level = _kept(parents, written[-1])
        tops = tops.unionByName(level.where("n = 1").select("tree", "digest"))
    return written, tops


def _unlimited(spark: SparkSession) -> SparkSession:
    """A session of its own with the caller's settings, in which a recursive query may return any number of rows."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    return own


def check_against_manifest(docs: DataFrame, received: Mapping[str, str] | None = None,
                           columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                           id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """``(id_col, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row of ``docs``.

    The tree is built over ``columns``.  ``received`` maps some of them to the
    columns that hold the values of a received copy; ``folded_root`` is what the
    received row leads to, and ``verified`` whether that is the root.  Digests are
    lowercase hex, and ``proof_sha256`` is the digest of the proof's digests in order.

    Null ids and null groups come first and are leaves like any other.  Rows with
    the same id are ordered by their digest, equal rows each have a leaf, other columns are
    ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    copy = [(received or {}).get(c, c) for c in columns]
    group = F.col(group_col).cast("string")
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), group.isNotNull().alias("named"),
        F.coalesce(group, F.lit("")).alias("group"), leaf_digest(columns).alias("digest"),
        leaf_digest(copy).alias("received"), F.lit(1).cast("bigint").alias("one")), "manifest-rows")
    placed = running_totals(rows, ["named", "group", "id", "digest", "row"], {"number": "one"})
    groups = stored(placed.groupBy("named", "group").agg(F.min("number").alias("tree"), F.count("one").alias("n"),
                                                         F.lit(1).cast("bigint").alias("one")), "manifest-groups")
    total, n_groups = groups.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    ranked = stored(running_totals(groups, ["tree"], {"rank": "one"}), "manifest-ranks")

    several = F.lit(n_groups > 1)
    trees = ranked.select(
        "named", "group", "tree", "n", "rank", F.col("tree").alias("base"),
        F.when(several, F.lit(total) + F.floor(F.col("rank") / SPAN)).alias("up"),
        F.when(several, (F.col("rank") % SPAN).cast("int")).alias("up_place"))
    work = work_root(spark, "manifest")
    leaves = _kept(_link(placed.join(trees, ["named", "group"]).withColumn("at", F.col("number") - F.col("tree"))),
                   f"{work}/leaves")
    levels, subroots = _build(leaves.select("tree", "at", "n", "digest", "base", "up", "up_place"), f"{work}/inner")
    top_leaves = subroots.join(ranked.select("tree", "rank"), "tree").select(
        F.lit(-1).cast("bigint").alias("tree"), F.col("rank").alias("at"), F.lit(n_groups).cast("bigint").alias("n"),
        "digest", F.lit(total).cast("bigint").alias("base"), F.lit(None).cast("bigint").alias("up"),
        F.lit(None).cast("int").alias("up_place"))
    top_levels, root = _build(_kept(top_leaves, f"{work}/subroots"), f"{work}/outer")
    root = (root.first() or {"digest": b""})["digest"].hex()

    own = _unlimited(spark)
    nodes = "node bigint, children binary, middle binary, parent bigint, place int"
    paths = levels + top_levels
    climbed = own.sql(CLIMB_SQL, leaves=own.read.schema(leaves.schema).parquet(f"{work}/leaves"),
                      nodes=own.read.schema(nodes).parquet(*paths) if paths else own.createDataFrame([], nodes))
    climbed.write.option("compression", "zstd").parquet(f"{work}/climbed")
    return (leaves.select("row", "id", "digest", "tree")
            .join(spark.read.schema(climbed.schema).parquet(f"{work}/climbed"), "row")
            .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
            .select(F.col("id").alias(id_col), _hex("digest").alias("leaf"), _hex("subroot").alias("subroot"),
                    F.lit(root).alias("root"), _hex("proof").alias("proof_sha256"),
                    _hex("folded_root").alias("folded_root"), (_hex("folded_root") == root).alias("verified")))
