"""A manifest that proves what each row of a dataset held: a tree of SHA-256 digests.

Every row is a leaf.  The leaves of each partition value (a source, say) form a
tree of their own, and the roots of these trees form the tree of the whole
dataset.  Sixteen neighbours at a time are hashed into the node above them.

Only every second level is stored.  A proof needs the siblings on the levels
between as well; these are hashed again from the stored nodes below, one aligned
block of 256 at a time, used for the proofs of that block and forgotten.  So the
stored tables take little more room than the leaves, and no task ever holds more
than a block, however large the tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.session import reliable_checkpoint

_BITS = 4
FANOUT = 1 << _BITS
#: Levels from one stored table to the next.
STRIDE = 2
#: Most rows of run starts that are sent to every task; more are joined by shuffling.
MOST_SENT = 100_000

_STEPS = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its value; '-' if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def siblings_digest(steps: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's level up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with ``place``, their position within their tree, and ``size``, its number of nodes.

    The rows are sorted by range, so that a tree of any size is spread over many
    tasks; a position is where the row's run starts in its tree plus its place in the run.
    """
    rows = reliable_checkpoint(
        nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("_at", F.monotonically_increasing_id()).withColumn("_run", F.shiftright("_at", 33)))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = reliable_checkpoint(
        rows.groupBy("tree", "_run").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
        .select("tree", "_run", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                F.sum("_n").over(tree).alias("size")))
    if runs.count() <= MOST_SENT:
        runs = F.broadcast(runs)
    return (rows.join(runs, ["tree", "_run"])
            .withColumn("place", F.col("_before") + F.col("_at") - F.col("_first"))
            .drop("_at", "_run", "_first", "_before"))


def _above(digests: Column) -> Column:
    """The level above a list of neighbours that starts at a multiple of the fan-out."""
    return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(digests) - 1, _BITS)),
                       lambda i: F.sha2(F.array_join(F.slice(digests, i * FANOUT + 1, FANOUT), ""), 256))


def _blocks(level: DataFrame, kept: Column) -> DataFrame:
    """Aligned blocks of a stored level: ``kept`` of their nodes in order, and the digests of each level regrown from them."""
    blocks = (level.withColumn("block", F.expr(f"place div {FANOUT ** STRIDE}"))
              .groupBy("tree", "block")
              .agg(F.array_sort(F.collect_list(F.struct("place", kept.alias("node")))).alias("nodes"),
                   F.max("size").alias("size"))
              .withColumn("digests0", F.col("nodes.node.digest")))
    for k in range(STRIDE):
        tall = F.col("size") > FANOUT ** k
        blocks = blocks.withColumn(f"digests{k + 1}", F.when(tall, _above(F.col(f"digests{k}"))).otherwise(F.col(f"digests{k}")))
    return blocks


def _stored(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Writes every ``STRIDE``-th level of all trees under ``path``, up to the one that holds only roots."""
    spark, levels = nodes.sparkSession, []
    while True:
        at = f"{path}/level={STRIDE * len(levels)}"
        nodes.write.parquet(at)
        levels.append(spark.read.parquet(at))
        if levels[-1].where("size > 1").isEmpty():
            return levels
        nodes = _blocks(levels[-1], F.struct("digest")).select(
            "tree", F.col(f"digests{STRIDE}")[0].alias("digest"), F.col("block").alias("place"),
            F.ceil(F.col("size") / FANOUT ** STRIDE).alias("size"))


def _step(k: int) -> Column:
    """What stands left and right of a node on level ``k`` of its block; null where that level is the root's."""
    digests, own = F.col(f"digests{k}"), F.shiftright("at", _BITS * k)
    run = F.shiftleft(F.shiftright(own, _BITS), _BITS)
    inside = own - run
    return F.when(F.col("size") > FANOUT ** k, F.struct(
        F.array_join(F.slice(digests, run + 1, inside), "").alias("left"),
        F.array_join(F.slice(digests, own + 2, FANOUT - 1 - inside), "").alias("right")))


def _proved(levels: list[DataFrame], tops: DataFrame | None = None) -> DataFrame:
    """Every leaf with the root of its tree (``subroot``), the last root (``root``) and the steps up to that.

    ``tops`` has the way from the root of each tree on, if it doesn't end there.
    """
    known = levels[-1].withColumn("subroot", F.col("digest"))
    if tops is None:
        known = known.withColumns({"root": F.col("digest"), "steps": F.array().cast(_STEPS)})
    else:
        known = known.join(tops.select(F.col("row.tree").alias("tree"), "root", "steps"), "tree")
    for level in reversed(levels[:-1]):
        way = known.select("tree", F.col("place").alias("block"), "subroot", "root", F.col("steps").alias("further"))
        kept = [c for c in level.columns if c in ("digest", "row")]
        each = (_blocks(level, F.struct(*kept)).join(way, ["tree", "block"])
                .select("*", F.posexplode("nodes").alias("at", "own")).drop("nodes"))
        known = each.select(
            "tree", "own.place", *[f"own.node.{c}" for c in kept], "subroot", "root",
            F.concat(F.array_compact(F.array(*[_step(k) for k in range(STRIDE)])), "further").cast(_STEPS).alias("steps"))
    return known


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the trees of all partition values, and of the tree over their roots."""

    trees: list[DataFrame]
    top: list[DataFrame]

    def proofs(self) -> DataFrame:
        """One row per leaf: its ``row``, ``leaf``, ``subroot``, ``root`` and ``steps``.

        A step holds the siblings left and right of the way on one level, each side
        as one text of digests.  A level that holds a single node before the root
        has a step without siblings.
        """
        return _proved(self.trees, _proved(self.top)).select(
            "row", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def build(records: DataFrame, digest: Column, path: str, partition: str, order: str, **kept: Column) -> Manifest:
    """Store the manifest of a table under ``path``, which must not exist yet.

    ``digest`` is the digest of a record.  The leaves of each value of ``partition``
    ascend by ``order``, nulls first; records that agree in it ascend by digest, so
    repeated rows become neighbouring leaves and the result never depends on how the
    rows are stored.  The trees ascend by partition value, byte by byte, null first.
    ``row`` of the leaves holds ``order`` and the columns given as ``kept``; other
    columns play no part.  Each record is read and hashed once.  An empty table has
    a manifest without leaves.
    """
    value = F.col(partition).cast("string")
    leaves = reliable_checkpoint(records.select(
        F.when(value.isNull(), "").otherwise(F.concat(F.lit("="), value)).alias("tree"),
        digest.alias("digest"), F.struct(F.col(order), *[c.alias(n) for n, c in kept.items()]).alias("row")))
    trees = _stored(_placed(leaves.withColumn("_order", F.col("row")[order]), ["_order", "digest"]).drop("_order"),
                    f"{path}/trees")
    roots = trees[-1].select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"))
    return Manifest(trees, _stored(_placed(roots.withColumn("_order", F.col("row.tree")), ["_order"]).drop("_order"),
                                   f"{path}/top"))
