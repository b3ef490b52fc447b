"""A Merkle tree over the rows of a table: one digest for all of it, and for each row a proof that it is part.

Every row is a leaf. Within a group, leaves are ordered by key, and runs of ``FAN`` nodes are hashed
into their parent until one node is left. The groups' nodes, ordered by group, make up the upper
tree in the same way, and its last node is the root.

A node's rank, written in base ``FAN``, names its place at every level. A block holds
``FAN ** BLOCK_LEVELS`` ranks. Within it, one rank digit after the other is grouped away, each time
nesting the children in their parent's struct. So a block takes one shuffle and ends as one row.
Blocks are the nodes of the next such step. On the way back, every nested row is unfolded into its
children with their siblings. Only whole blocks are joined with the path above them, leaves never.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.session import checkpoint_root

FAN = 8
BLOCK_LEVELS = 3
BLOCK = FAN**BLOCK_LEVELS
PATH_TYPE = "array<struct<left:string,right:string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of the values in order: ``-`` for null, else the length in bytes, ``:`` and the text."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _ranked(nodes: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``rank`` (from 0) and ``size`` within the group; no group has to fit into a task."""
    spread = nodes.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = spread.withColumns({"_place": F.monotonically_increasing_id(), "_task": F.spark_partition_id()}).checkpoint()
    runs = placed.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_run")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_run")
    starts = runs.withColumn("_before", F.sum("_n").over(before) - F.col("_n")).withColumn("size", F.sum("_n").over(Window.partitionBy("_group")))
    met = placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_run")))
    return met.select(*nodes.columns, (F.col("_place") - F.col("_first") + F.col("_before")).alias("rank"), "size")


def _nest(nodes: DataFrame) -> DataFrame:
    """``tree, size, rank, hash, kids``: one row per block of the nodes ``tree, size, rank, hash, item``.

    ``size`` counts the nodes of a tree. A level that already has one node is passed through.
    """
    block = F.expr(f"rank div {BLOCK}")
    rows = nodes.select("tree", "size", block.alias("block"), "rank", F.struct("hash", "item").alias("node"))
    rows = rows.repartition("tree", "block")
    for level in range(BLOCK_LEVELS):
        up, digit = F.expr(f"rank div {FAN}"), (F.col("rank") % FAN).alias("digit")
        kids = F.sort_array(F.collect_list(F.struct(digit, "node")))
        rows = rows.groupBy("tree", "size", "block", up.alias("rank")).agg(kids.alias("kids"))
        together = F.sha2(F.array_join(F.col("kids.node.hash"), ""), 256)
        digest = F.when(F.col("size") > FAN**level, together).otherwise(F.col("kids")[0]["node"]["hash"])
        rows = rows.select("tree", "size", "block", "rank", F.struct(digest.alias("hash"), F.col("kids.node").alias("item")).alias("node"))
    return rows.select("tree", "size", F.col("block").alias("rank"), "node.hash", F.col("node.item").alias("kids"))


def _unfold(blocks: DataFrame) -> DataFrame:
    """``tree, rank, hash, item, path, subroot, root`` of every node below the blocks, whose own path is known."""
    rows, above = blocks, ["path", "subroot", "root"]
    for level in reversed(range(BLOCK_LEVELS)):
        hashes = F.col("kids.hash")

        def child(kid: Column, i: Column) -> Column:
            left, right = F.slice(hashes, F.lit(1), i), F.slice(hashes, i + 2, F.lit(FAN))
            beside = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
            return F.struct(kid.alias("kid"), beside.alias("beside"), i.alias("digit"))

        rows = rows.select("tree", "size", "rank", *above, F.explode(F.transform("kids", child)).alias("at"))
        path = F.when(F.col("size") > FAN**level, F.concat(F.array("at.beside"), "path")).otherwise(F.col("path"))
        rank = (F.col("rank") * FAN + F.col("at.digit")).alias("rank")
        rows = rows.select("tree", "size", rank, path.alias("path"), "subroot", "root", "at.kid.hash", F.col("at.kid.item").alias("kids"))
    return rows.select("tree", "rank", "hash", F.col("kids").alias("item"), *above)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nested blocks of every step, until each tree is one block."""
    steps = [_nest(nodes).checkpoint()]
    while (several := steps[-1].where(f"size > {BLOCK}")).take(1):
        size = F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size")
        steps.append(_nest(several.select("tree", size, "rank", "hash", F.lit(0).alias("item"))).checkpoint())
    return steps


def _last_nodes(steps: list[DataFrame]) -> DataFrame:
    """``tree, hash`` of the last node of every tree."""
    found = steps[0].where(f"size <= {BLOCK}").select("tree", "hash")
    for step in steps[1:]:
        found = found.unionAll(step.where(f"size <= {BLOCK}").select("tree", "hash"))
    return found


def _descend(steps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree, rank, hash, item, path, subroot, root`` of every node; ``tops`` has ``tree, path, subroot, root``."""
    tops = tops.withColumnRenamed("tree", "_tree")
    below = None
    for step in reversed(steps):
        same = F.col("tree").eqNullSafe(F.col("_tree"))
        known = step.where(f"size <= {BLOCK}").join(tops, same).drop("_tree", "hash")
        if below is not None:
            upper = below.select(F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), "path", "subroot", "root")
            met = step.where(f"size > {BLOCK}").join(upper, same & (F.col("rank") == F.col("_rank")))
            known = known.unionByName(met.drop("_tree", "_rank", "hash"))
        below = _unfold(known)
    return below


def merkle_proofs(rows: DataFrame, leaf: str, key: str, group: str, carried: Sequence[str] = ()) -> DataFrame:
    """``key, leaf, carried..., subroot, root, path`` of every row.

    ``leaf`` names the column with the row's digest. ``subroot`` is the last node of the row's group,
    ``root`` that of the whole table, and ``path`` the siblings from the leaf to the root, those left
    and those right of the node at every level. A null group is a group and comes first; null keys
    come first within a group. Rows with equal keys are ordered by their digests, and repeated rows
    are leaves each. Other columns are ignored. No rows in, no rows out.
    """
    checkpoint_root(rows.sparkSession)
    item = F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carried)])
    leaves = rows.select(F.col(group).alias("tree"), F.col(leaf).alias("hash"), item.alias("item"), F.col(key).alias("order")).checkpoint()
    steps = _climb(_ranked(leaves, "tree", ["order", "hash"]))

    groups = _last_nodes(steps).select(F.lit(0).alias("tree"), "hash", F.col("tree").alias("item"))
    upper = _climb(_ranked(groups, "tree", ["item"]))
    root = _last_nodes(upper).select("tree", F.array().cast(PATH_TYPE).alias("path"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))
    above = _descend(upper, root).select(F.col("item").alias("tree"), "path", F.col("hash").alias("subroot"), "root")

    found = _descend(steps, above)
    named = [F.col(f"item.c{i}").alias(c) for i, c in enumerate(carried)]
    return found.select(F.col("item.key").alias(key), F.col("hash").alias(leaf), *named, "subroot", "root", "path")
