"""A manifest that proves which documents a data set holds.

The documents of a source are the leaves of a hash tree, and the trees of the sources are
the leaves of another; its root stands for the whole data set. Each document has a witness:
the digests beside its path to the root. With them anyone can recompute the root from one
document and so tell whether it was changed.

Witnesses are made while a tree grows (incremental witnesses). Nodes are appended in order;
each open subtree carries a partial witness for all leaves below it, and each sibling that
is completed later extends it. Blocks of equal, aligned size grow in tasks of their own;
their roots are then appended to the next tree in the same way, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.groups import checkpointed, whole_groups

# Nodes that become one, and the levels that a block grows by: 2,187 nodes.
FAN, LEVELS = 3, 7


class OpenTree:
    """A hash tree that grows by appended nodes. Each node is [digest, siblings before, siblings after]."""

    def __init__(self) -> None:
        self.levels: list[list[list[str]]] = [[]]

    def append(self, digest: str, level: int = 0) -> None:
        """Add a node, extend the witnesses of its open siblings, and close a full run."""
        if level == len(self.levels):
            self.levels.append([])
        nodes = self.levels[level]
        siblings = nodes[len(nodes) - len(nodes) % FAN :]
        for node in siblings:
            node[2] += digest
        nodes.append([digest, "".join(node[0] for node in siblings), ""])
        if len(nodes) % FAN == 0:
            self._close_run(level)

    def _close_run(self, level: int) -> None:
        nodes = self.levels[level]
        run = nodes[-(len(nodes) % FAN or FAN) :]
        self.append(hashlib.sha256("".join(node[0] for node in run).encode()).hexdigest(), level + 1)

    def close(self, height: int | None = None) -> str:
        """The root, once all runs are closed up to ``height``, or up to where one node is left."""
        level = 0
        while level != height and (height is not None or len(self.levels[level]) > 1):
            if len(self.levels[level]) % FAN:
                self._close_run(level)
            level += 1
        del self.levels[level + 1 :]
        return self.levels[level][0][0]

    def witness(self, leaf: int) -> tuple[list[str], list[str]]:
        """Digests before and after the leaf's path, level by level, once the tree is closed."""
        path = [nodes[leaf // FAN**level] for level, nodes in enumerate(self.levels[:-1])]
        return [node[1] for node in path], [node[2] for node in path]


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written with its length so that no two rows look alike; ``-`` is a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf leads to with its witness."""
    return F.aggregate(F.arrays_zip(before.alias("b"), after.alias("a")), leaf, lambda node, level: F.sha2(F.concat(level["b"], node, level["a"]), 256))


def witness_digest(before: Column, after: Column) -> Column:
    """SHA-256 of all digests of a witness, level by level, from left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), ""), 256)


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Each node's place in its tree, from 0, and the tree's number of nodes.

    The nodes are dealt by ranges of (tree, order), so a tree with a large share of them is
    spread over many tasks; places go on from one range to the next.
    """
    ranged = checkpointed(nodes.repartitionByRange("_tree", *order).withColumn("_range", F.spark_partition_id()))
    tree = Window.partitionBy("_tree")
    counts = ranged.groupBy("_tree", "_range").count()
    starts = counts.select("_tree", "_range", (F.sum("count").over(tree.orderBy("_range")) - F.col("count")).alias("_start"), F.sum("count").over(tree).alias("_count"))
    nth = F.row_number().over(Window.partitionBy("_tree", "_range").orderBy(*order))
    return ranged.withColumn("_nth", nth).join(starts, ["_tree", "_range"]).withColumn("_place", F.col("_start") + F.col("_nth") - 1).drop("_range", "_nth", "_start")


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks of nodes, then blocks of their roots, and so on until each tree has one root.

    Every table has the nodes' own columns, their witness within the block (``before``,
    ``after``) and the block's root.
    """
    size = FAN**levels
    tiers = []
    while True:
        nodes = nodes.withColumn("_block", F.floor(F.col("_place") / size))

        def grow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame, starts in whole_groups(frames, ["_group"]):
                before, after, roots = [], [], []
                for lo, hi in zip(starts, [*starts[1:], len(frame)]):
                    tree = OpenTree()
                    for digest in frame["digest"].iloc[lo:hi]:
                        tree.append(digest)
                    root = tree.close(levels if frame["_count"].iloc[lo] > size else None)
                    for leaf in range(hi - lo):
                        left, right = tree.witness(leaf)
                        before.append(left)
                        after.append(right)
                    roots += [root] * (hi - lo)
                yield frame.drop(columns="_group").assign(before=before, after=after, root=roots)

        # One number for each block, which tells neighbouring groups apart.
        grouped = nodes.withColumn("_group", F.xxhash64("_tree", "_block")).repartition("_tree", "_block").sortWithinPartitions("_group", "_tree", "_block", "_place")
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), "before array<string>, after array<string>, root string"])
        tiers.append(checkpointed(grouped.select(*nodes.columns, "_group").mapInPandas(grow, schema)))
        if (tiers[-1].agg(F.max("_count")).first()[0] or 0) <= size:
            return tiers
        nodes = tiers[-1].filter(F.col("_place") % size == 0).select("_tree", F.col("_block").alias("_place"), F.ceil(F.col("_count") / size).alias("_count"), F.col("root").alias("digest"))


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``leaves`` with the witness of each, its source's root and the root of all.

    ``leaves`` has source, doc_id, leaf (a digest) and any other columns, which stay. Within
    a source the leaves are in the order of doc_id, then leaf; sources are in the order of
    their bytes, a null one first. Every three nodes in a row become one, and so do those
    left over at the end of a level; a single leaf is its own root. ``before`` and ``after``
    hold, level by level, the digests beside the path from the leaf to ``root``; ``subroot``
    is the source's own. Repeated rows are leaves of their own; an empty table gives none.
    """
    # A tree's name is never null and keeps the order of the sources.
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    own = _placed(leaves.select("*", name.alias("_tree"), F.col("leaf").alias("digest")), ["doc_id", "digest"])
    tiers = _grown(own, levels)
    subroots = tiers[-1].filter("_place = 0").select(F.lit("").alias("_tree"), F.col("_tree").alias("_source"), F.col("root").alias("digest"))
    above = _grown(_placed(subroots, ["_source"]), levels)
    found = above[-1].withColumn("subroot", F.lit(None).cast("string"))
    for tier in reversed(above[:-1]):
        found = _extended(tier, found)
    top = found.select(F.col("_source").alias("_tree"), F.lit(0).cast("bigint").alias("_place"), "before", "after", "root", F.col("digest").alias("subroot"))
    # A source's last tier is one block, whose root is a leaf of the tree above.
    found = _extended(tiers[-1].withColumn("_block", F.lit(0).cast("bigint")), top)
    for tier in reversed(tiers[:-1]):
        found = _extended(tier, found)
    return found.select(*leaves.columns, "before", "after", "subroot", "root")


def _extended(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """The nodes' witnesses, each followed by that of the block's root."""
    up = blocks.select("_tree", F.col("_place").alias("_block"), F.col("before").alias("_before"), F.col("after").alias("_after"), "subroot", F.col("root").alias("_root"))
    return (
        nodes.join(up, ["_tree", "_block"])
        .withColumn("before", F.concat("before", "_before"))
        .withColumn("after", F.concat("after", "_after"))
        .withColumn("root", F.col("_root"))
        .drop("_before", "_after", "_root")
    )
