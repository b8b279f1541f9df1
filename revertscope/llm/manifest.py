"""A Merkle manifest of a table: one digest that stands for all rows, and a proof per row.

Rows are leaves. In each tree (one per source, say) runs of up to ``arity``
neighbours are hashed into their parent until one node, the subroot, remains;
the subroots in order form the top tree, whose last node is the root. A row's
proof is its siblings on every level up to the root.

Proofs come from pointer jumping: every inner node points to an ancestor and holds
the siblings on the way there. Each self-join puts the ancestor's own pointer and
siblings behind a node's, which doubles the distance, so a tree of 50 billion rows
needs four joins. The leaves join their parents last, so that the long proofs are
held once per run and not once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revertscope.llm.frames import saved, small_or_shuffled

#: Inner nodes with their siblings are broadcast up to this number (some 100 MB), shuffled beyond it.
BROADCAST_NODES = 20_000

#: The number of the tree above all others.
TOP = -1


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts, in hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, siblings: digest(siblings["before"], node, siblings["after"]))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a proof, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda siblings: F.concat(siblings["before"], siblings["after"])), ""), 256)


def _siblings(digests: Column, place: Column) -> Column:
    """What stands before and after a place in a run, joined."""
    after = F.slice(digests, place + 2, F.size(digests))
    return F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("before"), F.array_join(after, "").alias("after"))


def _node(tree: Column, level: int, place: Column, size: Column) -> Column:
    """The name of a node; the last of a tree's nodes is a leaf of the top tree."""
    own = F.struct(tree.alias("tree"), F.lit(level).alias("level"), place.alias("place"))
    in_top = F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), tree.alias("place"))
    return F.when((size == 1) & (tree != TOP), in_top).otherwise(own)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their tree's number, their place in it and its size, counted from 0.

    The table is sorted once over all partitions; only counts per tree and partition
    are needed to number it, so no tree is gathered in one task.
    """
    keys = ["source", "key", "leaf"]
    ordered = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    ordered = saved(ordered.withColumn("part", F.shiftright("row", 33)))
    spans = ordered.groupBy("source", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    trees = spans.groupBy("source").agg(F.min("part").alias("part"), F.sum("n").alias("size"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table.
    begun = trees.groupBy("part").agg(F.count("*").alias("n"))
    begun = begun.select("part", F.coalesce(F.sum("n").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("trees_before"))
    in_part = F.row_number().over(Window.partitionBy("part").orderBy("source")) - 1
    trees = trees.join(begun, "part").select(F.col("source").alias("_source"), (F.col("trees_before") + in_part).alias("tree"), "size")
    before = F.coalesce(F.sum("n").over(earlier(Window.partitionBy("source").orderBy("part"))), F.lit(0))
    spans = spans.withColumn("before", before).join(trees, F.col("source").eqNullSafe(F.col("_source")))
    spans = spans.select("_source", F.col("part").alias("_part"), "first", "before", "tree", "size")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
    place = F.col("row") - F.col("first") + F.col("before")
    return ordered.join(small_or_shuffled(saved(spans)), same).select("tree", place.alias("place"), "size", "leaf", "columns")


def _levels(size: int, arity: int) -> int:
    levels = 0
    while size > 1:
        size, levels = -(-size // arity), levels + 1
    return levels


def _climb(nodes: DataFrame, level: int, levels: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash nodes ``tree, place, size, digest`` upwards, ``levels`` times at most.

    Returns all nodes with their siblings and their parent's name, and the last node of each tree.
    """
    pointers, ends = [], []
    up = lambda c: F.floor(F.col(c) / arity)
    for own in range(level, level + levels):
        ends.append(nodes.where("size = 1"))
        members = F.sort_array(F.collect_list(F.struct("place", "digest")))
        families = nodes.where("size > 1").groupBy("tree", up("place").alias("run"), "size").agg(members.alias("members"))
        families = saved(families.withColumn("above", F.ceil(F.col("size") / arity)))
        parent = _node(F.col("tree"), own + 1, F.col("run"), F.col("above"))
        to_root = (F.col("tree") == TOP) & (F.col("above") == 1)
        pointers.append(
            families.select("*", F.posexplode("members").alias("at", "own")).select(
                _node(F.col("tree"), own, F.col("own.place"), F.col("size")).alias("node"),
                F.when(~to_root, parent).alias("ancestor"),
                F.array(_siblings(F.col("members.digest"), F.col("at"))).alias("path"),
                F.when(F.col("tree") == TOP, F.col("own.digest") if own == 0 else F.lit(None)).alias("subroot"),
            )
        )
        nodes = families.select("tree", F.col("run").alias("place"), F.col("above").alias("size"), digest(F.array_join("members.digest", "")).alias("digest"))
    return pointers, reduce(DataFrame.unionAll, [*ends, nodes])


def _jump(pointers: DataFrame, height: int) -> DataFrame:
    """Double the distance of all pointers until they end at the root."""
    reach = 1
    while reach < height:
        ancestors = pointers.select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("_next"), F.col("path").alias("_path"), F.col("subroot").alias("_subroot")
        )
        # Only nodes that some pointer names are of use.
        named = pointers.select("ancestor").where("ancestor is not null").distinct()
        ancestors = ancestors.join(named, "ancestor", "left_semi")
        done, under_way = pointers.where("ancestor is null"), pointers.where("ancestor is not null")
        further = under_way.join(small_or_shuffled(ancestors, BROADCAST_NODES), "ancestor").select(
            "node",
            F.col("_next").alias("ancestor"),
            F.concat("path", "_path").alias("path"),
            F.coalesce("subroot", "_subroot").alias("subroot"),
        )
        pointers = saved(done.unionByName(further))
        reach *= 2
    return pointers


def prove_rows(rows: DataFrame, leaf: str = "leaf", source: str = "source", key: str = "doc_id", arity: int = 16) -> DataFrame:
    """Every row with its proof: all columns as the struct ``columns``, then ``leaf, path, subroot, root``.

    ``leaf`` names the column with the row's digest. Trees are one per ``source`` in
    the order of their bytes, null first; leaves go by ``key``, null first, and rows
    with equal keys by digest. ``path`` lists the siblings ``before`` and ``after``
    on each level up to the root. A lone row is its own subroot, and an empty table gives no rows.
    """
    leaves = rows.select(F.col(source).alias("source"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), F.struct("*").alias("columns"))
    members = F.sort_array(F.collect_list(F.struct("place", "leaf", "columns")))
    runs = _placed(leaves).groupBy("tree", F.floor(F.col("place") / arity).alias("run"), "size").agg(members.alias("members"))
    runs = saved(runs)
    largest, trees = runs.agg(F.max("size"), F.countDistinct("tree")).first()

    above = F.ceil(F.col("size") / arity)
    hashed = F.when(F.col("size") == 1, F.get("members.leaf", F.lit(0))).otherwise(digest(F.array_join("members.leaf", "")))
    nodes = runs.select("tree", F.col("run").alias("place"), above.alias("size"), hashed.alias("digest"))
    inner = max(_levels(largest or 0, arity) - 1, 0)
    pointers, subroots = _climb(nodes, 1, inner, arity)
    tops = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("size"), "digest")
    tops = saved(tops)
    outer = _levels(trees, arity)
    more, root = _climb(tops, 0, outer, arity)
    no_path = F.array().cast("array<struct<before: string, after: string>>")
    # With a single tree its subroot is the root, and nothing is above it.
    lone = tops.where("size = 1").select(
        _node(F.col("tree"), 0, F.col("place"), F.col("size")).alias("node"),
        F.lit(None).cast("struct<tree: bigint, level: int, place: bigint>").alias("ancestor"), no_path.alias("path"), F.col("digest").alias("subroot"),
    )
    proofs = _jump(saved(reduce(DataFrame.unionAll, [lone, *pointers, *more])), inner + max(outer, 1))
    last = root.select("digest").first()

    parent = _node(F.col("tree"), 1, F.col("run"), above)
    joined = runs.withColumn("node", parent).join(proofs.select("node", "path", "subroot"), "node")
    each = joined.select("size", "path", "subroot", F.col("members.leaf").alias("leaves"), F.posexplode("members").alias("at", "own"))
    own = F.when(F.col("size") > 1, F.array(_siblings(F.col("leaves"), F.col("at")))).otherwise(no_path)
    return each.select("own.columns", "own.leaf", F.concat(own, "path").alias("path"), "subroot", F.lit(last and last[0]).alias("root"))
