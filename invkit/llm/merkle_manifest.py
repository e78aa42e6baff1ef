"""A manifest of a dataset as a tree of digests, with a proof for every row.

Every row is a leaf. The rows of a group, in order, form a tree: each run of
``arity`` neighbouring nodes becomes the digest of its run, until one node is
left. The roots of all groups form a last tree in the same way, whose root
stands for the whole dataset. A row's proof is the digests beside its path to
that root: whoever has the row, the proof and the root can tell whether the
row is unchanged, without reading any other row.

All trees grow together, level by level. At each level nodes are joined to
their siblings by index, which a node computes from its own: it is the next
slot of the run, and the next but one, and so on around the run (for runs of
two that is the index with its last bit flipped). The nodes in slot zero then
emit the parents. Every node has a key of its own, so a group that holds most
rows is spread over all tasks like any other.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invkit.llm.shared import materialize

#: Nodes that one parent stands for.
ARITY = 3

_STEP = "struct<before: binary, after: binary>"


def row_digest(*columns: Column) -> Column:
    """Lower-case hex SHA-256 of some values: each with its length in bytes, ``-`` for NULL, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    told = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*told), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``tree``, ``n`` (leaves of the tree), ``at`` (place in the tree), ``digest`` and ``row`` of ``leaves`` (``tree``, ``key``, ``digest``, ``row``).

    Rows are dealt to tasks by ranges of (tree, key) and counted there; only
    these counts are summed up over a tree.
    """
    order = ["tree", "key", "digest", "tie"]
    leaves = materialize(leaves.withColumn("tie", F.monotonically_increasing_id()), "manifest_leaves")
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    # Each task numbers its rows from its own index times 2^33.
    placed = materialize(placed.select("tree", "digest", "row", F.monotonically_increasing_id().alias("place")), "manifest_order")
    part, tree = F.shiftright("place", 33), Window.partitionBy("tree")
    parts = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("n"),
                         (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return placed.withColumn("part", part).join(parts, ["tree", "part"]).select(
        "tree", "n", (F.col("place") + F.col("shift")).alias("at"), "digest", "row")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the digests of each node's siblings, those ``before`` and those ``after`` it in its run."""
    slot, found = F.col("at") % arity, nodes
    for shift in range(1, arity):
        sibling = F.col("at") - slot + (slot + shift) % arity
        others = nodes.select("tree", F.col("at").alias("sibling"), F.col("digest").alias(f"digest_{shift}"))
        found = found.withColumn("sibling", sibling).join(others, ["tree", "sibling"], "left").drop("sibling")
    # A shift past the end of the run leads to the slots before.
    wraps = {shift: slot + shift >= arity for shift in range(1, arity)}
    none = F.lit(b"")
    before = [F.when(wraps[s], F.col(f"digest_{s}")) for s in wraps]
    after = [F.when(~wraps[s], F.col(f"digest_{s}")) for s in wraps]
    return found.select(*nodes.columns, *[F.concat(*[F.coalesce(d, none) for d in side]).alias(name)
                                          for name, side in (("before", before), ("after", after))])


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The nodes of each level with their siblings, from the leaves up to the root of the largest tree."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    levels, nodes = [], leaves
    while True:
        levels.append(materialize(_with_siblings(nodes, arity), "manifest_level"))
        if most <= 1:
            return levels
        most = -(-most // arity)
        nodes = levels[-1].filter((F.col("n") > 1) & (F.col("at") % arity == 0)).select(
            "tree", F.expr(f"(n + {arity - 1}) div {arity}").alias("n"), F.expr(f"at div {arity}").alias("at"),
            F.unhex(F.sha2(F.concat(_hex(F.col("digest")), _hex(F.col("after"))), 256)).alias("digest"))


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree``, ``height`` and ``digest`` of each tree's root."""
    each = [nodes.filter("n = 1").select("tree", F.lit(height).alias("height"), "digest") for height, nodes in enumerate(levels)]
    return functools.reduce(DataFrame.union, each)


def _with_paths(levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """``digest``, ``row``, ``path`` and ``above`` of every leaf.

    ``roots`` (``tree``, ``height``, ``path``, ``above``) say how each tree goes
    on above its root. Paths are handed down from level to level.
    """
    step = F.struct("before", "after").cast(_STEP)

    def below(parents: DataFrame, nodes: DataFrame) -> DataFrame:
        parents = parents.select("tree", F.col("at").alias("parent"), F.col("path").alias("rest"), "above")
        return (nodes.filter("n > 1").withColumn("parent", F.expr(f"at div {arity}")).join(parents, ["tree", "parent"])
                .withColumn("path", F.concat(F.array(step), F.col("rest"))))

    def ending_at(height: int) -> DataFrame:
        return roots.filter(F.col("height") == height).select("tree", F.lit(0).cast("bigint").alias("at"), "path", "above")

    leaf = ["digest", "row", "path", "above"]
    alone = levels[0].filter("n = 1").join(ending_at(0).drop("at"), "tree").select(*leaf)
    if len(levels) == 1:
        return alone
    found = ending_at(len(levels) - 1)
    for height in reversed(range(1, len(levels) - 1)):
        found = below(found, levels[height]).select("tree", "at", "path", "above").union(ending_at(height))
    return below(found, levels[0]).select(*leaf).union(alone)


def manifest(leaves: DataFrame, arity: int = ARITY) -> DataFrame:
    """``row``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row of ``leaves``.

    ``leaves`` has ``tree`` (the group's name as text), ``key`` (what orders the
    group's rows), ``leaf`` (hex digest) and ``row`` (a struct of whatever the
    caller wants back); other columns are ignored. Groups are ordered by the
    bytes of their names, the group without a name first, as are rows without
    a key. Rows with equal keys are ordered by their digests. Repeated rows are
    leaves of their own. ``path`` holds the siblings' digests from the leaf up
    to the root, in each run those ``before`` and those ``after`` the path. An
    empty table has no root and gives no rows.
    """
    if arity < 2:
        raise ValueError("a parent needs at least two nodes")
    name = F.col("tree").cast("string")
    named = F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name))  # NULL equals NULL, and comes first
    levels = _levels(_numbered(leaves.select(named.alias("tree"), "key", F.unhex("leaf").alias("digest"), "row")), arity)
    groups = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                                   F.struct("tree", "height").alias("row"))
    upper = _levels(_numbered(groups), arity)
    whole = _roots(upper).select("tree", "height", F.array().cast(f"array<{_STEP}>").alias("path"),
                                 F.struct(F.col("digest").alias("root")).alias("above"))
    subroots = _with_paths(upper, whole, arity).select(
        "row.*", "path", F.struct(F.col("digest").alias("subroot"), F.col("above.root").alias("root")).alias("above"))
    found = _with_paths(levels, materialize(subroots, "manifest_groups"), arity)
    return found.select("row", _hex(F.col("digest")).alias("leaf"), _hex(F.col("above.subroot")).alias("subroot"),
                        _hex(F.col("above.root")).alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and a path lead to: equal to the manifest's if neither has changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(_hex(step["before"]), node, _hex(step["after"])), 256))


def path_digest(path: Column) -> Column:
    """One digest for all of a path's siblings, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), ""), 256)
