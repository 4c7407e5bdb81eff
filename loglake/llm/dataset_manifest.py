"""A tamper-evident manifest of a table: hash trees whose nodes lie in van Emde Boas order.

The rows of each group (say, of each language) are the leaves of a tree, and the
roots of these trees are the leaves of a last one, whose root stands for the
whole table.  A row's proof lists the nodes beside its way up, so whoever knows
the root can check one row without the others.

A tree is stored in blocks, one row each: an aligned run of leaves and the
``height`` levels above it.  The roots of the blocks are the leaves of the
next blocks, until one is left.  A block holds the upper half of its levels
first and then each subtree below them, both laid out the same way, so that the
nodes along a path lie close together whatever the size of a page or cache
line.  ``addresses`` computes where a node is; nothing points to it.

Every task holds one block at a time, however many rows a group has.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.storage import stored

# Levels above the leaves of a block; with 10, a block has 1,024 leaves and takes 64 KB.
HEIGHT = 10
_BLOCK = "tree string, block long, total long, size int, root string, nodes binary"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of columns as text: "-" for NULL, else the number of UTF-8 bytes, ":" and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def tree_name(group: str | Column) -> Column:
    """The name of a group's tree; names sort as the groups do, NULL first."""
    group = F.col(group) if isinstance(group, str) else group
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def siblings(proof: str | Column) -> Column:
    """The digests in a proof, without their sides, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to; the leaf is in the table exactly if it is the table's root."""
    def parent(node: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, parent)


def addresses(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``index`` of level ``depth`` (the root's is 0) lie in a block of ``levels`` levels."""
    first = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth, levels = depth - upper, levels - upper
        first = first + (1 << upper) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return first


def _levels(total: int, height: int) -> int:
    """Levels of a block in a row of ``total`` nodes: a lone block ends in the tree's root."""
    return min(height, (total - 1).bit_length()) + 1


def _block(leaves: pa.Table, height: int) -> pa.Table:
    leaves = leaves.sort_by("place")
    row, total = leaves["leaf"].to_pylist(), leaves["total"][0].as_py()
    levels = _levels(total, height)
    nodes = np.zeros(((1 << levels) - 1, 32), np.uint8)
    for depth in range(levels - 1, -1, -1):
        found = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
        nodes[addresses(depth, np.arange(len(row)), levels)] = found
        if depth:
            row = [sha256((a + b).encode()).hexdigest() for a, b in zip_longest(row[::2], row[1::2], fillvalue="")]
    return pa.table({"tree": leaves["tree"][:1], "block": leaves["block"][:1], "total": leaves["total"][:1],
                     "size": pa.array([len(leaves)], pa.int32()), "root": row, "nodes": pa.array([nodes.tobytes()], pa.binary())})


def _beside(items: pa.Table, blocks: pa.Table, height: int) -> pa.Table:
    """``items`` with ``proof``: the nodes beside the way up from each place, then those above the block."""
    steps, above = [], []
    if len(items):
        block = blocks.to_pylist()[0]
        size, levels, above = block["size"], _levels(block["total"], height), block["above"]
        nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, 32)
        at = items["place"].to_numpy() % (1 << height)
        for depth in range(levels - 1, 0, -1):
            there = (at ^ 1) < size
            found = nodes[addresses(depth, np.where(there, at ^ 1, at), levels)].tobytes().hex()
            steps.append(["<" + found[64 * k:64 * k + 64] if odd else ">" + found[64 * k:64 * k + 64] * beside
                          for k, (odd, beside) in enumerate(zip((at & 1).tolist(), there.tolist()))])
            at, size = at >> 1, (size + 1) // 2
    proofs = [[step[k] for step in steps] + above for k in range(len(items))]
    return items.append_column("proof", pa.array(proofs, pa.list_(pa.string())))


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in their tree's row of leaves, from 0, and its ``total``.

    One range sort deals out the leaves evenly, however large a tree is; the
    place is then the rank in the sorted part and the size of the parts before it.
    """
    by = ["tree", "key", "leaf", "row"]
    rows = stored(leaves.withColumn("row", F.monotonically_increasing_id()), "leaves")
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "sorted-leaves").withColumn("part", F.shiftrightunsigned("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("size"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("total"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _grown(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The blocks above ``leaves`` (tree, place, total, leaf), a table for each row of blocks."""
    levels = []
    leaves = leaves.select("tree", "place", "total", "leaf")
    while True:
        groups = leaves.withColumn("block", F.shiftright("place", height)).groupBy("tree", "block")
        levels.append(stored(groups.applyInArrow(lambda part: _block(part, height), _BLOCK), "manifest"))
        leaves = levels[-1].where(F.col("total") > 1 << height).select(
            "tree", F.col("block").alias("place"), (F.shiftright(F.col("total") - 1, height) + 1).alias("total"), F.col("root").alias("leaf"))
        if leaves.isEmpty():
            return levels


def _proved(leaves: DataFrame, levels: list[DataFrame], heads: DataFrame, height: int) -> DataFrame:
    """``leaves`` with their ``proof``, from the last blocks down; ``heads`` has what is ``above`` each ``tree``."""
    last, paths = F.col("total") <= 1 << height, None
    for k in reversed(range(len(levels))):
        blocks = levels[k].where(last).join(heads.select("tree", "above"), "tree")
        if paths is not None:
            blocks = blocks.unionByName(levels[k].join(paths, ["tree", "block"]))
        items = levels[k - 1].where(~last).select("tree", F.col("block").alias("place")) if k else leaves
        items = items.withColumn("block", F.shiftright("place", height))
        schema = T.StructType([*items.schema.fields, T.StructField("proof", T.ArrayType(T.StringType()))])
        found = items.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
            lambda part, block: _beside(part, block, height), schema)
        if k:
            paths = stored(found.select("tree", F.col("place").alias("block"), F.col("proof").alias("above")), "manifest-paths")
    return found.drop("block", "place", "total")


def with_proofs(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``leaves`` (tree, key, leaf, any others) with ``proof``, ``subroot`` (their tree's root) and ``root`` (the table's).

    ``tree`` comes from :func:`tree_name`, ``leaf`` from :func:`row_digest`; a
    tree's leaves ascend by ``key``, NULL first.  Pairs of neighbours become
    their parent, and so does a last node without a neighbour.  A tree of one
    leaf is that leaf.  Leaves with equal keys ascend by digest, and repeated
    rows are leaves of their own.  An empty table gives no rows.  Other columns
    stay, whatever their names, but for ``row``, ``part``, ``place``, ``total``,
    ``block`` and those that are added.

    A step of a proof is "<" and the digest of a neighbour on the left, ">" and
    that of one on the right, or ">" alone where there is none.
    """
    placed = _placed(leaves)
    levels = _grown(placed, height)
    roots = [level.where(F.col("total") <= 1 << height).select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf")) for level in levels]
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)
    crown = _placed(roots[0])
    top = _grown(crown, height)
    start = leaves.sparkSession.createDataFrame([("", [])], "tree string, above array<string>")
    heads = _proved(crown, top, start, height).select(F.col("key").alias("tree"), F.col("proof").alias("above"), F.col("leaf").alias("subroot"))
    heads, last = stored(heads, "manifest-heads"), top[-1].select("root").first()
    found = _proved(placed, levels, heads, height).join(heads.select("tree", "subroot"), "tree")
    return found.withColumn("root", F.lit(last and last["root"]).cast("string"))
