"""A Merkle manifest of a table: one root for all rows, and for each row a witness that proves it.

The rows of a source are the leaves of a tree in which every ``FANOUT`` neighbours are hashed to their
parent; the roots of the sources are the leaves of the tree above. Witnesses grow while nodes are
appended: each open subtree keeps the witnesses of its leaves, and a node that completes a run extends
them by the siblings on both sides. Leaves are dealt to aligned blocks that tasks append on their own;
the blocks' roots are then appended in the same way, and so on, up to the one root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuemart.llm.shared import placed, stored

FANOUT = 3
BLOCK = FANOUT**8  # leaves that one task appends in turn
WITNESS = "array<struct<left: string, right: string>>"


def digest(*texts: Column) -> Column:
    """sha256 of the concatenated texts, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*texts), 256)


def leaf(columns: Sequence[Column]) -> Column:
    """The digest of a row: each value as its number of UTF-8 bytes, a colon and itself; ``-`` for NULL."""
    said = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in said))


def folded(node: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(witness, node, lambda below, run: digest(run["left"], below, run["right"]))


class Frontier:
    """The open subtrees of a tree that leaves are appended to, each with its leaves' witnesses."""

    def __init__(self, size: int, height: int):
        self.levels: list[list[tuple[str, range]]] = [[] for _ in range(height + 1)]
        self.witnesses: list[list[tuple[str, str]]] = [[] for _ in range(size)]

    def append(self, node: str, leaves: range, level: int = 0) -> None:
        run = self.levels[level]
        run.append((node, leaves))
        if len(run) == FANOUT and level + 1 < len(self.levels):
            self.complete(level)

    def complete(self, level: int) -> None:
        """Hashes the run at ``level`` to its parent, and extends the witnesses below it."""
        run, self.levels[level] = self.levels[level], []
        nodes = [node for node, _ in run]
        for at, (_, leaves) in enumerate(run):
            siblings = "".join(nodes[:at]), "".join(nodes[at + 1 :])
            for i in leaves:
                self.witnesses[i].append(siblings)
        parent = sha256("".join(nodes).encode()).hexdigest()
        self.append(parent, range(run[0][1].start, run[-1][1].stop), level + 1)

    def close(self) -> str:
        """Completes the runs that have fewer nodes; returns the root."""
        for level in range(len(self.levels) - 1):
            if self.levels[level]:
                self.complete(level)
        return self.levels[-1][0][0]


def _appended(block: int):
    """Appends the leaves of one block, of at most ``block``."""

    def append(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        size, height = group["size"][0].as_py(), 0
        while FANOUT**height < min(size, block):
            height += 1
        frontier = Frontier(len(group), height)
        for i, node in enumerate(group["node"].to_pylist()):
            frontier.append(node, range(i, i + 1))
        root = frontier.close()
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        witnesses = [[{"left": a, "right": b} for a, b in w] for w in frontier.witnesses]
        return group.append_column("witness", pa.array(witnesses, kind)).append_column("root", pa.array([root] * len(group)))

    return append


def witnessed(nodes: DataFrame, tree: str | None = None, block: int = BLOCK) -> DataFrame:
    """``nodes`` with their ``witness`` up to the root of all, this ``root`` and their tree's ``subroot``.

    ``nodes`` has the columns ``node``, ``at`` (its place in its tree) and ``size`` (the tree's). With
    ``tree``, a column, there is a tree for each of its values, NULL too; their roots, in the order of
    the values, form the tree above. ``block``, a power of ``FANOUT``, is what one task appends in turn.
    """
    keys = [tree] if tree else []
    nodes = nodes.withColumn("block", F.floor(F.col("at") / block))
    schema = T.StructType([*nodes.schema.fields, *T.StructType.fromDDL(f"witness {WITNESS}, root string").fields])
    done = stored(nodes.groupBy(*keys, "block").applyInArrow(_appended(block), schema), "witnesses")
    roots = done.where(F.col("at") % block == 0).select(
        *keys, F.col("root").alias("node"), F.col("block").alias("at"), F.ceil(F.col("size") / block).alias("size")
    )
    if not roots.where("size > 1").isEmpty():
        above = witnessed(roots, tree, block)
    elif tree:
        sources = roots.select(tree, "node", F.lit(0).alias("_one"))
        above = witnessed(placed(sources, ["_one"], [tree]), None, block).withColumn("subroot", F.col("node"))
        above = above.drop("at").withColumn("at", F.lit(0))
    else:
        return done.drop("block").withColumn("subroot", F.col("root"))
    above = above.select(
        *(F.col(k).alias("_tree") for k in keys), F.col("at").alias("_at"), F.col("witness").alias("_more"), F.col("root").alias("_root"), "subroot"
    )
    same = F.col("block") == F.col("_at")
    if tree:
        same &= F.col(tree).eqNullSafe(F.col("_tree"))
    joined = done.join(above, same).withColumn("witness", F.concat("witness", "_more")).withColumn("root", F.col("_root"))
    return joined.select(*(c for c in nodes.columns if c != "block"), "witness", "root", "subroot")


def manifest(rows: DataFrame, id_column: str, source_column: str, leaves: dict[str, Column], block: int = BLOCK) -> DataFrame:
    """The manifest of ``rows``: for each its id, its leaf, the ``subroot`` of its source, the ``root`` and its ``witness``.

    ``leaves`` names the leaf of each row, made by ``leaf``, first; further columns are carried along.
    Leaves ascend by id within their source; equal ids by leaf. A NULL source is a source of its own,
    before all others, and NULL ids come before all others. A source of one row has its leaf as subroot.
    """
    name = next(iter(leaves))
    hashed = rows.select(F.col(id_column), F.col(source_column).alias("_source"), *(c.alias(n) for n, c in leaves.items()))
    nodes = placed(stored(hashed, "leaves"), ["_source"], [id_column, name]).withColumn("node", F.col(name))
    return witnessed(nodes, "_source", block).select(id_column, *leaves, "subroot", "root", "witness")
