"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

The rows of a part (a source, say) are the leaves of a tree in which up to three
neighbours have a parent; the roots of the parts are the leaves of one more tree.
Nodes are appended from left to right. The trees under construction are open: each
leaf in them has a partial witness, the siblings met on its way up so far. When the
last sibling of a node arrives, the witnesses below it grow by one step.

Leaves are appended in blocks of a fixed number that are aligned to the tree, each
in a task of its own. The root of a block is then appended like a leaf to the next
layer, and what its witness gains there completes the witnesses inside the block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from clickscope.llm.storage import stored

FAN_OUT = 3
LEVELS = 7
BLOCK = FAN_OUT ** LEVELS

STEPS = "array<struct<left:string,right:string>>"   # siblings on each level, from the leaf up
STEPS_ARROW = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values of a row in hex: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


class OpenTree:
    """A tree that grows by appending nodes. ``witnesses`` holds, for each leaf, its (left, right) siblings so far."""

    def __init__(self):
        self.witnesses: list[list[tuple[str, str]]] = []
        self.waiting: list[list[tuple[str, int]]] = [[]]   # by level: digest and first leaf of each node without a parent

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first_leaf: int) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        self.waiting[level].append((digest, first_leaf))
        if len(self.waiting[level]) == FAN_OUT:
            self._join(level)

    def _join(self, level: int) -> None:
        """Give the waiting nodes of a level their parent, and the leaves below them a step."""
        nodes, self.waiting[level] = self.waiting[level], []
        digests = [digest for digest, _ in nodes]
        ends = [first for _, first in nodes[1:]] + [len(self.witnesses)]
        for at, ((_, first), end) in enumerate(zip(nodes, ends)):
            step = "".join(digests[:at]), "".join(digests[at + 1:])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), nodes[0][1])

    def close(self, levels: int | None = None) -> str:
        """Join what still waits, ``levels`` times or until one node is left, and return its digest."""
        level = 0
        while level < levels if levels is not None else len(self.waiting[level]) != 1 or any(self.waiting[level + 1:]):
            if self.waiting[level]:
                self._join(level)
            level += 1
        return self.waiting[level][0][0]


def in_places(nodes: DataFrame) -> DataFrame:
    """Number the nodes of each ``tree`` in the order of their ``key``: adds ``place``, from 0, and ``size``, the tree's nodes.

    After one sort of everything, each partition holds runs of one tree. Only the
    lengths of these runs are summed up, so that a tree may spread over all partitions.
    """
    ordered = stored(nodes.orderBy("tree", "key").withColumn("at", F.monotonically_increasing_id()), "manifest-nodes")
    ordered = ordered.withColumn("partition", F.shiftright("at", 33))
    runs = ordered.groupBy("partition", "tree").agg(F.min("at").alias("first"), F.count("*").alias("nodes"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("partition", "tree", "first", F.coalesce(F.sum("nodes").over(before), F.lit(0)).alias("before"),
                       F.sum("nodes").over(tree).alias("size"))
    return (ordered.join(runs, ["partition", "tree"]).withColumn("place", F.col("before") + F.col("at") - F.col("first"))
            .drop("partition", "at", "first", "before", "key"))


def append_blocks(nodes: DataFrame) -> DataFrame:
    """Append each aligned block of nodes to a tree of its own; adds ``block``, ``steps`` and ``top``, the block's digest."""
    blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))

    def grow(rows: pa.Table) -> pa.Table:
        rows, tree = rows.sort_by("place"), OpenTree()
        for digest in rows["digest"].to_pylist():
            tree.append(digest)
        top = tree.close(LEVELS if rows["size"][0].as_py() > BLOCK else None)
        return (rows.append_column("steps", pa.array(tree.witnesses, STEPS_ARROW))
                .append_column("top", pa.array([top] * rows.num_rows)))

    schema = StructType([*blocks.schema.fields, *DataType.fromDDL(f"steps {STEPS}, top string").fields])
    return stored(blocks.groupBy("tree", "block").applyInArrow(grow, schema), "manifest-blocks")


def climb(nodes: DataFrame, largest: int, one_tree: bool = False) -> DataFrame:
    """Witnesses of all nodes up to the common root: ``steps``, ``subroot`` (of the node's own tree) and ``root``.

    ``largest`` is the size of the largest tree. The roots of blocks, and then those of
    trees, are appended as nodes of the next layer. What they gain there is joined back
    by tree and block, so no key has more rows than a block.
    """
    appended = append_blocks(nodes)
    tops = appended.groupBy("tree", "block").agg(F.first("top").alias("digest"), F.first("size").alias("size"))
    if largest > BLOCK:
        above = climb(tops.select("tree", F.col("block").alias("place"), "digest",
                                  F.ceil(F.col("size") / BLOCK).alias("size")), -(-largest // BLOCK), one_tree)
        above = above.withColumnRenamed("place", "block")
    elif one_tree:
        return appended.withColumn("subroot", F.col("top")).withColumnRenamed("top", "root").drop("block")
    else:
        trees = in_places(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("tree").alias("below"), "digest"))
        above = climb(trees, trees.count(), one_tree=True)
        above = above.select(F.col("below").alias("tree"), F.lit(0).cast("long").alias("block"), "steps",
                             F.col("digest").alias("subroot"), "root")
    later = above.select("tree", "block", F.col("steps").alias("later"), "subroot", "root")
    return (appended.join(later, ["tree", "block"]).withColumn("steps", F.concat("steps", "later"))
            .drop("later", "block", "top"))


def dataset_manifest(docs: DataFrame, columns: list[str], *, id_col: str = "doc_id", part_col: str = "source",
                     carried: tuple[str, ...] = ()) -> DataFrame:
    """The manifest of the ``columns`` of all rows: one row for each, with its proof.

    Rows are ordered by ``id_col`` within their ``part_col`` and the parts by name, null
    first in both. Returns ``id_col``, the ``carried`` columns, ``leaf`` (the digest of
    the row), ``subroot`` (of its part), ``root`` and ``steps``, the siblings on the way
    up. Repeated rows are leaves of their own, with equal digests but different steps.
    An empty table has an empty manifest.
    """
    kept = F.struct(id_col, *carried).alias("row")
    named = F.concat(F.lit("="), F.col(part_col).cast("string"))   # so that a null differs from an empty name
    leaves = stored(docs.select(F.coalesce(named, F.lit("")).alias("tree"), kept, F.monotonically_increasing_id().alias("number"),
                                leaf_digest(*[F.col(c) for c in columns]).alias("digest")), "manifest-leaves")
    nodes = in_places(leaves.select("tree", F.struct(f"row.{id_col}", "digest", "number").alias("key"), "row", "digest"))
    largest = leaves.groupBy("tree").count().agg(F.max("count")).first()[0]
    return climb(nodes, largest or 0).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def proof_digest(steps: Column) -> Column:
    """One digest for a proof: of all siblings, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root to which a leaf leads by its proof. It equals the manifest's root only for an unchanged row."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
