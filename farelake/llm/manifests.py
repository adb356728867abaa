"""A Merkle tree over the rows of a dataset, with a witness that ties each row to the root.

The rows of each group are the leaves of a tree in which up to sixteen neighbours share a parent;
the groups' roots are the leaves of a last tree above them. A task appends a block of neighbouring
leaves one by one. A witness starts empty and grows whenever a subtree above its leaf is completed, by the
siblings on either side. The roots of blocks are appended in the same way one step higher, so
that no task sees more than one block, however large a group is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.staging import staged

WIDTH = 16
LEVELS = 3  # that one task completes at once
BLOCK = WIDTH ** LEVELS
TASK_ROWS = 8 * BLOCK
WITNESS = "array<struct<before: string, after: string>>"


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of the columns' values: each as its length in UTF-8 bytes, a colon and itself, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class OpenSubtrees:
    """Takes nodes in order and keeps one unfinished run of siblings for each level."""

    def __init__(self, levels: int):
        self.runs: list[list[tuple[str, int]]] = [[] for _ in range(levels)]
        self.witnesses: list[list[tuple[str, str]]] = []
        self.root = ""

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._add(0, node, len(self.witnesses) - 1)

    def _add(self, level: int, node: str, first: int) -> None:
        """Add a node whose leaves start at ``first``."""
        if level == len(self.runs):
            self.root = node
            return
        self.runs[level].append((node, first))
        if len(self.runs[level]) == WIDTH:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        nodes = [node for node, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for k, ((_, first), end) in enumerate(zip(run, ends, strict=True)):
            siblings = "".join(nodes[:k]), "".join(nodes[k + 1:])
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        self._add(level + 1, hashlib.sha256("".join(nodes).encode()).hexdigest(), run[0][1])

    def close(self) -> None:
        """Complete what is open, from the leaves up."""
        for level in range(len(self.runs)):
            if self.runs[level]:
                self._complete(level)


def _append_block(block: pa.Table) -> OpenSubtrees:
    levels, left = 0, block["size"][0].as_py()
    while left > 1 and levels < LEVELS:
        levels, left = levels + 1, -(-left // WIDTH)
    tree = OpenSubtrees(levels)
    for node in block["node"].to_pylist():
        tree.append(node)
    tree.close()
    return tree


def _block_root(block: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    first = block.slice(0, 1).to_pylist()[0]
    return pa.Table.from_pylist([{"tree": first["tree"], "position": first["block"], "size": -(-first["size"] // BLOCK),
                                  "node": _append_block(block).root}])


def _with_witnesses(block: pa.Table, above: pa.Table) -> pa.Table:
    """The rows of a block with their witnesses, which go on with that of the block's root."""
    if not block.num_rows:
        return pa.table({})
    block = block.sort_by("position")
    shared = [(step["before"], step["after"]) for step in above["witness"][0].as_py()]
    witnesses = [witness + shared for witness in _append_block(block).witnesses]
    steps = pa.StructArray.from_arrays(
        [pa.array([step[side] for witness in witnesses for step in witness], pa.string()) for side in (0, 1)], ["before", "after"])
    lengths = len(witnesses[0])
    offsets = pa.array(range(0, lengths * len(witnesses) + 1, lengths) if lengths else [0] * (len(witnesses) + 1), pa.int32())
    return pa.table({
        "row": block["row"], "subroot": pa.repeat(above["subroot"][0], block.num_rows),
        "root": pa.repeat(above["root"][0], block.num_rows), "witness": pa.ListArray.from_arrays(offsets, steps)})


def _numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` (``group``, ``node``, ``row`` and more) as leaves: ``tree`` numbers the groups in order, ``position`` the rows of each.

    Rows are sorted over all tasks; only the counts of each task's groups are summed up. Also returns the number of rows.
    """
    ranged = staged(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "leaves")
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        F.col("group").alias("of"), F.col("part").alias("in"), "first", F.min("first").over(group).alias("tree"),
        F.sum("n").over(group).alias("size"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return ranged.join(parts, (F.col("part") == F.col("in")) & F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("at") - F.col("first") + F.col("before")).alias("position"), "size", "node", "row"), ranged.count()


def _climb(nodes: DataFrame, rows: int) -> DataFrame:
    """``row``, ``subroot``, ``root`` and ``witness`` of each of ``nodes``, ``rows`` in number."""
    tasks = 1 + rows // TASK_ROWS
    keyed = nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).repartition(tasks, "tree", "block")
    tops = staged(keyed.drop("row").groupBy("tree", "block").applyInArrow(
        _block_root, "tree bigint, position bigint, size bigint, node string"), "blocks")
    count, largest = tops.agg(F.count("*"), F.max("size")).first()
    place = F.struct("tree", "position", "node").alias("row")
    if count > 1 and largest == 1:  # one node is left for each group
        last = _numbered(tops.select(F.lit(0).alias("group"), F.col("tree").alias("order"), "node", place), ["order"])
        above = _climb(*last).select("row.*", "root", "witness").withColumnRenamed("node", "subroot")
    elif count > 1:
        above = _climb(tops.select("*", place), count).select("row.tree", "row.position", "subroot", "root", "witness")
    else:
        above = tops.select("tree", "position", F.col("node").alias("subroot"), F.col("node").alias("root"),
                            F.array().cast(WITNESS).alias("witness"))
    schema = f"row {nodes.schema['row'].dataType.simpleString()}, subroot string, root string, witness {WITNESS}"
    return keyed.groupBy("tree", "block").cogroup(
        above.withColumnRenamed("position", "block").repartition(tasks, "tree", "block").groupBy("tree", "block")
    ).applyInArrow(_with_witnesses, schema)


def with_witnesses(leaves: DataFrame, group_column: str = "source", order_column: str = "doc_id", leaf_column: str = "leaf") -> DataFrame:
    """Build the tree over ``leaves`` and tie each of them to its root.

    Leaves of a group stand in ascending order, and groups too, with null first. Returns for each row ``row`` (all its
    columns), ``subroot`` (of its group), ``root`` (of all) and ``witness``: for each level, the siblings' digests
    ``before`` and ``after`` the node on the way up, joined. Rows that share group and order stand side by side, by
    their digests; equal rows are leaves of their own. An empty table has no root and gives no rows.
    """
    rows = staged(leaves.select(F.col(group_column).alias("group"), F.col(order_column).alias("order"), F.col(leaf_column).alias("node"),
                                F.struct("*").alias("row")), "digests")
    return _climb(*_numbered(rows, ["order", "node"]))


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and a witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)
