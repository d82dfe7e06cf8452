"""A manifest of a dataset: a hash tree over its rows, and proofs that a row belongs to it.

Every row is a leaf, and each eight nodes in a row have a parent, the hash of their digests.
Rows of a group (a language, say) form a tree of their own, and the groups' roots one more.

Builders work on aligned blocks of leaves. Each appends its nodes to a log in the order in which
they are completed, children before their parent. The size of every subtree follows from its
height, so a node's place in the log has a closed form, and a proof finds its siblings without
a search. The blocks' roots are the leaves of the next tier, until one root is left; no builder holds more
than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from natalis.llm.common import parallelism, stored

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS

PATH_TYPE = "array<struct<left: string, right: string>>"
PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(*fields: Column) -> Column:
    """Hash of a row: each field as its length in bytes, ``:`` and its value, or ``-`` for null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def height(n: int) -> int:
    """Levels above ``n`` nodes until one is left."""
    h = 0
    while n > 1:
        n, h = -(-n // FANOUT), h + 1
    return h


def log_position(level: int, index: int, n: int) -> int:
    """Place of a node in the log of a tree with ``n`` leaves.

    Before a node come its last leaf, all nodes that were complete before that leaf, and the node's descendants that
    the leaf completed, one a level.
    """
    last = min((index + 1) * FANOUT ** level, n) - 1
    before, full = last, last // FANOUT
    while full:
        before, full = before + full, full // FANOUT
    return before + level


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree in the order of their completion; each level has at least one node."""
    log: list[str] = []
    for i, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(1, levels + 1):
            if i + 1 < len(leaves) and (i + 1) % FANOUT ** level:
                break
            first, last = i // FANOUT ** level * FANOUT, i // FANOUT ** (level - 1)
            children = "".join([log[log_position(level - 1, c, i + 1)] for c in range(first, last + 1)])
            log.append(sha256(children.encode()).hexdigest())
    return log


def sibling_paths(log: list[str], n: int, levels: int, leaves: list[int]) -> list[list[dict]]:
    """For each leaf the digests to its left and right in its run, from its own level upwards."""
    nodes = [[log[log_position(level, c, n)] for c in range(-(-n // FANOUT ** level))] for level in range(levels)]
    out = []
    for leaf in leaves:
        path, at = [], leaf
        for level in range(levels):
            first = at - at % FANOUT
            path.append({"left": "".join(nodes[level][first:at]), "right": "".join(nodes[level][at + 1:first + FANOUT])})
            at //= FANOUT
        out.append(path)
    return out


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """Hash of all siblings of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Logs of all blocks, tier by tier: ``tree, block, levels, n, log``.

    ``nodes`` has ``tree, index, n, digest``: numbered trees, their leaves from 0, and how many there are.
    """

    def build(table: pa.Table) -> pa.Table:
        index, total = table["index"].to_numpy(), table["n"][0].as_py()
        digests = table["digest"].take(pa.array(np.argsort(index))).to_pylist()
        levels = min(BLOCK_LEVELS, height(total))
        return pa.table({"tree": table["tree"][:1].cast(pa.int64()), "block": pa.array([int(index[0]) // BLOCK], pa.int64()),
                         "levels": pa.array([levels], pa.int32()), "n": pa.array([total], pa.int64()),
                         "log": pa.array([append_log(digests, levels)], pa.list_(pa.string()))})

    out = []
    while True:
        blocks = nodes.groupBy("tree", F.floor(F.col("index") / BLOCK).alias("_block")).applyInArrow(
            build, "tree long, block long, levels int, n long, log array<string>")
        out.append(stored(blocks, "hash-tree"))
        if out[-1].where(F.col("n") > BLOCK).isEmpty():
            return out
        nodes = out[-1].select("tree", F.col("block").alias("index"), F.ceil(F.col("n") / BLOCK).alias("n"),
                               F.element_at("log", -1).alias("digest"))


def _opened(logs: DataFrame) -> DataFrame:
    """A row for each leaf of the logs, ``tree, block, path, root``; its number is that of a block or tree below."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * BLOCK
                n = min(BLOCK, row["n"] - first)
                found = sibling_paths(row["log"], n, row["levels"], range(n))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * n, pa.int64()), pa.array(range(first, first + n), pa.int64()),
                     pa.array([p + row["path"] for p in found], PATH), pa.array([row["root"]] * n, pa.string())],
                    ["tree", "block", "path", "root"])

    return logs.mapInArrow(paths, f"tree long, block long, path {PATH_TYPE}, root string")


def _with_paths(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest tier's logs, each with the path from its own root to the root of all.

    ``roots`` has that path and the root of all for each tree: ``tree, path, root``.
    """
    logs = tiers[-1].join(roots, "tree")
    for lower in reversed(tiers[:-1]):
        logs = lower.join(_opened(logs), ["tree", "block"])
    return logs


def _numbered(leaves: DataFrame, group_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """``leaves`` with ``_tree`` (the group's number), ``_index`` and ``_n``, in order of group, id and digest.

    The order comes from a sort by ranges. Only counts per range and group, a few rows for each task, are summed up.
    """
    order = [group_col, id_col, leaf_col, "_row"]
    rows = stored(leaves.withColumn("_row", F.monotonically_increasing_id()), "leaves")  # equal rows are told apart
    rows = stored(rows.repartitionByRange(parallelism(rows.sparkSession), *order).sortWithinPartitions(*order)
                  .drop("_row").withColumn("_at", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("_at", 33)
    counts = rows.groupBy(part.alias("_part"), F.col(group_col).alias("_group")).agg(
        F.count("*").alias("_count"), F.min("_at").alias("_first"))
    group = Window.partitionBy("_group")
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    summary = counts.select(
        "_part", "_group", "_first", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"),
        F.sum("_count").over(group).alias("_n"), (F.dense_rank().over(Window.orderBy("_group")) - 1).cast("long").alias("_tree"))
    same = (part == F.col("_part")) & F.col(group_col).eqNullSafe(F.col("_group"))
    return rows.join(summary, same).select(
        *leaves.columns, "_tree", (F.col("_at") - F.col("_first") + F.col("_before")).alias("_index"), "_n")


def prove_rows(leaves: DataFrame, group_col: str = "lang", id_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path`` for each row.

    Leaves of a group ascend by id, and those with the same id by digest; the groups ascend by name in bytes, null first.
    ``path`` has the siblings' digests from the leaf to the root, those of a run's left and right each joined to one
    string; ``fold`` turns a leaf and its path into a root again. A group of one row has that row's digest as its root, and so has
    a dataset of one group. Rows that repeat are leaves of their own. An empty table gives an empty result. Columns of
    ``leaves`` named like a result are replaced.
    """
    leaves = leaves.drop("subroot", "root", "path")
    rows = stored(_numbered(leaves, group_col, id_col, leaf_col), "numbered-leaves")
    trees = _tiers(rows.select(F.col("_tree").alias("tree"), F.col("_index").alias("index"), F.col("_n").alias("n"),
                               F.col(leaf_col).alias("digest")))
    root_of = F.element_at("log", -1)
    subroots = trees[-1].select("tree", root_of.alias("subroot"))
    top = _tiers(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"),
                                 F.lit(subroots.count()).cast("long").alias("n"), F.col("subroot").alias("digest")))
    root = top[-1].select("tree", F.array().cast(PATH_TYPE).alias("path"), root_of.alias("root"))
    groups = _opened(_with_paths(top, root)).select(F.col("block").alias("tree"), "path", "root")
    logs = stored(_with_paths(trees, groups).join(subroots, "tree"), "paths")

    columns = leaves.columns

    def prove(block: pa.Table, log: pa.Table) -> pa.Table:
        row = log.to_pylist()[0]
        first = row["block"] * BLOCK
        own = [i - first for i in block["_index"].to_pylist()]
        paths = sibling_paths(row["log"], min(BLOCK, row["n"] - first), row["levels"], own)
        out = block.select(columns)
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([row[name]] * len(own), pa.string()))
        return out.append_column("path", pa.array([p + row["path"] for p in paths], PATH))

    proved = StructType([*leaves.schema.fields, StructField("subroot", StringType()), StructField("root", StringType()),
                         StructField("path", ArrayType(StructType([StructField("left", StringType()),
                                                                   StructField("right", StringType())])))])
    blocks = rows.withColumn("_block", F.floor(F.col("_index") / BLOCK))
    return blocks.groupBy("_tree", "_block").cogroup(logs.groupBy("tree", "block")).applyInArrow(prove, proved)
