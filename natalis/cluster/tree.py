"""Classification tree explaining cluster labels, with readable rules.

The tree is grown by MLlib (Gini impurity, at least ``min_bucket`` rows per leaf)
on Spark. Its node table is read from the saved model and pruned on the driver
(model-sized): a node with fewer than ``min_split`` rows is not split, and a split
must lower the training error by at least ``cp`` times the root's error, checked
from the root down. The pruned tree is stored as a table of its own. Leaves are then assigned by a column expression built from the
pruned tree, and leaf predictions and class shares are recounted from the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Node:
    """One node of the pruned tree."""

    id: int
    counts: np.ndarray
    feature: int | None = None
    threshold: float | None = None
    left: "Node | None" = None
    right: "Node | None" = None
    leaf_id: int | None = None
    path: list = field(default_factory=list)

    @property
    def n(self) -> float:
        return float(self.counts.sum())

    @property
    def error(self) -> float:
        return float(self.counts.sum() - self.counts.max()) if self.counts.size else 0.0


def fit_tree(df: DataFrame, features: list[str], label: str, model_path: str,
             min_bucket: int = 7, max_depth: int = 30, max_thresholds: int | None = None, seed: int = 1):
    """Grow the MLlib tree on ``features`` to predict ``label`` (1-based ints) and save it.

    Every threshold between two values of a variable is tried, or about ``max_thresholds`` spread
    evenly over the rows. ``max_depth`` is the number of splits above a leaf; MLlib allows 30.
    """
    data = VectorAssembler(inputCols=features, outputCol="_features").transform(
        df.select(*features, (F.col(label) - 1).cast("double").alias("_label")))
    bins = max(2, data.count() if max_thresholds is None else max_thresholds + 1)
    model = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", impurity="gini",
                                   minInstancesPerNode=min_bucket, maxDepth=max_depth,
                                   maxBins=bins, seed=seed).fit(data)
    model.write().overwrite().save(model_path)
    return model


def read_nodes(spark, model_path: str, n_classes: int) -> Node:
    """Rebuild the node tree from the saved model's node table."""
    rows = spark.read.parquet(f"{model_path}/data").collect()
    by_id = {}
    for r in rows:
        node = r["nodeData"] if "nodeData" in r.asDict() else r
        by_id[node["id"]] = node
    def build(i):
        r = by_id[i]
        stats = np.array(list(r["impurityStats"]) + [0.0] * max(0, n_classes - len(r["impurityStats"])))
        node = Node(id=i, counts=stats[:n_classes])
        if r["leftChild"] >= 0:
            node.feature = r["split"]["featureIndex"]
            # MLlib sends x <= t to the left, which is x < the next number after t.
            node.threshold = float(np.nextafter(r["split"]["leftCategoriesOrThreshold"][0], np.inf))
            node.left = build(r["leftChild"])
            node.right = build(r["rightChild"])
        return node
    root_id = min(by_id)
    return build(root_id)


def prune(root: Node, min_split: int = 20, cp: float = 0.01) -> Node:
    """Top-down pruning: small nodes and splits that gain less than ``cp`` of root error."""
    limit = cp * root.error

    def walk(node: Node):
        if node.left is None:
            return
        gain = node.error - node.left.error - node.right.error
        if node.n < min_split or gain < limit or gain <= 0:
            node.left = node.right = None
            node.feature = node.threshold = None
            return
        walk(node.left)
        walk(node.right)

    walk(root)
    return number_leaves(root)


def number_leaves(root: Node) -> Node:
    """Number the leaves from left to right and note each one's conditions."""
    leaves = []

    def number(node: Node, path: list):
        node.path = path
        if node.left is None:
            node.leaf_id = len(leaves) + 1
            leaves.append(node)
            return
        number(node.left, path + [(node.feature, "<", node.threshold)])
        number(node.right, path + [(node.feature, ">=", node.threshold)])

    number(root, [])
    return root


NODE_SCHEMA = "id int, counts array<double>, feature int, threshold double, left int, right int"


def save_tree(spark, root: Node, path: str) -> None:
    """Store the pruned tree as a table of its nodes."""
    rows, todo = [], [root]
    while todo:
        node = todo.pop()
        below = [node.left, node.right] if node.left else []
        rows.append((node.id, node.counts.tolist(), node.feature, node.threshold,
                     *([x.id for x in below] or [None, None])))
        todo += below
    spark.createDataFrame(rows, NODE_SCHEMA).coalesce(1).write.parquet(path)


def load_tree(spark, path: str) -> Node:
    """The tree that :func:`save_tree` stored."""
    rows = {r["id"]: r for r in spark.read.schema(NODE_SCHEMA).parquet(path).collect()}

    def build(i: int) -> Node:
        r = rows[i]
        node = Node(id=i, counts=np.array(r["counts"]), feature=r["feature"], threshold=r["threshold"])
        if r["left"] is not None:
            node.left, node.right = build(r["left"]), build(r["right"])
        return node

    return number_leaves(build(min(rows)))


def leaf_expression(root: Node, features: list[str]) -> Column:
    """Column giving each row's leaf id under the pruned tree (x < t goes left)."""
    def expr(node: Node) -> Column:
        if node.left is None:
            return F.lit(node.leaf_id)
        c = F.col(features[node.feature])
        return F.when(c < F.lit(node.threshold), expr(node.left)).otherwise(expr(node.right))
    return expr(root)


def leaves(root: Node) -> list[Node]:
    """Leaves in numbering order."""
    out = []

    def walk(node):
        if node.left is None:
            out.append(node)
        else:
            walk(node.left)
            walk(node.right)
    walk(root)
    return out


def format_threshold(t: float) -> str:
    """The shortest text that reads back as the same number."""
    return repr(float(t))


def rule_text(node: Node, names: list[str]) -> str:
    """Conditions from root to leaf joined by ' AND '."""
    return " AND ".join(f"{names[f]} {op} {format_threshold(t)}" for f, op, t in node.path)
