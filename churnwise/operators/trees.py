"""Tree ensembles as plain arrays: scored in Arrow batches, saved as a table of nodes, explained by ``tree_shap``.

Forests that MLlib has grown and boosted trees of :mod:`churnwise.operators.boosting`
take the same form, so a job that loads a saved model need not know which it is.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import send_to_tasks, ship_by_value

ship_by_value(sys.modules[__name__])


@dataclass
class Tree:
    """Flat node arrays; ``left == -1`` marks a leaf, and values up to the threshold go left."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray


NODE_COLUMNS = {"left": "int", "right": "int", "feature": "int", "threshold": "double", "value": "double", "cover": "double"}


def leaf_values(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row of ``x`` reaches."""
    node = np.zeros(len(x), np.int64)
    going = np.flatnonzero(tree.left[node] >= 0)
    while len(going):
        at = node[going]
        goes_left = x[going, tree.feature[at]] <= tree.threshold[at]
        node[going] = np.where(goes_left, tree.left[at], tree.right[at])
        going = going[tree.left[node[going]] >= 0]
    return tree.value[node]


def without_small_splits(tree: Tree, least_rows: float) -> Tree:
    """The tree as it had grown if nodes with fewer rows were never split.

    A split depends on the rows of its own node only, so leaving out all below a
    small node gives exactly that tree.
    """
    kept, stack = [], [0]
    while stack:
        node = stack.pop()
        kept.append(node)
        if tree.left[node] >= 0 and tree.cover[node] >= least_rows:
            stack += [tree.right[node], tree.left[node]]
    place = np.full(len(tree.left), -1)
    place[kept] = np.arange(len(kept))
    split = (tree.left[kept] >= 0) & (tree.cover[kept] >= least_rows)
    return Tree(np.where(split, place[tree.left[kept]], -1), np.where(split, place[tree.right[kept]], -1),
                *(getattr(tree, c)[kept] for c in ("feature", "threshold", "value", "cover")))


@dataclass
class TreeEnsemble:
    """Trees whose values are averaged (class shares) or added to ``start`` (log-odds)."""

    trees: list[Tree]
    averaged: bool
    start: float = 0.0

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for tree in self.trees:
            total += leaf_values(tree, x)
        return total / max(1, len(self.trees)) if self.averaged else 1 / (1 + np.exp(-total))

    def add_probability(self, rows: DataFrame, vec: str = "vec") -> DataFrame:
        """``rows`` with ``churn_probability`` from the features in ``vec``."""
        ensemble = send_to_tasks(rows.sparkSession, self)

        @F.pandas_udf("double")
        def score(values: pd.Series) -> pd.Series:
            return pd.Series(ensemble().probability(np.stack(values.to_numpy())) if len(values) else [], dtype=float)

        return rows.withColumn("churn_probability", score(F.col(vec)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes and how the trees are combined; replaces a model saved there before."""
        nodes = pd.concat([pd.DataFrame({"tree": t, "node": np.arange(len(tree.left)), **{c: getattr(tree, c) for c in NODE_COLUMNS}})
                           for t, tree in enumerate(self.trees)])
        schema = "tree int, node int, " + ", ".join(f"`{c}` {kind}" for c, kind in NODE_COLUMNS.items())
        spark.createDataFrame(nodes, schema).write.mode("overwrite").parquet(f"{path}/nodes")
        spark.createDataFrame([(self.averaged, self.start)], "averaged boolean, start double").write.mode("overwrite").parquet(f"{path}/combination")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        """A saved ensemble.  It is gathered on the driver, whose size it does not outgrow: it was made there."""
        nodes = spark.read.parquet(f"{path}/nodes").toPandas().sort_values(["tree", "node"])
        trees = [Tree(**{c: g[c].to_numpy() for c in NODE_COLUMNS}) for _, g in nodes.groupby("tree")]
        return cls(trees, **spark.read.parquet(f"{path}/combination").first().asDict())


def forest_ensemble(trees: Sequence[Tree], least_to_split: int = 2) -> TreeEnsemble:
    """A forest whose nodes with fewer than ``least_to_split`` rows are leaves."""
    return TreeEnsemble([without_small_splits(t, least_to_split) for t in trees], averaged=True)


def trees_from_nodes(nodes: pd.DataFrame, positive_class: int = 1,
                     leaf: str = "class_share") -> list[Tree]:
    """Trees from MLlib's saved node table (``treeID`` and ``nodeData`` fields).

    With ``leaf="class_share"`` (classification forests) a leaf's value is the
    positive-class share of its training rows, so an averaged forest explains
    its probability; with ``leaf="prediction"`` (the regression trees inside
    boosting) it is the leaf's prediction.  Cover is the raw row count.
    """
    trees = []
    for _, g in nodes.groupby("treeID"):
        g = g.sort_values("id")
        size = int(g["id"].max()) + 1
        left = np.full(size, -1)
        right = np.full(size, -1)
        feature = np.zeros(size, dtype=np.int64)
        threshold = np.zeros(size)
        value = np.zeros(size)
        cover = np.zeros(size)
        for r in g.itertuples():
            i = int(r.id)
            left[i], right[i] = int(r.leftChild), int(r.rightChild)
            feature[i] = int(r.featureIndex)
            if r.leftCategoriesOrThreshold is not None and len(r.leftCategoriesOrThreshold):
                threshold[i] = float(r.leftCategoriesOrThreshold[0])
            if leaf == "prediction":
                value[i] = float(r.prediction)
            else:
                stats = np.asarray(r.impurityStats, dtype=np.float64)
                value[i] = stats[positive_class] / stats.sum() if stats.sum() > 0 else 0.0
            cover[i] = float(r.rawCount)
        trees.append(Tree(left, right, feature, threshold, value, cover))
    return trees


def forest_trees(spark: SparkSession, fitted, path: str, leaf: str = "class_share") -> list[Tree]:
    """Node arrays of a fitted MLlib tree ensemble, read from its saved node table.

    They are no larger than the fitted model, which the driver already holds.
    """
    fitted.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
        "nodeData.rawCount", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold")
    return trees_from_nodes(nodes.toPandas(), leaf=leaf)
