import numpy as np
import pytest
from churnwise.operators.trees import Tree, leaf_values, without_small_splits


def customers(n=900, seed=1):
    draws = np.random.default_rng(seed)
    values = draws.normal(size=(n, 5)).round(2)
    labels = (values[:, 0] + values[:, 1] ** 2 + 0.3 * draws.normal(size=n) > 1).astype(int)
    return values, labels


def framed(spark, values, labels):
    return spark.createDataFrame(list(zip(values.tolist(), labels.tolist())), "vec array<double>, churn_binary int")


def test_small_nodes_are_not_split(spark):
    from churnwise.plans.training import fit_forest
    values, labels = customers()
    rows = framed(spark, values, labels)
    for least in (2, 5, 40):
        forest = fit_forest(rows, 5, 20, least)
        splits = [t.cover[t.left >= 0] for t in forest.trees]
        assert min(c.min() for c in splits) >= least
        assert all((t.cover[t.left[t.left >= 0]] + t.cover[t.right[t.left >= 0]] == c).all() for t, c in zip(forest.trees, splits))


def test_cutting_keeps_values_of_the_node():
    tree = Tree(np.array([1, 3, -1, -1, -1]), np.array([2, 4, -1, -1, -1]), np.array([0, 0, 0, 0, 0]), np.array([5.0, 1, 0, 0, 0]),
                np.array([0.5, 0.25, 1, 0, 0.5]), np.array([10.0, 4, 6, 2, 2]))
    x = np.array([[0.0], [3], [9]])
    assert leaf_values(tree, x).tolist() == [0, 0.5, 1] and leaf_values(without_small_splits(tree, 5), x).tolist() == [0.25, 0.25, 1]
