"""Acceptance of the model fits and searches on the smallest tables."""

import pytest

from churnwise.operators.metrics import roc_auc
from churnwise.plans import training
from pyspark.sql import functions as F


@pytest.mark.parametrize("job, floor", [(training.random_forest, 0.70),
                                        (training.gradient_boosting, 0.75)])
def test_tree_models_rank_held_out_customers(spark, data_dir, job, floor):
    scored = job(spark, data_dir)
    assert scored.columns == ["customer_id", "churn_binary", "churn_probability"]
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = roc_auc(scored.withColumn("model", F.lit("m"))).collect()[0]["roc_auc"]
    assert auc >= floor


def test_forest_search(spark, small_dir):
    rows = training.tune_random_forest(spark, small_dir).collect()
    assert len(rows) == 4 and sum(r["chosen"] for r in rows) == 1
    assert {(r["num_trees"], r["max_depth"], r["min_samples_split"]) for r in rows} <= set(training.FOREST_GRID)
    best = max(rows, key=lambda r: r["mean_cv_f1"])
    assert best["chosen"] and best["mean_cv_f1"] >= 0.6


def test_logistic_search(spark, small_dir):
    rows = training.tune_logistic(spark, small_dir).collect()
    assert sorted(r["c"] for r in rows) == training.PENALTIES
    assert sum(r["chosen"] for r in rows) == 1
    assert max(rows, key=lambda r: r["mean_cv_f1"])["chosen"]
    assert max(r["mean_cv_f1"] for r in rows) >= 0.6
