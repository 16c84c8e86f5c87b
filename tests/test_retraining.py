import dataclasses
import math

import pytest
from pyspark.sql import functions as F
from churnwise.plans import retraining, scoring, training
from churnwise.sources.store import current_tables, current_version


def fit(flipped):
    """Stands in for the selection, which takes minutes: one logistic model, with its labels flipped if it is to lose."""
    def select(spark, data_dir, path, sets):
        label = F.col(training.LABEL)
        rows = sets["train"].withColumn(training.LABEL, 1 - label if flipped else label)
        training.save_selected(spark, path, "Logistic Regression", training.fit_logistic(rows, 1.0), sets["names"],
                               sets["scaler"].to_frame(spark), rows.select("vec").limit(10))
    return select


def test_equal_models_leave_the_current_one_in_use(spark, small_dir, tmp_path):
    model = scoring.load_model(spark, small_dir)
    rows = training.model_vectors(spark, small_dir, scaled=False).withColumnRenamed("vec", "x")
    report = retraining.compare(spark, rows, model, model, str(tmp_path / "scores")).collect()
    assert {r["model"]: r["in_use"] for r in report} == {"new": False, "current": True}
    assert report[0]["test_f1"] == report[1]["test_f1"] > 0 and report[0]["test_rows"] == rows.count()
    nothing = retraining.compare(spark, rows.limit(0), model, model, str(tmp_path / "none")).collect()
    assert [(r["test_rows"], r["test_f1"]) for r in nothing] == [(0, 0.0), (0, 0.0)]
