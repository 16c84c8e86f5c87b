"""Train on a new extract, and replace the model in use only by a better one.

A folder of models holds every trained model under a name of its own.  The one in
use is named by the last committed version, and before the first by the stored
model weights.  A run commits only after both models have scored the same
held-out customers, so a losing or failed run changes nothing for readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import metrics as mt
from churnwise.operators.linear_model import LinearModel
from churnwise.plans.loading import ingest_csv
from churnwise.plans.scoring import load_model, model_probability
from churnwise.plans.serving import SavedModel
from churnwise.plans.training import LABEL, prepared_sets, select_model
from churnwise.session import job_dir
from churnwise.sources import store


def model_in_use(spark: SparkSession, models_dir: str, first: LinearModel) -> SavedModel | LinearModel:
    """The model committed last in ``models_dir``, or ``first`` if none has been."""
    version = store.current_version(spark, models_dir)
    return first if version is None else SavedModel.load(spark, f"{models_dir}/models/{version}")


def with_scores(rows: DataFrame, model: SavedModel | LinearModel, name: str) -> DataFrame:
    """Adds the unrounded churn probability of rows with features ``x`` as ``name``."""
    if isinstance(model, LinearModel):
        return rows.withColumn(name, model_probability(model))
    return model.scored(rows, rows.columns).withColumnRenamed("churn_probability", name).drop("vec")


def compare(spark: SparkSession, test: DataFrame, new: SavedModel, current: SavedModel | LinearModel, path: str) -> DataFrame:
    """Write the test rows with the scores of both models to ``path``, and report each model's F1 from there.

    ``test`` has ``customer_id``, the label and the unscaled features ``x``.  On
    a tie the current model stays in use.
    """
    scored = with_scores(with_scores(test, current, "current"), new, "new").drop("x")
    scored.write.parquet(path)
    by_model = spark.read.schema(scored.schema).parquet(path).unpivot(["customer_id", LABEL], ["new", "current"], "model", "churn_probability")
    counts = mt.confusion_counts(by_model)
    f1 = {r["model"]: r["f1"] for r in mt.binary_metrics(counts).collect()}
    rows = {r["model"]: r["tn"] + r["fp"] + r["fn"] + r["tp"] for r in counts.collect()}
    winner = "new" if f1.get("new", 0.0) > f1.get("current", 0.0) else "current"
    return spark.createDataFrame([(m, rows.get(m, 0), f1.get(m, 0.0), m == winner) for m in ("new", "current")],
                                 "model string, test_rows bigint, test_f1 double, in_use boolean")


def retrain_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw extract, select a model trained on it, and put it in use if it beats the current one.

    ``out_dir`` keeps the loaded tables with the refused rows
    (``training_data``), all trained models (``models``) and, for each of them,
    the test rows with both scores (``test_scores``).
    """
    out, version = out_dir or job_dir(spark, "retrained_model"), uuid.uuid4().hex
    stored = load_model(spark, data_dir)
    store.load_tables(spark, ingest_csv(spark, data_dir), f"{out}/training_data")
    tables = store.current_tables(spark, f"{out}/training_data")
    sets = prepared_sets(spark, tables, stored)
    select_model(spark, tables, f"{out}/models/{version}", sets)
    test = sets["test_unscaled"].select("customer_id", LABEL, F.col("vec").alias("x"))
    report = compare(spark, test, SavedModel.load(spark, f"{out}/models/{version}"), model_in_use(spark, out, stored),
                     f"{out}/test_scores/{version}")
    if report.where("model = 'new' and in_use").count():
        store.commit_version(spark, version, out)
    return report
