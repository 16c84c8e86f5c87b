"""Evaluation jobs over held-out predictions of several models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import metrics as mt
from churnwise.sources import tables as tb


def _preds(spark, data_dir):
    return tb.holdout_predictions(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.confusion_counts(_preds(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.binary_metrics(mt.confusion_counts(_preds(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.classification_report(mt.confusion_counts(_preds(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.roc_auc(_preds(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.roc_curve(_preds(spark, data_dir))


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _preds(spark, data_dir)
    return p.select("customer_id", "model", "churn_probability",
                    mt.risk_level(F.col("churn_probability")).alias("risk_level"))


def risk_level_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and risk level, the mean predicted probability beside the share that churned.

    Rows without a probability are left out; levels without rows don't appear.
    """
    scored = _preds(spark, data_dir).where(F.col("churn_probability").isNotNull())
    return (scored.groupBy("model", mt.risk_level(F.col("churn_probability")).alias("risk_level"))
            .agg(F.count(F.lit(1)).alias("customers"), (100 * F.avg("churn_probability")).alias("mean_probability_pct"),
                 (100.0 * F.count_if(F.col("churn_binary") == 1) / F.count(F.lit(1))).alias("churn_rate_pct")))


JOBS = {
    "confusion_matrix": confusion_matrix,
    "binary_metrics": binary_metrics,
    "classification_report": classification_report,
    "roc_auc": roc_auc,
    "roc_curve": roc_curve,
    "risk_level": risk_level,
}
