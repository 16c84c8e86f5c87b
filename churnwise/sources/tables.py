"""Readers of the stored tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Only the columns a plan uses reach the Parquet reader (column pruning), and
    filters on them are pushed into the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def require_input(path: str) -> None:
    """Fail with a clear message when a local input is absent.

    Remote paths (object stores, HDFS) are checked by Spark itself, which
    raises a path-not-found error before any task runs.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local:
        return
    if not os.path.exists(local):
        raise FileNotFoundError(f"input not found: {path}")


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def services(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "services")


def churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_status")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_weights")
