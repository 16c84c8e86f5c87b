"""Feature jobs: single feature rules over stored tables, the fitted dummy
encoding, and the whole engineered feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import features as fx
from churnwise.operators import features as ft
from churnwise.operators import wide as wide_ops
from churnwise.operators.ranking import repeat_rows
from churnwise.session import job_dir, staged
from churnwise.sources import tables as tb


def tenure_group(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tb.subscribers(spark, data_dir)
    return s.select("customer_id", "tenure", fx.tenure_group(F.col("tenure")).alias("tenure_group"))


def total_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.services(spark, data_dir).select("customer_id", fx.total_services().alias("total_services"))


def spend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    j = wide_ops.joined_by_customer(
        tb.subscribers(spark, data_dir).select("customer_id", "tenure"),
        tb.accounts(spark, data_dir).select("customer_id", "monthly_charges", "total_charges"))
    total = F.coalesce(F.col("total_charges"), F.lit(0.0))
    return j.select("customer_id", "tenure", "monthly_charges", "total_charges",
                    fx.spend_ratio(F.col("tenure"), F.col("monthly_charges"), total)
                    .alias("avg_monthly_spend_ratio"))


def combined_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    j = wide_ops.joined_by_customer(
        tb.subscribers(spark, data_dir).select("customer_id", "tenure"),
        tb.accounts(spark, data_dir).select("customer_id", "contract"),
        tb.services(spark, data_dir).select("customer_id", "tech_support"))
    return j.select("customer_id", fx.combined_risk_flag(
        F.col("tenure"), F.col("contract"), F.col("tech_support")).alias("combined_risk_flag"))


def payment_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.accounts(spark, data_dir).select(
        "customer_id", fx.payment_risk_flag(F.col("payment_method")).alias("payment_risk_flag"))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.accounts(spark, data_dir).select(
        "customer_id", "contract", fx.contract_ordinal(F.col("contract")).alias("contract_ordinal"))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined tables, written once for all that reads them; ``copies`` says how often each row occurs."""
    return staged(wide_ops.counted_wide_view(*wide_ops.stored_tables(spark, data_dir)), "wide")


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four yes/no columns and the label as 0 or 1."""
    wide = wide_ops.counted_wide_view(*wide_ops.stored_tables(spark, data_dir))
    return repeat_rows(wide.select("customer_id", *[fx.binary(F.col(c)).alias(c) for c in fx.BINARY_COLUMNS],
                                   fx.binary(F.col("churn")).alias("churn_binary"), "copies"), "copies")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummies of the eleven nominal columns as ``map<string, int>``."""
    wide = _wide(spark, data_dir)
    vocab = ft.fit_vocabulary(wide)
    ind = [F.when(F.col(c) == lv, 1).otherwise(0) for c, kept in vocab.levels for lv in kept]
    names = F.array(*[F.lit(n) for n in vocab.names])
    return repeat_rows(ft.with_tenure_group(wide).select("customer_id", F.map_from_arrays(names, F.array(*ind)).alias("dummies"), "copies"), "copies")


def engineered(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(customer_id, features map<string,double>, churn_binary)`` per wide row."""
    wide = _wide(spark, data_dir)
    vocab = ft.fit_vocabulary(wide)
    values = ft.feature_values(wide, vocab, ("customer_id", "copies"))
    features = ft.as_map(F.col("values"), ft.feature_names(vocab))
    return repeat_rows(values.select("customer_id", features.alias("features"), "churn_binary", "copies"), "copies")


def feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole feature job: join, fill, derive, encode and write; returns the written table."""
    out = out_dir or job_dir(spark, "feature_table")
    engineered(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
