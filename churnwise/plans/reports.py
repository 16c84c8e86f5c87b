"""The business report: churn, tenure and revenue questions over the stored tables.

Every rate is ``100 * churned / customers`` over the inner join of a
dimension table with ``churn_status``, rounded half away from zero to two
decimals in integer arithmetic.  Joined rows count as the plain join would
count them (repeated keys multiply); the label side is reduced per customer
first (see ``operators.segments``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.features import total_services
from churnwise.functions.numeric import rate_pct
from churnwise.operators import segments as seg
from churnwise.operators import wide
from churnwise.operators.features import with_tenure_group
from churnwise.operators.segment_search import segment_rates
from churnwise.sources import tables as tb
from churnwise.sources.schemas import WIDE_COLUMNS


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.label_counts(tb.churn_status(spark, data_dir))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall churn rate in percent over every label row."""
    return seg.overall_rate(tb.churn_status(spark, data_dir))


def _rate_over(spark, data_dir, table, dims, **kw) -> DataFrame:
    dims_df = tb.read_table(spark, data_dir, table).select("customer_id", *dims)
    return seg.rate_by(seg.weighted_join(dims_df, _labels(spark, data_dir)), dims, **kw)


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate per contract, highest rate first."""
    return _rate_over(spark, data_dir, "accounts", ["contract"])


def churn_by_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate per internet service, highest rate first."""
    return _rate_over(spark, data_dir, "services", ["internet_service"])


def churn_by_paperless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate per paperless-billing setting."""
    return _rate_over(spark, data_dir, "accounts", ["paperless_billing"], order=None)


def churn_by_tech_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate per tech-support level (a plain marginal)."""
    return _rate_over(spark, data_dir, "services", ["tech_support"], order=None)


def churn_by_senior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate for senior and non-senior customers."""
    return _rate_over(spark, data_dir, "subscribers", ["senior_citizen"], order=None)


def churn_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate per payment method, highest rate first."""
    return _rate_over(spark, data_dir, "accounts", ["payment_method"])


def top_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five riskiest contract x payment segments with at least 30 customers."""
    return _rate_over(spark, data_dir, "accounts", ["contract", "payment_method"],
                      min_support=30, top=5)


def churn_by_addon_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate per number of add-on services, ascending."""
    svc = tb.services(spark, data_dir).select(
        "customer_id", total_services().alias("num_addon_services"))
    return seg.rate_by(seg.weighted_join(svc, _labels(spark, data_dir)),
                       ["num_addon_services"], order="dims_asc")


def tenure_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tenure of churned versus retained customers, to one decimal."""
    subs = tb.subscribers(spark, data_dir).select("customer_id", "tenure")
    joined = seg.weighted_join(subs, _labels(spark, data_dir))
    return seg.mean_int_by(joined, "churn", "tenure", "avg_tenure_months", 1)


def charges_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly charge of churned versus retained customers, to cents."""
    acc = tb.accounts(spark, data_dir).select("customer_id", "monthly_charges")
    joined = seg.weighted_join(acc, _labels(spark, data_dir))
    return seg.mean_money_by(joined, "churn", "monthly_charges", "avg_monthly_charges")


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charges of customers who already churned (not a forecast)."""
    acc = tb.accounts(spark, data_dir).select("customer_id", "monthly_charges")
    joined = seg.weighted_join(acc, _labels(spark, data_dir))
    return seg.churned_money_sum(joined, "monthly_charges", "monthly_revenue_at_risk")


def new_unsupported_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and churn rate of customers under 6 months without tech support."""
    subs = tb.subscribers(spark, data_dir).where(F.col("tenure") < 6).select("customer_id")
    svc = tb.services(spark, data_dir).where(F.col("tech_support") == "No").select("customer_id")
    joined = subs.join(svc, "customer_id").join(_labels(spark, data_dir), "customer_id")
    agg = joined.agg(F.sum("copies").alias("n"), F.sum("churned").alias("k"))
    return agg.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("segment_size"),
        rate_pct(F.col("k"), F.col("n")).alias("churn_rate_pct"),
    )


def survival_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract the share of customers expected to stay beyond each month of tenure.

    This is the Kaplan-Meier estimate: customers who have not churned still run,
    and leave the count at their tenure.  A customer counts once for each
    contract value, however often rows repeat; without a tenure, or with a
    negative one, not at all.  Counts per month come first, so the running
    products go over months and not over customers.
    """
    customers = (tb.subscribers(spark, data_dir).where("tenure >= 0").select("customer_id", "tenure")
                 .join(tb.accounts(spark, data_dir).select("customer_id", "contract").distinct(), "customer_id")
                 .join(_labels(spark, data_dir).select("customer_id", (F.col("churned") > 0).alias("left")), "customer_id").distinct())
    months = customers.groupBy("contract", "tenure").agg(F.count(F.lit(1)).alias("customers"), F.count_if("left").alias("churned"))
    in_order = Window.partitionBy("contract").orderBy("tenure")
    at_risk = F.sum("customers").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (months.withColumn("at_risk", at_risk)
            .withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("contract", "tenure", "at_risk", "churned", "survival"))


def risk_segment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of every segment of at least 30 customers that up to three attributes describe, highest first."""
    rows = with_tenure_group(wide.from_tables(spark, data_dir))
    attributes = [c for c in WIDE_COLUMNS if c not in ("customer_id", "tenure", "monthly_charges", "total_charges", "churn")]
    return segment_rates(rows, [*attributes, "tenure_group"])


# The thirteen questions of the report, in report order.
BUSINESS_QUESTIONS = {
    "churn_rate": churn_rate,
    "churn_by_contract": churn_by_contract,
    "churn_by_internet": churn_by_internet,
    "tenure_by_churn": tenure_by_churn,
    "charges_by_churn": charges_by_churn,
    "top_risk_segments": top_risk_segments,
    "revenue_at_risk": revenue_at_risk,
    "new_unsupported_churn": new_unsupported_churn,
    "churn_by_addon_count": churn_by_addon_count,
    "churn_by_paperless": churn_by_paperless,
    "churn_by_tech_support": churn_by_tech_support,
    "churn_by_senior": churn_by_senior,
    "churn_by_payment": churn_by_payment,
}


def business_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all thirteen questions; save each answer and return an index of them.

    Each answer is small (one row per segment), so it is written as one CSV
    file with a header under ``out_dir/<question>/``.  The returned rows list
    ``question``, ``rows`` and the answer as JSON lines, in report order.
    """
    from churnwise.session import job_dir

    out_dir = out_dir or job_dir(spark, "business_report")
    parts = []
    for i, (name, fn) in enumerate(BUSINESS_QUESTIONS.items()):
        answer = fn(spark, data_dir)
        answer.coalesce(1).write.mode("overwrite").option("header", True).csv(
            os.path.join(out_dir, name))
        saved = spark.read.option("header", True).csv(os.path.join(out_dir, name))
        parts.append(
            saved.agg(
                F.count(F.lit(1)).alias("rows"),
                F.to_json(F.collect_list(F.struct(*saved.columns))).alias("answer"),
            ).select(F.lit(i + 1).alias("question_no"), F.lit(name).alias("question"),
                     "rows", "answer")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("question_no")
