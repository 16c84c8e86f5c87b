"""Churn rate, mean and sum by segment.

The label table holds exact copies of a customer's row, so it is first
reduced to one row per customer with its copy and churn counts.  That partial
aggregate runs map-side, so a customer holding a large share of the label rows
collapses to one row per task before the shuffle, and the join that follows is
one-to-many instead of many-to-many.  Joined rows then carry those counts as
weights: a dimension row matched by ``copies`` label rows stands for
``copies`` joined rows, exactly as the plain join would produce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.numeric import (
    cents, cents_mean, cents_to_money, mean_rounded, rate_pct,
)

KEY = "customer_id"


def label_counts(churn_status: DataFrame, label: str = "churn", event: str = "Yes") -> DataFrame:
    """One row per customer: ``copies`` label rows, ``churned`` of them exactly ``event``.

    ``churn`` is the customer's label value; label rows of one customer are
    copies of each other, so any row's value is the value.
    """
    return (
        churn_status.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_if(F.col(label) == event).alias("churned"),
            F.min(label).alias(label),
        )
    )


def weighted_join(dims: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of dimension rows with per-customer label counts."""
    return dims.join(labels, KEY, "inner")


def rate_by(
    joined: DataFrame,
    dims: Sequence[str],
    min_support: int | None = None,
    order: str | None = "rate_desc",
    top: int | None = None,
) -> DataFrame:
    """Customer count and churn rate per value of ``dims``.

    ``joined`` carries ``copies`` and ``churned`` per row (see
    :func:`weighted_join`).  ``total_customers`` counts joined rows;
    ``churn_rate_pct`` is rounded half away from zero to 2 decimals, exactly.
    Groups below ``min_support`` rows are dropped.  ``order`` is
    ``rate_desc`` (ties by the dimensions, NULL first), ``dims_asc`` or None.
    """
    dims = list(dims)
    out = joined.groupBy(*dims).agg(
        F.sum("copies").alias("total_customers"),
        F.sum("churned").alias("churned"),
    )
    if min_support is not None:
        out = out.where(F.col("total_customers") >= min_support)
    out = out.select(
        *dims,
        F.col("total_customers").cast("long").alias("total_customers"),
        rate_pct(F.col("churned"), F.col("total_customers")).alias("churn_rate_pct"),
    )
    if order == "rate_desc":
        out = out.orderBy(F.col("churn_rate_pct").desc_nulls_last(),
                          *[F.col(d).asc_nulls_first() for d in dims])
    elif order == "dims_asc":
        out = out.orderBy(*[F.col(d).asc_nulls_first() for d in dims])
    if top is not None:
        out = out.limit(top)
    return out


def overall_rate(churn_status: DataFrame, label: str = "churn", event: str = "Yes") -> DataFrame:
    """One row: percent of all label rows that are exactly ``event``."""
    return churn_status.agg(
        rate_pct(F.count_if(F.col(label) == event), F.count(F.lit(1))).alias("churn_rate_pct")
    )


def mean_int_by(joined: DataFrame, group: str, value: str, out: str, digits: int) -> DataFrame:
    """Mean of an integer column per group, weighted by label copies, rounded exactly."""
    w = F.col("copies")
    v = F.col(value)
    agg = joined.groupBy(group).agg(
        F.sum(F.when(v.isNotNull(), v.cast("long") * w)).alias("s"),
        F.sum(F.when(v.isNotNull(), w)).alias("n"),
    )
    return agg.select(group, mean_rounded(F.col("s"), F.col("n"), digits).alias(out))


def mean_money_by(joined: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Mean money per group in exact cents, weighted by label copies."""
    w = F.col("copies")
    v = F.col(value)
    agg = joined.groupBy(group).agg(
        F.sum(F.when(v.isNotNull(), cents(v) * w)).alias("s"),
        F.sum(F.when(v.isNotNull(), w)).alias("n"),
    )
    return agg.select(group, cents_mean(F.col("s"), F.col("n")).alias(out))


def churned_money_sum(joined: DataFrame, value: str, out: str) -> DataFrame:
    """One row: exact sum of money over joined rows whose label is the event.

    Each churned label copy counts the row's money once more.  NULL when no
    row qualifies or all qualifying values are NULL.
    """
    v = F.col(value)
    return joined.where(F.col("churned") > 0).agg(
        cents_to_money(F.sum(cents(v) * F.col("churned"))).alias(out)
    )
