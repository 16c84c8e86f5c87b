"""The wide view: the four stored tables joined on the customer key.

Three forms are built.  :func:`wide_view` is the plain inner join, one row per
combination of matching rows (repeated keys multiply), as reports export it.
:func:`counted_wide_view` holds each of its groups of copies once, for jobs that
compute something for every row.
:func:`weighted_wide_view` joins the label table already reduced to one row
per customer, and carries how many label copies each row stands for in
``copies``; aggregates over it weight by ``copies`` and give the same numbers
as over the plain view, without multiplying rows of a customer whose label is
repeated many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ranking import repeat_rows
from churnwise.operators.segments import label_counts
from churnwise.sources import tables as tb
from churnwise.sources.schemas import WIDE_COLUMNS

KEY = "customer_id"


def _non_null(df: DataFrame) -> DataFrame:
    return df.where(F.col(KEY).isNotNull())


def joined_by_customer(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Inner joins on the customer key by sorting, which spills to disk.

    A few columns of a well compressed table look small to Spark, which would keep
    all their rows in the memory of each executor.
    """
    for other in others:
        first = first.join(other.hint("merge"), KEY)
    return first


def counted_wide_view(subscribers: DataFrame, accounts: DataFrame, services: DataFrame,
                      churn_status: DataFrame) -> DataFrame:
    """The wide view's distinct label rows, with how many copies each stands for in ``copies``.

    Copies of a label are counted before the join, so they never gather in the
    task of their customer.
    """
    labels = _non_null(churn_status).groupBy(KEY, "churn").agg(F.count(F.lit(1)).alias("copies"))
    joined = joined_by_customer(*map(_non_null, (subscribers, accounts, services)), labels)
    return joined.select(*WIDE_COLUMNS, "copies")


def wide_view(subscribers: DataFrame, accounts: DataFrame, services: DataFrame,
              churn_status: DataFrame) -> DataFrame:
    """The plain inner join; a row with very many copies is dealt out to many tasks."""
    return repeat_rows(counted_wide_view(subscribers, accounts, services, churn_status), "copies")


def weighted_wide_view(subscribers: DataFrame, accounts: DataFrame, services: DataFrame,
                       churn_status: DataFrame) -> DataFrame:
    """Wide-view columns plus ``copies`` (rows stood for) and ``churned``."""
    labels = label_counts(churn_status)
    joined = joined_by_customer(*map(_non_null, (subscribers, accounts, services)), labels)
    return joined.select(*WIDE_COLUMNS, "copies", "churned")


def stored_tables(spark, data_dir: str) -> tuple[DataFrame, ...]:
    return tuple(read(spark, data_dir) for read in (tb.subscribers, tb.accounts, tb.services, tb.churn_status))


def from_tables(spark, data_dir: str, weighted: bool = True) -> DataFrame:
    return (weighted_wide_view if weighted else wide_view)(*stored_tables(spark, data_dir))
