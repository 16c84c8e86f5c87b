"""Churn in every segment that a few attributes describe together.

Rows that agree in all attributes are counted first, so the search works on
profiles, whose number hardly grows once the table is large.  A value held by
too few rows cannot be part of a large enough segment; it is left out before
segments are formed, and profiles that then agree are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.numeric import rate_pct
from churnwise.session import staged


def profiles(rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Distinct attribute values with the ``copies`` and ``churned`` of their rows."""
    return rows.groupBy(*attributes).agg(F.sum("copies").alias("copies"), F.sum("churned").alias("churned"))


def drop_rare_values(counted: DataFrame, attributes: Sequence[str], min_support: int) -> DataFrame:
    """Profiles with every value of fewer than ``min_support`` rows replaced by NULL."""
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    common = staged(counted.select("copies", F.inline(values)).where("value is not null").groupBy("attribute", "value")
                    .agg(F.sum("copies").alias("n")).where(F.col("n") >= min_support).drop("n"), "common_values")
    for a in attributes:
        # Spark broadcasts the values only if their written size allows it.
        of_a = common.where(F.col("attribute") == a).select(F.col("value").alias(a), F.lit(True).alias("_common"))
        counted = counted.join(of_a, a, "left").withColumn(a, F.when(F.col("_common"), F.col(a))).drop("_common")
    return profiles(counted, attributes)


def combinations(items: Column, most: int) -> Column:
    """All choices of one to ``most`` items of an array, each in the array's order."""
    def grown(chosen: Column, rest: Column, more: int) -> Column:
        """The choices that add one to ``more`` items of ``rest`` to ``chosen``."""
        def add(item: Column, i: Column) -> Column:
            longer = F.concat(chosen, F.array(item))
            if more == 1:
                return F.array(longer)
            return F.concat(F.array(longer), grown(longer, F.slice(rest, i + 2, F.size(rest)), more - 1))
        return F.flatten(F.transform(rest, add))
    return grown(F.array().cast("array<string>"), items, most)


def segment_rates(rows: DataFrame, attributes: Sequence[str], most: int = 3, min_support: int = 30) -> DataFrame:
    """Churn rate of every segment of one to ``most`` attribute values with at least ``min_support`` rows.

    ``rows`` stand for ``copies`` rows each, ``churned`` of them with churn.  A
    segment is named by its ``conditions``, '<attribute>=<value>' in the order
    of ``attributes``.  NULL is no value.  The highest rate comes first.
    """
    text = rows.withColumns({a: F.col(a).cast("string") for a in attributes})
    counted = drop_rare_values(staged(profiles(text, attributes), "profiles"), attributes, min_support)
    held = F.array_compact(F.array(*[F.concat(F.lit(f"{a}="), F.col(a)) for a in attributes]))
    # Few profiles may fill a single task, though each gives hundreds of segments.
    spread = counted.select(held.alias("held"), "copies", "churned").repartition(rows.sparkSession.sparkContext.defaultParallelism)
    segments = spread.select("copies", "churned", F.explode(combinations(F.col("held"), most)).alias("conditions"))
    return (segments.groupBy("conditions").agg(F.sum("copies").alias("total_customers"), F.sum("churned").alias("churned"))
            .where(F.col("total_customers") >= min_support)
            .select("conditions", "total_customers", rate_pct(F.col("churned"), F.col("total_customers")).alias("churn_rate_pct"))
            .orderBy(F.col("churn_rate_pct").desc(), "conditions"))
