"""Differences between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one_per_key(rows: DataFrame, key: str, columns: Sequence[str], name: str) -> DataFrame:
    """A row of each non-NULL key, and whether the key's rows differ.

    All rows of a key are equal if the least and the greatest are.  Both are
    found map-side, so a key with many copies sends one row for each task.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return (rows.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(row).alias(name), F.max(row).alias("_greatest"))
            .withColumn(f"{name}_differs", ~F.col(name).eqNullSafe(F.col("_greatest"))).drop("_greatest"))


def table_changes(stored: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """What became of each key between ``stored`` and ``new``.

    ``change`` is ``ambiguous`` where a side has differing rows for the key,
    else ``new``, ``missing``, ``changed`` or ``unchanged``.  For a changed key
    ``changed_columns`` names the columns that differ, in the given order.
    Values compare exactly, and NULL equals only NULL.
    """
    both = _one_per_key(stored, key, columns, "_old").join(_one_per_key(new, key, columns, "_new"), key, "full_outer")
    differing = F.filter(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]),
                         lambda c: c.isNotNull())
    change = (F.when(F.coalesce("_old_differs", F.lit(False)) | F.coalesce("_new_differs", F.lit(False)), "ambiguous")
              .when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "missing")
              .when(F.size(differing) > 0, "changed").otherwise("unchanged"))
    return both.select(key, change.alias("change"), differing.alias("_differing")).select(
        key, "change", F.when(F.col("change") == "changed", F.col("_differing"))
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
