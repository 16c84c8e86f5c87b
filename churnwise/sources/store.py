"""Writing the stored tables and validating their keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.extract import normalize
from churnwise.session import checkpointed, is_complete

STORED_TABLES = ["subscribers", "accounts", "services", "churn_status"]


VERSION_SCHEMA = "version string, committed_at timestamp"


def sort_out(repaired: DataFrame, key: str = "customerID") -> tuple[DataFrame, DataFrame]:
    """The extract's sound rows, one for each id, and every other row with a ``reason``.

    An id whose rows are all equal is loaded once and its further copies are
    refused; an id with differing rows is refused in all of them, as are rows
    without an id.  Equal rows are counted before anything is joined, so an id
    with many copies costs one row per task.
    """
    columns = repaired.columns
    counted = repaired.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).transform(checkpointed)
    differing = counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        key, F.lit(True).alias("_differs"))
    judged = counted.join(differing, key, "left").withColumn(
        "reason", F.when(F.col(key).isNull(), "no customer id").when(F.col("_differs"), "rows of this id differ"))
    sound = judged.where("reason is null").select(*columns)
    refused = (judged.withColumn("_refused", F.col("_copies") - F.col("reason").isNull().cast("long")).where("_refused > 0")
               .withColumn("_copy", F.explode(F.expr("sequence(1L, _refused)")))
               .select(*columns, F.coalesce("reason", F.lit("copy of a loaded row")).alias("reason")))
    return sound, refused


def commit_version(spark: SparkSession, version: str, target_dir: str) -> None:
    """Make a finished version the current one."""
    (spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("committed_at"))
     .coalesce(1).write.mode("append").parquet(f"{target_dir}/versions"))


def current_version(spark: SparkSession, target_dir: str) -> str | None:
    """The version committed last, or None before the first."""
    if not is_complete(spark, f"{target_dir}/versions"):
        return None
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{target_dir}/versions")
    return versions.orderBy(F.desc("committed_at"), "version").first()["version"]


def write_version(spark: SparkSession, tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Write tables to a folder of their own, then make that version current.

    The folder counts only once its name is added to the versions.  A failed run
    therefore leaves the earlier tables as they were, and readers never see a
    mixture.  Returns ``(table_name, rows_written)``.
    """
    version = uuid.uuid4().hex
    written = []
    for name, rows in tables.items():
        path = f"{target_dir}/tables/{version}/{name}.parquet"
        rows.write.parquet(path)
        written.append((name, spark.read.schema(rows.schema).parquet(path).count()))
    commit_version(spark, version, target_dir)
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def load_tables(spark: SparkSession, repaired: DataFrame, target_dir: str) -> DataFrame:
    """Replace the four stored tables with the extract's sound rows; keep the others in ``refused_rows``."""
    sound, refused = sort_out(repaired)
    sound = sound.transform(checkpointed)
    return write_version(spark, {t: normalize(sound, t) for t in STORED_TABLES} | {"refused_rows": refused}, target_dir)


def merge_tables(spark: SparkSession, repaired: DataFrame, stored: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Merge the extract's sound rows into the four ``stored`` tables; keep the others in ``refused_rows``.

    All stored rows of a loaded id give way to its one new row, whose NULLs
    count as values.  Every other row stays: rows without an id, repeats, and
    rows whose id other tables lack.  ``stored`` may be the current version in
    ``target_dir``.
    """
    sound, refused = sort_out(repaired)
    sound = sound.transform(checkpointed)
    merged = {}
    for name in STORED_TABLES:
        new = normalize(sound, name)
        merged[name] = stored[name].join(new.select("customer_id"), "customer_id", "left_anti").unionByName(new)
    return write_version(spark, merged | {"refused_rows": refused}, target_dir)


def current_tables(spark: SparkSession, target_dir: str) -> str:
    """The folder that holds the tables of the last finished load."""
    version = current_version(spark, target_dir)
    if version is None:
        raise FileNotFoundError(f"no finished load in {target_dir}")
    return f"{target_dir}/tables/{version}"


def key_violations(subscribers: DataFrame, children: dict[str, DataFrame],
                   key: str = "customer_id") -> DataFrame:
    """Every NULL, repeated and orphaned key of the parent and child tables.

    ``violation`` is ``null_key`` (key NULL, occurrences = such rows),
    ``duplicate_key`` (occurrences = the key's rows) or ``orphan`` (a child key
    absent from the parent, occurrences = its child rows).  Keys are counted
    per table first (partial aggregation), so the anti join for orphans is
    between one-row-per-key sides already partitioned on the key.
    """
    def counts(df):
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))

    parent_counts = counts(subscribers)
    parent_keys = parent_counts.where(F.col(key).isNotNull()).select(key)
    parts = []
    for name, df in [("subscribers", subscribers), *children.items()]:
        c = parent_counts if name == "subscribers" else counts(df)
        flagged = c.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
            F.lit(name).alias("table_name"), key,
            F.when(F.col(key).isNull(), "null_key").otherwise("duplicate_key").alias("violation"),
            F.col("occurrences").cast("long"))
        parts.append(flagged)
        if name != "subscribers":
            orphans = c.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti").select(
                F.lit(name).alias("table_name"), key, F.lit("orphan").alias("violation"),
                F.col("occurrences").cast("long"))
            parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
