"""Loading jobs: read and repair the raw extract, split it, validate keys,
and join the stored tables into the wide view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import wide as wide_ops
from churnwise.operators.changes import table_changes
from churnwise.operators.features import fill_missing as fill_missing_op
from churnwise.session import job_dir
from churnwise.sources import extract as ex
from churnwise.sources import store
from churnwise.sources import tables as tb
from churnwise.sources.cleaning import clean_categories
from churnwise.sources.schemas import EXTRACT_RENAMES, WIDE_COLUMNS


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.read_extract(spark, tb.table_path(data_dir, "subscriber_extract"))


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract, every row kept, with ``TotalCharges`` as a double."""
    return ex.repair_extract(_extract(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ``TotalCharges`` text beside its value; blanks and junk are NULL."""
    return ex.coerce_total_charges(_extract(spark, data_dir))


def normalize_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.normalize(ingest_csv(spark, data_dir), "subscribers")


def normalize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.normalize(ingest_csv(spark, data_dir), "accounts")


def normalize_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.normalize(ingest_csv(spark, data_dir), "services")


def normalize_churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.normalize(ingest_csv(spark, data_dir), "churn_status")


def load_subscriber_tables(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the raw extract: its sound rows into the four stored tables, the others into ``refused_rows``.

    ``target_dir`` defaults to a fresh folder under the shared checkpoint folder.
    """
    return store.load_tables(spark, ingest_csv(spark, data_dir), target_dir or job_dir(spark, "subscriber_tables"))


def load_extract_file(spark: SparkSession, extract_path: str, target_dir: str,
                      fmt: str = "parquet") -> DataFrame:
    """The whole load job from a file: read, repair, validate, write."""
    repaired = ex.repair_extract(ex.read_extract(spark, extract_path, fmt))
    return store.load_tables(spark, repaired, target_dir)


def merge_extract(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the raw extract into the stored tables: new customers are added, known ones updated, all others kept.

    The merged tables become a new version in ``target_dir``, beside the rows
    that were refused.  Returns the wide view over them.
    """
    out = target_dir or job_dir(spark, "merged_tables")
    stored = {name: tb.read_table(spark, data_dir, name) for name in store.STORED_TABLES}
    store.merge_tables(spark, ingest_csv(spark, data_dir), stored, out)
    return customer_wide(spark, store.current_tables(spark, out))


def clean_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The extract with its categories in their declared spellings, and the columns that held unknown values.

    Writes ``cleaned`` and, for whoever has to look into them,
    ``unknown_values``: the rows with such values as they were delivered.
    """
    out = out_dir or job_dir(spark, "cleaned_extract")
    raw = _extract(spark, data_dir)
    cleaned = clean_categories(ex.repair_extract(raw))
    cleaned.write.parquet(f"{out}/cleaned")
    clean_categories(raw.withColumn("delivered", F.struct(*raw.columns))).where(F.size("unknown_columns") > 0) \
        .select("delivered.*", "unknown_columns").write.parquet(f"{out}/unknown_values")
    return spark.read.schema(cleaned.schema).parquet(f"{out}/cleaned")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, repeated and orphaned customer keys of the stored tables."""
    children = {t: tb.read_table(spark, data_dir, t).select("customer_id")
                for t in ["accounts", "services", "churn_status"]}
    return store.key_violations(tb.subscribers(spark, data_dir).select("customer_id"), children)


def customer_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column wide view; repeated keys multiply."""
    return wide_ops.from_tables(spark, data_dir, weighted=False)


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers a new extract adds, lacks or changes against the stored tables, and in what."""
    # Copies of a label row say nothing new, and would multiply in the join.
    stored = wide_ops.wide_view(tb.subscribers(spark, data_dir), tb.accounts(spark, data_dir),
                                tb.services(spark, data_dir), tb.churn_status(spark, data_dir).distinct())
    names = {new: old for renames in EXTRACT_RENAMES.values() for old, new in renames}
    new = ingest_csv(spark, data_dir).select(*[F.col(names[c]).alias(c) for c in WIDE_COLUMNS])
    return table_changes(stored, new, "customer_id", WIDE_COLUMNS[1:])


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with every missing total charge set to 0."""
    return fill_missing_op(tb.accounts(spark, data_dir))
