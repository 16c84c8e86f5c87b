"""The raw subscriber extract: reading it, repairing it and splitting it.

The extract arrives with the raw file's mixed-case column names and with
``TotalCharges`` as text.  It is read with a declared schema (no inference),
``TotalCharges`` is repaired into a double, and the row is split into the four
stored tables with snake_case names.  Text values are never trimmed or
re-cased here; validation and reports decide what a spelling means.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.numeric import parse_decimal
from churnwise.sources.schemas import EXTRACT, EXTRACT_RENAMES


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw extract with its declared schema; fail clearly if absent.

    ``fmt`` is ``parquet`` or ``csv`` (headered; the header must name the
    declared columns).
    """
    reader = spark.read.schema(EXTRACT)
    try:
        if fmt == "csv":
            df = reader.option("header", True).option("enforceSchema", False).csv(path)
        else:
            df = reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"subscriber extract not found: {path}") from exc
        raise
    return df


def repair_extract(extract: DataFrame) -> DataFrame:
    """Keep every row and column; ``TotalCharges`` becomes a double."""
    return extract.withColumn("TotalCharges", parse_decimal(F.col("TotalCharges")))


def coerce_total_charges(extract: DataFrame) -> DataFrame:
    """The raw total-charges text beside its numeric value."""
    return extract.select(
        "customerID", "TotalCharges",
        parse_decimal(F.col("TotalCharges")).alias("total_charges"),
    )


def normalize(repaired: DataFrame, table: str) -> DataFrame:
    """Project the repaired extract into one stored table, renaming columns."""
    return repaired.select(*[F.col(src).alias(dst) for src, dst in EXTRACT_RENAMES[table]])
