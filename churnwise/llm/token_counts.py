"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes is counted once and stored as its additive share of the
totals: inserted texts add, deleted ones subtract, and a revision does both.
The totals are the sum over committed batches, so keeping them up never reads
an old text again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.text import in_slices, send_to_tasks, table
from churnwise.llm.tokens import encode, read_ranks, tokenizer
from churnwise.session import job_dir

TOKENIZERS = ("byte_bpe_50k", "byte_bpe_multi_50k")
KEYS = ("source", "lang", "tokenizer")
_SHARES = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "batch string, attempt string"


def count_changes(changes: DataFrame, tokenizers: Sequence[str] = TOKENIZERS, folder: str | None = None) -> DataFrame:
    """Signed documents and tokens of a batch, by source, language and tokenizer.

    ``changes`` has ``text``, ``source``, ``lang`` and ``sign``: 1 for a text that
    came, -1 for one that went, both for a revised one.  A null text has no
    tokens; a null source or language is a group of its own; a row without a
    sign changes nothing.
    """
    spark = changes.sparkSession
    read_files = send_to_tasks(spark, {name: read_ranks(spark, name, folder) for name in tokenizers})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = {name: tokenizer(ranks) for name, ranks in read_files().items()}
        for batch in in_slices(batches, 0):
            texts = batch.column(0).to_pylist()
            for name, coder in coders.items():
                counts = pa.array([len(encode(coder, t)) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([name] * len(texts)), counts],
                                                 ["source", "lang", "sign", "tokenizer", "tokens"])

    counted = changes.where("sign is not null").select("text", "source", "lang", F.col("sign").cast("long")).mapInArrow(
        run, "source string, lang string, sign long, tokenizer string, tokens long")
    return counted.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


def commit_batch(changes: DataFrame, batch: str, path: str, **counting) -> None:
    """Add a batch of changes to the totals under ``path``, at most once.

    The share is written first and counts only once its attempt is committed.
    A batch that is sent again, after a failure or by mistake, changes nothing;
    should two attempts run at once, the totals use one of them.
    """
    spark = changes.sparkSession
    spark.range(0).selectExpr("'' batch", "'' attempt").write.mode("append").parquet(f"{path}/commits")
    if spark.read.schema(_COMMITS).parquet(f"{path}/commits").where(F.col("batch") == batch).limit(1).count():
        return
    attempt = uuid.uuid4().hex
    (count_changes(changes, **counting).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *KEYS, "documents", "tokens")
     .write.mode("append").parquet(f"{path}/shares"))
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals of all committed batches; groups that have become empty are left out."""
    commits = spark.read.schema(_COMMITS).parquet(f"{path}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (spark.read.schema(_SHARES).parquet(f"{path}/shares").join(commits, ["batch", "attempt"])
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the stored documents, loaded as one batch."""
    path = job_dir(spark, "token_totals")
    commit_batch(table(spark, data_dir, "documents").withColumn("sign", F.lit(1)), "documents", path)
    return token_totals(spark, path)
