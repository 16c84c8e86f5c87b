"""From raw documents to sharded training data, stage by stage.

Each stage takes the documents that the one before it kept, and the folder of
the stored tables.  Between stages they are written and read again, so a stage
can be repeated alone and holds nothing of the earlier ones in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.llm.decontamination import drop_contaminated, question_and_answer
from churnwise.llm.mixing import mix_documents
from churnwise.llm.near_duplicates import drop_near_duplicates
from churnwise.llm.quality import keep_good_documents
from churnwise.llm.sharding import shard_documents
from churnwise.llm.text import table
from churnwise.session import job_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what a model of the labelled documents takes for junk or abuse."""
    return keep_good_documents(docs, table(spark, sf_dir, "labels")).drop("expected_grade", "grade_probability")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain items of the benchmark."""
    return drop_contaminated(docs, question_and_answer(table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target share, repeating documents where it is short."""
    return mix_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard in which each document belongs."""
    return shard_documents(docs)


STAGES = [
    ("keep good documents", keep_good),
    ("drop near-duplicates", drop_copies),
    ("drop benchmark items", drop_test_items),
    ("mix sources", mix_sources),
    ("deal to shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = job_dir(spark, f"corpus_stage_{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
