"""Shards of near-equal bytes through fixed virtual slots.

Every record hashes into one of a fixed number of slots.  Only the slots are
dealt to shards, by a small stored map, so rebalancing or adding shards edits
the map and moves the records of the slots it names, and nothing else.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.llm.text import free_names, table
from churnwise.session import job_dir, staged

SLOTS = 8192
#: Bytes that a stored record takes besides its text.
ROW_BYTES = 16
#: A shard keeps its slots while it holds at most this share more than the mean.
SLACK = 0.01
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long, first_row long"


def virtual_slot(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a record: by its id, or by its text where it has no id."""
    return F.pmod(F.xxhash64(doc_id, F.when(doc_id.isNull(), text)), F.lit(slots)).cast("int")


def deal_slots(slot_bytes: list[int], shards: int, current: list[int] | None = None,
               slack: float = SLACK) -> list[int]:
    """The shard of every slot.

    Slots stay where ``current`` has them, largest first, until their shard is
    full; the others go, largest first, to the shard that then holds least.
    """
    full = sum(slot_bytes) / shards * (1 + slack)
    load, dealt, loose = [0] * shards, [-1] * len(slot_bytes), []
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        shard = current[slot] if current else -1
        if 0 <= shard < shards and load[shard] + slot_bytes[slot] <= full:
            dealt[slot] = shard
            load[shard] += slot_bytes[slot]
        else:
            loose.append(slot)
    lightest = [(n, shard) for shard, n in enumerate(load)]
    heapq.heapify(lightest)
    for slot in loose:
        n, dealt[slot] = lightest[0]
        heapq.heapreplace(lightest, (n + slot_bytes[slot], dealt[slot]))
    return dealt


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of a stored map, the latest unless one is named."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version)


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The latest version of the map at ``path``, or None if nothing is stored there."""
    try:
        stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.agg(F.max("version")).first()[0]


def store_map(records: DataFrame, path: str, shards: int, slots: int = SLOTS,
              after: int | None = None) -> int:
    """Measure the slots of ``records``, deal them to shards, and append the map.

    ``records`` has ``virtual_slot`` and ``size``.  ``after`` is the version to
    edit; without one the slots are dealt anew.  Returns the new version, which
    follows the latest one stored.  One row for each slot comes to the driver,
    so the work there never grows.
    """
    spark = records.sparkSession
    measured = {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()}
    current = None
    if after is not None:
        current = [r["shard"] for r in read_map(spark, path, after).orderBy("virtual_slot").collect()]
    slot_bytes = [measured.get(s, (0, 0))[0] for s in range(slots)]
    version, first, rows = (latest_version(spark, path) or 0) + 1, [0] * shards, []
    for slot, shard in enumerate(deal_slots(slot_bytes, shards, current)):
        rows.append((version, slot, shard, slot_bytes[slot], first[shard]))
        first[shard] += measured.get(slot, (0, 0))[1]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return version


def shard_documents(docs: DataFrame, shards: int = 40, map_path: str | None = None) -> DataFrame:
    """``docs`` with the shard of each row; texts are not moved.

    A map that is already stored at ``map_path`` is edited, so that documents
    stay in their shards as far as equal sizes allow.
    Null and empty texts count as the record's own bytes.  Repeated rows share
    a slot, and so a shard.  An existing column ``shard`` is replaced.
    """
    path = map_path or job_dir(docs.sparkSession, "shard_map")
    slot = virtual_slot(F.col("doc_id"), F.col("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    version = store_map(docs.select(slot.alias("virtual_slot"), size.alias("size")), path, shards,
                        after=latest_version(docs.sparkSession, path))
    slot_name, shard_name = free_names(docs, "slot", "dealt")
    placed = read_map(docs.sparkSession, path, version).select(
        F.col("virtual_slot").alias(slot_name), F.col("shard").alias(shard_name))
    return (docs.drop("shard").withColumn(slot_name, slot).join(placed, slot_name).drop(slot_name)
            .withColumnRenamed(shard_name, "shard"))


def shard_catalog(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Where every document lies: its shard and its place there, counted from 0.

    Places are counted within each virtual slot and shifted by the rows of the
    shard's earlier slots, so no task ever orders a whole shard.
    """
    text = F.coalesce("text", F.lit(""))
    records = staged(table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), F.col("text")).alias("virtual_slot")), "shard_records")
    path = job_dir(spark, "shard_map")
    placed = read_map(spark, path, store_map(records, path, shards))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(placed.select("version", "virtual_slot", "shard", "first_row"), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("first_row") + F.col("place")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
                    F.col("version").alias("map_version")))
