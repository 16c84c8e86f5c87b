"""What the corpus operators share: the word rule, and readers of the text tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, with underscores added where ``docs`` already has such a column."""
    taken, free = {c.lower() for c in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def count_words(text: Column) -> Column:
    """The number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case.

    On ``bytes`` both methods know ASCII only, so other letters and other
    blanks stay as they are.
    """
    return (text or b"").lower().split()


def in_slices(batches: Iterator[pa.RecordBatch], column: int,
              most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice holds about ``most_bytes`` of text.

    Batches are made by row count, so without this a run of very long texts
    would be held in memory at once.  A single longer text is a slice of its own.
    """
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
            if i > start and size + (n or 0) > most_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if batch.num_rows > start:
            yield batch.slice(start)


def send_to_tasks(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast a bounded value; the returned function reads it within a task.

    Its classes travel with it, so executors need not have this package.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
