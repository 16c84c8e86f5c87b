"""Remove passages that an earlier document already has, however they are cut.

A window is a run of consecutive words.  Comparing all windows of a corpus would
move several bytes for each of its words, so lengths double level by level.  At
a level every window is represented by one of its parts: the part of that length
with the least hash.  Equal windows choose equal parts, so only windows whose
part occurs in another document go on, with parts of twice the length.  At the
last level the part is the window itself, and the smallest id with it keeps it.

Hashes meet in buckets, sized by the text there is, and what is found returns to
documents in as many places.  What repeats within a slice of texts is settled
there, and the slice sends each hash once.  So a passage that a third of all
documents share is as many entries as there are slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from churnwise.llm.text import in_slices, table

#: Words of a window, and the least that the parts of the first level have.
WINDOW, LEAST_PART = 13, 6
#: Bytes of text whose hashes are settled together before they are sent, and for which there is one bucket.
SLICE, BUCKET = 8 << 20, 32 << 20

#: Odd factors for two independent hashes.
_FACTORS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_ENTRIES = "bucket int, settled boolean, doc_ids array<long>, hashes array<long>, checks array<long>"
_FOUND = "place int, doc_ids array<long>, hashes array<long>"


def part_lengths(words: int) -> list[int]:
    """The length of the parts at each level; the last is the whole window."""
    lengths = [words]
    while (half := (lengths[0] + 1) // 2) >= LEAST_PART:
        lengths.insert(0, half)
    return lengths


def part_hashes(hashed: np.ndarray, length: int, turn: int = 0) -> np.ndarray:
    """One hash for each run of ``length`` words; another ``turn`` gives independent ones."""
    out = np.zeros(len(hashed) - length + 1, np.uint64)
    factor = 1
    for i in range(length):
        factor = factor * _FACTORS[turn] % 2**64
        out += hashed[i:len(hashed) - length + 1 + i] * np.uint64(factor)
    return out ^ (out >> np.uint64(29))


def chosen_parts(hashed: np.ndarray, length: int, words: int) -> np.ndarray:
    """For each window of ``words`` the least hash among its parts."""
    parts = part_hashes(hashed, length)
    chosen = parts[:len(hashed) - words + 1].copy()
    for i in range(1, words - length + 1):
        np.minimum(chosen, parts[i:len(chosen) + i], out=chosen)
    return chosen


def hashed_words(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def settle(docs: np.ndarray, hashes: np.ndarray, checks: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which entries are repeats, in what order entries lie by hash, and which come first of their hash.

    Before the last level all documents that share a hash repeat; at the last one
    the smallest id does not.
    """
    order = np.lexsort((docs, checks, hashes))
    docs, hashes, checks = docs[order], hashes[order], checks[order]
    first = np.ones(len(docs), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
    starts = np.flatnonzero(first)
    group = np.cumsum(first) - 1
    if last or not len(docs):
        return docs > docs[starts][group], order, first
    ends = np.append(starts[1:], len(docs)) - 1
    return (docs[ends] > docs[starts])[group], order, first


def dealt(keys: np.ndarray, shares: int, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns cut by the range of 64-bit keys that each row falls in."""
    share = (keys >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
    order = np.argsort(share, kind="stable")
    share, columns = share[order], [c[order] for c in columns]
    edges = np.flatnonzero(np.diff(share, prepend=np.uint64(shares), append=np.uint64(shares)))
    for a, b in zip(edges, edges[1:]):
        yield int(share[a]), [c[a:b] for c in columns]


def _lists(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array([c.view(np.int64)], pa.list_(pa.int64())) for c in columns]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
    """Single rows, those with the same first column together; they follow one another."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
    return (group for _, group in groupby(rows, key=lambda row: row.column(0)[0].as_py()))


def _asked(words: int, length: int, before: int | None, buckets: int):
    """Entries of every document: the parts that its remaining windows choose."""
    last = length == words

    def entries(bucket: int, settled: bool, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([settled]), *_lists(*columns)],
                                          ["bucket", "settled", "doc_ids", "hashes", "checks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1, SLICE):
            docs, hashes, checks = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for doc, text, repeats in zip(*(c.to_pylist() for c in batch.columns)):
                hashed = hashed_words((text or b"").split() if not before or repeats else [])
                if doc is None or len(hashed) < words:
                    continue
                chosen, check = chosen_parts(hashed, length, words), part_hashes(hashed, words, 1) if last else None
                if before:
                    alive = np.isin(chosen_parts(hashed, before, words), np.frombuffer(repeats, np.uint64))
                    chosen, check = chosen[alive], check[alive] if last else None
                chosen, at = np.unique(chosen, return_index=True)
                docs.append(np.full(len(chosen), doc))
                hashes.append(chosen)
                checks.append(check[at] if last else np.zeros(len(chosen), np.uint64))
            columns = [np.concatenate(c) for c in (docs, hashes, checks)]
            repeated, order, first = settle(*columns, last)
            docs, hashes, checks = (c[order] for c in columns)
            if repeated.any():
                yield entries(int(hashes[repeated][0] % np.uint64(buckets)), True, docs[repeated], hashes[repeated], np.empty(0, np.int64))
            for bucket, found in dealt(hashes[first], buckets, docs[first], hashes[first], checks[first]):
                yield entries(bucket, False, *found)
    return run


def _answered(last: bool, places: int):
    """The repeated hashes in a bucket with their documents, cut by the places of these."""
    def returned(docs: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(docs, kind="stable")
        docs, hashes = docs[order], hashes[order]
        for place, found in dealt(docs.view(np.uint64) * np.uint64(_FACTORS[0]), places, docs, hashes):
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), *_lists(*found)], ["place", "doc_ids", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _grouped(batches):
            open_entries = []
            for row in bucket:
                columns = [row.column(i).flatten().to_numpy() for i in (2, 3, 4)]
                if row.column(1)[0].as_py():
                    yield from returned(*columns[:2])
                else:
                    open_entries.append(columns)
            if open_entries:
                docs, hashes, checks = (np.concatenate(c) for c in zip(*open_entries))
                repeated, order, _ = settle(docs, hashes.view(np.uint64), checks, last)
                yield from returned(docs[order][repeated], hashes[order][repeated])
    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a place, with all of its repeated hashes."""
    for place in _grouped(batches):
        docs, hashes = (np.concatenate(c) for c in zip(*((row.column(1).flatten().to_numpy(), row.column(2).flatten().to_numpy()) for row in place)))
        order = np.argsort(docs, kind="stable")
        docs, hashes = docs[order], hashes[order]
        starts = np.flatnonzero(np.diff(docs, prepend=docs[0] - 1))
        offsets = pa.py_buffer((np.append(starts, len(docs)) * 8).astype(np.int64))
        blobs = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(hashes)])
        yield pa.RecordBatch.from_arrays([pa.array(docs[starts]), blobs.cast(pa.binary())], ["doc_id", "repeats"])


def repeated_windows(texts: DataFrame, words: int = WINDOW) -> DataFrame:
    """Per document the hashes of its windows that also occur in one with a smaller id.

    ``texts`` has ``doc_id`` (long) and ``text``.  Returns ``doc_id`` and
    ``repeats``, 8 bytes for each hash; documents without any are absent.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET) + 1
    known, before = texts.withColumn("repeats", F.lit(None).cast("binary")), None
    for length in part_lengths(words):
        answers = (known.select("doc_id", F.col("text").cast("binary"), "repeats").mapInArrow(_asked(words, length, before, buckets), _ENTRIES)
                   .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_answered(length == words, buckets), _FOUND)
                   .repartition("place").sortWithinPartitions("place").mapInArrow(_gathered, "doc_id long, repeats binary"))
        # A left join, like the one that takes the words out, so that Spark moves the texts once for both.
        known, before = texts.join(answers, "doc_id", "left"), length
    return answers


def drop_repeated_passages(docs: DataFrame, words: int = WINDOW) -> DataFrame:
    """``docs`` with the words left that no earlier document has in a passage of ``words`` or more.

    A word goes if a window over it also starts in a document with a smaller
    ``doc_id``, an integer; windows are judged on the texts as given.  ``text``
    becomes the kept words, joined by single blanks, and two columns follow:
    ``n_words`` that the text had and ``n_removed``.  Both replace columns of
    these names.

    Null and empty texts have no words and become empty.  Texts shorter than a
    window stay whole, and so do rows without an id, which are compared with
    nothing.  Rows that share an id are texts of one document: they never remove
    words from each other.  Other columns pass through unchanged.  One text is
    held in memory at a time, however long.
    """
    names = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    others = [c for c in names if c not in ("doc_id", "text")]
    # Numbers for names, so that no column of the caller's can clash.
    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    joined = numbered.join(repeated_windows(numbered.select("doc_id", "text"), words), "doc_id", "left")
    rows = joined.select(F.col("text").cast("binary"), "repeats", "doc_id", *[f"c{i}" for i in range(len(others))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 0, SLICE):
            kept, sizes, removed = [], [], []
            for text, repeated in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = (text or b"").split()
                sizes.append(len(found))
                if repeated and len(found) >= words:
                    again = np.isin(chosen_parts(hashed_words(found), words, words), np.frombuffer(repeated, np.uint64))
                    change = np.zeros(len(found) + 1, np.int64)
                    change[:len(again)] += again
                    change[words:words + len(again)] -= again
                    found = [w for w, covers in zip(found, np.cumsum(change).tolist()) if not covers]
                kept.append(b" ".join(found))
                removed.append(sizes[-1] - len(found))
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              *batch.columns[2:]], schema.names)

    schema = StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         *rows.schema.fields[2:]])
    passed = {"text": "text", "doc_id": "doc_id"} | {c: f"c{i}" for i, c in enumerate(others)}
    out = rows.mapInArrow(run, schema)
    return out.select(*[F.col(passed[c]).cast(docs.schema[c].dataType).alias(c) for c in names], "n_words", "n_removed")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each stored document repeats of earlier ones, and a digest of the words it keeps."""
    kept = drop_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
