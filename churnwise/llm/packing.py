"""Pack token ids into rows of equal length for training.

Texts are cut into segments of at most one row, and each segment goes to the
row with the least room that still holds it, longest segments first.  Room is
looked up in a segment tree over capacities.  Every row records where its
segments begin, since positions and attention start anew there.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.text import in_slices, send_to_tasks, table
from churnwise.llm.tokens import encode, read_ranks, tokenizer

ROW_TOKENS = 2048
VOCABULARY = "byte_bpe_50k"
#: The id after the vocabulary's last: ends each document and fills rows up.
END = 50_256
#: Tokens that a task gathers before it packs them.
GATHERED = 4_000_000


class Capacities:
    """How many open rows have each amount of room, as a segment tree."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = array("q", bytes(16 * self.leaves))
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Take out a row with the least room of at least ``need``."""
        node = need + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: list[int], row_tokens: int) -> list[list[int]]:
    """Rows of segment numbers; every length is from 1 to ``row_tokens``."""
    rows: list[list[int]] = []
    room = Capacities(row_tokens)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = room.take(lengths[i])
        if found is None:
            rows.append([])
            found = row_tokens, len(rows) - 1
        rows[found[1]].append(i)
        if found[0] > lengths[i]:
            room.put(found[0] - lengths[i], found[1])
    return rows


def _packed(segments: list[tuple[object, int, np.ndarray]], row_tokens: int, kind: pa.DataType) -> pa.RecordBatch:
    ids, starts, docs, offsets, filled = [], [], [], [], []
    for row in best_fit([len(s[2]) for s in segments], row_tokens):
        line, ends = np.full(row_tokens, END, "<u4"), np.cumsum([0] + [len(segments[i][2]) for i in row])
        for i, a, b in zip(row, ends, ends[1:]):
            line[a:b] = segments[i][2]
        ids.append(line.tobytes())
        starts.append(ends.astype(np.int32))
        docs.append([segments[i][0] for i in row])
        offsets.append([segments[i][1] for i in row])
        filled.append(int(ends[-1]))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.binary()), pa.array(starts, pa.list_(pa.int32())), pa.array([s[:-1] for s in starts], pa.list_(pa.int32())),
         pa.array(docs, pa.list_(kind)), pa.array(offsets, pa.list_(pa.int64())), pa.array(filled, pa.int32())],
        ["ids", "cumulative_lengths", "position_resets", "doc_ids", "doc_offsets", "filled"])


def pack_documents(docs: DataFrame, row_tokens: int = ROW_TOKENS, vocabulary: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """Rows of ``row_tokens`` little-endian 32-bit ids, each row of the matrix one record.

    ``cumulative_lengths`` bounds the row's segments; positions count from 0 at
    each of ``position_resets``.  ``doc_ids`` and ``doc_offsets`` say which part
    of which document a segment is, so that texts can be put together again.
    Every document ends with one more token; a null or empty text is that token
    alone.  Tasks pack what they read, in portions, so no text is shuffled.
    """
    read_ids = send_to_tasks(docs.sparkSession, read_ranks(docs.sparkSession, vocabulary, folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, segments, gathered = tokenizer(read_ids()), [], 0
        for batch in in_slices(batches, 1):
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encode(coder, text), np.uint32(END))
                segments += [(doc, at, ids[at:at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                gathered += len(ids)
                if gathered >= GATHERED:
                    yield _packed(segments, row_tokens, batch.column(0).type)
                    segments, gathered = [], 0
        if segments:
            yield _packed(segments, row_tokens, batch.column(0).type)

    return docs.select("doc_id", "text").mapInArrow(run, (
        "ids binary, cumulative_lengths array<int>, position_resets array<int>, "
        f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, doc_offsets array<long>, filled int"))


def id_matrix(rows: list) -> np.ndarray:
    """Collected or streamed records as one matrix of ids."""
    return np.stack([np.frombuffer(r["ids"], "<u4") for r in rows])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents as packed rows of token ids."""
    return pack_documents(table(spark, data_dir, "documents"))
