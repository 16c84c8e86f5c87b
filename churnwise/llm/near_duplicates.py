"""Near-duplicate texts: MinHash bands, exact confirmation, connected components.

1. Every text becomes its set of hashed word shingles, and 128 universal hash
   minima of it, in 32 bands of 4.  Texts with a similarity of 0.8 share a band
   but for about one pair in 20 million.  Texts with equal sets go on as one.
2. The texts of a bucket gather under its smallest id, the hub.  Each pair that
   shares a bucket shares a hub.
3. The full sets of each hub's texts are compared with one another.  Only a
   spanning forest of the confirmed links leaves the task, never the pairs.  A
   hub with many texts is cut into blocks, and each pair of blocks is a task of
   its own.
4. Alternating large-star and small-star steps join the forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.text import in_slices, lower_words, table
from churnwise.session import staged

BANDS, ROWS = 32, 4
#: Two sets are near-duplicates from this percentage of shared shingles.
LIKE = 80
#: Texts and shingles of a hub that one block holds.
BLOCK_TEXTS, BLOCK_SHINGLES = 500, 500_000
#: Tasks over which the copies of one text are spread.
SPREAD = 32
#: Ids that may be broadcast, at about 16 bytes each.
BROADCAST_IDS = 2_000_000

_draws = np.random.default_rng(5)
_FACTORS = _draws.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * 2 + 1
_OFFSETS = _draws.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_MIX = _draws.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The distinct hashed shingles of a text, sorted.

    A text with fewer words is one shingle; one without words has none.
    """
    found = lower_words(text)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if not found:
        return hashed
    width = min(words, len(found))
    shingles = hashed[:len(found) - width + 1] * _MIX[0]
    for i in range(1, width):
        shingles += hashed[i:len(found) - width + 1 + i] * _MIX[i]
    return np.unique(shingles)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of the set's minima."""
    short = (shingles * _MIX[60] >> np.uint64(32)).astype(np.uint32)
    minima = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 1024):
        hashed = _FACTORS * short[start:start + 1024]
        hashed += _OFFSETS
        np.minimum(minima, hashed.min(axis=1), out=minima)
    rows = minima.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    keys = (rows * _MIX[40:40 + ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _MIX[61]
    return ((keys ^ (keys >> np.uint64(31))) * _MIX[62]).view(np.int64)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            sizes, digests, keys = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                keys.append(band_keys(shingles) if len(shingles) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))],
                                             ["doc_id", "n_shingles", "digest", "buckets"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            sets = [shingle_set(text, words).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])
    return run


def confirmed_links(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets are near-duplicates of each other, as a square of truth values."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shingle = owner[uses[shingle] > 1], shingle[uses[shingle] > 1]
    if len(shingle):
        _, shingle = np.unique(shingle, return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
        a, b = np.searchsorted(shingle, [start, start + 4096])
        has = np.zeros((len(sets), int(shingle[b - 1]) - start + 1), np.float32)
        has[owner[a:b], shingle[a:b] - start] = 1
        shared += has @ has.T
    shared = shared.astype(np.int64)
    return 100 * shared >= LIKE * (sizes[:, None] + sizes - shared)


def spanning_roots(links: np.ndarray) -> np.ndarray:
    """For each row the first row that its links lead to."""
    roots = np.full(len(links), -1)
    for i in range(len(links)):
        if roots[i] < 0:
            reached = links[i].copy()
            reached[i] = True
            newly = reached
            while newly.any():
                newly = links[newly].any(axis=0) & ~reached
                reached |= newly
            roots[reached] = i
    return roots


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each cell; its rows follow one another in order of ids."""
    rows = (row for batch in in_slices(batches, 4) for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, cell in groupby(rows, key=lambda row: row[:3]):
        ids, sets = zip(*((row[3], np.frombuffer(row[4], np.uint64)) for row in cell))
        if len(ids) > 1:
            roots = spanning_roots(confirmed_links(list(sets)))
            ids = np.array(ids)
            joined = roots != np.arange(len(ids))
            if joined.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[roots[joined]])], ["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """``(u, v)`` with u > v, where v is the smallest id of u's component.

    Each round lets every node's larger neighbours, and then its smaller ones,
    point to the smallest of them.  A node with many links costs one row for
    each, in as many tasks as they lie in.
    """
    def mark(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()

    def towards_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        return pairs.join(least, "u")

    edges = staged(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct(), "links")
    before = None
    while (now := mark(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        large = towards_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = towards_least(large)
        edges = staged(small.select("u", F.col("least").alias("v"))
                       .union(small.where("v > least").select("v", "least")).distinct(), "links")
    return edges


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows with the given ids.

    While the ids are few enough they are broadcast, so that texts stay where
    they are; beyond that both sides are shuffled.
    """
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def group_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """Per document the size of its shingle set and the smallest id it is linked to.

    ``docs`` has ``doc_id`` and ``text``.  Texts that are null or have no words
    are linked with nothing.  Rows that share an id are one document: they are
    kept or dropped together.  Rows without an id are always kept.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = staged(texts.mapInArrow(_sketches(words), f"doc_id {id_type}, n_shingles long, digest binary, buckets array<long>"),
                      "sketches")
    known = sketches.where("doc_id is not null and digest is not null")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    # Only copies need their first id, and those of one text meet it in many tasks.
    repeated = classes.where("copies > 1").select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"))
    members = staged(sketches.drop("buckets").withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
                     .join(repeated, ["digest", "share"], "left").drop("digest", "share"), "text_classes")

    firsts = known.join(classes, (known["digest"] == classes["digest"]) & (known["doc_id"] == classes["first_id"]), "left_semi")
    placed = firsts.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    hubs = placed.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    gathered = staged(placed.join(hubs, "bucket").select("hub", "doc_id", "n_shingles").distinct(), "hubs")

    blocks = gathered.groupBy("hub").agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS,
                                                           F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (gathered.join(blocks, "hub").withColumn("block", block)
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("blocks = 1 or other != block")
             .select("doc_id", "hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    sets = join_ids(texts, gathered.select("doc_id").distinct(), "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        _sets(words), f"doc_id {id_type}, shingles binary")
    links = (sets.join(cells, "doc_id").select("hub", "low", "high", "doc_id", "shingles")
             .repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high", "doc_id")
             .mapInArrow(_forests, f"u {id_type}, v {id_type}"))
    least = connected_components(links).select(F.col("u").alias("first_id"), F.col("v").alias("least_id"))
    component = F.coalesce("least_id", "first_id", "doc_id")
    # Texts without words are in no link, whatever other texts have their id.
    members = members.withColumn("first_id", F.when(F.col("n_shingles") > 0, F.coalesce("first_id", "doc_id")))
    return (members.join(least, "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id."""
    dropped = staged(group_near_duplicates(docs, words).where("not kept").select("doc_id").distinct(), "dropped_ids")
    return join_ids(docs, dropped, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their pairs of neighbouring words."""
    return group_near_duplicates(table(spark, data_dir, "documents"), words=2)
