"""Group vectors around centroids, measuring again only where a bound leaves doubt.

Each vector keeps how far it is from its own centroid at most and from all others
at least.  When centroids move, the others may have come nearer.  How much at most
follows from plane geometry: the vectors of a cluster lie in a sphere, and seen
from the middle of a centroid's path the sphere spans an angle.  Only movement
within that angle counts, so lower bounds loosen by less than the full drift.
Vectors whose bounds still overlap are measured against all centroids, exactly.

Components are integers, and so are distances, sums and means: no result depends
on the order in which tasks finish.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.text import table
from churnwise.session import job_dir, spread

WIDTH, CLUSTERS, ROUNDS = 64, 8, 10
#: Components are multiples of one over this, and smaller than ``MOST`` in size, so that 64-bit sums stay exact.
SCALE, MOST = 1024, 1 << 24
#: Vectors of a stored block, whose spheres are bounded together.
BLOCK = 4096
#: What rounding may add to a bound.
SLACK = 1e-6

_STATE = "ids binary, vectors binary, owner binary, upper binary, lower binary, sums array<long>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of vectors to each centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    For a vector x and a centroid that moves from p to q with the middle m,
    |x - p| - |x - q| = (|x - p|^2 - |x - q|^2) / (|x - p| + |x - q|).  The upper
    part is 2 |q - p| |x - m| cos(a), where a is the angle at m between x and the
    direction of the move; the lower is at least 2 |x - m|.  So the difference is
    at most |q - p| cos(a), with the smallest angle that the sphere allows.
    """
    move = new - old
    drift = np.sqrt((move ** 2).sum(axis=1))
    towards = old[:, None] - (old + new)[None] / 2
    away = np.sqrt((towards ** 2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((towards * move).sum(axis=2) / (away * drift), -1, 1))
        span = np.arcsin(np.clip(radius[:, None] / away, 0, 1))
        nearer = drift * np.clip(np.cos(np.maximum(angle - span, 0)), 0, 1)
    # A sphere around the middle itself allows every angle.
    nearer = np.where((away > radius[:, None]) & (drift > 0), nearer, drift)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1)


def reassign(vectors: np.ndarray, owner: np.ndarray, upper: np.ndarray, lower: np.ndarray, old: np.ndarray,
             new: np.ndarray) -> int:
    """Update owners and bounds in place after a move of the centroids; returns how many vectors were measured."""
    radius = np.zeros(len(old))
    np.maximum.at(radius, owner, upper)
    upper += np.sqrt(((new - old) ** 2).sum(axis=1))[owner] + SLACK
    lower -= loosening(old.astype(float), new.astype(float), radius)[owner] + SLACK
    doubtful = np.flatnonzero(upper >= lower)
    # Its own distance alone settles many of them.
    upper[doubtful] = np.sqrt(((vectors[doubtful] - new[owner[doubtful]]) ** 2).sum(axis=1)) + SLACK
    doubtful = doubtful[upper[doubtful] >= lower[doubtful]]
    measure(vectors, owner, upper, lower, new, doubtful)
    return len(doubtful)


def measure(vectors: np.ndarray, owner: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: np.ndarray, at: np.ndarray) -> None:
    """Exact owners and bounds of some vectors; of equally near centroids the first one owns."""
    squares = squared_distances(vectors[at], centroids)
    owner[at] = squares.argmin(axis=1)
    upper[at] = np.sqrt(squares.min(axis=1)) + SLACK
    squares[np.arange(len(at)), owner[at]] = np.iinfo(np.int64).max
    lower[at] = np.sqrt(squares.min(axis=1)) - SLACK


def _block(ids: np.ndarray, vectors: np.ndarray, owner: np.ndarray, upper: np.ndarray, lower: np.ndarray, clusters: int) -> pa.RecordBatch:
    """One stored row: vectors with their state, and per cluster the sums of components and the number of vectors."""
    sums = np.zeros((clusters, vectors.shape[1] + 1), np.int64)
    for c in range(clusters):
        sums[c, :-1], sums[c, -1] = vectors[owner == c].sum(axis=0), (owner == c).sum()
    blobs = ids, vectors.astype(np.int32), owner.astype(np.int32), upper, lower
    return pa.RecordBatch.from_arrays([*(pa.array([b.tobytes()], pa.binary()) for b in blobs), pa.array([sums.ravel()], pa.list_(pa.int64()))],
                                      ["ids", "vectors", "owner", "upper", "lower", "sums"])


def _placed(width: int, centroids: np.ndarray):
    """Blocks of vectors, each measured against the first centroids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                ids, vectors = part.column(0).to_numpy(), part.column(1).flatten().to_numpy().reshape(-1, width)
                owner, (upper, lower) = np.zeros(len(ids), np.int64), np.zeros((2, len(ids)))
                measure(vectors, owner, upper, lower, centroids, np.arange(len(ids)))
                yield _block(ids, vectors, owner, upper, lower, len(centroids))
    return run


def _opened(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for ids, vectors, owner, upper, lower in zip(*(c.to_pylist() for c in batch.columns)):
            yield (np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int32).astype(np.int64).reshape(-1, width),
                   np.frombuffer(owner, np.int32).astype(np.int64), np.frombuffer(upper).copy(), np.frombuffer(lower).copy())


def _moved(width: int, old: np.ndarray, new: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, owner, upper, lower in _opened(batches, width):
            reassign(vectors, owner, upper, lower, old, new)
            yield _block(ids, vectors, owner, upper, lower, len(new))
    return run


def _measured(width: int, centroids: np.ndarray):
    """Every vector's cluster and squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, owner, _, _ in _opened(batches, width):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(owner, pa.int32()), pa.array(((vectors - centroids[owner]) ** 2).sum(axis=1))],
                                             ["id", "cluster", "distance"])
    return run


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", width: int = WIDTH) -> DataFrame:
    """``id`` and ``vector``: the components in whole steps, of the rows that can be placed.

    Left out are rows without an id and vectors that are null, have another
    width, or a component that is null, not finite or ``MOST`` steps or more.
    """
    steps = F.transform(F.col(f"`{vector_column}`"), lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(F.col(f"`{vector_column}`"), lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < MOST, F.lit(False)))
    return (vectors.where((F.size(f"`{vector_column}`") == width) & usable & F.col(f"`{id_column}`").isNotNull())
            .select(F.col(f"`{id_column}`").cast("long").alias("id"), steps.cast("array<long>").alias("vector")))


def first_centroids(whole: DataFrame, clusters: int = CLUSTERS, seed: int = 3) -> np.ndarray:
    """The vectors whose ids have the smallest seeded hashes; fewer if there are fewer vectors."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = whole.select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in chosen], np.int64)


def cluster_vectors(whole: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``cluster`` and squared ``distance`` after so many rounds, and the final centroids.

    ``whole`` has ``id`` and ``vector`` (:func:`whole_vectors`).  A round gives
    every vector to the nearest centroid, the first of equally near ones, and
    moves centroids to the means of their vectors, rounded down; one without
    vectors stays.  Repeated rows count each.  At least one centroid is needed.

    Vectors and their bounds are rewritten each round in the shared folder,
    where a round needs the one before it alone; older ones are removed.
    """
    spark, width = whole.sparkSession, centroids.shape[1]
    folder = job_dir(spark, "vector_rounds")

    def stored(blocks: DataFrame, number: int) -> tuple[DataFrame, np.ndarray]:
        """The written blocks, and the means of the clusters in them."""
        blocks.write.parquet(f"{folder}/{number}")
        if number:
            old = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        blocks = spark.read.schema(_STATE).parquet(f"{folder}/{number}")
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for row in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).collect():
            sums.ravel()[row["pos"]] = row["sum"]
        count = sums[:, -1:]
        return blocks, np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)

    blocks = spread(whole).mapInArrow(_placed(width, centroids), _STATE)
    for number in range(rounds):
        written, means = stored(blocks, number)
        blocks = written.drop("sums").mapInArrow(_moved(width, centroids, means), _STATE)
        centroids = means
    return blocks.drop("sums").mapInArrow(_measured(width, centroids), "id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every stored embedding, with how tight its cluster and the whole are."""
    whole = whole_vectors(table(spark, data_dir, "embeddings"))
    start = first_centroids(whole)
    if not len(start):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    placed, centroids = cluster_vectors(whole, start)
    path = job_dir(spark, "vector_clusters")
    placed.write.parquet(path)
    placed = spark.read.parquet(path)
    sums = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, sums.get(c, 0), sum(sums.values()), d) for c, d in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                                                             "centroid_sha256")
