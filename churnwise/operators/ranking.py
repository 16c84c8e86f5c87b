"""Seeded, partition-independent ranks within a class, without a global sort.

Every row gets a seeded hash of its whole content, so the order does not
depend on partitioning or on input order.  Ranking all rows of a class with
one window would put a class in one task; instead the hash range is cut into
``buckets`` equal slices.  Per-(class, slice) counts form a table of at most
``classes x buckets`` rows, whose running sums give each slice's offset;
that table is broadcast (its size is bounded by the bucket count, not by the
data) and a window within each slice adds the local position.  Rows with the
same hash are identical, so the order among them does not change the
result as a multiset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.numeric import int_div
from churnwise.session import checkpointed

SEED = 42
BUCKET_BITS = 16


def content_hash(seed: int, *cols: Column) -> Column:
    """A 64-bit seeded hash of the given columns."""
    return F.xxhash64(F.lit(seed), *cols)


def class_ranks(df: DataFrame, label: str, hash_col: str = "_h",
                bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Adds ``_rank``: the 0-based position of the row within its class by hash."""
    shift = 64 - bucket_bits
    bucketed = df.withColumn("_bucket", F.shiftrightunsigned(F.col(hash_col), shift).cast("int"))
    hist = bucketed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = hist.select(label, "_bucket",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(label, "_bucket").orderBy(
        F.col(hash_col).bitwiseXOR(F.lit(-(1 << 63))))
    return (bucketed.join(F.broadcast(offsets), [label, "_bucket"])
            .withColumn("_rank", F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_bucket", "_offset"))


def split_quotas(counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Training rows per class for a stratified split.

    ``n_test = ceil(test_fraction * n)``; each class gets
    ``floor(n_train * c_k / n)`` and rows left over go to the classes with
    the largest fractional parts (ties to the larger class label).
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    num, den = _fraction(test_fraction)
    n_test = -((-n * num) // den)
    n_train = n - n_test
    base = {k: (n_train * c) // n for k, c in counts.items()}
    left = n_train - sum(base.values())
    order = sorted(counts, key=lambda k: ((n_train * counts[k]) % n, k), reverse=True)
    for k in order[:left]:
        base[k] += 1
    return base


def _fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction
    f = Fraction(x).limit_denominator(10_000)
    return f.numerator, f.denominator


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class (one small aggregate; at most one row per class)."""
    return {r[label]: int(r["n"]) for r in
            df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10_000,
                index_col: str | None = None) -> DataFrame:
    """Each row ``count_col`` times (rows with a count of 0 vanish).

    Counts up to ``chunk`` expand in place.  Larger counts (a hot group of
    identical rows) are first cut into chunks that are spread over the
    cluster, so no single task generates the whole group; every array built
    is at most ``chunk`` long.  The number of parts is stated, since adaptive
    execution would merge these few rows before they are multiplied.  With ``index_col`` each copy also gets its
    0-based copy number, which does not depend on partitioning.
    """
    n = F.col(count_col).cast("long")
    small = (df.where((n > 0) & (n <= chunk))
             .withColumn("_c", F.lit(0).cast("long"))
             .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), n))))
    big = (df.where(n > chunk)
           .withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))))
           .repartition(df.sparkSession.sparkContext.defaultParallelism, "_c")
           .withColumn("_i", F.explode(F.sequence(
               F.lit(1).cast("long"), F.least(F.lit(chunk).cast("long"), n - F.col("_c") * chunk)))))
    out = small.unionByName(big)
    if index_col:
        out = out.withColumn(index_col, F.col("_c") * chunk + F.col("_i") - 1)
    return out.drop("_c", "_i", count_col)


def compressed_ranks(df: DataFrame, label: str, hash_col: str,
                      bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Distinct rows with ``_copies`` and ``_start``: the 0-based position of
    their first copy within the class, in seeded hash order.

    Identical rows are counted map-side first, so a group of copies is one row
    from then on; slices of the hash range give each bucket's offset as in
    :func:`class_ranks`, and a window within each slice sums copies.
    """
    cols = df.columns
    # materialised once: the histogram and the ranking both read it
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).transform(checkpointed)
    shift = 64 - bucket_bits
    bucketed = groups.withColumn("_bucket",
                                 F.shiftrightunsigned(F.col(hash_col), shift).cast("int"))
    hist = bucketed.groupBy(label, "_bucket").agg(F.sum("_copies").alias("_n"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = hist.select(label, "_bucket",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    order = F.col(hash_col).bitwiseXOR(F.lit(-(1 << 63)))
    within = (Window.partitionBy(label, "_bucket").orderBy(order, *[c for c in cols if c != hash_col
                                                                     and c != label])
              .rowsBetween(Window.unboundedPreceding, -1))
    return (bucketed.join(F.broadcast(offsets), [label, "_bucket"])
            .withColumn("_start", F.col("_offset")
                        + F.coalesce(F.sum("_copies").over(within), F.lit(0)))
            .drop("_bucket", "_offset"))


def stratified_split(df: DataFrame, label: str, hash_col: str = "_h",
                     test_fraction: float = 0.2) -> DataFrame:
    """Adds ``split`` ('train' or 'test') with exact per-class quotas.

    Rows are ordered by seeded content hash within their class; the first
    ``quota`` go to train.  Copies of one row share a hash, so a group of
    copies is split arithmetically (``quota - start`` of them train) and
    expanded back, never ranked one by one.
    """
    quotas = split_quotas(class_counts(df, label), test_fraction)
    quota = F.lit(0)
    for k, q in quotas.items():
        quota = F.when(F.col(label) == k, F.lit(q)).otherwise(quota)
    ranked = compressed_ranks(df, label, hash_col)
    train = F.least(F.greatest(quota - F.col("_start"), F.lit(0)), F.col("_copies"))
    parts = ranked.withColumn("_parts", F.array(
        F.struct(F.lit("train").alias("split"), train.alias("_n")),
        F.struct(F.lit("test").alias("split"), (F.col("_copies") - train).alias("_n"))))
    exploded = parts.select(*df.columns, F.explode("_parts").alias("_p")) \
        .select(*df.columns, "_p.split", "_p._n")
    return repeat_rows(exploded, "_n")


def stratified_folds(df: DataFrame, label: str, folds: int = 3, hash_col: str = "_h") -> DataFrame:
    """Adds ``fold``: position in the class-by-class concatenation, modulo ``folds``.

    Within a class, fold sizes differ by at most one, and so do the totals.
    A group of copies occupying positions ``[a, a + n)`` contributes to fold
    ``f`` the number of those positions congruent to ``f``.
    """
    counts = class_counts(df, label)
    start, offset = {}, 0
    for k in sorted(counts):
        start[k] = offset
        offset += counts[k]
    base = F.lit(0).cast("long")
    for k, s in start.items():
        base = F.when(F.col(label) == k, F.lit(s).cast("long")).otherwise(base)
    ranked = compressed_ranks(df, label, hash_col)
    a = base + F.col("_start")
    b = a + F.col("_copies")

    def below(x, f):
        # positions p in [0, x) with p % folds == f
        return int_div(x - f + (folds - 1), F.lit(folds).cast("long"))

    parts = ranked.withColumn("_parts", F.array(*[
        F.struct(F.lit(f).alias("fold"), (below(b, f) - below(a, f)).alias("_n"))
        for f in range(folds)]))
    exploded = parts.select(*df.columns, F.explode("_parts").alias("_p")) \
        .select(*df.columns, F.col("_p.fold").cast("int").alias("fold"), "_p._n")
    return repeat_rows(exploded, "_n")
