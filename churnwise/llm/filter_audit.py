"""How text filters overlap: what each removes, in every order they can run.

Word counts come from a sparse document-term matrix.  A dictionary gives every
distinct word of the corpus its number, and documents become rows of matrix
shards in compressed form: where each row starts, its words' numbers, and how
often each occurs.  The sum of a row is its length in words, and the number of
its entries is that of its distinct words.

A word's number is its 64-bit hash, which every task can compute alone.  Building
the dictionary finds words that share a hash, if any, and gives them others.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from churnwise.llm.text import in_slices, table
from churnwise.session import staged

FILTERS = "ABCDE"
#: A text needs so many words, this percentage of them distinct, and at most this percentage of capitals among its characters.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))
#: Text of one matrix shard, and distinct words that a task holds before it hands them on.
SHARD, HELD_WORDS = 4 << 20, 500_000
#: Words that may have a number other than their hash; among ten billion words about three share one.
MOST_CLASHES = 100_000


def dictionary(texts: DataFrame) -> DataFrame:
    """Every distinct word of a column of texts once, with its hash: ``word`` (binary) and ``term``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            terms = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(words, pa.binary())], ["term", "word"])
        words: set[bytes] = set()
        for batch in in_slices(batches, 0):
            for text in batch.column(0).to_pylist():
                words.update((text or b"").split())
            if len(words) > HELD_WORDS:
                yield found()
                words.clear()
        if words:
            yield found()
    return texts.select(F.col(f"`{texts.columns[0]}`").cast("binary")).mapInArrow(run, "term long, word binary").repartition("term").distinct()


def renumbered(words: DataFrame) -> dict[bytes, int]:
    """Numbers for the words that share a hash with another, but for the first of each."""
    shared = staged(words.groupBy("term").count().where("count > 1").select("term"), "shared_terms")
    if shared.isEmpty():
        return {}
    clashing = words.join(F.broadcast(shared), "term").orderBy("term", "word").limit(MOST_CLASHES + 1).collect()
    if len(clashing) > MOST_CLASHES:
        raise ValueError(f"more than {MOST_CLASHES} words share a hash")
    taken, numbers = {r["term"] % 2**64 for r in clashing}, {}
    for before, row in zip(clashing, clashing[1:]):
        if before["term"] == row["term"]:
            word = bytes(row["word"])
            number = xxhash.xxh3_64_intdigest(word, seed=1)
            while number in taken:
                number = (number + 1) % 2**64
            taken.add(number)
            numbers[word] = number
    return numbers


def matrix_shards(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """The document-term matrix of the column ``text``, in shards.

    A shard has ``starts`` (one more than it has rows), ``terms`` and ``uses``.
    Lists with a value for each row follow: ``characters``, ``capitals`` and
    whether there are ``symbols`` in the text, its ``digest``, and in ``rows``
    the other columns of ``docs``.  A null text counts as an empty one.
    """
    at = docs.columns.index("text")
    others = [i for i in range(len(docs.columns)) if i != at]

    def listed(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, at, SHARD):
            texts = [text or b"" for text in batch.column(at).to_pylist()]
            terms, uses = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in texts:
                words = text.split()
                hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                for i, word in enumerate(words if numbers else ()):
                    hashed[i] = numbers.get(word, hashed[i])
                term, count = np.unique(hashed, return_counts=True)
                terms.append(term)
                uses.append(count)
            starts = np.cumsum([len(t) for t in terms])
            columns = [pa.array(starts, pa.int32()), pa.array(np.concatenate(terms).view(np.int64)), pa.array(np.concatenate(uses), pa.int32()),
                       pa.array([len(t.translate(None, CONTINUED)) for t in texts], pa.int32()),
                       pa.array([len(t) - len(t.translate(None, CAPITALS)) for t in texts], pa.int32()),
                       pa.array([len(t) > len(t.translate(None, SYMBOLS)) for t in texts]),
                       pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                       pa.StructArray.from_arrays([batch.column(i) for i in others], [batch.schema.names[i] for i in others])]
            yield pa.RecordBatch.from_arrays([listed(c) for c in columns], names)

    names = ["starts", "terms", "uses", "characters", "capitals", "symbols", "digest", "rows"]
    kinds = [IntegerType(), LongType(), IntegerType(), IntegerType(), IntegerType(), BooleanType(), BinaryType(), docs.drop("text").schema]
    schema = StructType([StructField(name, ArrayType(kind)) for name, kind in zip(names, kinds)])
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, schema)


def failed_filters(shards: DataFrame) -> DataFrame:
    """One row for each text: its ``row`` and ``digest``, and in ``failed`` a bit for each of the filters A to D."""
    start, end = (lambda i: F.col("starts")[i]), (lambda i: F.col("starts")[i + 1])
    places = F.sequence(F.lit(0), F.size("starts") - 2)
    distinct = F.transform(places, lambda i: end(i) - start(i))
    words = F.transform(places, lambda i: F.aggregate(F.slice("uses", start(i) + 1, end(i) - start(i)), F.lit(0), lambda a, b: a + b))
    rows = shards.select(F.explode(F.arrays_zip(
        "rows", "digest", "characters", "capitals", "symbols", distinct.alias("distinct"), words.alias("words"))).alias("r")).select("r.*")
    fails = [F.col("words") < LEAST_WORDS, 100 * F.col("distinct").cast("long") < LEAST_DISTINCT * F.col("words"),
             100 * F.col("capitals").cast("long") > MOST_CAPITALS * F.col("characters"), F.col("symbols")]
    return rows.select(F.col("rows").alias("row"), "digest", sum(fail.cast("int") * (1 << i) for i, fail in enumerate(fails)).alias("failed"))


def failure_patterns(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each ``part`` fail the same filters, E among them: ``texts``, ``good`` and ``toxic`` ones.

    E needs the smallest id of all equal texts.  Copies are counted before they
    meet, so a text that a third of all rows repeat is a few rows for each task.
    """
    known = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")))
    kind = ["digest", "part", "failed", "good", "toxic"]
    by_id = (texts.select("row.doc_id", "row.part", "digest", "failed").join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
             .groupBy(*kind, "doc_id").agg(F.count(F.lit(1)).alias("texts")))
    alike = by_id.groupBy(*kind).agg(F.sum("texts").alias("texts"), F.min("doc_id").alias("first"), F.min_by("texts", "doc_id").alias("of_first"),
                                     F.sum(F.when(F.col("doc_id").isNull(), F.col("texts")).otherwise(0)).alias("without_id"))
    is_first = F.coalesce(F.col("first") == F.min("first").over(Window.partitionBy("digest")), F.lit(False))
    originals = F.col("without_id") + F.when(is_first, F.col("of_first")).otherwise(0)
    split = alike.withColumn("originals", originals).select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("originals").alias("texts")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("texts") - F.col("originals")).alias("texts")))).alias("p"))
    return split.groupBy("part", "p.failed").agg(F.sum("p.texts").alias("texts"), *[
        F.sum(F.when(F.col(c), F.col("p.texts")).otherwise(0)).alias(c) for c in ("good", "toxic")])


def every_step() -> Column:
    """The steps of all orders of the filters, with bits for the filter and for those before it."""
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "filter": bit[f], "before": sum(bit[b] for b in order[:i])}
             for order in permutations(FILTERS) for i, f in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: int, before: int>>")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes at its place in every order, for each value of ``part``.

    A text fails A with fewer than 50 words, B with less than 65% distinct words,
    C with more than 5% capitals among its characters, D with any of ``#$%&*|``,
    and E if a document with a smaller ``doc_id`` has the same text.  ``labels``
    says which documents are good (``quality`` 1) or ``toxic`` (1).

    Columns: ``part``, ``filter_order``, ``step``; then how many documents are
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but
    went earlier), ``unique_fails`` (fail no other), ``good_lost`` and
    ``toxic_lost`` by it, and ``shapley``: what the filter removes over all orders.

    A null part counts as an empty one, a null text as an empty text.  Rows
    without an id are neither copies nor originals.  Rows that share an id and a
    text count each, and are no copies of each other.  Of repeated labels, any
    that says so decides.  No documents give no rows.
    """
    texts = docs.select("doc_id", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), "text")
    shards = matrix_shards(texts, renumbered(dictionary(texts.select("text"))))
    patterns = failure_patterns(failed_filters(shards), labels).select("*", F.explode(every_step()).alias("s")).select("*", "s.*")
    fails, gone = F.col("failed").bitwiseAND(F.col("filter")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    counts = {"kept": ("texts", ~fails & ~gone), "removed": ("texts", fails & ~gone), "redundant": ("texts", fails & gone),
              "unique_fails": ("texts", F.col("failed") == F.col("filter")), "good_lost": ("good", fails & ~gone), "toxic_lost": ("toxic", fails & ~gone)}
    steps = patterns.groupBy("part", "filter_order", "step", "filter").agg(*[
        F.sum(F.when(holds, F.col(of)).otherwise(0)).alias(name) for name, (of, holds) in counts.items()])
    return steps.select("part", "filter_order", "step", *counts, F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def filter_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the stored documents by source."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
