"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight, and a
source is taken in ascending order of keys.  That is Efraimidis-Spirakis
sampling, so better documents tend to come first.  A source whose target
exceeds its size is first taken whole as often as it fits; only the rest of
the target is filled by sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.llm.text import count_words, free_names, table
from churnwise.session import staged

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
SEED = 20
#: Ranges of keys that are summed before single documents are looked at.
RANGES = 4096


def quality_weight(text: Column) -> Column:
    """From 0.25 to 1: the more symbols a text has among its characters, the less."""
    symbols = F.regexp_count(text, F.lit(r"[#$%&*|<>{}\[\]\\^~=!]"))
    return F.coalesce(F.greatest(F.lit(0.25), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.25))


def sampling_key(weight: Column, seed: int = SEED) -> Column:
    """An exponential draw over ``weight``, the same in every run for the same id; a row without one draws by its text."""
    drawn = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    return -F.log((F.shiftrightunsigned(drawn, 12) + 0.5) / float(1 << 52)) / weight


def _source_key(source: Column) -> Column:
    """A join key for a source that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (``source_key``, ``source_size``).

    Sources in order of their names, a null one last, take the weights in turn
    and share the total size.  None gets more than ``most_epochs`` times its
    size; what it leaves is shared by weight among the rest.  The share per
    unit of weight is then the highest that comes out when the sources that
    fill up first are set aside one after another.
    """
    in_order = Window.orderBy(F.col("source_key") == "", "source_key")
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    most = F.lit(float(most_epochs)) * F.col("source_size")
    fills_first = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    earlier, later = fills_first.rowsBetween(Window.unboundedPreceding, -1), fills_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
            .withColumn("most", most).withColumn("level", level)
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
            .drop("weight", "most", "level"))


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: its target, whole ``epochs``, and the last key taken after them.

    ``sized`` has ``source_key``, ``size`` and ``key``.  Sizes are summed by
    ranges of keys, and documents are put in order only within a range, so a
    source of any size is spread over many tasks.
    """
    ranged = sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES))
    sums = ranged.groupBy("source_key", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(targets.withColumn("epochs", epochs.cast("int"))
                     .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix_targets")
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source_key").orderBy("range")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last_range = (sums.withColumn("before", before).join(targets, "source_key")
                  .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
                  .select("source_key", "range", "before", "rest"))
    within = F.coalesce(F.sum("size").over(Window.partitionBy("source_key", "range").orderBy("key", "size")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A document is in where more than half of it fits; a range that starts short of the rest is in up to there.
    cuts = (ranged.join(last_range, ["source_key", "range"]).withColumn("upto", F.col("before") + within + F.col("size") / 2)
            .groupBy("source_key", "range").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("key"))).alias("cut")))
    floor_key = -F.log(1 - F.col("range") / F.lit(float(RANGES)))
    cuts = cuts.select("source_key", F.coalesce("cut", floor_key - 1e-12).alias("cut"))
    return staged(targets.join(cuts, "source_key", "left").withColumn("cut", F.coalesce("cut", F.lit(-1.0))), "mix_plan")


def _sized(docs: DataFrame, weight: Column | None) -> DataFrame:
    weight = quality_weight(F.col("text")) if weight is None else weight
    return docs.select("doc_id", _source_key(F.col("source")).alias("source_key"), count_words(F.col("text")).alias("size"),
                       sampling_key(weight).alias("key"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_epochs: int = MOST_EPOCHS,
                  weight: Column | None = None) -> DataFrame:
    """The rows of the mix: each document as often as the mix takes it, with its own columns.

    ``weight`` is the quality weight, by default from the text itself.  Rows
    with the same id share a key and are taken together; rows without an id
    draw by their texts.  Documents without words are in no mix.  Null and
    empty sources are sources of their own.  All columns pass through.
    """
    sized = _sized(docs, weight)
    plan = plan_mix(staged(sized.drop("doc_id"), "mix_sizes"), weights, most_epochs)
    weight = quality_weight(F.col("text")) if weight is None else weight
    source, epochs, cut, copy = free_names(docs, "source_key", "epochs", "cut", "copy")
    plan = plan.select(F.col("source_key").alias(source), F.col("epochs").alias(epochs), F.col("cut").alias(cut))
    copies = F.col(epochs) + (sampling_key(weight) <= F.col(cut)).cast("int")
    return (docs.where(count_words(F.col("text")) > 0).withColumn(source, _source_key(F.col("source")))
            .join(plan, source).withColumn(copy, copies).where(F.col(copy) > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy)))).select(*[F.col(f"`{c}`") for c in docs.columns]))


def mix_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's target."""
    sized = staged(_sized(table(spark, data_dir, "documents"), None), "mix_sizes")
    taken = F.col("epochs") + (F.col("key") <= F.col("cut")).cast("int")
    return sized.join(plan_mix(sized), "source_key").select(
        "doc_id", "size", "source_size", "target", (taken * F.col("size")).cast("long").alias("taken"), "epochs", "key")
