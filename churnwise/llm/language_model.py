"""Score texts by a log-bilinear neural language model.

Each word with enough uses has a context vector and a target vector.  The two
words before a position, each through its own matrix, predict the vector of the
next.  Words lie in classes, and the probability of a word is that of its class
times its own within the class, both in this context.  So normalising takes
about the square root of the vocabulary, however large it gets.  Every task
trains on its own texts by noise-contrastive estimation, and the parameters are
averaged.

Rarer words share one entry; within it each has the probability that its count
in all training texts gives.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.text import in_slices, lower_words, send_to_tasks, table
from churnwise.session import staged

#: Words with so many uses in training have vectors, and in small corpora the commonest ones that fill ``ENTRIES``.
LEARNED_FROM, ENTRIES = 50, 1024
#: The first entries stand for other words and for a text's start.
OTHER, START = 0, 1
VECTOR = 16
#: A word is common if it has vectors or is more than one in this many tokens.
COMMON = 200_000
#: The end of a text counts as a word; no real one is empty.
END = b""
BATCH, RATE = 4096, 0.1
#: Noise classes of a batch, noise words of each position, and how many of these are drawn ahead for each class.
NOISE, WORD_NOISE, DRAWN = 32, 4, 256
#: Pairs of words whose sums are taken at once, few enough for the processor's cache, and rows of the model averaged at once.
POSITIONS, ROWS = 1024, 512


@dataclass
class Model:
    """Vectors of contexts, targets and classes, and a matrix for each of two places.

    Targets and classes have their bias as a last value.  The words of class c
    are the entries from ``first[c]`` up to ``first[c + 1]``.
    """
    context: np.ndarray
    target: np.ndarray
    classes: np.ndarray
    places: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """All parameters: one row for each entry, then the classes and places."""
        shared = np.concatenate([self.classes.ravel(), self.places.ravel()])
        width = 2 * VECTOR + 1
        return np.vstack([np.hstack([self.context, self.target]), np.pad(shared, (0, -len(shared) % width)).reshape(-1, width)])

    def with_rows(self, rows: np.ndarray) -> Model:
        entries, size = len(self.context), self.classes.size
        shared = rows[entries:].ravel()
        return Model(rows[:entries, :VECTOR].copy(), rows[:entries, VECTOR:].copy(), shared[:size].reshape(self.classes.shape),
                     shared[size:size + self.places.size].reshape(self.places.shape), self.first)

    def class_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.classes)), np.diff(self.first))

    def log_chances(self, before: np.ndarray, last: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The natural logarithm of each word's probability after the two words before it."""
        far, near = (self.context @ place for place in self.places)
        kind, chances = self.class_of()[word], np.zeros(len(word))

        def add(before: np.ndarray, last: np.ndarray, at: np.ndarray, choices: np.ndarray, chosen: np.ndarray) -> None:
            """Count in the chosen ones among ``choices`` at some places, each after its pair of words."""
            pairs, pair = np.unique(before.astype(np.int64) * len(far) + last, return_inverse=True)
            sums = np.empty(len(pairs), np.float32)
            for i in range(0, len(pairs), POSITIONS):
                part = pairs[i:i + POSITIONS]
                scores = (far[part // len(far)] + near[part % len(far)]) @ choices[:, :VECTOR].T
                scores += choices[:, VECTOR]
                most = scores.max(axis=1, keepdims=True)
                scores -= most
                sums[i:i + POSITIONS] = np.log(np.exp(scores, out=scores).sum(axis=1)) + most[:, 0]
            own = choices[chosen]
            chances[at] += np.einsum("ij,ij->i", far[before] + near[last], own[:, :VECTOR]) + own[:, VECTOR] - sums[pair]

        # Many positions follow the same two words, whose sum over all choices is needed once.
        add(before, last, np.arange(len(word)), self.classes, kind)
        order = np.argsort(kind, kind="stable")
        ends = np.searchsorted(kind[order], np.arange(len(self.classes) + 1))
        for c in np.nonzero((np.diff(ends) > 0) & (np.diff(self.first) > 1))[0]:
            at = order[ends[c]:ends[c + 1]]
            add(before[at], last[at], at, self.target[self.first[c]:self.first[c + 1]], word[at] - self.first[c])
        return chances


def first_model(unigram: np.ndarray, seed: int = 3) -> Model:
    """Random contexts only; the biases alone give the share of each word.

    After the two special entries, words come in order of their shares.  Classes
    have equal sums of the roots of these, so common words have small classes.
    """
    roots = np.sqrt(unigram[2:])
    run = ((np.cumsum(roots) - roots) / max(roots.sum(), 1e-300) * np.ceil(np.sqrt(len(roots)))).astype(np.int64)
    first = np.concatenate([[0, 1], 2 + np.unique(run, return_index=True)[1], [len(unigram)]])
    shares = np.add.reduceat(unigram, first[:-1])
    within = np.log(unigram / np.repeat(shares, np.diff(first)))
    context = np.random.default_rng(seed).normal(0, 0.3, (len(unigram), VECTOR))

    def with_bias(bias: np.ndarray) -> np.ndarray:
        return np.hstack([np.zeros((len(bias), VECTOR)), bias[:, None]]).astype(np.float32)

    return Model(context.astype(np.float32), with_bias(within), with_bias(np.log(shares)),
                 np.stack([np.eye(VECTOR, dtype=np.float32) * 0.5] * 2), first)


def _climb(values: np.ndarray, steps: np.ndarray, at: np.ndarray, by: np.ndarray) -> None:
    """Add slopes to rows of ``values``, those of the same row as one, in steps that get smaller."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    by, at = np.add.reduceat(by[order], starts, axis=0), at[starts]
    steps[at] += by ** 2
    values[at] += RATE * by / np.sqrt(steps[at])


def train(model: Model, ids: np.ndarray, unigram: np.ndarray, steps: dict[str, np.ndarray], draws: np.random.Generator) -> None:
    """One pass of noise-contrastive estimation over a run of ids, in place.

    Each text starts with two START entries, which are contexts but no targets.
    The noise classes of a batch are shared by all of its positions; each
    position has noise words from the class of its own word.
    """
    at, kinds, sizes = np.nonzero(ids != START)[0], model.class_of(), np.diff(model.first)
    shares, upto = np.add.reduceat(unigram, model.first[:-1]), np.concatenate([[0], np.cumsum(unigram)])
    class_log = np.log(NOISE * shares).astype(np.float32)
    word_log = np.log(WORD_NOISE * unigram / shares[kinds]).astype(np.float32)
    drawn = np.searchsorted(np.cumsum(shares)[:-1], draws.random((len(at) // BATCH + 1, NOISE)))
    pool = np.searchsorted(upto, upto[model.first[:-1], None] + shares[:, None] * draws.random((len(shares), DRAWN)), "right") - 1
    pool = np.clip(pool, model.first[:-1, None], model.first[1:, None] - 1)

    def slopes(real: np.ndarray, fake: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the log-likelihood: real words are pulled up, noise is pushed down."""
        return 1 / (1 + np.exp(np.minimum(real, 60))), -1 / (1 + np.exp(np.minimum(-fake, 60)))

    for part, noise in zip(np.array_split(at, max(1, len(at) // BATCH)), drawn):
        if not len(part):
            continue
        words, word = (ids[part - 2], ids[part - 1]), ids[part]
        kind, vectors = kinds[word], [model.context[w] for w in words]
        predicted = np.ones((len(part), VECTOR + 1), np.float32)
        predicted[:, :VECTOR] = vectors[0] @ model.places[0] + vectors[1] @ model.places[1]
        wanted, others = model.classes[kind], model.classes[noise]
        up, down = slopes(np.einsum("ij,ij->i", predicted, wanted) - class_log[kind], predicted @ others.T - class_log[noise])
        back = up[:, None] * wanted + down @ others
        _climb(model.classes, steps["classes"], np.concatenate([kind, noise]), np.vstack([up[:, None] * predicted, down.T @ predicted]))
        among = np.nonzero(sizes[kind] > 1)[0]
        if len(among):
            word, here = word[among], predicted[among]
            noise = pool[kind[among, None], draws.integers(0, DRAWN, (len(among), WORD_NOISE))]
            wanted, others = model.target[word], model.target[noise]
            up, down = slopes(np.einsum("ij,ij->i", here, wanted) - word_log[word], np.einsum("ij,ikj->ik", here, others) - word_log[noise])
            back[among] += up[:, None] * wanted + np.einsum("ik,ikj->ij", down, others)
            _climb(model.target, steps["target"], np.concatenate([word, noise.ravel()]),
                   np.vstack([up[:, None] * here, (down[:, :, None] * here[:, None]).reshape(-1, VECTOR + 1)]))
        back = back[:, :VECTOR]
        turned = np.stack([v.T @ back for v in vectors])
        _climb(model.context, steps["context"], np.concatenate(words), np.vstack([back @ place.T for place in model.places]))
        steps["places"] += turned ** 2
        model.places += RATE * turned / np.sqrt(steps["places"])


def _ids(texts: list[list[bytes]], entries: dict[bytes, int]) -> np.ndarray:
    words = chain.from_iterable(chain((None, None), words, (END,)) for words in texts)
    size = sum(map(len, texts)) + 3 * len(texts)
    return np.fromiter(map(entries.get, words, repeat(OTHER)), np.int64, size)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and ``uses`` over whole texts; tasks add up what they read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "uses"])
        counts: Counter = Counter()
        for batch in in_slices(batches, 0):
            for text in batch.column(0).to_pylist():
                counts.update(lower_words(text))
                counts[END] += 1
            if len(counts) > 1_000_000:
                yield counted()
                counts.clear()
        if counts:
            yield counted()
    return (docs.select(F.col("text").cast("binary")).mapInArrow(run, "word binary, uses long")
            .groupBy("word").agg(F.sum("uses").alias("uses")))


def fit_model(docs: DataFrame, entries: dict[bytes, int], unigram: np.ndarray) -> Model:
    """Train on all of ``docs``: one pass in every task, then the mean.

    A word's vectors count by its uses in each task, all else by tokens.  Spark
    adds up blocks of rows, so the driver gets one model however many tasks
    there are.
    """
    spark, start = docs.sparkSession, first_model(unigram)
    read = send_to_tasks(spark, (start, entries, unigram))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, share = read()
        known = {**known, None: START}
        steps = {name: np.ones_like(getattr(model, name)) for name in ("target", "context", "classes", "places")}
        draws, uses = np.random.default_rng(11), np.zeros(len(share))
        for batch in in_slices(batches, 0, 4 << 20):
            ids = _ids([lower_words(t) for t in batch.column(0).to_pylist()], known)
            train(model, ids, share, steps, draws)
            uses += np.bincount(ids, minlength=len(uses))
        if uses.any():
            rows = model.rows().astype(np.float32)
            weights = np.concatenate([uses, np.full(len(rows) - len(uses), uses.sum())])
            for block, i in enumerate(range(0, len(rows), ROWS)):
                yield pa.RecordBatch.from_pylist([{"block": block, "rows": rows[i:i + ROWS].tobytes(), "weights": weights[i:i + ROWS].tobytes()}])

    def mean(parts: pa.Table) -> pa.Table:
        total = weight = 0
        for rows, weights in zip(parts["rows"].to_pylist(), parts["weights"].to_pylist()):
            by = np.frombuffer(weights)[:, None]
            total, weight = total + by * np.frombuffer(rows, np.float32).reshape(len(by), -1), weight + by
        return pa.table({"block": parts["block"][:1], "rows": [(total / np.maximum(weight, 1)).astype(np.float32).tobytes()],
                         "weights": [weight.tobytes()]})

    schema = "block long, rows binary, weights binary"
    means = docs.select(F.col("text").cast("binary")).mapInArrow(run, schema).groupBy("block").applyInArrow(mean, schema).toArrow()
    values = start.rows()
    for block, rows, weights in zip(*(means[c].to_pylist() for c in ("block", "rows", "weights"))):
        used, at = np.frombuffer(weights) > 0, int(block) * ROWS
        values[at:at + len(used)][used] = np.frombuffer(rows, np.float32).reshape(len(used), -1)[used]
    return start.with_rows(values)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of whole texts, by the model and by word counts alone.

    The model learns from the rows where ``held_out`` is false.  A null or empty
    text is its end alone.  Rows may share an id; each is scored by itself.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = staged(count_tokens(training), "word_counts")
    totals = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    tokens, distinct = totals["tokens"], totals["words"]
    least_common = min(tokens // COMMON, LEARNED_FROM - 1)
    common = counts.where(F.col("uses") > least_common).toArrow()
    ranked = sorted(zip(common["word"].to_pylist(), common["uses"].to_pylist()), key=lambda x: (x[0] != END, -x[1], x[0]))
    in_model = ranked[:max(ENTRIES - 2, sum(n >= LEARNED_FROM for _, n in ranked))]
    entries = {word: i + 2 for i, (word, _) in enumerate(in_model)}
    others, other_words = tokens - sum(n for _, n in in_model), distinct - len(in_model)
    unigram = np.array([others + 1, 1e-3] + [n for _, n in in_model])
    unigram /= unigram.sum()
    model = fit_model(training, entries, unigram)
    base, within = np.log10(tokens + distinct + 1), np.log10(others + other_words + 1)
    read = send_to_tasks(spark, (model, {w: i for i, (w, _) in enumerate(ranked)}, np.array([0] + [n for _, n in ranked]), len(in_model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, ranks, uses, modelled = read()
        # Place 0 is for words that are not common; START comes before each text.
        places = {w: i + 1 for w, i in ranks.items()} | {None: -1}
        logs = np.log10(uses + 1.0)
        for batch in in_slices(batches, 1, 4 << 20):
            texts = [lower_words(t) for t in batch.column(1).to_pylist()]
            place = _ids(texts, places)
            at = np.nonzero(place >= 0)[0]
            entry = np.where(place < 0, START, np.where((place > 0) & (place <= modelled), place + 1, OTHER))
            word = entry[at]
            score = model.log_chances(entry[at - 2], entry[at - 1], word) / np.log(10)
            count_logs = logs[place[at]]
            sizes = np.array([len(t) + 1 for t in texts])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            rare = [Counter(w for w in t if w not in places) for t in texts]
            score = np.add.reduceat(score + (word == OTHER) * (count_logs - within), starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes), pa.array(np.add.reduceat((place[at] > 0).astype(np.int64), starts)),
                 pa.array(np.add.reduceat(count_logs, starts) - sizes * base), pa.array(score),
                 pa.array([list(r) for r in rare], pa.list_(pa.binary())), pa.array([list(r.values()) for r in rare], pa.list_(pa.int64()))],
                ["doc_id", "held_out", "n_tokens", "common", "base", "modelled", "words", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = staged(docs.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens long, common long, base double, modelled double, "
                                         "words array<binary>, times array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    # The other words are rare in training by definition, so no key of this join is hot on their side.
    rare = (scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("rare")).select("row", "rare.words", "rare.times")
            .join(counts.where(F.col("uses") <= least_common), F.col("words") == F.col("word"))
            .groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("uses") + 1)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("words", "times").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + logs).alias("base_score"), (F.col("modelled") + logs).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the stored documents, a seventh of which the model never saw."""
    return score_texts(table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
