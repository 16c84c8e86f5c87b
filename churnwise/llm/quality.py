"""Grade texts by ordinal regression and select the good ones.

A cumulative-link model has one weight per hashed text feature, shared by all
grades, and an ascending threshold between each two grades:
P(grade > k) = sigmoid(score - threshold k).  It gives the expected grade and
the probability of reaching a wanted grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.llm.text import in_slices, send_to_tasks, table
from churnwise.session import staged

FEATURES = 1 << 18
#: Rated texts that a fit may take; of more, the ones with the smallest id hashes.
MOST_RATED = 20_000
#: A word is telling if so many texts of one grade have it, and so many standard deviations more than expected.
LEAST_USES, LEAST_SURPRISE = 4, 4.5
#: Letters of the start that a longer word shares with its other forms.
STEM = 4
#: Texts are kept from this probability of the wanted grade.
KEEP_FROM = 0.5

#: Tokens whose hashes a task keeps, some 200 bytes each, and bytes of text that it grades at once.
HELD_TOKENS, SLICE = 100_000, 4 << 20

_TOKEN = re.compile(r"\w+|[^\w\s]+")


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each k, one row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def text_features(text: str | None, seen: dict[str, tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and their values.

    Which words and which starts of longer words occur counts once each.  Shares of symbol runs, capitals and
    immediate repeats describe how the text is written.  ``seen`` keeps the
    hashes of tokens between calls.
    """
    tokens = _TOKEN.findall(text or "")
    n = max(1, len(tokens))
    words = set(tokens)
    if len(seen) > HELD_TOKENS:
        seen.clear()
    for w in words:
        if w not in seen:
            low = w.lower()
            seen[w] = crc32(low.encode()) % (FEATURES - 8), crc32(f"{low[:STEM]}-".encode()) % (FEATURES - 8)
    index = np.unique(np.fromiter(chain.from_iterable(seen[w][:1 + (len(w) > STEM)] for w in words), np.int64))
    symbols = 1 - sum(map(str.isalnum, tokens)) / n
    capitals = sum(map(str.isupper, tokens)) / n
    repeats = sum(map(eq, tokens, islice(tokens, 1, None))) / n
    style = [1.0, 4 * symbols, 8 * max(0.0, symbols - 0.25), 4 * capitals, 4 * repeats, 1 - len(words) / n, 1 / n, float(not tokens)]
    return np.append(index, np.arange(FEATURES - 8, FEATURES)), np.append(np.ones(len(index)), style)


def telling_features(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int) -> np.ndarray:
    """Which features occur in texts of some grade far more often than chance would have it.

    Only these get a weight.  Otherwise the many rare words of long texts would
    each keep a small weight by accident, and together outweigh the telling ones.
    """
    index = np.concatenate([i for i, _ in rows])
    grade = np.repeat(grades, [len(i) for i, _ in rows])
    uses = np.bincount(index, minlength=FEATURES)
    telling = np.zeros(FEATURES, bool)
    for k in range(levels):
        share = np.mean(grades == k)
        of_grade = np.bincount(index[grade == k], minlength=FEATURES)
        spread = np.sqrt(uses * share * (1 - share)) + 1e-9
        telling |= (of_grade >= LEAST_USES) & (of_grade - uses * share > LEAST_SURPRISE * spread)
    telling[-8:] = True
    return telling


def fit_ordinal(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int, passes: int = 30,
                rate: float = 0.3, shrink: float = 1e-4, seed: int = 7) -> OrdinalModel:
    """Fit weights and thresholds by AdaGrad on the likelihood of the grades."""
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-2)
    share = np.array([(np.sum(grades > k) + 1) / (len(grades) + 2) for k in range(levels - 1)])
    thresholds = -np.log(share / (1 - share))
    # Below the lowest grade that was given there is no bound: texts with many bad words may score as low as they like.
    thresholds[:grades.min()] = -1000.0
    telling = telling_features(rows, grades, levels)
    rows = [(i[telling[i]], v[telling[i]]) for i, v in rows]
    draws = np.random.default_rng(seed)
    for step in range(passes):
        order = draws.permutation(len(rows))
        for start in range(0, len(order), 64):
            part = order[start:start + 64]
            index = np.concatenate([rows[i][0] for i in part])
            value = np.concatenate([rows[i][1] for i in part])
            owner = np.repeat(np.arange(len(part)), [len(rows[i][0]) for i in part])
            score = np.bincount(owner, weights[index] * value, len(part))
            # With P(grade = k) = tail(k - 1) - tail(k), the slope by the score is 1 - tail(k - 1) - tail(k).
            tail = np.ones((len(part), levels + 1))
            tail[:, 1:-1] = OrdinalModel(weights, thresholds).tails(score)
            tail[:, -1] = 0
            g, r = grades[part], np.arange(len(part))
            upper, lower = tail[r, g], tail[r, g + 1]
            slope = 1 - upper - lower
            push = np.bincount(np.searchsorted(found := np.unique(index), index), slope[owner] * value) - shrink * len(part) * weights[found]
            squares[found] += push ** 2
            weights[found] += rate * push / np.sqrt(squares[found])
            likely = np.maximum(upper - lower, 1e-9)
            for k in range(levels - 1):
                t = tail[:, k + 1] * (1 - tail[:, k + 1])
                thresholds[k] += rate / 64 * np.sum(np.clip(((g == k) * t - (g == k + 1) * t) / likely, -1, 1)) / (1 + step)
            thresholds = np.maximum.accumulate(thresholds + np.arange(levels - 1) * 1e-6)
    return OrdinalModel(weights, thresholds)


def _featurised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, tuple[int, int]] = {}
    for batch in in_slices(batches, 0, SLICE):
        index, value = zip(*(text_features(t, seen) for t in batch.column(0).to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array([i.astype(np.int32) for i in index], pa.list_(pa.int32())),
                                          pa.array([v.astype(np.float32) for v in value], pa.list_(pa.float32())),
                                          batch.column(1)], ["index", "value", "grade"])


def _views(lists: pa.ListArray) -> list[np.ndarray]:
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


def train_grades(docs: DataFrame, ratings: DataFrame, levels: int, most_rated: int = MOST_RATED) -> OrdinalModel:
    """Fit on rated documents; ``ratings`` has ``doc_id`` and ``grade`` from 0 to ``levels - 1``.

    Ratings that are null or match no document are left out.  Without any, every
    text is expected to have the highest grade.
    """
    chosen = staged(ratings.where("grade is not null and doc_id is not null").select("doc_id", F.col("grade").cast("int"))
                    .orderBy(F.xxhash64("doc_id"), "grade").limit(most_rated), "ratings")
    rated = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")
             .mapInArrow(_featurised, "index array<int>, value array<float>, grade int").toArrow())
    if not rated.num_rows:
        return OrdinalModel(np.zeros(FEATURES), np.full(levels - 1, -30.0))
    # Views of the collected arrays, in an order that does not depend on how the tables are split.
    columns = (chain.from_iterable(_views(chunk) for chunk in rated[name].chunks) for name in ("index", "value"))
    rows = list(zip(*columns))
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i][0]), crc32(rows[i][0].tobytes()), crc32(rows[i][1].tobytes())))
    return fit_ordinal([rows[i] for i in order], rated["grade"].to_numpy()[order], levels)


def select_documents(docs: DataFrame, model: OrdinalModel, grade: int, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that probably reach ``grade``, with ``expected_grade`` and ``grade_probability``.

    Null and empty texts are graded as a text without words.
    """
    fitted_model = send_to_tasks(docs.sparkSession, model)
    columns = [c for c in docs.columns if c not in ("expected_grade", "grade_probability")]
    kept = docs.select(*[F.col(f"`{c}`") for c in columns])
    at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[int, int]] = {}
        fitted = fitted_model()
        for batch in in_slices(batches, at, SLICE):
            score = np.array([fitted.weights[i] @ v for i, v in (text_features(t, seen) for t in batch.column(at).to_pylist())])
            tails = fitted.tails(score)
            out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, grade - 1])],
                                             [*batch.schema.names, "expected_grade", "grade_probability"])
            yield out.filter(pa.array(tails[:, grade - 1] >= keep_from))

    schema = StructType(list(kept.schema)).add("expected_grade", "double").add("grade_probability", "double")
    return kept.mapInArrow(run, schema)


def text_grade(quality: Column, toxic: Column) -> Column:
    """One point for good writing and one for a civil tone, so 0 to 2; null where unrated."""
    return (quality + 1 - toxic).cast("int")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without junk and toxic texts, judged by a model of the ``labels``."""
    ratings = labels.select("doc_id", text_grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return select_documents(docs, train_grades(docs, ratings, 3), 2)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and grades of the documents worth training on."""
    return keep_good_documents(table(spark, data_dir, "documents").select("doc_id", "text"),
                               table(spark, data_dir, "labels")).drop("text")
