"""Find and drop training documents that contain items of a benchmark.

The items form a BM25 inverted index.  Every passage of every document is a
query against it, answered by block-max WAND: the highest weight of each term
in each block of items bounds what a passage can score there, so most blocks
are passed over unread.  Items that reach their threshold are then confirmed on
the words themselves: the document must hold most of the item's shingles, and
most words of both question and answer in their order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.llm.text import in_slices, send_to_tasks, table
from churnwise.session import staged

#: BM25's saturation of repeated terms, and its share of length normalisation.
K1, B = 1.2, 0.75
#: Words of a passage; each starts half a passage after the one before.
PASSAGE = 64
#: An item is a candidate from this share of its own text's score.  A text that holds
#: ``OVERLAP`` of an item's shingles has more of its words, and so more of its score.
CANDIDATE_FROM = 0.7
#: Share of an item's word shingles, and of the words of its question and of its answer, that a document must contain.
OVERLAP, SHINGLE = 0.8, 5
#: Items of a block, and of an index that is sent to the tasks at once.
BLOCK, ITEMS = 8, 5_000

#: Terms of at most this share of the items, which decide where a search looks closer.
RARE = 0.05

#: ASCII letters in lower case, and a blank for everything else in ASCII but digits.
_PLAIN = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))


def normal_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text without punctuation, A-Z in lower case."""
    return (text or b"").translate(_PLAIN).split()


def word_shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(SHINGLE))))


def holds(part: list[bytes], words: list[bytes]) -> bool:
    """Whether the words of a part stand in a text one after the other."""
    return b" %b " % b" ".join(part) in b" %b " % b" ".join(words)


def overlap(question: list[bytes], answer: list[bytes], words: list[bytes]) -> float:
    """The share of an item's shingles among those of a text, with the answer right after the question or apart.

    Apart, a part with fewer words than a shingle counts as one.
    """
    shingles, joined = word_shingles(words), word_shingles(question + answer)
    found = wanted = 0
    for part in filter(None, (question, answer)):
        own = word_shingles(part)
        found += len(own & shingles) if own else holds(part, words)
        wanted += len(own) or 1
    return max(found / wanted, len(joined & shingles) / max(1, len(joined)))


def in_order(part: list[bytes], words: list[bytes]) -> float:
    """The highest share of a part's words that a stretch of text about as long has in the same order.

    The longest common subsequence is found for all words of the part at once,
    as the bits of one number.
    """
    size, places = len(part), {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    found = [places.get(word, 0) for word in words]
    full, best = (1 << size) - 1, 0
    for start in range(0, len(words), max(1, size // 8)):
        left = full
        for here in filter(None, found[start:start + size + max(1, size // 4)]):
            both = left & here
            left = (left + both | left - both) & full
        best = max(best, size - left.bit_count())
        if best == size:
            break
    return best / size


def part_found(part: list[bytes], beside: list[bytes], words: list[bytes]) -> float:
    """The share of a question's or answer's words that a text has in order.

    One without words is always there.  Some words of a part shorter than a
    shingle are in most texts, so such a part may lack a word only where
    ``beside``, the part with its neighbours in the item, lacks no other.
    """
    if not part or holds(part, words):
        return 1.0
    if len(part) >= SHINGLE:
        return in_order(part, words)
    whole = len(part) > 2 and len(beside) > len(part) and in_order(beside, words) * len(beside) > len(beside) - 1.5
    return 1 - 1 / len(beside) if whole else 0.0


@dataclass
class ItemIndex:
    """An inverted index of items, whose postings are stored block by block.

    ``postings[b]`` holds the terms of block b in ascending order, and for each
    the BM25 weights in the block's items.  Rare terms have the lowest numbers;
    ``block_max`` has their highest weight in each block, and ``least`` what
    they must add up to there, given all that the other terms could add.
    """
    ids: list
    questions: list[list[bytes]]
    answers: list[list[bytes]]
    lengths: np.ndarray
    thresholds: np.ndarray
    terms: dict[bytes, int]
    postings: list[tuple[np.ndarray, np.ndarray]]
    block_max: np.ndarray
    least: np.ndarray

    def candidates(self, terms: np.ndarray, block: int) -> list[tuple[int, float]]:
        """Items of a block that a passage with these distinct terms finds, with their scores."""
        known, weights = self.postings[block]
        at = np.searchsorted(known, terms)
        scores = weights[at[known[np.minimum(at, len(known) - 1)] == terms]].sum(axis=0)
        first = block * BLOCK
        return [(first + int(i), float(scores[i])) for i in np.nonzero(scores >= self.thresholds[first:first + len(scores)])[0]]


def _idf(uses: float, items: int) -> float:
    return float(np.log(1 + (items - uses + 0.5) / (uses + 0.5)))


def build_indexes(items: DataFrame) -> list[ItemIndex]:
    """One index for each ``ITEMS`` items with words; ``items`` has ``item_id``, ``question`` and ``answer``.

    Weights follow the statistics of all items, whatever index they are in.
    """
    split = F.udf(normal_words, "array<binary>")
    worded = staged(items.select("item_id", *[split(F.col(c).cast("binary")).alias(c) for c in ("question", "answer")])
                    .where(F.size("question") + F.size("answer") > 0)
                    .withColumn("length", F.size("question") + F.size("answer")), "benchmark_words")
    totals = worded.agg(F.count(F.lit(1)).alias("items"), F.avg("length").alias("length")).first()
    if not totals["items"]:
        return []
    terms = worded.select(F.explode(F.array_distinct(F.concat("question", "answer"))).alias("term")).groupBy("term").count()
    idf = {bytes(r["term"]): _idf(r["count"], totals["items"]) for r in terms.toLocalIterator()}
    parts = -(-totals["items"] // ITEMS)
    ordered = worded.withColumn("part", F.pmod(F.xxhash64("question", "answer"), F.lit(parts))).orderBy("question", "answer", "item_id")
    indexes, rows = [], []
    for part in range(parts):
        rows = ordered.where(F.col("part") == part).collect()
        rows = [{"item_id": r["item_id"], "length": r["length"], "question": [*map(bytes, r["question"])], "answer": [*map(bytes, r["answer"])]} for r in rows]
        if rows:
            indexes.append(_index(rows, idf, totals["length"], _idf(RARE * totals["items"], totals["items"])))
    return indexes


def _index(rows: list, idf: dict[bytes, float], mean_length: float, rare_from: float) -> ItemIndex:
    weights = []
    for row in rows:
        words = row["question"] + row["answer"]
        weights.append({w: idf[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean_length)) for w, n in Counter(words).items()})
    # Some passage holds at least three quarters of its length of any longer item.
    thresholds = np.array([CANDIDATE_FROM * sum(w.values()) * min(1, 0.75 * PASSAGE / r["length"]) for w, r in zip(weights, rows)])
    # Items with the same commonest word and like thresholds lie together, so that the bounds of a block are tight.
    order = sorted(range(len(rows)), key=lambda i: (min((idf[w], w) for w in weights[i]), thresholds[i]))
    rows, weights, thresholds = [rows[i] for i in order], [weights[i] for i in order], thresholds[order]
    terms = {w: i for i, w in enumerate(sorted(set().union(*weights), key=lambda w: (-idf[w], w)))}
    rare = sum(idf[w] >= rare_from for w in terms)
    needed = thresholds - np.array([sum(x for w, x in item.items() if idf[w] < rare_from) for item in weights])
    starts = range(0, len(rows), BLOCK)
    block_max, postings = np.zeros((rare, len(starts)), np.float32), []
    for block, start in enumerate(starts):
        items = weights[start:start + BLOCK]
        known = sorted({terms[w] for item in items for w in item})
        row_of, table_of = {t: i for i, t in enumerate(known)}, np.zeros((len(known), len(items)))
        for i, item in enumerate(items):
            for word, weight in item.items():
                table_of[row_of[terms[word]], i] = weight
        postings.append((np.array(known), table_of))
        few = np.searchsorted(known, rare)
        block_max[known[:few], block] = table_of[:few].max(axis=1)
    return ItemIndex([r["item_id"] for r in rows], [r["question"] for r in rows], [r["answer"] for r in rows],
                     np.array([r["length"] for r in rows]), thresholds, terms, postings, block_max,
                     np.minimum.reduceat(needed, np.array(starts)) * (1 - 1e-5))


def find_leaks(text: bytes | None, index: ItemIndex) -> dict[int, tuple[float, float, float]]:
    """The items that a text contains: their best BM25 score, and the shares of question and answer."""
    words = normal_words(text)
    half, (rare, blocks) = PASSAGE // 2, index.block_max.shape
    terms = np.fromiter(map(index.terms.get, words, repeat(len(index.terms))), np.int64, len(words))
    used = np.nonzero(terms < rare)[0]
    # Passages start every half passage: the sums of two neighbouring halves bound what one can score in each block.
    bounds = np.zeros((len(words) // half + 2, blocks), np.float32)
    if len(used):
        halves = used // half
        starts = np.concatenate([[0], np.flatnonzero(halves[1:] != halves[:-1]) + 1])
        bounds[halves[starts]] = np.add.reduceat(index.block_max[terms[used]], starts)
    promising = bounds[:-1] + bounds[1:] >= index.least
    found: dict[int, tuple[float, float, float]] = {}
    for passage in np.nonzero(promising.any(axis=1))[0]:
        start = int(passage) * half
        distinct = np.unique(terms[start:start + PASSAGE])
        for item, score in chain.from_iterable(index.candidates(distinct, block) for block in np.nonzero(promising[passage])[0]):
            if item in found and found[item][0] >= score:
                continue
            reach = int(index.lengths[item])
            near = words[max(0, start - reach):start + PASSAGE + reach]
            question, answer = index.questions[item], index.answers[item]
            if overlap(question, answer, near) < OVERLAP:
                continue
            shares = part_found(question, question + answer[:SHINGLE], near), part_found(answer, question[-SHINGLE:] + answer, near)
            if min(shares) >= OVERLAP:
                found[item] = (float(score), *shares)
    return found


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and the benchmark item that it contains.

    Null and empty texts contain nothing; items without words are ignored, and
    one that lacks a question or an answer is confirmed by the other.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, "
              "score double, question_overlap double, answer_overlap double")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in build_indexes(items):
        read_index = send_to_tasks(docs.sparkSession, index)

        def run(batches: Iterator[pa.RecordBatch], read_index=read_index) -> Iterator[pa.RecordBatch]:
            index = read_index()
            for batch in in_slices(batches, 1):
                rows = [(doc, index.ids[item], *of) for doc, text in zip(*(c.to_pylist() for c in batch.columns))
                        for item, of in find_leaks(text, index).items()]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], arrow)
        names = [c.split()[0] for c in schema.split(", ")]
        arrow = pa.schema([(n, _ARROW[t]) for n, t in (c.split() for c in schema.split(", "))])
        found = found.union(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema))
    return found


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain an item; texts are neither joined nor shuffled."""
    at = docs.columns.index("text")
    for index in build_indexes(items):
        read_index = send_to_tasks(docs.sparkSession, index)

        def run(batches: Iterator[pa.RecordBatch], read_index=read_index) -> Iterator[pa.RecordBatch]:
            index = read_index()
            for batch in in_slices(batches, at):
                texts = batch.column(at).cast(pa.binary()).to_pylist()
                yield batch.filter(pa.array([not find_leaks(t, index) for t in texts], pa.bool_()))
        docs = docs.mapInArrow(run, docs.schema)
    return docs


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items from plain texts: the last quarter of the words stands for the answer."""
    words = F.split(F.trim("text"), r"\s+")
    cut = F.ceil(F.size(words) * 0.75).cast("int")
    return benchmark.select("item_id", F.array_join(F.slice(words, F.lit(1), cut), " ").alias("question"),
                            F.array_join(F.slice(words, cut + 1, F.size(words)), " ").alias("answer"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document that contains a benchmark item, with the item."""
    return leaked_items(table(spark, data_dir, "documents"), question_and_answer(table(spark, data_dir, "benchmark")))
