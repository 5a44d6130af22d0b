"""Toxicity of documents, judged by the labelled examples that are nearest to them.

Documents and examples are TF-IDF vectors over the words that are clearly more frequent in toxic
examples, and one component that stands for all other words.  The examples lie in an inverted index
of blocks that keeps each word's greatest weight per block, so a search reads the most promising
blocks first and stops when no other block can hold a nearer example.  The nearest ones vote by the
square of their cosine; each also counts for the labelled documents that were left out of the sample.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import stored, text_blocks

WORD = re.compile(r"[^\W\d_]+")
BLOCK = 64
OTHER = 0.2  # the weight of one word outside the vocabulary
LONG = 1 << 20


def count_words(text: str | None) -> tuple[Counter, int]:
    """Occurrences of every word, in lower case, and their number."""
    text = (text or "").lower()
    words = WORD.findall(text) if len(text) < LONG else (m.group() for m in WORD.finditer(text))
    found = Counter(words)
    return found, found.total()


@dataclass
class ExampleIndex:
    """Distinct example vectors in blocks; ``votes`` are their weights for clean and toxic, ``sizes`` their numbers."""

    idf: dict[str, float]
    maxima: np.ndarray  # word x block
    weights: np.ndarray  # word x block x place in the block
    votes: np.ndarray
    sizes: np.ndarray
    ids: list

    def vector(self, words: dict, total: int) -> dict[int, float]:
        """Components of unit length by word number; number 0 stands for all words outside the vocabulary."""
        numbers = self.numbers
        found = {numbers[w]: math.sqrt(words[w]) * self.idf[w] for w in words.keys() & numbers.keys()}
        found[0] = OTHER * math.sqrt(total) if total else 1.0
        norm = math.sqrt(sum(v * v for v in found.values()))
        return {number: v / norm for number, v in sorted(found.items())}

    def __post_init__(self):
        self.numbers = {word: i for i, word in enumerate(self.idf, 1)}

    def search(self, vector: dict[int, float], k: int) -> list[tuple[float, int]]:
        """Cosine and number of the k nearest example vectors, nearest first, ties to the smaller number.

        The two most promising blocks give k candidates; then only blocks that could hold a nearer vector are read.
        """
        words, values = list(vector), np.array(list(vector.values()))
        bound = values @ self.maxima[words]
        order = np.argsort(-bound, kind="stable")
        first, later = order[:2], order[2:]
        scores, places = self._cosines(words, values, first)
        if len(scores) >= k:
            later = later[bound[later] >= np.partition(scores, -k)[-k] - 1e-9]
        if len(later):
            more, farther = self._cosines(words, values, later)
            scores, places = np.concatenate([scores, more]), np.concatenate([places, farther])
        best = np.lexsort((places, -scores))[:k]
        return list(zip(scores[best].tolist(), places[best].tolist()))

    def _cosines(self, words: list[int], values: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        scores = np.tensordot(values, self.weights[np.ix_(words, blocks)], axes=1).ravel().round(9)
        real = places < len(self.ids)
        return scores[real], places[real]

    def score(self, vector: dict[int, float], k: int) -> tuple[float, list[tuple[float, int]]]:
        """The share of toxic votes among the k nearest examples; equal ones share the places that are left."""
        toxic, total, left, used = 0.0, 0.0, k, []
        for cosine, number in self.search(vector, k):
            if left <= 0:
                break
            part = min(1.0, left / self.sizes[number]) * cosine * cosine
            toxic, total = toxic + part * self.votes[number, 1], total + part * self.votes[number].sum()
            left -= self.sizes[number]
            used.append((cosine, number))
        return (toxic / total if total else 0.0), used


def build_index(examples: list[tuple], idf: dict[str, float], represents: tuple[float, float]) -> ExampleIndex:
    """Index ``id, label, words, total`` rows; each votes for ``represents[label]`` documents."""
    index = ExampleIndex(idf, np.zeros((len(idf) + 1, 0)), np.zeros((len(idf) + 1, 0, BLOCK)), np.zeros((0, 2)), np.zeros(0), [])
    groups: dict[tuple, list] = {}
    for key, label, words, total in sorted(examples, key=lambda e: str(e[0])):
        vector = tuple((n, round(v, 12)) for n, v in index.vector(words, total).items())
        groups.setdefault(vector, []).append((key, label))
    # Examples with the same heaviest component become neighbours, which keeps the blocks' bounds tight.
    order = sorted(groups, key=lambda vector: (min((-v, n) for n, v in vector)[::-1], vector))
    index.weights = np.zeros((len(idf) + 1, -(-len(order) // BLOCK), BLOCK))
    for i, vector in enumerate(order):
        for number, v in vector:
            index.weights[number, i // BLOCK, i % BLOCK] = v
    index.maxima = index.weights.max(axis=2)
    labels = [[label for _, label in groups[vector]] for vector in order]
    index.votes = np.array([[own.count(y) * represents[y] for y in (0, 1)] for own in labels]).reshape(-1, 2)
    index.sizes = np.array([len(own) for own in labels])
    index.ids = [groups[vector][0][0] for vector in order]
    return index


def _example_words(docs: DataFrame, id_col: str, text_col: str, chosen: DataFrame) -> DataFrame:
    """``id, label, word, n, total`` for every word of the chosen examples; a null word stands for the text itself."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def count(batches):
        for block in text_blocks(batches, "text"):
            ids, labels = block.column("id"), block.column("label")
            for i, text in enumerate(block.column("text")):
                words, total = count_words(text.as_py())
                n = len(words) + 1
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([i] * n)), labels.take(pa.array([i] * n)), pa.array([None, *words], pa.string()),
                     pa.array([1, *words.values()], pa.int64()), pa.array([total] * n, pa.int64())],
                    names=["id", "label", "word", "n", "total"])

    kind = rows.schema["id"].dataType.simpleString()
    return stored(rows.select("id", "text", "label").mapInArrow(
        count, f"id {kind}, label int, word string, n long, total long"), "toxicity-examples")


def _telling_words(words: DataFrame, sizes: list[int], max_words: int, min_gain: float) -> list[str]:
    """Words whose share of toxic examples exceeds that of clean ones by more than chance (log-likelihood ratio)."""
    clean, toxic = (F.count_if(F.col("label") == y).cast("double") for y in (0, 1))
    counts = words.where(F.col("word").isNotNull()).groupBy("word").agg(clean.alias("c"), toxic.alias("t"))
    n, m = map(float, sizes)

    def fit(k, size, share):
        def term(count, p):
            return F.when(count > 0, count * F.log(p)).otherwise(0.0)
        return term(k, share) + term(size - k, 1 - share)

    c, t = F.col("c"), F.col("t")
    gain = fit(t, F.lit(m), t / m) + fit(c, F.lit(n), c / n) - fit(t, F.lit(m), (t + c) / (n + m)) - fit(c, F.lit(n), (t + c) / (n + m))
    telling = counts.where((t >= 3) & (t / m > c / n)).select("word", gain.alias("gain")).where(F.col("gain") > min_gain)
    return [r["word"] for r in telling.orderBy(F.desc("gain"), "word").limit(max_words).collect()]


def _document_counts(docs: DataFrame, text_col: str, words: list[str]) -> dict:
    """In how many documents each word occurs; under None, the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(words))

    def count(batches):
        known, found = shared.value, Counter()
        for block in text_blocks(batches, "text"):
            for text in block.column("text"):
                own, _ = count_words(text.as_py())
                found.update(own.keys() & known)
                found[None] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                         names=["word", "n"])

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return {r["word"]: r["n"] for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 max_examples: int = 2_000, max_words: int = 1_000, min_gain: float = 8.0) -> ExampleIndex:
    """Index at most ``max_examples`` labelled documents of each kind, chosen by a hash of their ids.

    The vocabulary has at most ``max_words`` words; how rare they are is counted over all of ``docs``.
    Null labels are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["id"])
    of = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = (known.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(max_examples) for y in (0, 1))
    words = _example_words(docs, id_col, text_col, clean.union(toxic))
    texts = words.where(F.col("word").isNull())
    used = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    vocabulary = _telling_words(words, [used[0], used[1]], max_words, min_gain) if len(used) == 2 else []
    counts = _document_counts(docs, text_col, vocabulary)
    idf = {w: math.log((counts[None] + 1) / (counts.get(w, 0) + 1)) + 1e-9 for w in vocabulary}
    chosen = words.where(F.col("word").isNull() | F.col("word").isin(vocabulary)).groupBy("id", "label", "total").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "n")))).alias("words"))
    examples = [(r["id"], r["label"], r["words"], r["total"]) for r in chosen.collect()]
    return build_index(examples, idf, tuple(of.get(y, 0) / max(used.get(y, 0), 1) for y in (0, 1)))


def score_toxicity(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text",
                   k: int = 15) -> DataFrame:
    """``<id_col>, score, words, nearest`` for every whole text: the probability that it is toxic, and why.

    ``words`` are those of the vocabulary that occur in it, ``nearest`` the ids of up to three of the nearest
    examples.  Null texts count as empty and are judged like texts without telling words; without any examples all
    scores are 0.  Repeated rows stay; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches):
        own = shared.value
        plain = own.score(own.vector({}, 0), k)  # all texts without telling words have this vector
        for block in text_blocks(batches, "text"):
            scores, found, nearest = [], [], []
            for text in block.column("text"):
                words, total = count_words(text.as_py())
                telling = sorted(words.keys() & own.numbers.keys())
                value, used = own.score(own.vector({w: words[w] for w in telling}, total), k) if telling else plain
                scores.append(value)
                found.append(telling)
                nearest.append([own.ids[number] for _, number in used[:3]])
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string())),
                 pa.array(nearest, pa.list_(block.column("id").type))], names=["id", "score", "words", "nearest"])

    kind = id_type.simpleString()
    scored = rows.mapInArrow(score, f"id {kind}, score double, words array<string>, nearest array<{kind}>")
    return scored.withColumnRenamed("id", id_col)
