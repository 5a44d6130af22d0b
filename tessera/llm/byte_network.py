"""A quality classifier that reads bytes: a small convolutional network in NumPy.

Filters slide over every position of a document.  The text is read in chunks that overlap by a
filter's width, so that none is missed.  Each filter's strongest response in a chunk is kept
(max pooling); the document's mean and maximum over its chunks go into one logistic unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import text_blocks, text_bytes

WIDTH = 6
FILTERS = 16
CHUNK = 256
GROUP = 256


@dataclass
class ByteNetwork:
    """``filters[k, b]`` is what byte ``b`` at place ``k`` adds to each filter's response."""

    filters: np.ndarray
    offset: np.ndarray
    weights: np.ndarray
    bias: float


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of all texts (zero bytes after their ends) and each text's number of chunks."""
    sizes = np.diff(offsets)
    per_text = -(-sizes // CHUNK)
    first = np.cumsum(per_text) - per_text
    place = (np.arange(per_text.sum()) - np.repeat(first, per_text)) * CHUNK
    start, end = np.repeat(offsets[:-1], per_text) + place, np.repeat(offsets[1:], per_text)
    at = start[:, None] + np.arange(CHUNK + WIDTH - 1)
    padded = np.append(data, np.uint8(0))
    return np.where(at < end[:, None], padded[np.minimum(at, len(data))], 0), per_text


def respond(net: ByteNetwork, chunks: np.ndarray) -> np.ndarray:
    """Responses of every filter at every position: chunks x positions x filters."""
    out = net.filters[0].take(chunks[:, :CHUNK], axis=0)
    for k in range(1, WIDTH):
        out += net.filters[k].take(chunks[:, k:k + CHUNK], axis=0)
    return out


def _pool(strongest: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Mean and maximum over each text's chunks; zeros for a text without bytes."""
    out = np.zeros((len(per_text), 2 * FILTERS), np.float32)
    some = per_text > 0
    if some.any():
        first = (np.cumsum(per_text) - per_text)[some]
        out[some, :FILTERS] = np.add.reduceat(strongest, first) / per_text[some, None]
        out[some, FILTERS:] = np.maximum.reduceat(strongest, first)
    return out


def predict(net: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text, from all of its bytes."""
    chunks, per_text = cut_chunks(data, offsets)
    strongest = np.zeros((len(chunks), FILTERS), np.float32)
    for i in range(0, len(chunks), GROUP):
        strongest[i:i + GROUP] = respond(net, chunks[i:i + GROUP]).max(axis=1)
    pooled = _pool(np.maximum(strongest + net.offset, 0), per_text)
    return 1 / (1 + np.exp(-(pooled @ net.weights + net.bias)).astype(np.float64))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01,
          decay: float = 1e-4, seed: int = 1) -> ByteNetwork:
    """Fit by Adam on the logistic loss; only the winning position of a filter gets a gradient."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.2, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                      rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), 0.0)
    if not len(texts):
        return net
    share = float(np.clip(np.mean(labels), 0.01, 0.99))
    net.bias = float(np.log(share / (1 - share)))
    moments = {name: [np.zeros_like(getattr(net, name)), np.zeros_like(getattr(net, name))]
               for name in ("filters", "offset", "weights")}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            own = [texts[j] for j in order[i:i + batch]]
            y = labels[order[i:i + batch]]
            data = np.frombuffer(b"".join(own), np.uint8)
            chunks, per_text = cut_chunks(data, np.cumsum([0, *map(len, own)]))
            if not len(chunks):
                continue
            best = np.empty((len(chunks), FILTERS), np.int64)
            raw = np.empty((len(chunks), FILTERS), np.float32)
            for g in range(0, len(chunks), GROUP):
                response = respond(net, chunks[g:g + GROUP])
                best[g:g + GROUP] = response.argmax(axis=1)
                raw[g:g + GROUP] = response.max(axis=1)
            active = np.maximum(raw + net.offset, 0)
            pooled = _pool(active, per_text)
            error = ((1 / (1 + np.exp(-(pooled @ net.weights + net.bias))) - y) / len(y)).astype(np.float32)
            text_of = np.repeat(np.arange(len(own)), per_text)
            back = error[text_of, None] * net.weights[:FILTERS] / per_text[text_of, None]
            back = back + error[text_of, None] * net.weights[FILTERS:] * (active == pooled[text_of, FILTERS:])
            back = np.where(active > 0, back, 0).astype(np.float32)
            gradients = {"weights": pooled.T @ error + decay * net.weights, "offset": back.sum(axis=0),
                         "filters": decay * net.filters}
            rows, columns = np.arange(len(chunks))[:, None], np.arange(FILTERS)
            for k in range(WIDTH):
                np.add.at(gradients["filters"][k], (chunks[rows, best + k], columns), back)
            step += 1
            pace = rate * (1 - epoch / epochs)
            for name, gradient in gradients.items():
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                getattr(net, name)[...] -= (pace * mean / (1 - 0.9 ** step)
                                            / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8))
            net.bias -= rate * float(error.sum())
    return net


def fit_quality_network(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_documents: int = 4_000, max_bytes: int = 32_768,
                        **options) -> ByteNetwork:
    """Train on at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    Both bounds concern training only: it reads up to ``max_bytes`` of each of these texts,
    while predictions read every byte.  Null labels are left out.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_documents)
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id")
            .select("id", F.substring(F.encode("text", "utf-8"), 1, max_bytes).alias("text"), "label")
            .orderBy(F.xxhash64("id"), "id", "text", "label").limit(max_documents).collect())
    return train([bytes(r["text"]) for r in rows], np.array([r["label"] for r in rows], np.float32), **options)


def score_quality(docs: DataFrame, net: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score``: the probability of label 1 for every whole text.

    Null and empty texts get the score of a text without bytes; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches):
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(predict(shared.value, *text_bytes(block.column("text"))))],
                names=["id", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
