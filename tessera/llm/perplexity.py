"""Quality rules: repetition and length rules on words, and a perplexity band per language.

The language model is a character trigram model with modified Kneser-Ney smoothing.  Spark
counts the trigrams of all documents, for each language; the smoothed log-probabilities are
kept in arrays sorted by trigram code and looked up by binary search.  A document whose
perplexity lies far outside its language's usual range, on either side, is rejected: below
it lies machine-made repetition, above it garbled text.  A document's perplexity is the median
over its pieces of about 100 bytes, so that one key or one quoted line doesn't condemn it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import stored, text_blocks, text_bytes
from tessera.llm.trigrams import BITS, CODES, character_symbols, trigram_codes, trigram_counts

PAIRS = 1 << 2 * BITS
SYMBOLS = 1 << BITS
WINDOW = 8
PIECE_BYTES = 100
# Characters that mark markup or garbled text when frequent.
SYMBOL_BYTES = b"#*$%&|<>"


@dataclass
class TrigramModel:
    """``codes`` (sorted) and ``log_p`` of the trigrams seen; the rest back off to a pair's context."""

    codes: np.ndarray
    log_p: np.ndarray
    log_backoff: np.ndarray
    log_pair: np.ndarray

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Natural log-probability of each trigram's last symbol after its first two."""
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        seen = self.codes[at] == codes
        return np.where(seen, self.log_p[at],
                        self.log_backoff[codes >> BITS] + self.log_pair[codes & (PAIRS - 1)])


def _discounted(counts: np.ndarray, context: np.ndarray, contexts: int):
    """Discounted relative frequencies and the mass each context leaves to the shorter history.

    Modified Kneser-Ney: separate discounts for counts of one, two and three or more,
    estimated from the numbers of entries that occur once to four times.
    """
    n = [max(int((counts == k).sum()), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    cut = np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], 0.05, [1, 0.95, 1.9, 2.9])
    discount = cut[np.minimum(counts, 3).astype(np.int64)]
    total = np.bincount(context, counts, contexts)
    left = np.bincount(context, discount, contexts)
    safe = np.maximum(total, 1)
    return (counts - discount) / safe[context], np.where(total > 0, left / safe, 1.0)


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> TrigramModel:
    """The smoothed model of trigram counts; ``codes`` must be sorted, distinct and not empty."""
    codes = codes.astype(np.int64)
    pair, before = np.unique(codes & (PAIRS - 1), return_counts=True)
    last, before_last = np.unique(pair & (SYMBOLS - 1), return_counts=True)
    p1 = np.full(SYMBOLS, 1 / SYMBOLS)
    part, left = _discounted(before_last.astype(float), np.zeros(len(last), np.int64), 1)
    p1 *= left[0]
    p1[last] += part
    part, left = _discounted(before.astype(float), pair >> BITS, SYMBOLS)
    p2 = np.repeat(left, SYMBOLS) * np.tile(p1, SYMBOLS)
    p2[pair] += part
    part, left = _discounted(counts.astype(float), codes >> BITS, PAIRS)
    p3 = part + left[codes >> BITS] * p2[codes & (PAIRS - 1)]
    return TrigramModel(codes.astype(np.uint32), np.log(p3).astype(np.float32),
                        np.log(left).astype(np.float32), np.log(p2).astype(np.float32))


def fit_perplexity_models(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                          min_share: float = 0.001) -> dict[str, TrigramModel]:
    """A model per language, counted over all texts, and one for the rest under ``""``.

    The rest are texts without a language and languages with less than ``min_share`` of all
    text; the share bounds the number of models.  The dictionary is empty if there is no text.
    """
    counts = stored(trigram_counts(docs, text_col, lang_col, character_symbols), "trigram-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    large = [r["grp"] for r in counts.groupBy("grp").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_share * total).collect()]
    pooled = F.when(F.col("grp").isin(large), F.col("grp")).otherwise("")
    table = counts.groupBy(pooled.alias("grp"), "code").agg(F.sum("n").alias("n")).toPandas()
    every = table.groupby("code", as_index=False)["n"].sum().assign(grp="")
    if not (table["grp"] == "").any():  # so that a text of an unseen language has a model
        table = pd.concat([table, every])
    return {name: kneser_ney(part["code"].to_numpy(), part["n"].to_numpy())
            for name, part in table.sort_values("code").groupby("grp")}


def word_signals(text: bytes) -> tuple[int, int, int]:
    """Number of words, of repeated lines and of words in repeated 8-word windows.

    Words are runs of anything but ASCII white space.  A line counts if it has a word and
    equals an earlier line; a word counts if any 8-word window around it occurs twice or more.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    n = len(words)
    if n <= WINDOW:
        return n, duplicates, 0
    one = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    ends = n - WINDOW + 1
    window = np.zeros(ends, np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + (one[k:k + ends] ^ (one[k:k + ends] >> np.uint64(29)))
    order = np.sort(window)
    repeated = order[1:][order[1:] == order[:-1]]
    if not len(repeated):
        return n, duplicates, 0
    starts = np.flatnonzero(np.isin(window, repeated))
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return n, duplicates, int((np.cumsum(edge) > 0).sum())


def typical_surprise(log_p: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Median negative log-probability per byte over the pieces of each text (0 for empty ones)."""
    total = np.concatenate([[0], np.cumsum(log_p, dtype=np.float64)])
    out = np.zeros(len(offsets) - 1)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        if end > start:
            pieces = (end - start) // PIECE_BYTES + 1
            edges = start + (end - start) * np.arange(pieces + 1) // pieces
            out[i] = -np.median(np.diff(total[edges]) / np.maximum(np.diff(edges), 1))
    return out


def score_documents(docs: DataFrame, models: dict[str, TrigramModel], id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Word signals and ``log_perplexity`` (natural log, per byte; null without text) of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).cast("string").alias("lang"))

    def score(batches):
        known = shared.value
        symbols = character_symbols()
        is_symbol = np.isin(np.arange(256), np.frombuffer(SYMBOL_BYTES, np.uint8))
        is_space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        starts_character = (np.arange(256) & 0xC0) != 0x80
        for block in text_blocks(batches, "text"):
            data, offsets = text_bytes(block.column("text"))
            codes = trigram_codes(data, offsets, symbols)
            lang = [x if x in known else "" for x in pc.fill_null(block.column("lang"), "").to_pylist()]
            owner = np.repeat(np.array(lang, object), np.diff(offsets)) if len(set(lang)) > 1 else None
            log_p = np.zeros(len(codes), np.float32)
            for name in set(lang) if len(codes) else ():
                own = slice(None) if owner is None else owner == name
                log_p[own] = known[name].score(codes[own])

            def per_text(values):
                return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[offsets])

            raw = data.tobytes()
            signals = [word_signals(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            size = np.diff(offsets)
            n_words, n_lines, n_repeat = np.array(signals, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(lang, pa.string()), pa.array(n_words),
                 pa.array(per_text((starts_character & ~is_space)[data]).astype(np.int64)),
                 pa.array(per_text(is_symbol[data]).astype(np.int64)), pa.array(n_lines), pa.array(n_repeat),
                 pa.array(typical_surprise(log_p, offsets), mask=size == 0)],
                names=["id", "model", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "log_perplexity"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, model string, n_words long, word_chars long, "
                                  "n_symbols long, n_dup_lines long, n_repeat_words long, "
                                  "log_perplexity double").withColumnRenamed("id", id_col)


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang", min_words: int = 20, max_repeat_percent: int = 30,
                        width: float = 4.0) -> DataFrame:
    """Every document with its signals, ``base_failed`` and the final verdict ``kept``.

    ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` of the words in
    repeated windows.  The others are kept if their log-perplexity is within ``width``
    interquartile ranges of the quartiles of their language (taken over the documents that
    pass the base rules).  Null and empty texts have zero counts and fail.  Repeated rows
    each get a row.
    """
    models = fit_perplexity_models(docs, text_col, lang_col)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    scored = stored(score_documents(docs, models, id_col, text_col, lang_col)
                    .withColumn("base_failed", failed), "perplexities")
    quartiles = scored.where("not base_failed").groupBy("model").agg(
        F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q"))
    spread = width * (F.col("q")[1] - F.col("q")[0])
    bands = quartiles.select(F.col("model").alias("band"), (F.col("q")[0] - spread).alias("lower"),
                             (F.col("q")[1] + spread).alias("upper"))
    # One row per model, and the models are bounded in number.
    joined = scored.join(F.broadcast(bands), F.col("model") == F.col("band"), "left")
    inside = F.col("log_perplexity").between(F.col("lower"), F.col("upper"))
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "log_perplexity", "lower", "upper")
