"""Which languages is a text written in?  A mixture of trigram profiles, fitted to each text.

Every language has a profile: how likely each character trigram is in it.  A text's
trigrams are taken as drawn from a mixture of the profiles.  Expectation-maximisation
estimates the mixture's proportions; a language joins the text's set only if it raises the
log-likelihood by more than a penalty that grows with the logarithm of the text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import free_name, text_blocks, text_bytes
from tessera.llm.trigrams import CODES, letter_symbols, trigram_codes, trigram_counts

UNKNOWN = "und"
STEPS = 12


@dataclass
class LanguageModel:
    """Profiles, stored by trigram, with an entry only for the languages that have the trigram.

    ``row_of`` maps a trigram code to its row; the entries of row r are ``first[r]`` to ``first[r + 1]``
    of ``column`` (the language) and ``log_p``.  ``unseen`` is each language's value for all other trigrams.
    """

    languages: list[str]
    row_of: np.ndarray
    first: np.ndarray
    column: np.ndarray
    log_p: np.ndarray
    unseen: np.ndarray

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """Log-probabilities of trigrams (rows) by language."""
        start, end = self.first[self.row_of[codes]], self.first[self.row_of[codes] + 1]
        size = end - start
        at = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
        out = np.tile(self.unseen, (len(codes), 1))
        out[np.repeat(np.arange(len(codes)), size), self.column[at]] = self.log_p[at]
        return out


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       smoothing: float = 0.5) -> LanguageModel:
    """Count the trigrams of every labelled text; rows without a language are left out.

    Every label with a letter in its texts gets a profile, however rare it is.
    """
    table = trigram_counts(labelled.where(F.col(lang_col).isNotNull()), text_col, lang_col,
                           letter_symbols).where("code != 0").toPandas().sort_values(["code", "grp"])
    languages = sorted(table["grp"].unique())
    column = table["grp"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int32)
    codes, size = np.unique(table["code"].to_numpy(np.int64), return_counts=True)
    row_of = np.full(CODES, len(codes), np.int32)
    row_of[codes] = np.arange(len(codes))
    first = np.concatenate([[0], np.cumsum(size), [len(table)]]).astype(np.int64)
    n = table["n"].to_numpy(np.float64)
    total = np.bincount(column, n, len(languages)) + smoothing * (len(codes) + 1)
    return LanguageModel(languages, row_of, first, column, np.log((n + smoothing) / total[column]).astype(np.float32),
                         np.log(smoothing / total).astype(np.float32))


def proportions(log_p: np.ndarray, counts: np.ndarray, penalty: float = 6.0) -> np.ndarray:
    """Each language's share of a text, given the log-likelihoods of its distinct trigrams (rows) by
    language and how often each occurs.

    Languages outside the selected set have share 0.
    """
    single = counts @ log_p.astype(np.float64)
    like, total = np.exp(log_p), counts.sum()
    weights = counts.astype(np.float32)

    def fit(members: np.ndarray) -> tuple[np.ndarray, float]:
        part = like[:, members]
        share = np.full(len(members), 1 / len(members), np.float32)
        for _ in range(STEPS):
            share *= (weights / (part @ share)) @ part / total
        return share, float(counts @ np.log(part @ share).astype(np.float64))

    out = np.zeros(log_p.shape[1])
    cost = penalty * np.log(total + 1)
    chosen = np.array([np.argmax(single)])
    best, share = float(single[chosen[0]]), np.ones(1)
    if len(single) > 1:
        full, most = fit(np.arange(len(single)))
        if most - best > cost:  # else no set of several languages can pay for itself
            for other in np.argsort(-full, kind="stable"):
                if other in chosen:
                    continue
                trial = np.append(chosen, other)
                trial_share, value = fit(trial)
                if value - best > cost:
                    chosen, best, share = trial, value, trial_share
    out[chosen] = share / share.sum()
    return out


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _judge(model: LanguageModel, block: pa.RecordBatch, column: str,
           symbols: np.ndarray) -> list[dict[str, float]]:
    """Language shares of every text of a block; an empty dictionary if a text has no letter."""
    texts = block.column(column)
    data, offsets = text_bytes(texts)
    codes = trigram_codes(data, offsets, symbols)
    out = []
    for i in range(len(texts)):
        own = codes[offsets[i]:offsets[i + 1]]
        own = own[own != 0]
        ascii_letter = len(own) and bool(((own & 127 >= 1) & (own & 127 <= 26)).any())
        if not model.languages or not len(own) or not ascii_letter and not _has_letter(texts[i].as_py() or ""):
            out.append({})
            continue
        found, counts = np.unique(own, return_counts=True)
        share = proportions(model.look_up(found), counts)
        out.append({model.languages[k]: float(share[k]) for k in np.flatnonzero(share)})
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, lang_pred, score, languages``.

    ``languages`` maps every language of the text to its share, ``lang_pred`` is the largest
    (ties: the first by name) and ``score`` its share.  A null or empty text, or one without
    a letter, has ``und``, 0 and an empty map.  Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict(batches):
        symbols = letter_symbols()
        for block in text_blocks(batches, "text"):
            shares = _judge(shared.value, block, "text", symbols)
            best = [max(sorted(s), key=s.get) if s else UNKNOWN for s in shares]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(best), pa.array([s.get(b, 0.0) for s, b in zip(shares, best)]),
                 pa.array([list(s.items()) for s in shares], pa.map_(pa.string(), pa.float64()))],
                names=["id", "lang_pred", "score", "languages"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        predict, f"id {id_type}, lang_pred string, score double, languages map<string,double>"
    ).withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    min_share: float = 0.5) -> DataFrame:
    """The documents, unchanged, whose main language makes up ``min_share`` of the text.

    Null and empty texts and texts without letters have no language and go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = free_name(docs.columns, "text_to_identify")
    width = len(docs.columns)

    def keep(batches):
        symbols = letter_symbols()
        for block in text_blocks(batches, column):
            shares = _judge(shared.value, block, column, symbols)
            mask = pa.array([max(s.values(), default=0.0) >= min_share for s in shares])
            yield block.select(range(width)).filter(mask)

    return docs.withColumn(column, F.col(text_col)).mapInArrow(keep, docs.schema)
