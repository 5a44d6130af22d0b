"""Concatenate tokenised documents and cut the stream into fixed windows.

Two passes.  The first tokenises every document, appends the end token, and records where the
document starts within its partition.  Partition totals then give every partition its place in
the whole stream, and the second pass cuts at every multiple of the window.  A document that
crosses a window's edge leaves one piece on each side.  No text is shuffled, and only the last
window of the corpus can be short.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import stored, text_blocks

# How byte-level BPE splits a text before merging; the vocabulary was trained with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer runs overflow the backtracking of the fast library's splitter.
LONG_BLANKS = re.compile(r"\s{100000}")


@functools.cache
def load_encoding(ranks_path: str):
    """The tokenizer of a rank file; the next free id stands for ``<|endoftext|>``."""
    import tiktoken
    with open(ranks_path, "rb") as handle:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, handle)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


@functools.cache
def load_tokenizer(path: str):
    """The same vocabulary in a slower library, whose splitting has no limit."""
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def encode(text: str, ranks_path: str) -> list[int]:
    """Token ids of a whole text; very long blank runs need the ``.json`` file beside the rank file."""
    if LONG_BLANKS.search(text):
        return load_tokenizer(os.path.splitext(ranks_path)[0] + ".json").encode(text, add_special_tokens=False).ids
    return load_encoding(ranks_path).encode(text, allowed_special="all")


def tokenise(docs: DataFrame, id_col: str, text_col: str, ranks_path: str, end_id: int) -> DataFrame:
    """``id, part, start, n, ids``: token ids as little-endian 32-bit integers, with each
    document's start in its partition.  Null texts are empty: they have the end token alone."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode_all(batches):
        part, start = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches, "text"):
            ids = [np.array([*encode(t or "", ranks_path), end_id], "<u4")
                   for t in block.column("text").to_pylist()]
            n = np.array([len(x) for x in ids], np.int64)
            starts = start + np.cumsum(n) - n
            start += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.full(len(n), part, np.int32)), pa.array(starts), pa.array(n),
                 pa.array([x.tobytes() for x in ids], pa.binary())], names=["id", "part", "start", "n", "ids"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode_all, f"id {id_type}, part int, start long, n long, ids binary")


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 2048,
         end_id: int = 1, ranks_path: str | None = None) -> DataFrame:
    """Every piece of every document, with its place in a window.

    Columns: ``<id_col>, start`` (the document's tokens before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``doc_tokens`` (with the end
    token), ``sequence_id`` (the window), ``offset`` (in the window) and ``ids``, the tokens
    themselves.  ``ranks_path`` defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``.
    Repeated rows are packed each; an empty table gives no piece.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = stored(tokenise(docs, id_col, text_col, ranks_path, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per input partition: two numbers for every 100 MB or so of text.
    bases = totals.select(F.col("part").alias("of"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = (tokens.join(F.broadcast(bases), F.col("part") == F.col("of"))
              .select("id", (F.col("base") + F.col("start")).alias("at"), "n", "ids"))

    def cut(batches):
        for block in text_blocks(batches, "ids"):
            rows, columns = [], [[] for _ in range(7)]
            for i, (at, n, ids) in enumerate(zip(*(block.column(c).to_pylist() for c in ("at", "n", "ids")))):
                edges = [at, *range((at // window + 1) * window, at + n, window), at + n]
                for start, end in zip(edges, edges[1:]):
                    piece = ids[4 * (start - at):4 * (end - at)]
                    rows.append(i)
                    for column, value in zip(columns, (start - at, end - start, zlib.crc32(piece), n,
                                                       start // window, start % window, piece)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:6]),
                 _id_lists(columns[6])],
                names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    id_type = placed.schema["id"].dataType.simpleString()
    return placed.mapInArrow(
        cut, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
             "offset long, ids array<int>").withColumnRenamed("id", id_col)


def _id_lists(pieces: list[bytes]) -> pa.Array:
    values = np.frombuffer(b"".join(pieces), "<u4").astype(np.int32)
    offsets = np.cumsum([0, *(len(p) // 4 for p in pieces)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
