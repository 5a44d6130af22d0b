"""Character trigrams of whole texts as 21-bit codes, and their counts over a corpus.

Bytes are folded to 128 symbols, so a table of trigrams has at most 2^21 entries,
however much text it was counted from; it can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import text_blocks, text_bytes

BITS = 7
CODES = 1 << 3 * BITS


def letter_symbols() -> np.ndarray:
    """Letters without case; other ASCII characters are all 0; other bytes keep most of their value."""
    byte = np.arange(256)
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    letter = (lower >= 97) & (lower <= 122)
    out = np.where(letter, lower - 96, 0)
    out = np.where((byte >= 0x80) & (byte < 0xC0), 27 + byte - 0x80, out)
    return np.where(byte >= 0xC0, 91 + (byte - 0xC0) % 37, out).astype(np.uint32)


def character_symbols() -> np.ndarray:
    """Printable ASCII as it is, white space and controls as 0, other bytes in 33 groups."""
    byte = np.arange(256)
    out = np.where((byte > 0x20) & (byte < 0x7F), byte - 0x20, 0)
    out = np.where((byte >= 0x80) & (byte < 0xC0), 95 + (byte & 31), out)
    return np.where(byte >= 0xC0, 127, out).astype(np.uint32)


def trigram_codes(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """One code per byte: the symbol and its two predecessors in the same text (0 before its start)."""
    symbol = symbols[data]
    codes = symbol.copy()
    codes[1:] |= symbol[:-1] << BITS
    codes[2:] |= symbol[:-2] << 2 * BITS
    starts = offsets[:-1][np.diff(offsets) > 0]
    codes[starts] = symbol[starts]
    second = offsets[:-1][np.diff(offsets) > 1] + 1
    codes[second] &= (1 << 2 * BITS) - 1
    return codes


def trigram_counts(docs: DataFrame, text_col: str, group_col: str,
                   symbols: Callable[[], np.ndarray]) -> DataFrame:
    """``grp, code, n``: how often every trigram occurs in all texts of each group.

    Each block of texts is counted before anything is shuffled.
    """
    columns = docs.select(F.col(group_col).cast("string").alias("grp"), F.col(text_col).alias("text"))

    def count(batches):
        table = symbols()
        for block in text_blocks(batches, "text"):
            data, offsets = text_bytes(block.column("text"))
            codes = trigram_codes(data, offsets, table)
            groups = pc.dictionary_encode(pc.fill_null(block.column("grp"), ""))
            names, member = groups.dictionary, groups.indices.to_numpy()
            keys = np.repeat(member.astype(np.int64), np.diff(offsets)) * CODES + codes
            found, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(found // CODES)), pa.array((found % CODES).astype(np.int32)),
                 pa.array(n.astype(np.int64))], names=["grp", "code", "n"])

    return (columns.mapInArrow(count, "grp string, code int, n long")
            .groupBy("grp", "code").agg(F.sum("n").alias("n")))
