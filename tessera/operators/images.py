"""Image files to fixed-size grey vectors.

Rows look like Spark's ``binaryFile`` source (``path, content, ...``).  Each
Arrow batch is decoded in the task that holds it: PNG chunks are inflated
with ``zlib`` and un-filtered with NumPy, then sampled on a fixed grid and
converted to grey.  Files that do not decode get a reason and no vector.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class DecodeError(ValueError):
    pass


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa_, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa_ <= pb and pa_ <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, width: int, height: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    if len(raw) < height * (stride + 1):
        raise DecodeError("truncated image data")
    data = np.frombuffer(raw, dtype=np.uint8, count=height * (stride + 1)).reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int64)
    for r in range(height):
        kind = int(data[r, 0])
        line = data[r, 1:].astype(np.int64)
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = np.cumsum(line.reshape(width, bpp), axis=0).reshape(-1) % 256
        elif kind == 2:
            cur = (line + prev) % 256
        elif kind in (3, 4):
            # Sequential along the row: one pixel (all its channels) per step.
            cur = line.reshape(width, bpp).copy()
            up_row = prev.reshape(width, bpp)
            left = np.zeros(bpp, dtype=np.int64)
            up_left = np.zeros(bpp, dtype=np.int64)
            for i in range(width):
                up = up_row[i]
                if kind == 3:
                    pred = (left + up) >> 1
                else:
                    p = left + up - up_left
                    pa_, pb, pc = np.abs(p - left), np.abs(p - up), np.abs(p - up_left)
                    pred = np.where((pa_ <= pb) & (pa_ <= pc), left, np.where(pb <= pc, up, up_left))
                cur[i] = (cur[i] + pred) & 0xFF
                left = cur[i]
                up_left = up
            cur = cur.reshape(-1)
        else:
            raise DecodeError(f"unknown filter {kind}")
        out[r] = cur
        prev = cur
    return out


def decode_png(content: bytes) -> tuple[np.ndarray, int]:
    """Decode an 8-bit, non-interlaced PNG to (height, width, channels) and its colour type."""
    if not content.startswith(PNG_SIGNATURE):
        raise DecodeError("not a PNG file")
    pos, header, palette, idat = 8, None, None, []
    while pos + 8 <= len(content):
        length, kind = struct.unpack(">I4s", content[pos:pos + 8])
        body = content[pos + 8:pos + 8 + length]
        if len(body) < length:
            raise DecodeError("truncated chunk")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            break
        pos += 12 + length
    if header is None or not idat:
        raise DecodeError("missing header or data")
    width, height, depth, colour, _, _, interlace = header
    if depth != 8 or interlace != 0 or colour not in CHANNELS:
        raise DecodeError("unsupported PNG layout")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(f"bad compressed data: {exc}") from exc
    bpp = CHANNELS[colour]
    pixels = _unfilter(raw, width, height, bpp).reshape(height, width, bpp)
    if colour == 3:
        if palette is None:
            raise DecodeError("palette image without palette")
        pixels = palette[np.clip(pixels[:, :, 0], 0, len(palette) - 1)]
    return pixels, colour


def grey_grid(pixels: np.ndarray, colour: int, rows: int = 50, cols: int = 50) -> np.ndarray:
    """Nearest-sample resize (no aspect kept) and 8-bit grey, flattened by row.

    Source row ``floor((i + 0.5) * H / rows)``, column likewise; grey is the
    value itself for grey images, else ``(77 R + 150 G + 29 B + 128) >> 8``.
    """
    h, w = pixels.shape[:2]
    ri = np.floor((np.arange(rows) + 0.5) * h / rows).astype(int)
    ci = np.floor((np.arange(cols) + 0.5) * w / cols).astype(int)
    sample = pixels[ri][:, ci].astype(np.int64)
    if colour in (0, 4):
        grey = sample[:, :, 0]
    else:
        grey = (77 * sample[:, :, 0] + 150 * sample[:, :, 1] + 29 * sample[:, :, 2] + 128) >> 8
    return grey.reshape(-1).astype(np.float64)


BATCH_VALUES = 1 << 20


IMAGE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("reason", T.StringType()),
])


def image_vectors(files: DataFrame, rows: int = 50, cols: int = 50) -> DataFrame:
    """``path, features, reason`` for every file; decoded files have a null reason.

    About ``BATCH_VALUES`` grey levels are in a task's memory at once, however many files a batch has.
    """
    step = max(1, BATCH_VALUES // (rows * cols))

    def decode_batches(batches):
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            feats, reasons = [], []
            for content in contents:
                try:
                    pixels, colour = decode_png(content or b"")
                    feats.append(grey_grid(pixels, colour, rows, cols))
                    reasons.append(None)
                except (DecodeError, ValueError, struct.error) as exc:
                    feats.append(None)
                    reasons.append(str(exc)[:200] or "undecodable")
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(feats, pa.list_(pa.float64())),
                 pa.array(reasons, pa.string())], names=["path", "features", "reason"])

    return files.select("path", "content").mapInArrow(decode_batches, IMAGE_SCHEMA)
