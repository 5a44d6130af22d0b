"""Portable hashes built from MD5, so that DuckDB can repeat every draw.

All three read hexadecimal digits of ``md5(text)`` (UTF-8 bytes):

- ``md5_bucket``: first 8 hex digits as an unsigned integer, modulo a width;
- ``md5_uniform``: first 8 hex digits divided by 2^32, a number in [0, 1);
- ``md5_id64``: first 16 hex digits read as a two's-complement 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_prefix32(text: Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` as a non-negative bigint."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_bucket(text: Column, width: int) -> Column:
    """Hash bucket in ``[0, width)`` of a string."""
    return F.pmod(md5_prefix32(text), F.lit(width)).cast("int")


def md5_uniform(text: Column) -> Column:
    """A repeatable uniform draw in [0, 1) from a string key."""
    return md5_prefix32(text) / F.lit(TWO_POW_32)


def keyed_uniform(seed: int, *keys: Column) -> Column:
    """Uniform draw from the text ``seed:key1:key2...``."""
    parts = [F.lit(str(seed))] + [k.cast("string") for k in keys]
    return md5_uniform(F.concat_ws(":", *parts))


def md5_id64(text: Column) -> Column:
    """Signed 64-bit id from the first 16 hex digits of the MD5 of ``text``.

    ``conv`` with a negative target base reads the digits as a signed
    two's-complement number, so the full 64-bit range is used.
    """
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("bigint")
