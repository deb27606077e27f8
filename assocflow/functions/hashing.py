"""Portable, repeatable hashing used for splits and random draws.

``unit_hash(text)`` is the first eight hex digits of the MD5 of the UTF-8 text read as an
unsigned integer and divided by 2^32, so the same row lands on the same side in any engine,
under any partitioning and on any retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0
_TWO_POW_53 = 9007199254740992.0


def unit_hash(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def keyed_unit_hash(prefix: str, key: Column) -> Column:
    """``unit_hash(prefix + key)`` with the key written in plain decimal."""
    return unit_hash(F.concat(F.lit(prefix), key.cast("string")))


def uniform(*parts: Column) -> Column:
    """A double in [0, 1) drawn from a 64-bit hash of the given columns (fast, deterministic)."""
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def choice(n: Column, *parts: Column) -> Column:
    """An integer in [0, n) drawn from a 64-bit hash of the given columns."""
    return F.pmod(F.xxhash64(*parts), n.cast("bigint")).cast("int")
