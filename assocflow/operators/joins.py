"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest size, in units of UNIT_BYTES, of a lookup table that is shipped whole to every task: a
#: million short rows, or fewer long ones.
BROADCAST_LIMIT = 1_000_000
UNIT_BYTES = 256


def units(*columns: Column) -> Column:
    """Size of a row with these columns in started units of 256 bytes, as text."""
    lengths = [F.coalesce(F.octet_length(c.cast("string")), F.lit(0)) for c in columns]
    return F.ceil((sum(lengths[1:], lengths[0]) + 1) / UNIT_BYTES)


def checked_broadcast(small: DataFrame, limit: int = BROADCAST_LIMIT) -> tuple[DataFrame, bool]:
    """Return (``small`` marked for broadcast, True) if its size is at most ``limit`` units, else (``small``, False).

    The sum is a cheap action over an already-aggregated table; beyond the limit the caller's
    join falls back to a shuffle join planned by Catalyst (with adaptive skew handling).
    """
    size = small.limit(limit + 1).agg(F.sum(units(*[F.col(f"`{c}`") for c in small.columns]))).first()[0] or 0
    return (F.broadcast(small), True) if size <= limit else (small, False)


def lookup_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "left", limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Join a per-key lookup table (one row per key) onto a large table without a skewed shuffle."""
    side, _ = checked_broadcast(small, limit)
    return big.join(side, on=on, how=how)
