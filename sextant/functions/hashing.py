"""Reproducible row-level split positions.

A row's position ``u`` in ``[0, 1)`` is the first 8 hex digits of ``md5(seed + ':' + key)``
read as an unsigned 32-bit integer and divided by 2^32. It depends only on the key, so a
split built on it does not change with partitioning, ordering, or the engine that computes it,
unlike ``DataFrame.randomSplit``, whose membership moves when the input is repartitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def split_position(key: Column, seed: int) -> Column:
    """Deterministic ``u`` in ``[0, 1)`` for an integer or string key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
