"""Reproducible weighted splits keyed on a row id.

Membership depends only on the key (see :func:`sextant.functions.hashing.split_position`), so
a split is stable under repartitioning, reordering and reruns, and is computed inside the scan
(no sampling job, no shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.functions.hashing import split_position

# Seed of every split in the training jobs.
SPLIT_SEED = 11


def part_of(u: F.Column, cuts: Sequence[float], names: Sequence[str]) -> F.Column:
    """Name of the part ``u`` falls in: ``names[i]`` for ``cuts[i-1] <= u < cuts[i]``."""
    if len(names) != len(cuts) + 1:
        raise ValueError("need one more name than cut points")
    expr = F.when(u < cuts[0], F.lit(names[0]))
    for cut, name in zip(cuts[1:], names[1:-1]):
        expr = expr.when(u < cut, F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def split_parts(df: DataFrame, cuts: Sequence[float], key: str = "line_id",
                seed: int = SPLIT_SEED) -> list[DataFrame]:
    """Disjoint, covering parts for ``[0, cuts[0])``, ``[cuts[0], cuts[1])``, ... ``[cuts[-1], 1)``."""
    u = split_position(F.col(key), seed)
    bounds = [0.0, *cuts, 1.0]
    return [df.where((u >= lo) & (u < hi)) if lo > 0 else df.where(u < hi)
            for lo, hi in zip(bounds[:-1], bounds[1:])]


def label_split(df: DataFrame, cuts: Sequence[float], names: Sequence[str],
                key: str = "line_id", seed: int = SPLIT_SEED) -> DataFrame:
    """``key, u, part`` for every row."""
    u = split_position(F.col(key), seed)
    return df.select(F.col(key), u.alias("u"), part_of(u, cuts, names).alias("part"))
