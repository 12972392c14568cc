"""Contiguous slices of a table in id order, found without sorting or numbering its rows.

A slice starts at the row of a certain rank. The id of that row is found by counting: rows are
counted per range of ids, the range that holds the rank is divided again, and so on until a range
is a single id. Every pass is one aggregation with at most ``2 ** RANGE_BITS`` counts as its
result, whatever the number of rows. Then a row's slice is a comparison with a few constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 12


def id_at_rank(rows: DataFrame, id_col: str, rank: int) -> int:
    """The id at 0-based ``rank`` in ascending order; ``id_col`` holds 64-bit integers.

    ``rank`` must be below the number of rows whose id is not null.
    """
    ids = rows.select(F.col(id_col).cast("bigint").alias("id"))
    low, high = ids.agg(F.min("id"), F.max("id")).first()
    shift = 0
    while (high >> shift) - (low >> shift) >= 2 ** RANGE_BITS:
        shift += 1
    while True:
        counts = (ids.where(F.col("id").between(low, high))
                     .groupBy(F.shiftright("id", shift).alias("range")).count().collect())
        for part, count in sorted(counts):
            if rank < count:
                break
            rank -= count
        if shift == 0:
            return part
        low, high = part << shift, ((part + 1) << shift) - 1
        shift = max(0, shift - RANGE_BITS)


def contiguous_slice(rows: DataFrame, id_col: str, slices: int) -> Column:
    """Slice 0..slices-1 of each row when ``rows`` in id order are cut into equal runs.

    Slice ``s`` starts at rank ``floor(s * n / slices)``. Rows that share an id share a slice.
    """
    n = rows.where(F.col(id_col).isNotNull()).count()
    starts = [id_at_rank(rows, id_col, s * n // slices) for s in range(1, slices)] if n else []
    reached = [(F.col(id_col) >= F.lit(start)).cast("int") for start in starts]
    return sum(reached, F.lit(0)).cast("int")
