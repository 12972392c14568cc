"""Task parallelism for thinly split inputs.

A Parquet file is split by row group, so a small landed file with one row group is scanned by
one task, and every narrow step after it (parsing, scoring, model iterations over a cached
copy) runs in that one task. :func:`spread` redistributes such inputs over the cluster's
default parallelism. On large inputs, which already scan in more tasks than that, it changes
nothing and adds no shuffle.

When ``key`` is given the rows are hash-partitioned on it, so a following deduplication or
aggregation on the same key reuses this exchange instead of adding its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str | None = None, min_partitions: int | None = None
           ) -> DataFrame:
    """``df`` with at least ``min_partitions`` (default: default parallelism) partitions."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)
