"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension side within both bounds is shipped to every task instead of shuffling the large side.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 100_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` marked for broadcast when it has few rows and little text.

    The check reads at most ``max_rows + 1`` rows and adds up the bytes of their texts, arrays,
    maps and structs (as JSON), and 8 for any other value. A larger side is returned unmarked, so
    the planner falls back to a shuffled sort-merge join (and adaptive execution may still convert
    it at run time).
    """
    def size_of(name: str, kind: str) -> Column:
        if kind in ("string", "binary"):
            return F.coalesce(F.octet_length(name), F.lit(0))
        nested = kind.startswith(("array", "map", "struct"))
        return F.octet_length(F.to_json(F.struct(name))) if nested else F.lit(8)

    sizes = [size_of(name, kind) for name, kind in df.dtypes]
    rows, size = df.limit(max_rows + 1).agg(
        F.count("*"), F.coalesce(F.sum(sum(sizes, F.lit(0)).cast("bigint")), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def join_facts(rows: DataFrame, facts: DataFrame, key: str, is_busy: Column) -> DataFrame:
    """``rows`` with the columns of ``facts``, one row per ``key``, without a task per busy key.

    ``is_busy`` marks the facts of keys that very many rows have. The caller chooses it so that
    few can be: those are sent to every task, and only the other rows are shuffled by their key.
    Both tables are read twice, so they should be stored.
    """
    busy = F.broadcast(facts.where(is_busy))
    others = rows.join(busy.select(key), key, "left_anti")
    return rows.join(busy, key).unionByName(others.join(facts.where(~is_busy), key))
