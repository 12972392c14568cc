"""Compare a Spark result with a DuckDB reference query over the same landed tables."""

from __future__ import annotations

import collections
import datetime
import glob
import math
import os

import duckdb


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{data_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def normalized(rows, digits: int = 9) -> collections.Counter:
    return collections.Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_matches(df, data_dir: str, sql: str, digits: int = 9) -> None:
    """The Spark DataFrame and the DuckDB query give the same multiset of rows."""
    cols, expected = duck_rows(data_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = normalized(df.collect(), digits)
    want = normalized(expected, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing, "
                             f"{sum((got - want).values())} extra; missing {missing}; "
                             f"extra {extra}")
