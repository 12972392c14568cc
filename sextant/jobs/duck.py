"""SQL fragments for the DuckDB reference queries kept beside the jobs.

The reference queries restate each job's result in plain SQL over the landed tables, so tests
can check the Spark plans against an independent engine. These helpers spell the shared
parsing rules once: Java-style splitting (trailing empty fields dropped, ``''`` gives one empty
field) and the strict integer / decimal grammars of :mod:`sextant.functions.parse`.
"""

from __future__ import annotations

INTEGER_RE = "[+-]?[0-9]+"
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def split(col: str, sep: str) -> str:
    """DuckDB list of ``col`` split on ``sep`` with trailing empty fields dropped."""
    return (f"(CASE WHEN {col} = '' THEN [''] "
            f"WHEN rtrim({col}, '{sep}') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, '{sep}'), '{sep}') END)")


def as_long(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{INTEGER_RE}') THEN TRY_CAST({expr} AS BIGINT) END)"


def as_int(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{INTEGER_RE}') THEN TRY_CAST({expr} AS INTEGER) END)"


def as_double(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '{DECIMAL_RE}') "
            f"AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END)")


def split_u(key: str, seed: int = 11) -> str:
    """The md5 split position of :func:`sextant.functions.hashing.split_position`."""
    return (f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"
            f" / 4294967296)")
