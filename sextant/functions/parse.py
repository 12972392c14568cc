"""Strict number parsing for untrusted text fields.

Spark's casts are lenient (they trim spaces, accept ``1.0`` for integers via some paths, and
``1d``, ``NaN`` or ``Infinity`` for doubles), so every parser here first checks the text
against a plain decimal grammar and then uses ``try_cast``, which turns overflow into null.
Each parser returns null when the text is not acceptable; callers test ``isNull()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer: one optional sign, then digits only (no spaces, decimal point or exponent).
# Patterns end in \z, not $: Java's $ also matches before a final line break, and the cast
# that follows would trim that break away.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Finite decimal literal: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. NaN, infinity, hex, type suffixes and spaces are rejected.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_POS_INF = float("inf")


def parse_long(col: Column) -> Column:
    """64-bit integer or null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def parse_int(col: Column) -> Column:
    """32-bit integer or null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def parse_double(col: Column) -> Column:
    """Finite double or null; text that overflows to infinity (``1e400``) is null."""
    d = col.try_cast("double")
    return F.when(col.rlike(DECIMAL_PATTERN) & (F.abs(d) < F.lit(_POS_INF)), d)


def parse_double_array(fields: Column) -> Column:
    """Element-wise :func:`parse_double` over an array of text fields."""
    return F.transform(fields, parse_double)


def all_present(values: Column) -> Column:
    """True when no element of the array is null (an empty array counts as complete)."""
    return F.coalesce(~F.exists(values, lambda v: v.isNull()), F.lit(False))
