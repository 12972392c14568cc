"""Field splitting with the conventions of the line formats read here.

Raw lines were produced by programs that split with Java's ``String.split(sep)``: leading and
inner empty fields are kept, trailing empty fields are dropped, an empty line yields one empty
field and a line made only of separators yields none. Spark's ``split`` keeps trailing empty
fields and returns an empty array for an empty string, so :func:`split_fields` adjusts both
ends with built-in expressions (no Python UDF; the whole thing stays in generated code).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(col: Column | str, sep: str) -> Column:
    """Split ``col`` on the single character ``sep``, dropping trailing empty fields.

    ``''`` gives ``['']``, a line of separators gives ``[]`` and ``null`` stays ``null``.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.rtrim(c, F.lit(sep))
    return (F.when(c == F.lit(""), F.array(F.lit("")))
             .when(stripped == F.lit(""), F.array().cast("array<string>"))
             .otherwise(F.split(stripped, re.escape(sep), -1)))


def field_count(fields: Column) -> Column:
    """Number of fields, 0 for a null array."""
    return F.coalesce(F.size(fields), F.lit(0))


def field(fields: Column, index: int) -> Column:
    """0-based field, null when the line is too short."""
    return F.get(fields, index)


def tokens(col: Column | str) -> Column:
    """Space-separated tokens of a text line, as in :func:`split_fields` with ``' '``.

    Tabs, punctuation, case and Unicode form are kept as written.
    """
    return split_fields(col, " ")
