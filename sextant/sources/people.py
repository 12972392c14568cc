"""Person record loaders for ``id name age`` lines.

Lines split on the space character with trailing empty fields dropped, so a double space makes
an empty field. A record needs three fields; surplus fields are ignored. The text loader keeps
all three as nullable strings under names chosen at run time; the typed loader also requires
``id`` and ``age`` to be base-10 32-bit integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sextant.functions.parse import parse_int
from sextant.functions.text import field, field_count, split_fields

# Quarantine reasons for typed loading, in the order they are checked.
REASONS = ("short", "bad_id", "bad_age")
# Column names of the text loader, given as one space-separated string.
DEFAULT_FIELDS = "id name age"


def string_schema(names: str = DEFAULT_FIELDS) -> StructType:
    """Nullable string columns named by a space-separated list."""
    return StructType([StructField(n, StringType(), True) for n in names.split(" ")])


def parse_people(lines: DataFrame) -> DataFrame:
    """``line_id, value, id_text, name, age_text, id, age, reason`` (reason null when typed)."""
    f = split_fields(F.col("value"), " ")
    s = lines.select("line_id", "value", f.alias("__f"))
    id_text, name, age_text = (field(F.col("__f"), i) for i in range(3))
    reason = (F.when(field_count(F.col("__f")) < 3, F.lit("short"))
               .when(parse_int(id_text).isNull(), F.lit("bad_id"))
               .when(parse_int(age_text).isNull(), F.lit("bad_age")))
    return s.select("line_id", "value", id_text.alias("id_text"), name.alias("name"),
                    age_text.alias("age_text"), parse_int(id_text).alias("id"),
                    parse_int(age_text).alias("age"), reason.alias("reason"))


def load_people_strings(lines: DataFrame, names: str = DEFAULT_FIELDS) -> DataFrame:
    """Lines with at least three fields as ``line_id`` plus three text columns.

    The column names come from ``names`` at run time, as in a schema read from configuration.
    """
    schema = string_schema(names)
    if len(schema.fields) != 3:
        raise ValueError("expected three field names")
    f = split_fields(F.col("value"), " ")
    s = lines.select("line_id", f.alias("__f")).where(field_count(F.col("__f")) >= 3)
    return s.select("line_id", *[field(F.col("__f"), i).cast(fld.dataType).alias(fld.name)
                                 for i, fld in enumerate(schema.fields)])


def people_short_lines(lines: DataFrame) -> DataFrame:
    """Lines the text loader rejects: ``line_id, value, reason``."""
    f = split_fields(F.col("value"), " ")
    return (lines.select("line_id", "value", f.alias("__f"))
                 .where(field_count(F.col("__f")) < 3)
                 .select("line_id", "value", F.lit("short").alias("reason")))


def load_people_typed(lines: DataFrame) -> DataFrame:
    """Typed records: ``line_id, id, name, age`` (``id`` and ``age`` as int)."""
    return (parse_people(lines).where(F.col("reason").isNull())
                               .select("line_id", "id", "name", "age"))


def people_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that fail typing: ``line_id, value, reason``."""
    return (parse_people(lines).where(F.col("reason").isNotNull())
                               .select("line_id", "value", "reason"))
