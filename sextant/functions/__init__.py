"""Column expressions shared by the loaders and jobs."""

from sextant.functions.hashing import split_position
from sextant.functions.parse import parse_double, parse_int, parse_long
from sextant.functions.text import field, field_count, split_fields, tokens

__all__ = ["split_position", "parse_double", "parse_int", "parse_long", "field",
           "field_count", "split_fields", "tokens"]
