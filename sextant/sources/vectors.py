"""Loaders for numeric training lines: points, connection records and labelled rows.

Every loader returns two tables built from one parse expression: the typed rows
(``line_id`` plus ``label`` and/or ``features array<double>``) and the quarantine
(``line_id, value, reason``). Numbers must be finite decimal literals
(:data:`sextant.functions.parse.DECIMAL_PATTERN`); fields are split with trailing empty
fields dropped (:func:`sextant.functions.text.split_fields`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.functions.parse import all_present, parse_double, parse_double_array
from sextant.functions.text import field, field_count, split_fields


@dataclass(frozen=True)
class Parsed:
    """One line as an array of one struct ``label, features, reason``.

    ``reason`` is the first failing check, null when the line is valid.
    """
    row: Column
    labelled: bool = True


def _parsed(fields: Column, numbers: Callable[[Column], Column],
            check: Callable[[Column, Column], tuple[Column | None, Column, Column]]) -> Parsed:
    """``check(fields, numbers(fields))``, with both computed once however often they are used.

    Reading numbers is most of a load's work, and the checks refer to them again and again.
    """
    labelled = []

    def checked(f: Column, values: Column) -> Column:
        label, features, reason = check(f, values)
        labelled.append(label is not None)
        return F.struct((F.lit(None) if label is None else label).alias("label"),
                        features.alias("features"), reason.alias("reason"))

    row = F.transform(F.array(fields), lambda f: F.get(
        F.transform(F.array(numbers(f)), lambda values: checked(f, values)), F.lit(0)))
    return Parsed(row, labelled[0])


def parse_points(value: Column, dims: int = 3) -> Parsed:
    """``x y z``: exactly ``dims`` space-separated finite numbers."""
    return _parsed(split_fields(value, " "), parse_double_array, lambda f, values: (
        None, values, F.when(field_count(f) != dims, F.lit("wrong_width"))
                       .when(~all_present(values), F.lit("not_a_number"))))


# Connection records: 18 comma fields; fields 1-3 are text (protocol, service, status) and the
# last is the traffic label, so features are field 0 and fields 4-16 (0-based).
CONNECTION_FIELDS = 18
# Records with short plain numbers, which are surely valid: nearly all of them.
_PLAIN_NUMBER = r"-?[0-9]{1,15}(?:\.[0-9]{1,15})?"
PLAIN_CONNECTION = (rf"^{_PLAIN_NUMBER},[^,]*,[^,]*,[^,]*(?:,{_PLAIN_NUMBER}){{{CONNECTION_FIELDS - 5}}},[^,]+\z")


def parse_connection(value: Column) -> Parsed:
    """Connection CSV: 14 numeric features and the label, kept as written."""
    def numbers(f: Column) -> Column:
        return parse_double_array(F.concat(F.slice(f, 1, 1), F.slice(f, 5, CONNECTION_FIELDS - 5)))

    return _parsed(split_fields(value, ","), numbers, lambda f, values: (
        field(f, CONNECTION_FIELDS - 1), values,
        F.when(field_count(f) != CONNECTION_FIELDS, F.lit("wrong_width"))
         .when(~all_present(values), F.lit("not_a_number"))))


def connection_label(value: Column) -> Column:
    """Last comma field of any line, ``''`` when the line has no fields."""
    f = split_fields(value, ",")
    return F.coalesce(F.element_at(f, -1), F.lit(""))


def parse_label_first(value: Column, width: int, non_negative: bool = False) -> Parsed:
    """``label,f1 f2 ...``: a finite label, then exactly ``width`` space-separated numbers.

    Surplus comma fields are ignored. ``non_negative`` rejects negative features (counts).
    """
    def check(f: Column, values: Column) -> tuple[Column, Column, Column]:
        label = parse_double(field(f, 0))
        reason = (F.when(field_count(f) < 2, F.lit("short"))
                   .when(label.isNull(), F.lit("bad_label"))
                   .when(field_count(values) != width, F.lit("wrong_width"))
                   .when(~all_present(values), F.lit("not_a_number")))
        if non_negative:
            reason = reason.when(F.exists(values, lambda v: v < 0), F.lit("negative"))
        return label, values, reason

    return _parsed(split_fields(value, ","),
                   lambda f: parse_double_array(split_fields(field(f, 1), " ")), check)


def parse_label_last(value: Column, width: int, classes: int) -> Parsed:
    """Numeric CSV of ``width`` features then a class ``1..classes``; label = class - 1."""
    def check(f: Column, values: Column) -> tuple[Column, Column, Column]:
        cls = F.try_element_at(values, F.lit(-1))
        reason = (F.when(field_count(f) != width + 1, F.lit("wrong_width"))
                   .when(~all_present(values), F.lit("not_a_number"))
                   .when(~cls.isin(*[float(c) for c in range(1, classes + 1)]),
                         F.lit("bad_class")))
        return cls - 1, F.slice(values, 1, width), reason

    return _parsed(split_fields(value, ","), parse_double_array, check)


def typed_rows(lines: DataFrame, parsed: Parsed, label_type: str | None = "double"
               ) -> DataFrame:
    """Valid lines: ``line_id[, label], features``."""
    rows = lines.select("line_id", F.inline(parsed.row)).where(F.col("reason").isNull())
    label = [F.col("label").cast(label_type).alias("label")] if parsed.labelled else []
    return rows.select("line_id", *label, "features")


def quarantine_rows(lines: DataFrame, parsed: Parsed) -> DataFrame:
    """Invalid lines: ``line_id, value, reason``."""
    return (lines.select("line_id", "value", F.inline(parsed.row)).select("line_id", "value", "reason")
                 .where(F.col("reason").isNotNull()))


# Widths and class counts of the training tables.
BAYES_WIDTH = 4
REGRESSION_WIDTH = 2
COVER_WIDTH = 12
COVER_CLASSES = 7


def load_points(lines: DataFrame) -> DataFrame:
    """``line_id, features`` (x, y, z)."""
    return typed_rows(lines, parse_points(F.col("value")), None)


def load_connection_features(lines: DataFrame) -> DataFrame:
    """``line_id, label, features`` (14 doubles); label as written."""
    return typed_rows(lines, parse_connection(F.col("value")), "string")


def load_bayes_rows(lines: DataFrame) -> DataFrame:
    """``line_id, label, features`` (four non-negative counts)."""
    return typed_rows(lines, parse_label_first(F.col("value"), BAYES_WIDTH, True))


def load_regression_rows(lines: DataFrame) -> DataFrame:
    """``line_id, label, features`` (two doubles)."""
    return typed_rows(lines, parse_label_first(F.col("value"), REGRESSION_WIDTH))


def load_cover_rows(lines: DataFrame) -> DataFrame:
    """``line_id, label, features`` (12 doubles, label 0..6)."""
    return typed_rows(lines, parse_label_last(F.col("value"), COVER_WIDTH, COVER_CLASSES))


def points_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that :func:`load_points` leaves out: ``line_id, value, reason``."""
    return quarantine_rows(lines, parse_points(F.col("value")))


def connection_features_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that :func:`load_connection_features` leaves out: ``line_id, value, reason``."""
    doubtful = lines.where(~F.coalesce(F.col("value").rlike(PLAIN_CONNECTION), F.lit(False)))
    return quarantine_rows(doubtful, parse_connection(F.col("value")))


def bayes_rows_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that :func:`load_bayes_rows` leaves out: ``line_id, value, reason``."""
    return quarantine_rows(lines, parse_label_first(F.col("value"), BAYES_WIDTH, True))


def regression_rows_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that :func:`load_regression_rows` leaves out: ``line_id, value, reason``."""
    return quarantine_rows(lines, parse_label_first(F.col("value"), REGRESSION_WIDTH))


def cover_rows_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that :func:`load_cover_rows` leaves out: ``line_id, value, reason``."""
    return quarantine_rows(lines, parse_label_last(F.col("value"), COVER_WIDTH, COVER_CLASSES))


def parse_measurements(value: Column) -> Parsed:
    """Terrain line whose features may be unusable: those are null, and only the class must hold."""
    def check(f: Column, values: Column) -> tuple[Column, Column, Column]:
        cls = parse_double(F.try_element_at(f, F.lit(-1)))
        classes = [float(c) for c in range(1, COVER_CLASSES + 1)]
        reason = (F.when(field_count(f) != COVER_WIDTH + 1, F.lit("wrong_width"))
                   .when(cls.isNull() | ~cls.isin(*classes), F.lit("bad_class")))
        return cls - 1, values, reason

    return _parsed(split_fields(value, ","),
                   lambda f: parse_double_array(F.slice(f, 1, COVER_WIDTH)), check)
