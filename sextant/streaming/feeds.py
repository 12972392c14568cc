"""Hourly volumes of text feeds, corrected whenever lines of an earlier hour arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sextant.functions.text import field_count, tokens
from sextant.streaming import core
from sextant.streaming.words import COMPACT_EVERY, distinct_lines

KEYS = ["feed", "hour"]
HOURS_SCHEMA = StructType([StructField("feed", StringType()), StructField("hour", TimestampType()),
                           StructField("lines", LongType()), StructField("words", LongType())])


def hourly_volumes(lines: DataFrame) -> DataFrame:
    """``feed, hour, lines, words`` by the UTC hour in which a line was received.

    No line is too late for its hour, so the hours and the line ids seen stay in the state.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    once = distinct_lines(lines.select("line_id", "feed", "received_at", "value"))
    return once.groupBy("feed", hour.alias("hour")).agg(
        F.count("*").alias("lines"), F.sum(field_count(tokens("value")).cast("long")).alias("words"))


def start_feed_hours(lines: DataFrame, out_dir: str, trigger: dict | None = None,
                     compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep hourly volumes in ``out_dir``; each batch writes only the hours that it changed."""
    return core.start_change_log(hourly_volumes(lines), out_dir, trigger, compact_every=compact_every,
                                 keys=KEYS, schema=HOURS_SCHEMA)


def current_feed_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current ``feed, hour, lines, words``."""
    return core.read_current(spark, out_dir, KEYS, HOURS_SCHEMA)
