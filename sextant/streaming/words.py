"""Streaming word count: running token counts over a line stream, with no expiry.

Redelivered lines are dropped by landing id with streaming deduplication (its state keeps every
id seen, since a redelivery may come at any time and no row is ever dropped as late). Counts
are a streaming aggregation whose state lives in the checkpoint, so a stopped query resumes
from its last committed batch without losing or double-counting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from sextant.functions.text import tokens
from sextant.operators import words as word_ops
from sextant.streaming import core

COUNTS_SCHEMA = StructType([StructField("word", StringType()),
                            StructField("count", LongType())])
TOP_SCHEMA = StructType([StructField("rank", IntegerType()), StructField("word", StringType()),
                         StructField("count", LongType())])
# Rows shown per batch by the word-count service.
DISPLAY_ROWS = 10


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per landing id of a line stream (first arrival kept)."""
    return lines.dropDuplicates(["line_id"])


def running_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``word, count`` over deduplicated lines."""
    words = distinct_lines(lines.select("line_id", "value")).select(
        F.explode(tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# Batches between compactions of a running-count change log.
COMPACT_EVERY = 100


def start_word_count(lines: DataFrame, out_dir: str, trigger: dict | None = None,
                     compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep running counts in ``out_dir`` (change log, compactions and checkpoint)."""
    return core.start_change_log(running_counts(lines), out_dir, trigger,
                                 compact_every=compact_every, keys=["word"],
                                 schema=COUNTS_SCHEMA)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``word, count`` of a query started by :func:`start_word_count`."""
    return core.read_current(spark, out_dir, ["word"], COUNTS_SCHEMA)


def start_word_count_service(lines: DataFrame, out_dir: str, trigger: dict | None = None,
                             display_rows: int = DISPLAY_ROWS) -> StreamingQuery:
    """Emit the complete running counts after every batch (and print ``display_rows``).

    With the default trigger (every five seconds) the query runs until stopped; restarting
    with the same ``out_dir`` resumes from its checkpoint.
    """
    return core.start_snapshots(running_counts(lines), out_dir,
                                trigger=trigger or core.SERVICE_TRIGGER,
                                display_rows=display_rows)


def latest_emitted_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last complete state emitted by :func:`start_word_count_service`."""
    return core.read_latest_snapshot(spark, out_dir, ["word"], COUNTS_SCHEMA)


def start_line_stream(lines: DataFrame, out_dir: str, trigger: dict | None = None
                      ) -> StreamingQuery:
    """Append each distinct line once to the Parquet folder ``out_dir/lines``.

    The file sink commits files through its own metadata log, so a replayed batch is never
    visible twice.
    """
    return (distinct_lines(lines).writeStream.format("parquet")
            .option("path", f"{out_dir}/lines")
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .outputMode("append").trigger(**(trigger or core.SERVICE_TRIGGER)).start())


def start_top_words(lines: DataFrame, out_dir: str, n: int = 10,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the ``n`` most frequent words current: a ranked snapshot after every batch.

    Counts never fall, so the new leaders are among the old ones and the ``n`` most frequent of
    the words that the batch changed. Nothing else is read.
    """
    def revise(previous: DataFrame, changed: DataFrame) -> DataFrame:
        leaders = word_ops.by_frequency(changed).limit(n).unionByName(
            previous.select("word", "count"))
        return word_ops.top_words(leaders.groupBy("word").agg(F.max("count").alias("count")), n)

    return core.start_revisions(running_counts(lines), out_dir, ["rank"], TOP_SCHEMA, revise,
                                trigger or core.SERVICE_TRIGGER)


def latest_top_words(spark: SparkSession, out_dir: str) -> DataFrame:
    """``rank, word, count`` from the newest snapshot of :func:`start_top_words`."""
    return core.read_latest_snapshot(spark, out_dir, ["rank"], TOP_SCHEMA)
