"""Streaming jobs over the landed ``text_lines`` and ``cell_log`` tables read as file streams.

Each function starts its query with an output folder (checkpoint and results), a fresh one under
the shared checkpoint root unless it takes one, on the service's five-second micro-batch trigger, lets it process
everything landed so far, stops it and returns the result table. The ``start_*`` functions in
:mod:`sextant.streaming` run the same queries as long-lived services.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sextant.jobs import duck, mobility, words
from sextant.plans.workspace import work_dir
from sextant.sources import cell
from sextant.sources.tables import read_table
from sextant.streaming import core
from sextant.streaming import dwell as sdwell
from sextant.streaming import feeds, logs
from sextant.streaming import words as swords


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text line once: ``line_id, feed, received_at, value``."""
    out = work_dir(spark, "stream_lines")
    lines = core.table_stream(spark, data_dir, "text_lines")
    core.run_until_caught_up(swords.start_line_stream(lines, out, core.SERVICE_TRIGGER))
    return spark.read.parquet(f"{out}/lines").select("line_id", "feed", "received_at", "value")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over the text stream: ``word, count``."""
    out = work_dir(spark, "stream_word_count")
    lines = core.table_stream(spark, data_dir, "text_lines")
    core.run_until_caught_up(swords.start_word_count(lines, out, core.SERVICE_TRIGGER))
    return swords.current_counts(spark, out)


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts through a stop and a restart from the same checkpoint."""
    out = work_dir(spark, "stream_restart")
    for _ in range(2):
        lines = core.table_stream(spark, data_dir, "text_lines")
        core.run_until_caught_up(swords.start_word_count(lines, out, core.SERVICE_TRIGGER))
    return swords.current_counts(spark, out)


def run_word_count_service(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Keep running word counts in ``out_dir``, up to what has landed by now.

    A later call with the same folder resumes from its checkpoint and reads only new files.
    """
    lines = core.table_stream(spark, data_dir, "text_lines")
    core.run_until_caught_up(
        swords.start_word_count_service(lines, out_dir, trigger=core.SERVICE_TRIGGER))
    return swords.latest_emitted_counts(spark, out_dir)


def stream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count service drained once: the last emitted complete state."""
    return run_word_count_service(spark, data_dir, work_dir(spark, "stream_word_count_service"))


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words, kept current over the text stream: ``rank, word, count``."""
    out = work_dir(spark, "stream_top_words")
    lines = core.table_stream(spark, data_dir, "text_lines")
    core.run_until_caught_up(swords.start_top_words(lines, out, 10, core.SERVICE_TRIGGER))
    return swords.latest_top_words(spark, out)


def run_dwell_stream(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Keep running dwell totals in ``out_dir``, up to what has landed by now.

    A later call with the same folder resumes from its checkpoint and reads only new files.
    """
    log = core.table_stream(spark, data_dir, "cell_log")
    core.run_until_caught_up(sdwell.start_dwell(log, out_dir, core.SERVICE_TRIGGER))
    return sdwell.current_dwell(spark, out_dir)


def stream_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running dwell totals over the phone-log stream: ``phone, station_id, dwell``."""
    return run_dwell_stream(spark, data_dir, work_dir(spark, "stream_dwell_time"))


def run_longest_stay_stream(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Keep each phone's longest stay in ``out_dir``, up to what has landed by now.

    A later call with the same folder resumes from its checkpoint and reads only new files.
    """
    log = core.table_stream(spark, data_dir, "cell_log")
    sites = cell.load_cell_sites(read_table(spark, data_dir, "cell_sites"))
    core.run_until_caught_up(sdwell.start_longest_stay(log, sites, out_dir, core.SERVICE_TRIGGER))
    return sdwell.current_longest_stay(spark, out_dir)


def stream_longest_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest-stay stations refreshed over the phone-log stream."""
    return run_longest_stay_stream(spark, data_dir, work_dir(spark, "stream_longest_stay"))


def run_log_files_stream(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the phone log text files of ``folder`` into ``out_dir``, up to what has landed by now.

    A later call with the same ``out_dir`` reads only new files. Returns all lines loaded so far:
    ``phone, t, station_id, flag``.
    """
    for query in logs.start_log_load(logs.text_stream(spark, folder), out_dir, core.SERVICE_TRIGGER):
        core.run_until_caught_up(query)
    return logs.loaded_log(spark, out_dir).drop("file_name")


def run_feed_hours(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Keep hourly feed volumes in ``out_dir``, up to what has landed by now.

    A later call with the same folder resumes from its checkpoint and reads only new files.
    """
    lines = core.table_stream(spark, data_dir, "text_lines")
    core.run_until_caught_up(feeds.start_feed_hours(lines, out_dir, core.SERVICE_TRIGGER))
    return feeds.current_feed_hours(spark, out_dir)


def stream_feed_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and words per feed and hour over the text stream: ``feed, hour, lines, words``."""
    return run_feed_hours(spark, data_dir, work_dir(spark, "stream_feed_hours"))


# DuckDB reference queries: the streams' final results equal the batch results.
STREAM_WORD_COUNT_SQL = words.WORD_COUNT_SQL
STREAM_RESTART_SQL = words.WORD_COUNT_SQL
STREAM_WORD_COUNT_JOB_SQL = words.WORD_COUNT_SQL
STREAM_TOP_WORDS_SQL = words.TOP_WORDS_SQL
STREAM_DWELL_TIME_SQL = mobility.DWELL_TIME_SQL
STREAM_LONGEST_STAY_SQL = mobility.LONGEST_STAY_SQL
STREAM_LINES_SQL = "SELECT DISTINCT line_id, feed, received_at, value FROM text_lines"
STREAM_FEED_HOURS_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, feed, received_at, value FROM text_lines)
SELECT feed, CAST(date_trunc('hour', received_at) AS TIMESTAMP) AS hour, count(*) AS lines,
       CAST(sum(coalesce(len({duck.split('value', ' ')}), 0)) AS BIGINT) AS words
FROM lines GROUP BY ALL"""
