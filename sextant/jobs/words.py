"""Word-count jobs over the landed ``text_lines`` table (``line_id, feed, received_at, value``).

Each landing id counts once even when the feed redelivered it; a null value has no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sextant.jobs import duck
from sextant.operators import words as ops
from sextant.plans.partitioning import spread
from sextant.plans.workspace import enable_checkpoints, require_new_folder, work_dir
from sextant.sources.tables import distinct_lines, read_lines, read_table, table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", key="line_id").select("line_id", "value")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: ``line_id, pos, token``."""
    return ops.tokenize(distinct_lines(_lines(spark, data_dir)))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word: ``word, count``."""
    return ops.word_count(distinct_lines(_lines(spark, data_dir)))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words: ``rank, word, count``."""
    return ops.top_words(ops.word_count(distinct_lines(_lines(spark, data_dir))), 10)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words: ``words``."""
    return ops.approx_distinct_words(_lines(spark, data_dir))


def run_word_count(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Count the words at ``input_path`` and write ``(word,count)`` lines to ``output_dir``.

    ``input_path`` is a landed ``.parquet`` table (deduplicated by landing id) or a folder of
    text files. The output is written most frequent first (ties by word). When ``output_dir``
    exists, the job fails before it counts or writes anything. The counts are checkpointed once to
    the shared checkpoint folder, so writing the text and returning the table do not count
    twice. Returns ``word, count`` in the written order.
    """
    require_new_folder(spark, output_dir)
    enable_checkpoints(spark)
    if input_path.rstrip("/").endswith(".parquet"):
        lines = distinct_lines(spread(read_lines(spark, input_path), "line_id"))
    else:
        lines = spread(read_lines(spark, input_path))
    counts = ops.word_count(lines).checkpoint()
    ops.render_counts(counts).write.mode("errorifexists").text(output_dir)
    return ops.by_frequency(counts)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_word_count` on ``text_lines`` into a fresh output folder."""
    return run_word_count(spark, table_path(data_dir, "text_lines"),
                          f"{work_dir(spark, 'word_count')}/counts")


# ---------------------------------------------------------------------------------------
# DuckDB reference queries.

_TOKENS_CTE = f"""
lines AS (SELECT DISTINCT line_id, value FROM text_lines),
split_lines AS (SELECT line_id, {duck.split('value', ' ')} AS f FROM lines WHERE value IS NOT NULL),
toks AS (SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS token
         FROM split_lines),
counts AS (SELECT token AS word, count(*) AS count FROM toks GROUP BY token)
"""

TOKENIZE_SQL = f"""WITH {_TOKENS_CTE}
SELECT line_id, pos, token FROM toks"""

WORD_COUNT_SQL = f"""WITH {_TOKENS_CTE}
SELECT word, count FROM counts"""

TOP_WORDS_SQL = f"""WITH {_TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 10"""

WORD_COUNT_JOB_SQL = WORD_COUNT_SQL
