"""The search index job over the landed ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import text_index as ops
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources.tables import distinct_lines, read_landing, stored, table_path


def run_text_index(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Index the lines at ``lines_path`` in ``out_dir/index`` and return the index.

    ``lines_path`` is a landed table, of which every line id counts once, or a folder of text
    files. Ask for one word with :func:`sextant.operators.text_index.find_word`.
    """
    lines = distinct_lines(spread(read_landing(spark, lines_path), "line_id"))
    occurrences = stored(ops.word_occurrences(lines), f"{out_dir}/occurrences")
    word_lines = stored(occurrences.groupBy("word").agg(F.count("*").alias("lines")), f"{out_dir}/words")
    ops.write_index(ops.weighted(occurrences, word_lines, lines.count()), f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index").drop("folder")


def text_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines hold a word, and its weight there: ``word, line_id, occurrences, weight``."""
    return run_text_index(spark, table_path(data_dir, "text_lines"), work_dir(spark, "text_index"))


TEXT_INDEX_SQL = """
WITH lines AS (SELECT DISTINCT line_id, value FROM text_lines),
words AS (SELECT line_id, unnest(string_split(value, ' ')) AS word FROM lines),
counts AS (SELECT word, line_id, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY ALL)
SELECT word, line_id, occurrences,
       occurrences * ln((SELECT count(*) FROM lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts"""
