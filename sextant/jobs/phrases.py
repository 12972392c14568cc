"""The phrase job over the three landings of the text feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import phrases as ops
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources.tables import read_landings, stored, table_path

LANDINGS = ("text_lines", "text_lines_2", "text_lines_3")


def run_text_phrases(spark: SparkSession, paths: Sequence[str], out_dir: str) -> DataFrame:
    """Write the phrases in the landed tables ``paths``, strongest first, to ``out_dir/phrases``.

    A line id counts once, as in the first of ``paths`` that holds it. Returns the phrases.
    """
    pairs = stored(ops.word_pairs(spread(read_landings(spark, paths))), f"{out_dir}/pairs")
    starts = stored(ops.word_totals(pairs, "first_word", "starting"), f"{out_dir}/starts")
    ends = stored(ops.word_totals(pairs, "second_word", "ending"), f"{out_dir}/ends")
    phrases = ops.scored_pairs(pairs, starts, ends)
    return stored(phrases.orderBy(F.desc("score"), "first_word", "second_word"), f"{out_dir}/phrases")


def text_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set phrases of the text feed: ``first_word, second_word, occurrences, expected, score``."""
    return run_text_phrases(spark, [table_path(data_dir, name) for name in LANDINGS],
                            work_dir(spark, "text_phrases"))


TEXT_PHRASES_SQL = """
WITH landed AS (
  SELECT line_id, value, 1 AS landing FROM text_lines
  UNION ALL SELECT line_id, value, 2 FROM text_lines_2
  UNION ALL SELECT line_id, value, 3 FROM text_lines_3),
lines AS (SELECT value FROM landed
          QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY landing) = 1),
words AS (SELECT list_filter(string_split(value, ' '), lambda w: w <> '') AS w FROM lines),
places AS (SELECT w, unnest(range(1, len(w))) AS i FROM words),
pairs AS (SELECT w[i] AS first_word, w[i + 1] AS second_word, count(*) AS occurrences
          FROM places GROUP BY ALL),
scored AS (
  SELECT *, sum(occurrences) OVER (PARTITION BY first_word)::DOUBLE
            * sum(occurrences) OVER (PARTITION BY second_word)::DOUBLE
            / sum(occurrences) OVER ()::DOUBLE AS expected FROM pairs)
SELECT *, (occurrences - expected) / sqrt(occurrences) AS score FROM scored WHERE occurrences > expected"""
