"""A search index over text lines that can be asked for one word at a time.

The index is stored in folders by a hash of the word and sorted by word within them. A lookup
opens one folder, and the smallest and largest word that Parquet keeps for each block of rows let
it skip the blocks that can't hold the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.plans.joins import join_facts

FOLDERS = 256
#: A word in more than a thousandth of all lines is busy. There are at most a thousand times as
#: many of them as a line has words.
BUSY_SHARE = 1000


def word_occurrences(lines: DataFrame) -> DataFrame:
    """``word, line_id, occurrences`` of the words between spaces; several spaces are one."""
    words = F.explode(F.filter(F.split("value", " "), lambda w: w != ""))
    return lines.select(words.alias("word"), "line_id").groupBy("word", "line_id").agg(
        F.count("*").alias("occurrences"))


def weighted(occurrences: DataFrame, word_lines: DataFrame, all_lines: int) -> DataFrame:
    """``occurrences`` with ``weight``: their number times ln(all lines / lines with the word).

    ``word_lines`` gives the number ``lines`` of lines per word.
    """
    joined = join_facts(occurrences, word_lines, "word", F.col("lines") * BUSY_SHARE > all_lines)
    return joined.select("word", "line_id", "occurrences", (
        F.col("occurrences") * F.log(F.lit(float(all_lines)) / F.col("lines"))).alias("weight"))


def folder_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_index(index: DataFrame, path: str) -> None:
    """Write ``index`` to the new folder ``path``, laid out for :func:`find_word`.

    Ranges are cut by line as well, so a very frequent word is written by several tasks.
    """
    placed = index.withColumn("folder", folder_of(F.col("word")))
    (placed.repartitionByRange("folder", "word", "line_id")
           .sortWithinPartitions("folder", "word", "line_id")
           .write.mode("errorifexists").partitionBy("folder").parquet(path))


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index rows of one word: ``word, line_id, occurrences, weight``."""
    return spark.read.parquet(path).where(
        (F.col("folder") == folder_of(F.lit(word))) & (F.col("word") == word)).drop("folder")
