"""Word counting over text lines.

Tokens are the fields of a line split on the space character only (see
:func:`sextant.functions.text.tokens`): case, punctuation, tabs and Unicode form are kept, so
``Word``, ``word`` and ``word,`` are three words and the empty token is a word too.

Counting is a hash aggregate with map-side partial counts, so a word that makes up a large
share of all tokens costs one partial row per task in the shuffle, not one row per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sextant.functions.text import tokens

# Vocabulary-size estimates use HyperLogLog++ with this relative standard deviation: 2^15
# registers (about 0.6% error per standard deviation), so the 2% budget is ~3.5 standard
# deviations. Spark keeps a sketch's register words as separate buffer columns, so each step
# up in precision doubles the per-task aggregation cost; this is the smallest sketch that fits.
DISTINCT_WORDS_RSD = 0.007


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_id, pos, token`` (``pos`` 0-based within its line)."""
    return lines.select("line_id", F.posexplode(tokens("value")).alias("pos", "token")) \
                .select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each token: ``word, count``."""
    words = lines.select(F.explode(tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def by_frequency(counts: DataFrame) -> DataFrame:
    """Counts ordered by count descending, then word ascending by code point."""
    return counts.orderBy(F.desc("count"), F.asc("word"))


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words: ``rank, word, count``.

    ``orderBy().limit(n)`` plans as a per-task top-n followed by a merge of ``n`` rows per
    task, so the ranking window below only ever sees ``n`` rows.
    """
    top = by_frequency(counts).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def approx_distinct_words(lines: DataFrame, rsd: float = DISTINCT_WORDS_RSD) -> DataFrame:
    """Estimated vocabulary size: one row, ``words``.

    Repeated lines add no new words, so the lines need not be deduplicated first.
    """
    words = lines.select(F.explode(tokens("value")).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).alias("words"))


def render_counts(counts: DataFrame) -> DataFrame:
    """Counts as ``(word,count)`` text lines, in :func:`by_frequency` order."""
    return by_frequency(counts).select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"),
                 F.lit(")")).alias("value"))
