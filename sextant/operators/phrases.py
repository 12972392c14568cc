"""Set phrases: neighbouring words that stand together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.plans.joins import join_facts

#: A word is busy when it begins or ends more than this share of the different pairs. Fewer than
#: a thousand words can.
BUSY_SHARE = 1000


def word_pairs(lines: DataFrame) -> DataFrame:
    """Neighbouring words counted over all lines: ``first_word, second_word, occurrences``.

    Words stand between spaces; several spaces separate like one.
    """
    words = lines.select(F.filter(F.split("value", " "), lambda w: w != "").alias("w")).where("size(w) > 1")
    beside = F.arrays_zip(F.expr("slice(w, 1, size(w) - 1)").alias("first_word"),
                          F.expr("slice(w, 2, size(w) - 1)").alias("second_word"))
    pairs = words.select(F.inline(beside).alias("first_word", "second_word"))
    return pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("occurrences"))


def word_totals(pairs: DataFrame, side: str, total: str) -> DataFrame:
    """Per word in column ``side``: ``total`` occurrences and the number of ``different`` pairs."""
    return pairs.groupBy(side).agg(F.sum("occurrences").alias(total), F.count("*").alias("different"))


def scored_pairs(pairs: DataFrame, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Pairs that occur more often than expected, with ``expected`` and ``score``.

    ``starts`` and ``ends`` come from :func:`word_totals`, with totals ``starting`` and ``ending``.
    The score is the surplus over the expected number in units of the square root of occurrences.
    """
    different, everything = pairs.agg(F.count("*"), F.sum("occurrences")).first()
    busy = F.col("different") * BUSY_SHARE > different
    both = join_facts(pairs, starts, "first_word", busy).drop("different")
    both = join_facts(both, ends, "second_word", busy).drop("different")
    expected = F.col("starting").cast("double") * F.col("ending") / F.lit(float(everything or 1))
    score = (F.col("occurrences") - F.col("expected")) / F.sqrt("occurrences")
    return both.select("first_word", "second_word", "occurrences", expected.alias("expected")).withColumn(
        "score", score).where("score > 0")
