"""Document quality by base rules and robust multivariate outliers.

Every text is reduced to a few counts. Texts that fail the base rules go. The counts of the
others become a vector of length-free statistics, and for each language and source a
minimum-covariance-determinant estimate describes the bulk of these vectors: from two starts,
mean and covariance are computed again and again over the three quarters of the rows that lie
nearest, until the determinant stops falling. A row too far from that centre, by Mahalanobis
distance, goes as well.

All of it is DataFrame work. Covariances have a floor, so that a statistic that hardly varies
within a source does not reject everything that differs from it a little. Sources with few rows
are judged together with the other small sources of their language; where these are few rows too,
by the whole language, and else by all rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.llm.common import read_documents, saved
from sextant.plans.joins import broadcast_if_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_GROUP_ROWS = 40
NEAREST_SHARE = 0.75
#: Makes the covariance of the nearest three quarters consistent for normal data in 4 dimensions.
CONSISTENCY = 1.485
FLOOR = (0.05, 0.15, 0.15, 0.15)
#: Root of the 0.995 quantile of the chi-squared distribution with 4 degrees of freedom.
MAX_DISTANCE = 3.855
#: A step counts as progress where it lowers the log determinant by more than this.
LEAST_FALL = 1e-3
BINS_PER_E = 32
#: Estimates of up to so many pools and starts are sent to every task.
MAX_SENT_POOLS = 100_000
GROUP = ["language", "origin"]
X = [f"x{i}" for i in range(4)]
KEYS = ["pool", "start"]
PAIRS = [(i, j) for i in range(4) for j in range(i + 1)]


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, plus the counts and ``base_failed`` of each text.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the words inside
    five-word windows that occur more than once, found by sorting the windows' hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spaces, symbols = " \t\n\x0b\f\r", "#*$%&|<>"
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    rest = [c for c in docs.columns if c != "text"]
    split = docs.select(
        *rest, F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("words"),
        F.length(F.translate(text, spaces, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, symbols, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    hashed = split.select(
        *rest, "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(F.col("n_words") >= 5, F.transform(
        F.sequence(F.lit(0), (F.col("n_words") - 5).cast("int")),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(5)])))
    windowed = hashed.withColumn("windows", windows).drop("hashes")
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = windowed.withColumn("ordered", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    again = F.filter("ordered", lambda x, i:
                     (F.get("ordered", i + 1)["h"] == x["h"])
                     | ((i > 0) & (F.get("ordered", F.greatest(i - 1, F.lit(0)))["h"] == x["h"])))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"),
                              (s["n"] + F.least(F.lit(5), i - s["last"])).alias("n")),
        lambda s: s["n"])
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "ordered").withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def statistics() -> list[Column]:
    """Transformed statistics: word length, symbols, repeated lines and repeated words."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))),
            F.sqrt(F.col("n_symbols") / words), F.sqrt(10 * F.col("n_dup_lines") / words),
            F.sqrt(F.col("n_repeat_words") / words)]


def _factors(moments: DataFrame) -> DataFrame:
    """Adds the Cholesky factor ``l_ij`` and the log determinant of covariances ``c_ij``."""
    for i, j in PAIRS:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9)))
                                     if i == j else rest / F.col(f"l{j}{j}"))
    return moments.withColumn("log_det", 2 * sum(F.log(f"l{i}{i}") for i in range(4)))


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean ``m_i`` and floored covariance ``c_ij`` of the rows of each group."""
    found = rows.groupBy(*keys).agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(X)],
                                    *[F.covar_pop(X[i], X[j]).alias(f"c{i}{j}")
                                      for i, j in PAIRS])
    return found.select(*keys, *[f"m{i}" for i in range(4)],
                        *[(F.col(f"c{i}{j}") + (FLOOR[i] ** 2 if i == j else 0)).alias(f"c{i}{j}")
                          for i, j in PAIRS])


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution."""
    solved: list[Column] = []
    for i in range(4):
        rest = F.col(X[i]) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum(y * y for y in solved)


def _starts(vectors: DataFrame) -> DataFrame:
    """Start 0: mean and covariance of all rows. Start 1: medians and interquartile ranges."""
    plain = _moments(vectors, ["pool"])
    quartiles = vectors.groupBy("pool").agg(*[F.percentile_approx(
        x, [0.25, 0.5, 0.75], 1000).alias(x) for x in X])
    robust = quartiles.select("pool", *[F.col(x)[1].alias(f"m{i}") for i, x in enumerate(X)], *[
        (F.pow((F.col(X[i])[2] - F.col(X[i])[0]) / 1.349, 2) + FLOOR[i] ** 2 if i == j
         else F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS])
    return _factors(plain.withColumn("start", F.lit(0)).unionByName(
        robust.withColumn("start", F.lit(1))))


def nearest_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``pool`` of ``vectors``.

    The nearest rows are found from counts of distances in narrow logarithmic bins, so no pool
    is ever sorted or held in one task. Only pools and starts whose determinant still falls take
    another step. Since covariances have a floor, every one of them settles. The lowest
    determinant of all steps counts.
    """
    falling, steps = saved(_starts(vectors), "quality-estimates"), []
    # No later table of pools is larger than this one, so one check of its size is enough.
    few = falling.limit(MAX_SENT_POOLS + 1).count() <= MAX_SENT_POOLS
    sent = F.broadcast if few else lambda table: table
    while True:
        near = vectors.join(sent(falling), "pool").select(*KEYS, *X, F.floor(
            F.log(_distance() + 1e-9) * BINS_PER_E).alias("bin"))
        upto = Window.partitionBy(*KEYS).orderBy("bin")
        limits = near.groupBy(*KEYS, "bin").agg(F.count("*").alias("n")).select(
            *KEYS, "bin", (F.sum("n").over(upto) - F.col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy(*KEYS)).alias("all")).where(
            F.col("before") < NEAREST_SHARE * F.col("all")).groupBy(*KEYS).agg(
            F.max("bin").alias("limit"))
        step = _factors(_moments(near.join(sent(limits), KEYS).where("bin <= limit"),
                                 KEYS))
        old = falling.select(*KEYS, (F.col("log_det") if steps else F.lit(float("inf"))).alias("old"))
        steps.append(saved(step.join(old, KEYS), "quality-estimates"))
        falling = steps[-1].where(F.col("log_det") < F.col("old") - LEAST_FALL).drop("old")
        if falling.isEmpty():
            break
    estimates = functools.reduce(DataFrame.unionByName, steps)
    values = F.struct(*[c for c in estimates.columns if c not in ("pool", "old")])
    return estimates.groupBy("pool").agg(
        F.min_by(values, F.struct("log_det", "start")).alias("best")).select("pool", "best.*").drop(
        "start")


def pools(passed: DataFrame) -> DataFrame:
    """Per language and source of ``passed``: the ``pool`` that judges it, and ``describes``, all
    pools to whose estimates its rows belong. Under :data:`MIN_GROUP_ROWS` rows in all, ``pool``
    is null."""
    language, small = Window.partitionBy("language"), F.col("n") < MIN_GROUP_ROWS
    sizes = passed.groupBy(*GROUP).agg(F.count("*").alias("n")).withColumn(
        "small_rows", F.sum(F.when(small, F.col("n"))).over(language)).withColumn(
        "language_rows", F.sum("n").over(language))

    def pool(kind: str, *parts: str) -> Column:
        return F.array(F.lit(kind), *parts)

    everything, whole = pool("all rows"), pool("language", "language")
    judged = F.when(~small, pool("source", *GROUP)).when(
        F.col("small_rows") >= MIN_GROUP_ROWS, pool("small sources", "language")).when(
        F.col("language_rows") >= MIN_GROUP_ROWS, whole).otherwise(everything)
    found = saved(sizes.withColumn("pool", judged).withColumn(
        "whole", F.max(F.col("pool") == whole).over(language)), "quality-pools")
    rows, needed = found.agg(F.sum("n"), F.max(F.col("pool") == everything)).first()
    if needed and rows < MIN_GROUP_ROWS:
        return found.select(*GROUP, F.lit(None).cast("array<string>").alias("pool"),
                            F.array().cast("array<array<string>>").alias("describes"))
    return found.select(*GROUP, "pool", F.array_distinct(F.array_compact(F.array(
        "pool", F.when(F.col("whole"), whole), F.when(F.lit(bool(needed)), everything))))
        .alias("describes"))


def judge(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is null for rows that failed the base rules, and for all rows where fewer than
    :data:`MIN_GROUP_ROWS` passed them; the latter are kept. Null languages and sources are groups of their
    own, a null text has no words, repeated rows are judged alike, and an empty table gives an
    empty result. Columns other than ``doc_id, text, lang, source`` are ignored.
    """
    named = docs.select("doc_id", "text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k)
                                            for c, k in (("lang", "language"),
                                                         ("source", "origin"))])
    counts = saved(text_counts(named).select("*", *[s.alias(x) for s, x in
                                                    zip(statistics(), X)]), "quality-counts")
    passed = counts.where("not base_failed")
    judged_by = broadcast_if_small(pools(passed))
    vectors = passed.join(judged_by, GROUP).select(F.explode("describes").alias("pool"), *X)
    estimates = nearest_estimates(saved(vectors, "quality-vectors"))
    own = broadcast_if_small(saved(judged_by.drop("describes").join(estimates, "pool").drop("pool"),
                                   "quality-estimates"))
    distance = F.when(~F.col("base_failed"), F.sqrt(_distance() / CONSISTENCY))
    return counts.join(own, GROUP, "left").withColumn("distance", distance).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0))
                                                 <= MAX_DISTANCE)).alias("kept"), "distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read_documents(spark, data_dir))
