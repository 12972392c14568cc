"""Toxic passages by maximum-scoring segments over word log-odds.

Learning. Every word, and every stem of four letters, gets its log-odds of occurring in toxic
rather than clean labelled texts, with a Dirichlet prior that follows its share of the whole
corpus; what its standard error could explain is taken off, so rare ones weigh nothing. A word
weighs as much as itself or its stem, whichever is more toxic, which covers inflected forms never
seen. Both live in a fixed number of hash buckets, which bounds the model whatever the
vocabulary.

Scoring. Word weights less a small drift make toxic passages the segments of highest sum. One
linear scan finds all maximal segments. By extreme-value theory the best segment of a clean
text of n words exceeds s with probability 1 - exp(-K n exp(-lambda s)); lambda and K come from
clean texts. The best segment on that scale is turned into a probability by a logistic fit on
labelled texts that took no part in the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sextant.llm.common import (
    WordMemo, chunks, distinct_words, fold_of, fit_logistic, kept_in_worker, logistic,
    read_documents, saved)
from sextant.sources.tables import table_path

BUCKETS = 1 << 21
STEM_LETTERS = 4
PRIOR_SHARE = 0.01
ERRORS_OFF = 1.0
DRIFT = 1.0
SAMPLE_ROWS = 50_000
FOLDS, HELD_OUT_FOLD = 5, 0
#: One in so many labelled texts of each kind calibrates instead of teaching weights.
CALIBRATION_SHARE = 4
EULER = 0.5772156649
EDGES = ".,;:!?\"'()[]{}*#%&$|<>-_"


@dataclass
class ToxicityModel:
    """Word weights by bucket, extreme-value parameters and the logistic fit."""

    weights: np.ndarray
    scale: float = 1.0
    log_k: float = 0.0
    slope: float = 0.0
    intercept: float = -30.0


def buckets_of(words: list[str]) -> np.ndarray:
    """Hash buckets ``(word, stem)`` of words in lower case, without punctuation at their ends."""
    found = np.zeros((len(words), 2), dtype=np.int64)
    for i, word in enumerate(words):
        word = word.lower().strip(EDGES)
        for j, part in enumerate((word, "^" + word[:STEM_LETTERS])):
            found[i, j] = zlib.crc32(part.encode("utf-8", "surrogatepass")) % BUCKETS
    return found


class BucketMemo:
    """Buckets of the words of texts, each distinct word hashed once per worker."""

    def __init__(self) -> None:
        self.words, self.buckets = WordMemo(), np.zeros((0, 2), dtype=np.int64)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Both buckets of each word of all texts in a row, and each text's number of words."""
        if self.words.reset():
            self.buckets = self.buckets[:0]
        words, numbers, counts = distinct_words(texts)
        codes, new = self.words.codes(words, len(words))
        self.buckets = np.concatenate([self.buckets, buckets_of(new)])
        return self.buckets[codes[numbers]], counts


def count_words(docs: DataFrame) -> DataFrame:
    """Texts per bucket over all of ``docs(text, toxic)``: ``bucket, total, toxic, clean``.

    ``toxic`` is 1, 0 or null (unlabelled: counts in ``total`` only). Tasks send one row per
    bucket they met.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = kept_in_worker("toxicity buckets", BucketMemo)
        sums = np.zeros((3, BUCKETS), dtype=np.int32)
        for batch in batches:
            labels = batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False)
            for first, texts in chunks(batch.column(0)):
                buckets, counts = memo.of(texts)
                text = np.repeat(np.arange(len(texts)), counts)[:, None]
                text, own = np.divmod(np.unique(text * BUCKETS + buckets), BUCKETS)
                label = labels[first:first + len(texts)][text]
                for row, part in ((0, own), (1, own[label == 1]), (2, own[label == 0])):
                    sums[row] += np.bincount(part, minlength=BUCKETS)
        met = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(met), *map(pa.array, sums[:, met].astype(np.int64))],
                                         names=["bucket", "total", "toxic", "clean"])

    return docs.select("text", "toxic").mapInArrow(
        counted, "bucket long, total long, toxic long, clean long").groupBy("bucket").agg(
        F.sum("total").alias("total"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def word_weights(counts: DataFrame) -> DataFrame:
    """``counts`` with each bucket's ``weight``: its log-odds under a Dirichlet prior of the
    corpus, shrunk by their standard error. Most buckets weigh nothing."""
    total, toxic, clean = (float(x or 0) for x in counts.agg(
        *[F.sum(c) for c in ("total", "toxic", "clean")]).first())
    mass = PRIOR_SHARE * (toxic + clean)
    prior = F.col("total") * (mass / max(1.0, total)) + 1e-9
    odds = [F.log((F.col(c) + prior) / (of + mass - F.col(c) - prior))
            for c, of in (("toxic", toxic), ("clean", clean))]
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    delta = odds[0] - odds[1]
    return counts.withColumn("weight", F.signum(delta) * F.greatest(
        F.lit(0.0), F.abs(delta) - ERRORS_OFF * error))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, stop, score)``, best first, in linear time.

    Each stays on a list with the sums before and after it; a new positive score merges with
    earlier ones as long as that raises the sum. ``lower`` is the nearest earlier segment that
    starts from a lower sum, so a search passes over the segments between only once.
    """
    ends = np.cumsum(scores)
    held: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0):
        start, stop, before, after = int(i), int(i) + 1, float(ends[i] - scores[i]), float(ends[i])
        while True:
            lower = len(held) - 1
            while lower >= 0 and held[lower][2] >= before:
                lower = held[lower][4]
            if lower < 0 or held[lower][3] >= after:
                break
            start, before = held[lower][0], held[lower][2]
            del held[lower:]
        held.append((start, stop, before, after, lower))
    return sorted(((a, b, r - l) for a, b, l, r, _ in held), key=lambda s: (-s[2], s[0]))


def scored_texts(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = (),
                 max_e_value: float = 0.01, with_text: bool = False) -> DataFrame:
    """Per row of ``docs``: ``keep`` columns, ``words``, ``best``, ``score`` and ``passages``.

    ``with_text`` adds the text that was scored, as ``scored text``, before them.

    ``best`` is the highest segment sum, ``passages`` all segments that fewer than
    ``max_e_value`` clean texts of that length would show: ``start`` and ``stop`` in words,
    ``score`` and ``e_value``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        memo = kept_in_worker("toxicity buckets", BucketMemo)
        for batch in batches:
            for first, texts in chunks(batch.column(0)):
                buckets, counts = memo.of(texts)
                weights, at, rows = m["weights"][buckets].max(axis=1), 0, []
                for n in counts.tolist():
                    found = segments(weights[at:at + n])
                    at += n
                    best = found[0][2] if found else 0.0
                    log_size = m["log_k"] + math.log(max(n, 1))
                    rows.append((n, best, logistic(m["slope"] * (m["scale"] * best - log_size)
                                                   + m["intercept"]),
                                 [{"start": a, "stop": b, "score": s, "e_value": e}
                                  for a, b, s in found
                                  if (e := math.exp(log_size - m["scale"] * s)) <= max_e_value]))
                kept = [c.slice(first, len(texts)) for c in batch.columns[skipped:]]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    names=[*batch.schema.names[skipped:], "words", "best", "score", "passages"])

    types = [pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.struct(
        [("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64()),
         ("e_value", pa.float64())]))]
    skipped = 0 if with_text else 1
    chosen = docs.select(F.col("text").cast("string").alias("scored text"), *keep)
    own = StructType.fromDDL("words long, best double, score double, passages "
                             "array<struct<start:long,stop:long,score:double,e_value:double>>")
    return chosen.mapInArrow(scored, StructType(chosen.schema.fields[skipped:] + own.fields))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)``, apart from fold 0 of the ids.

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id; the prior
    counts all documents. A quarter of each kind, one text at least, calibrates the score. Several
    labels of one id count as toxic if any is. Without two labels of both kinds nothing is toxic.
    """
    fold = fold_of(F.col("doc_id"), FOLDS)
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").where(fold != HELD_OUT_FOLD)
              .groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = saved(chosen.withColumn("place", place), "toxicity-labels")
    calibrates = F.col("place") % CALIBRATION_SHARE == 2
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = count_words(texts.join(
        F.broadcast(chosen.where(~calibrates).drop("place")), "doc_id", "left"))
    counts = saved(counts, "toxicity-counts")
    model = ToxicityModel(np.full(BUCKETS, -DRIFT, dtype=np.float32))
    if not counts.where("toxic > 0").head(1) or not counts.where("clean > 0").head(1):
        return model
    weighted = word_weights(counts)
    found = weighted.where("weight <> 0").select(
        F.col("bucket").cast("int"), F.col("weight").cast("float")).toPandas()
    model.weights[found["bucket"].to_numpy()] += found["weight"].to_numpy()
    shares = weighted.groupBy(F.round("weight", 1).alias("weight")).agg(
        F.sum("clean").alias("clean")).toPandas()
    model.scale = extreme_scale(shares["weight"].to_numpy() - DRIFT,
                                (shares["clean"] / shares["clean"].sum()).to_numpy())
    rows = scored_texts(texts.join(F.broadcast(chosen.where(calibrates)), "doc_id"), model,
                        ("toxic",)).select("toxic", "words", "best").toPandas()
    toxic = rows["toxic"].to_numpy()
    size = np.log(np.maximum(rows["words"].to_numpy(), 1))
    best = model.scale * rows["best"].to_numpy()
    if len(set(toxic)) == 2:
        model.log_k = float((best - size)[toxic == 0].mean() - EULER)
        model.slope, model.intercept = fit_logistic(best - size - model.log_k, toxic)
    return model


def extreme_scale(weights: np.ndarray, shares: np.ndarray) -> float:
    """The positive lambda at which the mean of exp(lambda * weight) over clean words is 1."""
    low, high = 1e-3, 20.0
    used = shares > 0
    for _ in range(60):
        middle = (low + high) / 2
        over = float(shares[used] @ np.exp(np.minimum(middle * weights[used], 700))) > 1
        low, high = (low, middle) if over else (middle, high)
    return min(low, 1.0)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, words, best, score, passages`` per row of ``docs``.

    Null, empty and blank texts have no words and get the score of a text without toxic
    passages. Repeated rows are scored alike, and an empty table gives an empty result. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    return scored_texts(docs, model, ("doc_id",))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    scored = scored_texts(docs.select("text", others), model, ("row",), with_text=True)
    return scored.where(F.col("score") < threshold).select(
        *[F.col("scored text").alias(c) if c == "text" else F.col(f"row.{c}") for c in docs.columns])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    model = train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
