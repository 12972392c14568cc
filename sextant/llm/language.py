"""Language identification with interpolated Kneser-Ney character models.

Counting. Spark counts the four-character sequences of every training text by language, over
words in lower case with their edges marked. Lower orders count distinct left neighbours, as
Kneser-Ney smoothing asks, and all orders are interpolated in joins of these small tables.

Model. Each order keeps its probabilities in an array sorted by a 22-bit hash of the character
sequence, so its size has a bound whatever the training data.

Predicting. The language with the lowest cross-entropy per character wins. A logistic fit on
training texts turns its lead over the second into a probability of being right; texts that
fall below a half, or fit even their best language worse than nearly all training texts did,
are marked as not accepted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sextant.llm.common import (
    WordMemo, chunks, distinct_words, fold_of, kept_in_worker, logistic, per_text, read_documents,
    saved)

ORDER = 4
CHAR_BITS = 16
SLOTS = 4_194_301  # the largest prime below 2^22
FOLDS, HELD_OUT_FOLD = 4, 2
UNIFORM = 1 / 1000
UNKNOWN = "und"
REJECT_SHARE = 0.999
COST_DIGITS = 4
START, END = "\x02", "\x03"


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed four-character sequences ending at each character of the words and at their end,
    and how many each word has. A character is its code point's low 16 bits."""
    padded = [START * (ORDER - 1) + w.lower() + END for w in words]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    points = points.astype(np.int64) & 0xFFFF
    lengths = np.fromiter(map(len, padded), dtype=np.int64, count=len(padded))
    packed = points.copy()
    for back in range(1, ORDER):
        packed[back:] |= points[:-back] << CHAR_BITS * back
    first = np.cumsum(lengths) - lengths
    inside = np.arange(len(points)) - np.repeat(first, lengths) >= ORDER - 1
    return packed[inside], lengths - ORDER + 1


def count_sequences(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over all ``docs(text, lang)``; tasks send one row per sequence met."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).to_numpy(zero_copy_only=False)
            for first, texts in chunks(batch.column(0)):
                for lang in dict.fromkeys(langs[first:first + len(texts)]):
                    own = texts.filter(pa.array(langs[first:first + len(texts)] == lang))
                    words, numbers, _ = distinct_words(own)
                    grams, sizes = sequences(list(words))
                    times = np.repeat(np.bincount(numbers, minlength=len(words)), sizes)
                    grams, at = np.unique(grams, return_inverse=True)
                    n = np.bincount(at, weights=times, minlength=len(grams)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                         pa.array(n)], names=["lang", "gram", "n"])

    return docs.select("text", "lang").mapInArrow(
        counted, "lang string, gram long, n long").where("n > 0").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))


def smoothed(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Interpolated probabilities ``(size, lang, gram, p)`` and back-off weights
    ``(size, lang, context, weight)`` of all orders."""
    levels = {ORDER: saved(counts, "language-counts")}
    for size in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << CHAR_BITS * size) - 1))
        levels[size] = levels[size + 1].groupBy("lang", suffix.alias("gram")).agg(
            F.count("*").alias("n"))
    lower, grams, contexts = None, [], []
    for size in range(1, ORDER + 1):
        level = levels[size].withColumn("context", F.shiftrightunsigned("gram", CHAR_BITS))
        ones, twos = (F.sum((F.col("n") == k).cast("long")) for k in (1, 2))
        discount = level.groupBy("lang").agg(F.when(ones > 0, ones / (ones + 2 * twos))
                                             .otherwise(0.5).alias("d"))
        context = level.groupBy("lang", "context").agg(
            F.sum("n").alias("total"), F.count("*").alias("kinds")).join(discount, "lang").select(
            "lang", "context", "d", "total",
            (F.col("d") * F.col("kinds") / F.col("total")).alias("weight"))
        found = level.join(context, ["lang", "context"]).withColumn(
            "rest", F.col("gram").bitwiseAND(F.lit((1 << CHAR_BITS * (size - 1)) - 1)))
        if lower is None:
            found = found.withColumn("below", F.lit(UNIFORM))
        else:
            found = found.join(lower.select("lang", F.col("gram").alias("rest"),
                                            F.col("p").alias("below")), ["lang", "rest"])
        p = F.greatest(F.col("n") - F.col("d"), F.lit(0.0)) / F.col("total")
        lower = saved(found.select("lang", "gram", (p + F.col("weight") * F.col("below"))
                                   .alias("p")), "language-order")
        grams.append(lower.withColumn("size", F.lit(size)))
        contexts.append(context.select(F.lit(size).alias("size"), "lang", "context", "weight"))
    union = DataFrame.unionByName
    return (union(union(grams[0], grams[1]), union(grams[2], grams[3])),
            union(union(contexts[0], contexts[1]), union(contexts[2], contexts[3])))


def _arrays(table: DataFrame, key: str, value: str, langs: list[str], missing: float) -> dict:
    """Per order, sorted hashes and their values by language; one row per hash at most."""
    rows = table.groupBy("size", F.pmod(F.col(key), F.lit(SLOTS)).alias("slot"), "lang").agg(
        F.max(value).alias("value")).toPandas()
    rows["lang"] = rows["lang"].map({x: i for i, x in enumerate(langs)})
    found = {}
    for size in range(1, ORDER + 1):
        own = rows[rows["size"] == size]
        slots, at = np.unique(own["slot"].to_numpy(dtype=np.int64), return_inverse=True)
        values = np.full((len(slots), len(langs)), missing, dtype=np.float32)
        values[at, own["lang"].to_numpy(dtype=np.int64)] = own["value"].to_numpy()
        found[size] = (slots, values)
    return found


def _rows_at(arrays: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float
             ) -> np.ndarray:
    """The values of hashed ``keys``, ``missing`` where the sorted hashes lack them."""
    slots, values = arrays
    keys = np.mod(keys, SLOTS)
    at = np.minimum(np.searchsorted(slots, keys), len(slots) - 1)
    return np.where((slots[at] == keys)[:, None], values[at], np.float32(missing))


def log_probabilities(model: dict, grams: np.ndarray) -> np.ndarray:
    """Natural log of each sequence's last character given the others, by language."""
    p = np.full((len(grams), len(model["langs"])), UNIFORM)
    for size in range(1, ORDER + 1):
        own = grams if size == ORDER else grams & ((1 << CHAR_BITS * size) - 1)
        context = (own.view(np.uint64) >> np.uint64(CHAR_BITS)).view(np.int64)
        seen = _rows_at(model["grams"][size], own, 0.0)
        p = np.where(seen > 0, seen, _rows_at(model["contexts"][size], context, 1.0) * p)
    return np.log(np.maximum(p, 1e-12))


class WordCosts:
    """Cross-entropy of words by language, computed once per worker for each distinct word."""

    def __init__(self, model: dict):
        self.model, self.words = model, WordMemo()
        self.costs = np.zeros((0, len(model["langs"]) + 1))

    def of(self, texts: pa.Array) -> np.ndarray:
        """Per text and language the mean cost of a character; infinite without words."""
        if self.words.reset():
            self.costs = self.costs[:0]
        words, numbers, counts = distinct_words(texts)
        codes, new = self.words.codes(words, len(words))
        if new:
            grams, sizes = sequences(new)
            kinds, at = np.unique(grams, return_inverse=True)
            costs = per_text(-log_probabilities(self.model, kinds)[at], sizes)
            self.costs = np.concatenate([self.costs, np.column_stack([costs, sizes])])
        sums = per_text(self.costs[codes[numbers]], counts)
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(sums[:, -1:] > 0, sums[:, :-1] / sums[:, -1:], np.inf)


def identify(docs: DataFrame, model: dict, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs``: ``keep`` columns, ``lang_pred``, ``score``, ``accepted``, ``cost``
    and ``lead`` (cost of the second language less that of the first).

    A null text, or one without a letter, is ``und`` with score 0 and never accepted; so is
    everything when the model knows no language. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = f"language {zlib.crc32(repr(model['id']).encode())}"

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        memo = kept_in_worker(name, lambda: WordCosts(m)) if m["langs"] else None
        for batch in batches:
            for first, texts in chunks(batch.column(0)):
                rows = []
                costs = memo.of(texts) if memo else [()] * len(texts)
                for text, cost in zip(texts.to_pylist(), costs):
                    if not len(cost) or not any(map(str.isalpha, text)):
                        rows.append((UNKNOWN, 0.0, False, None, None))
                        continue
                    best = int(np.argmin(cost))
                    second = float(np.min(np.delete(cost, best))) if len(cost) > 1 else np.inf
                    lead = min(second - float(cost[best]), 100.0)
                    score = float(logistic(m["slope"] * lead + m["intercept"]))
                    rows.append((m["langs"][best], score,
                                 score >= 0.5 and bool(cost[best] <= m["limits"][best]),
                                 float(cost[best]), lead))
                kept = [c.slice(first, len(texts)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    names=[*keep, "lang_pred", "score", "accepted", "cost", "lead"])

    types = [pa.string(), pa.float64(), pa.bool_(), pa.float64(), pa.float64()]
    chosen = docs.select(F.col("text").cast("string").alias("identified text"), *keep)
    own = StructType.fromDDL("lang_pred string, score double, accepted boolean, cost double, "
                             "lead double")
    return chosen.mapInArrow(identified, StructType(chosen.schema.fields[1:] + own.fields))


def fit_leads(rows: DataFrame, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of the chance that a prediction with a ``lead`` is ``right``.

    Newton steps of a lightly regularised logistic regression, each one aggregate over all
    ``rows``. One more row, without a lead and half right, keeps the fit finite.
    """
    n, total, squares = rows.agg(F.count("*"), F.sum("lead"), F.sum(F.col("lead") ** 2)).first()
    centre = total / (n + 1)
    spread = float(np.sqrt(max(0.0, squares / (n + 1) - centre ** 2))) or 1.0
    z = (F.col("lead") - centre) / spread
    beta = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(
            F.lit(30.0), z * float(beta[0]) + float(beta[1])))))
        miss, curve = F.col("right").cast("double") - F.col("p"), F.col("p") * (1 - F.col("p"))
        sums = np.array(rows.select("right", z.alias("z"), chance.alias("p")).agg(*map(F.sum, (
            miss * F.col("z"), miss, curve * F.col("z") ** 2, curve * F.col("z"), curve))).first())
        own = -centre / spread
        p = 1 / (1 + np.exp(-np.clip(own * beta[0] + beta[1], -30, 30)))
        sums += np.array([(0.5 - p) * own, 0.5 - p, *(p * (1 - p) * np.array([own ** 2, own, 1.0]))])
        step = np.linalg.solve(np.array([[sums[2], sums[3]], [sums[3], sums[4]]]) + 1e-2 * np.eye(2),
                               sums[:2] - 1e-2 * beta)
        beta += step * min(1.0, 5.0 / max(1e-9, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / spread), float(beta[1] - beta[0] * centre / spread)


def train(docs: DataFrame) -> dict:
    """Character models from all ``docs`` with a language; rows without one are not used.

    The same rows give the chance of being right and the highest usual cost of each language.
    """
    texts = docs.where("lang is not null and text is not null").select(
        F.col("text").cast("string"), F.col("lang").cast("string"))
    grams, contexts = smoothed(count_sequences(texts))
    langs = [r[0] for r in grams.where("size = 1").select("lang").distinct().orderBy("lang")
             .collect()]
    model = {"langs": langs, "slope": 1.0, "intercept": 0.0, "limits": [np.inf] * len(langs),
             "id": docs.sparkSession.sparkContext.applicationId + grams.inputFiles()[0]}
    if not langs:
        return model
    model |= {"grams": _arrays(grams, "gram", "p", langs, 0.0),
              "contexts": _arrays(contexts, "context", "weight", langs, 1.0)}
    rows = saved(identify(texts, model, ("lang",)).where("cost is not null").select(
        "lang", (F.col("lang") == F.col("lang_pred")).alias("right"), "cost", "lead"),
        "language-leads")
    if not rows.isEmpty():
        model["slope"], model["intercept"] = fit_leads(rows)
        # Rounded costs are few, so counting each of them needs little memory.
        usual = dict(rows.where("right").groupBy("lang").agg(
            F.percentile(F.round("cost", COST_DIGITS), F.lit(REJECT_SHARE))).collect())
        model["limits"] = [usual[lang] * 1.05 if lang in usual else np.inf for lang in langs]
    return model


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    return identify(docs, train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
