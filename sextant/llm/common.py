"""Shared helpers: saved intermediate tables, and a bounded word memo for Python workers."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.plans.workspace import work_dir
from sextant.sources.tables import table_path

CHUNK_BYTES = 3_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def saved(df: DataFrame, name: str, **options: int) -> DataFrame:
    """``df`` written once to the shared work folder, with writer ``options``, and read back.

    Cuts the lineage: a lost executor costs a re-read of this table, not of what made it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold 0..folds-1 of a document: CRC-32 of its id as text; a null id counts as fold 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(1))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of ``texts`` of about ``size`` bytes, with their first index.

    Nulls become empty texts. A longer text is a slice of its own.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: the distinct ones, the number of each word of all texts
    in a row, and each text's count. Texts must not be null."""
    split = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    words, codes = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
    blank = np.flatnonzero(words == "")
    if len(blank):  # white space at an end of a text leaves an empty word
        is_word = codes != blank[0]
        counts = per_text(is_word, counts).astype(np.int64)
        codes = codes[is_word]
    return words, codes, counts


def kept_in_worker(name: str, make: Callable[[], Any]) -> Any:
    """The object called ``name`` in this Python worker, made on first use.

    Workers run many tasks one after another; what a task leaves here saves the next one work
    but never changes its result. Only the latest object stays, so that jobs with several
    operators don't add up their memory.
    """
    store = vars(sys.modules.setdefault("sextant_worker_store",
                                        types.ModuleType("sextant_worker_store")))
    if store.get("name") != name:
        store.update(name=name, kept=None)
        store["kept"] = make()
    return store["kept"]


class WordMemo(dict):
    """Codes 0, 1, ... for distinct words, so that per-word work is done once per worker.

    ``codes`` returns the code of each word and the words met for the first time, in code
    order. The memo empties itself beyond ``limit`` words; ``reset`` then tells the caller to
    drop what it keeps per code.
    """

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit, self.new = limit, []

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code

    def reset(self) -> bool:
        full = len(self) > self.limit
        if full:
            self.clear()
        return full

    def codes(self, words: Iterable[str], count: int) -> tuple[np.ndarray, list[str]]:
        self.new = []
        found = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=count)
        return found, self.new


def per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of per-word ``values`` for each text (zero for a text without words)."""
    ends = np.cumsum(counts)
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    return total[ends] - total[ends - counts]


def logistic(x: float) -> float:
    """1 / (1 + exp(-x)) without overflow."""
    return 1 / (1 + np.exp(-min(max(x, -500.0), 500.0)))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression, lightly regularised."""
    centre, spread = float(x.mean()), float(x.std()) or 1.0
    design = np.stack([(x - centre) / spread, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        pull = design.T @ (y - p) - 1e-2 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, pull)
        beta += step * min(1.0, 5.0 / max(1e-9, float(np.abs(step).max())))
    return beta[0] / spread, beta[1] - beta[0] * centre / spread
