"""Benchmark items in documents, found by latent semantic retrieval.

Model. Words hash into a fixed number of terms, stored once as two bytes a word next to the text;
all later passes read these. One pass over all documents counts the texts of each term. A second
multiplies the TF-IDF matrix of all their passages, and its transpose, with a random matrix; the
small product gives the leading singular vectors (randomised SVD in Nystroem form). Tasks send
matrices of a fixed size, whatever they read.

Search. Windows over every text are compared with windows at every word of every benchmark item in
the latent space, where half of a window's terms are the item's. An item of which a window's length
stands in a text word for word has cosine 1 with it, because some pair of windows lines up whatever
the stride; paraphrases stay close. Items too short for a window are searched word for word.

Checks. Each candidate must share most of the item's words in order (longest common
subsequence), or fewer if it also holds the item's answer. Where the benchmark has no column of
answers, the last quarter of an item counts as its answer.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.common import chunks, distinct_words, read_documents, saved
from sextant.sources.tables import table_path

TERMS = 1 << 14
RANK = 32
OVERSAMPLE = 8
PASSAGE_WORDS = 32
STRIDE = 4
WIDTHS = (24, 12, 8)
MIN_HELD = 0.5
#: Low enough for nearly all reworded items that the checks confirm to become candidates.
MIN_COSINE = 0.5
SHARE_ALONE, SHARE_WITH_ANSWER, ANSWER_SHARE = 0.75, 0.6, 0.8
#: Words searched at a time, and those whose windows are counted at a time: these fit a core's cache.
BLOCK_WORDS, COUNT_WORDS = 1 << 17, 1 << 13
TERM_BYTES = 6_000_000
MATRIX_PARTS = 64
PASSAGE_BLOCK = 1 << 12
SLICE_CELLS = 1 << 20
ITEM_BLOCK_BYTES = 250_000
#: Items under so many words have no window that lines up at every place of a text.
SHORT_WORDS = min(WIDTHS) + STRIDE - 1
EDGES = ".,;:!?\"'()[]{}*#%&$|<>-_"


def plain(word: str) -> str:
    """A word in lower case without punctuation at its ends."""
    return word.lower().strip(EDGES)


class TermMemo:
    """Hashed terms of words. Hashing many words at once costs less than looking them up."""

    def of_words(self, words: Sequence[str]) -> np.ndarray:
        # No word has white space, so a line feed parts them; edges are ASCII, in bytes as in text.
        lines = "\n".join(words).lower().encode("utf-8", "surrogatepass").split(b"\n")
        bare = map(bytes.strip, lines, itertools.repeat(EDGES.encode()))
        return np.fromiter(map(zlib.crc32, bare), dtype=np.int64, count=len(words)) % TERMS


def with_terms(docs: DataFrame) -> DataFrame:
    """``doc_id, text, terms``: the hashed terms of all words of a text, two bytes each."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = TermMemo()
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                words, numbers, counts = distinct_words(texts)
                terms = memo.of_words(words).astype("<u2")[numbers]
                ends = 2 * np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), texts, pa.Array.from_buffers(
                        pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(terms)])],
                    ["doc_id", "text", "terms"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        numbered, "doc_id long, text string, terms binary")


def term_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First index, terms in a row and terms per text, for slices of a ``terms`` column."""
    for first, part in chunks(column, TERM_BYTES):
        counts = pc.binary_length(part).to_numpy(zero_copy_only=False).astype(np.int64) // 2
        yield first, np.frombuffer(b"".join(part.to_pylist()), "<u2").astype(np.int64), counts


def in_term_order(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of ``terms``, and where each new term starts in it."""
    order = np.argsort(terms.astype(np.uint16), kind="stable")  # 16 bits: a linear-time sort
    own = terms[order]
    return order, np.flatnonzero(np.diff(own, prepend=-1))


def count_texts(docs: DataFrame) -> np.ndarray:
    """How many texts of ``docs`` (see :func:`with_terms`) hold each term."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(TERMS, dtype=np.int64)
        for batch in batches:
            for _, terms, counts in term_chunks(batch.column(0)):
                order, starts = in_term_order(terms)
                new = np.diff(np.repeat(np.arange(len(counts)), counts)[order], prepend=-1) != 0
                new[starts] = True
                sums += np.bincount(terms[order[new]], minlength=TERMS)
        met = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(sums[met])], ["term", "n"])

    rows = docs.select("terms").mapInArrow(
        counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(TERMS)
    found[rows["term"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy()
    return found


def in_passages(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Terms of each passage of ``PASSAGE_WORDS`` words, one row each; ``TERMS`` fills the last of a text."""
    passages = -(-counts // PASSAGE_WORDS)
    first = PASSAGE_WORDS * (np.cumsum(passages) - passages)
    rows = np.full(PASSAGE_WORDS * int(passages.sum()), TERMS)
    rows[np.arange(len(terms)) + np.repeat(first - (np.cumsum(counts) - counts), counts)] = terms
    return rows.reshape(-1, PASSAGE_WORDS)


def summed_rows(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``table`` that each row of ``numbers`` names."""
    total = table[numbers[:, 0]]
    for column in numbers.T[1:]:
        total += np.take(table, column, axis=0, mode="clip")  # twice as fast as table[column]
    return total


def latent_terms(docs: DataFrame, seed: int = 7) -> np.ndarray:
    """``TERMS x RANK`` matrix: each term's inverse document frequency times its latent vector.

    Both the frequencies and the latent space come from all texts.

    Latent dimensions are scaled to equal spread, so that what all texts of a language have in
    common does not make them alike.
    """
    texts = count_texts(docs)
    idf = np.log((2 + texts.max(initial=0)) / (1 + texts))
    width = RANK + OVERSAMPLE
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def random_matrix() -> np.ndarray:
        return np.random.default_rng(seed).standard_normal((TERMS, width), dtype=np.float32)

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.append(shared.value, 0).astype(np.float32)
        start = weight[:, None] * np.append(random_matrix(), np.zeros((1, width), np.float32), axis=0)
        product = np.zeros((width, TERMS + 1))
        for batch in batches:
            for _, terms, counts in term_chunks(batch.column(0)):
                passages = in_passages(terms, counts)
                for i in range(0, len(passages), PASSAGE_BLOCK):
                    own = passages[i:i + PASSAGE_BLOCK]
                    rows = summed_rows(start, own) / np.square(weight[own]).sum(axis=1)[:, None]
                    for k in range(width):  # a weighted count per column: much faster than adding rows
                        product[k] += np.bincount(
                            own.ravel(), np.repeat(rows[:, k], PASSAGE_WORDS), TERMS + 1)
        product = (product * weight).T[:TERMS]
        rows = TERMS // MATRIX_PARTS
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(MATRIX_PARTS), pa.int32()), pa.array(
                [product[k * rows:(k + 1) * rows].tobytes() for k in range(MATRIX_PARTS)],
                pa.binary())], ["part", "sums"])

    def added(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(x) for frame in parts for x in frame["sums"])
        yield pd.DataFrame({"part": [key[0]], "sums": [total.tobytes()]})

    sums = docs.select("terms").mapInArrow(multiplied, "part int, sums binary")
    rows = sums.groupBy("part").applyInPandas(_whole_group(added), "part int, sums binary").collect()
    product = np.zeros((TERMS, width))
    for part, value in rows:
        step = TERMS // MATRIX_PARTS
        product[part * step:(part + 1) * step] = np.frombuffer(value).reshape(step, width)
    # Nystroem: A'A is close to Y (W'Y)^-1 Y' for Y = A'A W, whose factor has the singular vectors.
    core = random_matrix().T @ product
    values, basis = np.linalg.eigh((core + core.T) / 2)
    usable = values > 1e-9 * max(values.max(initial=0), 1e-300)
    factor = product @ (basis[:, usable] / np.sqrt(values[usable]))
    if not usable.any():
        return np.zeros((TERMS, 1), dtype=np.float32)
    vectors, spread, _ = np.linalg.svd(factor, full_matrices=False)
    spread = np.maximum(spread, 1e-6 * spread[0])
    return (idf[:, None] * (vectors / spread)[:, :RANK]).astype(np.float32)


def _whole_group(added):
    """``added`` as a function of one frame; a group has one small matrix part per task."""
    def whole(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return next(added(key, iter([frame])))

    return whole


def common_words(words: list, other: list) -> int:
    """Length of the longest common subsequence, one big-integer step per word."""
    places: dict = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(words)) - 1
    state = full
    for word in other:
        met = state & places.get(word, 0)
        state = (state + met | state - met) & full
    return len(words) - state.bit_count()


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def item_windows(latent: np.ndarray, items: list[np.ndarray]) -> dict:
    """Per width, the item numbers and each item's unit vectors of the windows at all its terms."""
    found = {}
    for k, terms in enumerate(items):
        width = next((w for w in WIDTHS if len(terms) >= w + STRIDE - 1), None)
        if width:
            numbers, vectors = found.setdefault(width, ([], []))
            numbers.append(k)
            vectors.append(unit(np.lib.stride_tricks.sliding_window_view(
                latent[terms], width, axis=0).sum(axis=-1)))
    return found


def places_of_short(terms: np.ndarray, counts: np.ndarray, items: list[np.ndarray]
                    ) -> Iterator[tuple[int, int, int]]:
    """Text, item and place in the text where all terms of an item under SHORT_WORDS stand in a row."""
    by_size: dict[int, dict[bytes, list[int]]] = {}
    for k, item in enumerate(items):
        if 0 < len(item) < SHORT_WORDS:
            by_size.setdefault(len(item), {}).setdefault(item.tobytes(), []).append(k)
    ends = np.cumsum(counts)
    for size, wanted in by_size.items():
        if size > len(terms):
            continue
        runs = np.lib.stride_tricks.sliding_window_view(terms, size)
        heads = np.unique([np.frombuffer(key, terms.dtype)[0] for key in wanted])
        for start in np.flatnonzero(np.isin(runs[:, 0], heads)).tolist():
            text = int(np.searchsorted(ends, start, "right"))
            if start + size <= ends[text]:
                for k in wanted.get(runs[start].tobytes(), ()):
                    yield text, k, start - int(ends[text] - counts[text])


def likely_windows(terms: np.ndarray, holds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``holds`` and starts of the windows that have enough terms of the column's item.

    Windows of ``width`` terms start at every ``STRIDE`` terms. Columns are in order, and so are the
    starts of each.
    """
    columns, starts = [], []
    for at in range(0, len(terms) - width + 1, COUNT_WORDS):
        block = terms[at:at + COUNT_WORDS + width - STRIDE]
        steps = summed_rows(holds, block[:len(block) // STRIDE * STRIDE].reshape(-1, STRIDE))
        count = len(steps) - width // STRIDE + 1
        held = sum(steps[k:k + count] for k in range(width // STRIDE))
        start, column = np.divmod(np.flatnonzero(held >= MIN_HELD * width), holds.shape[1])
        columns.append(column)
        starts.append(at + STRIDE * start)
    column = np.concatenate([np.zeros(0, dtype=np.int64), *columns])
    order = np.argsort(column, kind="stable")
    return column[order], np.concatenate([np.zeros(0, dtype=np.int64), *starts])[order]


def slices(start: int, stop: int, width: int) -> Iterator[slice]:
    """Rows ``start`` to ``stop`` of a matrix of ``width`` columns, about ``SLICE_CELLS`` cells at a time."""
    step = max(1, SLICE_CELLS // width)
    for i in range(start, stop, step):
        yield slice(i, min(i + step, stop))


def candidates(terms: np.ndarray, counts: np.ndarray, latent: np.ndarray,
               items: list[np.ndarray], windows: dict, holds: dict) -> dict[tuple, tuple]:
    """Cosine, start and item's beginning of the nearest window, by text, item and part of the text.

    ``terms`` are those of texts with ``counts`` terms each. A window's place in the item tells
    where the item begins; beginnings close to each other are one candidate. Only candidates
    with enough of the item's terms around them are returned.
    """
    heads = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    near_items: dict[int, list[tuple]] = {}
    for at in range(0, len(terms), BLOCK_WORDS):
        for width, (owners, vectors) in windows.items():
            column, start = likely_windows(
                terms[at:at + BLOCK_WORDS + width - STRIDE], holds[width], width)
            start += at
            whole = text[start] == text[start + width - 1]
            column, start = column[whole], start[whole]
            met, row = np.unique(start, return_inverse=True)
            found = unit(summed_rows(latent, terms[met[:, None] + np.arange(width)]))
            cuts = np.searchsorted(column, np.arange(len(owners) + 1))
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                for own in slices(cuts[k], cuts[k + 1], len(vectors[k])):
                    near = found[row[own]] @ vectors[k].T
                    offset = near.argmax(axis=1)
                    cosine = near[np.arange(len(near)), offset]
                    close = cosine >= MIN_COSINE
                    near_items.setdefault(owners[k], []).append(
                        (cosine[close], start[own][close], offset[close]))
    best: dict[tuple, tuple] = {}
    for item, parts in near_items.items():
        cosine, start, offset = map(np.concatenate, zip(*parts))
        own = text[start]
        place = start - heads[own]
        begin = place - offset
        size = len(items[item])
        part = begin // size
        # Rounded, so that of windows as near as each other the first counts.
        order = np.lexsort((start, -cosine.round(5), part, own))
        first = np.diff(own[order], prepend=-1) != 0
        first[1:] |= np.diff(part[order]) != 0
        order = order[first]
        order = order[counts[own[order]] >= SHARE_WITH_ANSWER * size]  # shorter texts lack too much
        for some in slices(0, len(order), 3 * size):
            rows = order[some]
            shared = shared_terms(
                terms, heads[own[rows]], counts[own[rows]], begin[rows], items[item])
            for i in rows[shared >= SHARE_WITH_ANSWER * size].tolist():
                best[int(own[i]), item, int(part[i])] = (
                    float(cosine[i]), int(place[i]), int(begin[i]))
    return best


def region_of(begin: int, size: int) -> tuple[int, int]:
    """The part of a text searched for an item of ``size`` words that seems to begin at ``begin``."""
    return begin - size, begin + 2 * size


def shared_terms(terms: np.ndarray, heads: np.ndarray, counts: np.ndarray, begins: np.ndarray,
                 item: np.ndarray) -> np.ndarray:
    """How many of an item's terms stand in the region of each beginning, in any order.

    No common subsequence is longer, and this takes far less time. ``heads`` and ``counts`` tell
    where in ``terms`` the text of each beginning stands.
    """
    wanted, times = np.unique(item, return_counts=True)
    number = np.zeros(TERMS, dtype=np.int64)
    number[wanted] = np.arange(1, len(wanted) + 1)
    low, high = region_of(0, len(item))
    place = begins[:, None] + np.arange(low, high)
    inside = (place >= 0) & (place < counts[:, None])
    met = np.where(inside, number[np.take(terms, heads[:, None] + place, mode="clip")], 0)
    shape = len(begins), len(wanted) + 1
    met += shape[1] * np.arange(shape[0])[:, None]
    found = np.bincount(met.ravel(), minlength=shape[0] * shape[1]).reshape(shape)
    return np.minimum(found[:, 1:], times).sum(axis=1)


def find_items(docs: DataFrame, items: list[tuple], latent: np.ndarray) -> DataFrame:
    """Rows ``doc_id, item_id, position, cosine, shared, answered`` for confirmed items."""
    memo = TermMemo()
    item_terms = [memo.of_words(words) for _, words, _ in items]
    shared = docs.sparkSession.sparkContext.broadcast(
        (latent, items, item_terms, item_windows(latent, item_terms)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent, items, item_terms, windows = shared.value
        holds = {}
        for width, (owners, _) in windows.items():
            holds[width] = np.zeros((TERMS, len(owners)), dtype=np.uint8)
            for column, k in enumerate(owners):
                holds[width][item_terms[k], column] = 1
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, terms, counts in term_chunks(batch.column(2)):
                ends = np.cumsum(counts)
                best = candidates(terms, counts, latent, item_terms, windows, holds)
                for t, item, place in places_of_short(terms, counts, item_terms):
                    best[t, item, place] = (1.0, place, place)
                rows: dict[tuple, tuple] = {}
                read, tokens = -1, []
                for (t, item, _), (cosine, place, begin) in sorted(best.items()):
                    item_id, wanted, answer = items[item]
                    size = len(wanted)
                    low, high = region_of(begin, size)
                    region = slice(max(0, low), high)
                    # Equal words have equal terms: where too few terms agree, so do too few words.
                    own = terms[ends[t] - counts[t]:ends[t]][region]
                    if common_words(item_terms[item].tolist(), own.tolist()
                                    ) < SHARE_WITH_ANSWER * size:
                        continue
                    if t != read:
                        words, numbers, _ = distinct_words(batch.column(1).slice(first + t, 1))
                        read, tokens = t, words[numbers]
                    if size < SHORT_WORDS:
                        region = slice(begin, begin + size)
                    near_words = [plain(w) for w in tokens[region]]
                    if size < SHORT_WORDS and near_words != wanted:
                        continue
                    part = common_words(wanted, near_words) / size
                    if part < SHARE_WITH_ANSWER:
                        continue
                    answered = common_words(answer, near_words) >= ANSWER_SHARE * len(answer)
                    if part >= SHARE_ALONE or answered:
                        row = (ids[first + t], item_id, place, cosine, part, answered)
                        if (t, item) not in rows or rows[t, item][4] < part:
                            rows[t, item] = row
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows.values()], f.type)
                     for i, f in enumerate(fields)], schema=pa.schema(fields))

    fields = [pa.field(n, t) for n, t in (
        ("doc_id", pa.int64()), ("item_id", pa.int64()), ("position", pa.int64()),
        ("cosine", pa.float64()), ("shared", pa.float64()), ("answered", pa.bool_()))]
    return docs.select("doc_id", "text", "terms").mapInArrow(
        searched, "doc_id long, item_id long, position long, cosine double, shared double, "
                  "answered boolean")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item that it holds, in words or in substance.

    ``benchmark`` has ``item_id``, ``text`` and possibly ``answer``. ``position`` is the word at
    which the nearest window starts, ``shared`` the part of the item's words found in order.
    Items under eleven words must stand word for word; one of a few common words is found in many
    texts. Null and blank items are found nowhere. Large benchmarks are searched in blocks, so that what each task receives has a bound.
    Repeated rows match alike; empty tables give an empty result; other columns are ignored.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = saved(benchmark.where("text is not null").select(
        F.col("item_id").cast("long"), F.col("text").cast("string"),
        answer.cast("string").alias("answer")).distinct(), "benchmark-items")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // ITEM_BLOCK_BYTES))
    docs = saved(with_terms(docs), "document-terms")
    latent = latent_terms(docs)
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy(
            "item_id", "text").collect()
        listed = []
        for item_id, text, answer in rows:
            words = [plain(w) for w in text.split()]
            listed.append((item_id, words, [plain(w) for w in answer.split()] if answer else
                           words[-max(1, len(words) // 4):]))
        matches = find_items(docs, listed, latent)
        found = matches if found is None else found.unionByName(matches)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    leaks = benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return benchmark_matches(read_documents(spark, data_dir),
                             spark.read.parquet(table_path(data_dir, "benchmark")))
