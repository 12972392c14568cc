"""Ranked lexical search over a length-stratified index.

A document's score adds up, for each query term that it holds, the term's weight times a
saturated count that depends on the count ``tf`` and on the document's length normaliser ``m``
alone. So documents are grouped into strata of equal ``m``, and a term's postings in a stratum by
``tf``: all postings of such a run add the same impact, which is computed once.

The index is a table of segments, each with the strata of a narrow range of lengths. A task that
searches segments knows, before it reads a stratum's postings, the most that a document in it can
score: the sum of the impacts of each term's highest ``tf`` there. It visits strata from the
highest bound down and stops at the first that can't reach the best documents found so far. So
results are exact, and no postings list is cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.llm.common import chunks, distinct_words, read_documents, saved
from sextant.sources.tables import table_path

TOP = 10
SEGMENT_BYTES = 2_000_000
#: A segment is one row of some megabytes. Files are written, and read, a few such rows at a time.
FEW_ROWS = {"parquet.page.size.row.check.min": 4, "parquet.block.size": 32 << 20}
ITEM_BLOCK = 10_000
#: Lower-cases A-Z and blanks every other ASCII character but digits and letters.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ")
                   for b in range(256))


def plain(texts: pa.Array) -> pa.Array:
    """``texts`` in lower case, with blanks for all characters that belong to no term."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    kept = bytes(memoryview(data)[ends[0]:ends[-1]] if data else b"").translate(TERM_BYTES)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(kept))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of all spans in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, length, text`` per document: its number of terms, and its :func:`plain` text.

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1), SEGMENT_BYTES):
                kept = plain(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(distinct_words(kept)[2]), kept],
                    names=["doc_id", "length", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null").mapInArrow(counted, "doc_id long, length long, text string")


@dataclass
class SearchIndex:
    """Segments of an index, and the number of documents that have terms."""

    segments: DataFrame
    documents: int


def segment(ids: pa.Array, texts: pa.Array, documents: int, all_terms: int
            ) -> dict[str, np.ndarray | pa.Array]:
    """The index of some documents, given by :func:`plain` texts: postings by term, ``m`` and ``tf``.

    ``runs`` of postings with equal term, ``m`` and ``tf`` are listed per term, the highest
    ``tf`` of each stratum first. ``places`` are the documents' places in ``doc_ids``.
    """
    words, codes, lengths = distinct_words(texts)
    m = 10 + 90 * lengths * documents // all_terms
    found, tf = np.unique(np.repeat(np.arange(len(ids)), lengths) * len(words) + codes, return_counts=True)
    place, code = np.divmod(found, len(words))
    # Words that only stood in blanks have no postings; the others are numbered without gaps.
    used, code = np.unique(code, return_inverse=True)
    order = np.lexsort((-tf, m[place], code))
    place, tf, code = place[order], tf[order], code[order]
    stratum = m[place]
    new = np.ones(len(code), bool)
    new[1:] = (np.diff(code) != 0) | (np.diff(stratum) != 0) | (np.diff(tf) != 0)
    starts = np.flatnonzero(new)
    return {"terms": words[used], "frequencies": np.bincount(code),
            "runs": np.bincount(code[starts]), "run_m": stratum[starts], "run_tf": tf[starts],
            "run_size": np.diff(np.append(starts, len(code))), "places": place,
            "doc_ids": ids}


#: Columns of the index. Terms are one string, with blanks between them; numbers are packed.
SEGMENT_TYPES = {"terms": None, "frequencies": np.int32, "runs": np.int32, "run_m": np.int64,
                 "run_tf": np.int32, "run_size": np.int32, "places": np.int32, "doc_ids": np.int64}
SEGMENT_SCHEMA = ", ".join(f"{name} {'binary' if t else 'string'}" for name, t in SEGMENT_TYPES.items())


def packed(part: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """A segment as a row of the index."""
    return pa.RecordBatch.from_arrays(
        [pa.array([np.asarray(part[name]).astype(t).tobytes() if t else " ".join(part[name])])
         for name, t in SEGMENT_TYPES.items()], names=list(SEGMENT_TYPES))


def unpacked(column: pa.Array, row: int, name: str) -> np.ndarray | pa.Array:
    """One column of a segment, from row ``row`` of a batch."""
    if SEGMENT_TYPES[name]:
        return np.frombuffer(column[row].as_buffer(), SEGMENT_TYPES[name])
    return pc.split_pattern(column.slice(row, 1), " ").flatten()


def build_index(docs: DataFrame) -> SearchIndex:
    """Index all of ``docs(doc_id, text)``.

    Texts that are null or have no terms, and rows without an id, are left out. Rows that share
    an id are documents of their own. Other columns are ignored.
    """
    counted = saved(measured(docs).where("length > 0"), "search-texts")
    documents, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1), SEGMENT_BYTES):
                yield packed(segment(batch.column(0).slice(first, len(texts)), texts,
                                     documents, all_terms))
            del batch, texts  # before the next batch arrives

    by_length = counted.repartitionByRange("length", "doc_id").sortWithinPartitions(
        "length", "doc_id").select("doc_id", "text")
    return SearchIndex(saved(
        by_length.mapInArrow(built, SEGMENT_SCHEMA), "search-index", **FEW_ROWS), documents)


def document_frequencies(index: SearchIndex, vocabulary: pa.Array) -> np.ndarray:
    """How many indexed documents hold each term of ``vocabulary``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                number = pc.index_in(unpacked(batch.column(0), row, "terms"), value_set=vocabulary)
                known = number.is_valid().to_numpy(zero_copy_only=False)
                totals[number.drop_null().to_numpy()] += unpacked(
                    batch.column(1), row, "frequencies")[known]
        met = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(totals[met])], names=["term", "df"])

    rows = index.segments.select("terms", "frequencies").mapInArrow(counted, "term long, df long")
    found = rows.groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    df = np.zeros(len(vocabulary), np.int64)
    df[found["term"].to_numpy(np.int64)] = found["df"]
    return df


class Best:
    """The ``top`` best documents of one item so far; equal scores by ascending id."""

    def __init__(self, top: int) -> None:
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[order], ids[order]


def search_segment(part: dict[str, np.ndarray], number: np.ndarray, weights: np.ndarray,
                   items: list[np.ndarray], best: list[Best]) -> None:
    """Bring ``best`` up to date with the documents of one segment.

    ``number`` is each segment term's number in the query vocabulary, or -1; ``weights`` are that
    vocabulary's weights and ``items`` each item's term numbers.
    """
    hits = np.flatnonzero(number >= 0)
    if not len(hits):
        return
    runs = part["runs"].astype(np.int64)
    used = spans((np.cumsum(runs) - runs)[hits], runs[hits])
    ends = np.cumsum(part["run_size"], dtype=np.int64)
    m, tf, size = part["run_m"][used], part["run_tf"][used].astype(np.int64), part["run_size"][used]
    first = ends[used] - size
    impact = np.repeat(weights[number[hits]], runs[hits]) * (10 ** 9 * tf // (1000 * tf + 8 * m))
    strata, stratum = np.unique(m, return_inverse=True)
    start, count = np.zeros(len(weights), np.int64), np.zeros(len(weights), np.int64)
    count[number[hits]] = runs[hits]
    start[number[hits]] = np.cumsum(runs[hits]) - runs[hits]
    leads = np.ones(len(m), bool)
    leads[1:] = np.diff(m) != 0
    leads[start[number[hits]]] = True
    for own, top in zip(items, best):
        mine = spans(start[own], count[own])
        lead = mine[leads[mine]]
        bounds = np.bincount(stratum[lead], impact[lead], len(strata))
        order, at, step = np.argsort(-bounds, kind="stable"), 0, 1
        while at < len(order) and bounds[order[at]] >= top.least():
            visited = np.zeros(len(strata), bool)
            visited[order[at:at + step]] = True
            runs_there = mine[visited[stratum[mine]]]
            sizes = size[runs_there]
            scores = np.bincount(part["places"][spans(first[runs_there], sizes)],
                                 np.repeat(impact[runs_there], sizes))
            good = np.flatnonzero(scores >= top.least())
            top.add(scores[good].astype(np.int64), part["doc_ids"][good])
            at, step = at + step, 2 * step


def search(index: SearchIndex, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each of ``items(item_id, text)``: ``item_id, rank, doc_id,
    score``.

    Items are searched in blocks of ``ITEM_BLOCK``, so the queries sent to tasks stay small. An
    item's rows are one query; null texts have no terms, and an item without known terms finds
    nothing. Documents score above 0; equal scores are ranked by ascending ``doc_id``.
    """
    queries = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list(
        F.col("text").cast("string"))).alias("text"))
    found = [_search_block(index, block, queries, top)
             for block in batched(queries.toLocalIterator(), ITEM_BLOCK)]
    if not found:
        return items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search_block(index: SearchIndex, rows: tuple, queries: DataFrame, top: int) -> DataFrame:
    spark = queries.sparkSession
    words, codes, lengths = distinct_words(plain(pa.array([row["text"] for row in rows], pa.string())))
    items = [np.unique(part) for part in np.split(codes, np.cumsum(lengths)[:-1])]
    vocabulary = pa.array(words, pa.string())
    df = document_frequencies(index, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1)))
                        for n in df.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((vocabulary, weights, items))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, items = shared.value
        best = [Best(top) for _ in items]
        for batch in batches:
            for row in range(len(batch)):
                part = {name: unpacked(column, row, name)
                        for name, column in zip(SEGMENT_TYPES, batch.columns)}
                number = pc.index_in(part["terms"], value_set=vocabulary).fill_null(-1).to_numpy()
                search_segment(part, number, weights, items, best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
             pa.array(np.concatenate([b.ids for b in best])),
             pa.array(np.concatenate([b.scores for b in best]))], names=["item", "doc_id", "score"])

    found = index.segments.mapInArrow(searched, "item long, doc_id long, score long")
    ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)],
                                f"item long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= top)
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(build_index(read_documents(spark, data_dir)),
                  spark.read.parquet(table_path(data_dir, "benchmark")))


TERM_SQL = r"regexp_extract_all({}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')".format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")

RANKED_DOCUMENTS_SQL = f"""
WITH words AS (SELECT doc_id, unnest({TERM_SQL}) AS term FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
sizes AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS terms FROM lengths),
postings AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
            FROM postings, sizes GROUP BY term, docs),
queries AS (SELECT DISTINCT item_id, unnest({TERM_SQL}) AS term FROM benchmark),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) //
           (1000 * tf + 8 * (10 + (90 * n * docs) // terms)))) AS BIGINT) AS score
  FROM queries JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), sizes
  GROUP BY item_id, doc_id),
ranked AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)
                                AS INTEGER) AS rank, doc_id, score FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""
