"""Removal of repeated passages by winnowing over line hashes.

Texts are sequences of line hashes, blank lines left out. A window is the shortest run of lines
from a given line, forwards or backwards, that has ``min_words`` words. Each window selects its
smallest line hash as a fingerprint, so any passage of ``min_words`` words that stands in two
places shares a fingerprint between them.

Fingerprints found in one place only are dropped. Around the others the matches are extended
both ways over all windows that selected them. A window whose lines already stand at an earlier
place, by document id and then position, is removed. Together the windows of a repeated passage
cover it from its first line to its last, and its first occurrence stays. Where a passage repeats
within one document, windows of the repeat can reach into the first occurrence; its lines stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sextant.llm.common import read_documents, saved

MIN_WORDS = 50


def windows(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, int, int, int, bool]]:
    """``(first line, last line, content, fingerprint, selected)`` for each distinct window.

    ``selected`` is set where a line is selected for the first time.
    """
    lines = text.split("\n")
    counts = np.fromiter((len(x.split()) for x in lines), dtype=np.int64, count=len(lines))
    at = np.flatnonzero(counts)
    ends = np.cumsum(counts[at])
    if not len(at) or ends[-1] < min_words:
        return []
    hashes = np.array([xxhash.xxh64_intdigest(lines[i].strip().encode("utf-8", "surrogatepass"))
                       for i in at], dtype=np.uint64).view(np.int64)
    before = np.concatenate([[0], ends[:-1]])
    stops = np.searchsorted(ends, before + min_words)           # forwards from each line
    starts = np.searchsorted(before, ends - min_words, "right") - 1  # backwards from each line
    spans = {(i, int(j)) for i, j in enumerate(stops) if j < len(at)}
    spans |= {(int(i), j) for j, i in enumerate(starts) if i >= 0}
    found, chosen = [], set()
    for i, j in sorted(spans):
        least = i + int(np.argmin(hashes[i:j + 1]))
        found.append((int(at[i]), int(at[j]), _signed(xxhash.xxh64_intdigest(
            hashes[i:j + 1].tobytes())), int(hashes[least]), least not in chosen))
        chosen.add(least)
    return found


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def line_windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All windows of ``docs(doc_id, text_key, text)`` with the document they stand in."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, k, *w) for d, k, t in zip(*(c.to_pylist() for c in batch.columns))
                    for w in windows(t or "", min_words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)],
                schema=pa.schema(fields))

    fields = [pa.field(n, pa.int64()) for n in (
        "doc_id", "text_key", "first_line", "last_line", "content", "fingerprint")] + [
        pa.field("selected", pa.bool_())]
    return docs.select("doc_id", "text_key", "text").mapInArrow(
        cut, "doc_id long, text_key long, first_line long, last_line long, content long, "
             "fingerprint long, selected boolean")


def repeated_windows(found: DataFrame) -> DataFrame:
    """The windows of ``found`` whose lines stand at an earlier place too, with ``stays`` false.

    The first windows of contents that repeat within their document come along, ``stays`` true.
    """
    shared = found.where("selected").groupBy("fingerprint").agg(F.count("*").alias("n")).where(
        "n > 1").select("fingerprint")
    around = found.join(shared, "fingerprint", "left_semi")
    place = F.struct("doc_id", "text_key", "first_line", "last_line")
    firsts = around.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = firsts.where(~F.col("first").eqNullSafe(F.col("last"))).drop("last")
    later = around.join(repeated, "content").where(~place.eqNullSafe(F.col("first")))
    within = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return later.select(F.explode(F.array(
        F.struct(place.alias("window"), F.lit(False).alias("stays")),
        F.when(within, F.struct(F.col("first").alias("window"), F.lit(True).alias("stays"))))).alias("w")
        ).where("w is not null").select("w.window.*", "w.stays")


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, plus ``removed_lines`` per row.

    Shorter repeats stay. A document that only repeats earlier ones keeps its row with an empty
    text; null texts stay null. Rows with the same id and text are one document delivered twice
    and are treated alike. Documents without an id come first. An empty table gives an empty
    result; a column of ``docs`` named ``removed_lines`` is replaced, all others are kept.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    keyed = docs.select(*names, F.col("doc_id").cast("long").alias("__id"),
                        F.xxhash64("text").alias("__key"))
    found = saved(line_windows(keyed.select(F.col("__id").alias("doc_id"), F.col("__key").alias(
        "text_key"), F.col("text").cast("string").alias("text")), min_words), "line-windows")
    spans = repeated_windows(found).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first_line", "last_line", "stays")).alias("__spans"))
    joined = keyed.join(spans, keyed["__id"].eqNullSafe(spans["doc_id"])
                        & (keyed["__key"] == spans["text_key"]), "left").select(
        keyed["text"].cast("string").alias("__text"), spans["__spans"],
        *[keyed[c] for c in names if c != "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                gone = 0
                if own:
                    lines = text.split("\n")
                    change = np.zeros((2, len(lines) + 1), dtype=np.int64)
                    for span in own:
                        change[int(span["stays"]), span["first_line"]] += 1
                        change[int(span["stays"]), span["last_line"] + 1] -= 1
                    repeats, firsts = np.cumsum(change[:, :-1], axis=1)
                    stays = (repeats == 0) | (firsts > 0)
                    text = "\n".join(x for x, s in zip(lines, stays) if s)
                    gone = int((~stays).sum())
                texts.append(text)
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), pa.array(removed, pa.int64()), *batch.columns[2:]],
                names=["text", "removed_lines", *batch.schema.names[2:]])

    own = StructType.fromDDL("text string, removed_lines long")
    return joined.mapInArrow(cut, StructType(own.fields + joined.schema.fields[2:])).select(
        *names, "removed_lines")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that stand earlier."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "removed_lines", "text")
