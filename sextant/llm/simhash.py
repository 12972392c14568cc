"""Near-duplicate texts by 64-bit SimHash fingerprints.

A fingerprint is the bitwise majority over the XXH64 hashes of a text's word shingles. Two
fingerprints link when at most ``max_bits`` of their bits differ; a component is everything
reachable over such links.

Finding links. The eight bytes of a fingerprint are indexed by position. Two fingerprints that
differ in at most four bits differ in at most four bytes, so at least four positional bytes are
equal. Whichever four those are, they contain one of the 20 byte triples in
:data:`BYTE_TRIPLES`, so indexing every distinct fingerprint under these triples brings every
linked pair together in some posting list. Within a list the shared positional bytes of each
pair are tallied, pairs below four are dropped, and the rest are verified bit by bit. A list
emits the links of a spanning forest, never all its pairs.

Dense lists. A list with more than ``POSTING_LIMIT`` distinct fingerprints is not compared pair
by pair. Its members go through an exact route of linear size: two fingerprints are within four
bits of each other exactly when some value lies within two bits of both, so each member is
listed under all values within two bits of it, and those listed under one value are linked to
the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.common import read_documents, saved
from sextant.llm.components import smallest_reachable

MAX_BITS = 4
SHINGLE_WORDS = 4
SEED = 42
POSTING_LIMIT = 4096
MIN_SHARED_BYTES = 8 - MAX_BITS
SHINGLE_BLOCK = 1 << 18

#: Byte triples of which every choice of four byte positions contains at least one: all within
#: a part, or two of a part and one of the next, for the parts 0-2, 3-5 and 6-7.
PARTS = ((0, 1, 2), (3, 4, 5), (6, 7))
BYTE_TRIPLES = [t for t in combinations(range(8), 3) if any(
    sum(b in PARTS[p] for b in t) == 3
    or sum(b in PARTS[p] for b in t) == 2 and sum(b in PARTS[(p + 1) % 3] for b in t) == 1
    for p in range(3))]

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
BYTE_ROWS = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of the word shingles of ``text``; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, stops = [0, *ends[:n - 1]], ends[min(shingle_words, len(words)) - 1:]
    counts = np.zeros(2048, dtype=np.int64)
    for i in range(0, n, SHINGLE_BLOCK):
        part = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in
                         zip(starts[i:i + SHINGLE_BLOCK], stops[i:i + SHINGLE_BLOCK])],
                        dtype="<u8")
        counts += np.bincount((part.view(np.uint8).reshape(-1, 8) + BYTE_ROWS).ravel(),
                              minlength=2048)
    ones = (counts.reshape(8, 256) @ BYTE_BITS.astype(np.int64)).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` for every row; ``fp`` holds the 64 bits as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)],
                              dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id long, fp long")


def _forest(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is linked within one posting list, at most one per member."""
    links, open_ = [], np.ones(len(members), dtype=bool)
    as_bytes = members.view(np.uint8).reshape(-1, 8)
    while open_.any():
        front = [int(np.flatnonzero(open_)[0])]
        open_[front[0]] = False
        while front:
            at = front.pop()
            rest = np.flatnonzero(open_)
            shared = (as_bytes[rest] == as_bytes[at]).sum(axis=1)
            rest = rest[shared >= 8 - max_bits]
            near = rest[np.bitwise_count(members[rest] ^ members[at]) <= max_bits]
            open_[near] = False
            front += near.tolist()
            links += [(int(members[at].view(np.int64)), int(members[i].view(np.int64)))
                      for i in near]
    return links


def _posting_links(max_bits: int, limit: int):
    """Links within each posting list of a sorted partition; dense lists flag their members."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, dense = None, [], False

        def close() -> list[tuple[int, int]]:
            return _forest(np.concatenate(held), max_bits) if held and not dense else []

        for batch in batches:
            keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            prints = batch.column(2).to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            links, flagged = [], []
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if (now := tuple(keys[a])) != key:
                    links += close()
                    key, held, dense = now, [], False
                held.append(prints[a:b])
                if dense or sum(map(len, held)) > limit:
                    flagged += [int(x) for x in np.concatenate(held).view(np.int64)]
                    held, dense = [], True
            yield _link_rows(links, flagged)
        yield _link_rows(close(), [])

    return linked


def _link_rows(links: list[tuple[int, int]], flagged: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([a for a, _ in links] + flagged, pa.int64()),
         pa.array([b for _, b in links] + [None] * len(flagged), pa.int64())], names=["a", "b"])


def _dense_links(members: DataFrame) -> DataFrame:
    """Exact links among the members of dense lists, over the values within two bits of each."""
    masks = [0, *(1 << i for i in range(64)), *(1 << i | 1 << j for i, j in
                                                combinations(range(64), 2))]
    signed = np.array(masks, dtype=np.uint64).view(np.int64)
    flips = members.sparkSession.createDataFrame([(signed.tolist(),)], "masks array<long>")
    near = (members.distinct().crossJoin(F.broadcast(flips))
            .select(F.col("a").alias("fp"), F.explode("masks").alias("mask"))
            .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("middle")))
    least = near.groupBy("middle").agg(F.min("fp").alias("a"), F.max("fp").alias("z"))
    return (near.join(least.where("a < z"), "middle").where("a < fp")
            .select("a", F.col("fp").alias("b")).distinct())


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS,
                      posting_limit: int = POSTING_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` within ``max_bits`` bits.

    Every pair within ``max_bits`` is connected, directly or over other links.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the byte index guarantees links up to {MAX_BITS} bits")
    triples = F.array(*[F.struct(F.lit(i).alias("triple"), F.lit(
        int(np.array(sum(0xFF << 8 * b for b in t), dtype=np.uint64).view(np.int64)))
        .alias("mask")) for i, t in enumerate(BYTE_TRIPLES)])
    index = (prints.select("fp").distinct().select("fp", F.explode(triples).alias("t"))
             .select("t.triple", F.col("fp").bitwiseAND(F.col("t.mask")).alias("bytes"), "fp"))
    found = saved(index.repartition("triple", "bytes").sortWithinPartitions("triple", "bytes")
                  .mapInArrow(_posting_links(max_bits, posting_limit), "a long, b long"),
                  "fingerprint-links")
    links, dense = found.where("b is not null"), found.where("b is null").select("a")
    if dense.isEmpty():
        return links
    if max_bits < MAX_BITS:
        raise ValueError("dense posting lists are linked exactly at four bits only")
    return links.unionByName(_dense_links(dense))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, posting_limit: int = POSTING_LIMIT) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ in at
    most ``max_bits`` bits. Texts that are null, empty or blank have fingerprint 0 and link like
    any other. Rows with equal ids are kept as they are; a null id never names a component, so
    ``component_id`` is null only where every reachable id is null. An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    links = fingerprint_links(prints, max_bits, posting_limit)
    roots = smallest_reachable(links)
    owner = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).join(
        roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = owner.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = owner.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    A group without any id keeps its rows, since nothing tells them apart; of rows that share
    the smallest id one stays.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(
        kept, "doc_id", "left_semi")
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")
