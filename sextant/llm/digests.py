"""Similarity digests from improbable features.

A fingerprint names the stretches of a text that other texts are least likely to share. Every
window of 16 bytes has an entropy; how often each level of entropy occurs over all documents tells
how rare a window is. A window that is the rarest of its surroundings in many of the positions
around it is a feature. Features go into Bloom filters of 2,048 bits; a full filter is followed by
the next, so a fingerprint grows with its text and never saturates.

Two fingerprints are compared filter by filter: the bits they share beyond chance, divided by the
most they could share. An edit changes only the features that it touches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.llm.common import chunks

WINDOW = 16  # bytes in a window, and windows that a feature competes with
LEAST_WINS = 9  # a feature is the rarest for so many window positions
FILTER_BITS, FILTER_HASHES, FILTER_FEATURES = 2048, 5, 160
CHUNK_BYTES, SLAB_BYTES = 4_000_000, 1 << 18
#: Levels of entropy, the highest entropy first; windows of less than one bit a byte, such as runs
#: of one character, tell nothing about a text.
LEVELS, LAST_USEFUL_LEVEL = 257, 192
NEVER = 1 << 20

_count = np.arange(1, WINDOW + 1)
_total = np.append(0, _count * np.log2(_count))
#: 64 times the growth of the sum of c log2(c) over byte counts c, when one grows from k to k + 1.
GROWTH = np.round(64 * np.diff(_total)).astype(np.int32)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of each window of ``data``.

    Moving on by a byte adds one and removes one, so the sum over a window's byte counts follows
    from how often each byte occurs among the 15 before it and the 15 after it.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, min(WINDOW, len(data))):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same
    added, removed = np.cumsum(GROWTH[before]), np.cumsum(GROWTH[after])
    total = added[WINDOW - 1:].copy()
    total[1:] -= removed[:max(0, len(total) - 1)]
    return total >> 4


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8),
            (ends - ends[0]).astype(np.int64))


def slabs(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Parts of ``data`` of bounded size: ``core, stop, first, levels, whole``.

    ``levels`` belong to the windows from ``first`` on, a little more than those that start from
    ``core`` to ``stop``; ``whole`` tells which of them lie within one text.
    """
    for core in range(0, len(data), SLAB_BYTES):
        stop, first = core + SLAB_BYTES, max(0, core - WINDOW)
        levels = entropy_levels(data[first:stop + 2 * WINDOW])
        starts = np.arange(first, first + len(levels))
        text_end = ends[np.searchsorted(ends, starts, "right").clip(max=len(ends) - 1)]
        yield core, stop, first, levels, starts + WINDOW <= text_end


def window_rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how few windows of all texts have it, the rarest first."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column(0), CHUNK_BYTES):
                for core, stop, first, levels, whole in slabs(*joined(texts)):
                    own = slice(core - first, stop - first)
                    counts += np.bincount(levels[own][whole[own]], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS)), pa.array(counts)],
                                         names=["level", "windows"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(counted, "level long, windows long")
    counts = np.zeros(LEVELS, np.int64)
    for row in rows.groupBy("level").agg(F.sum("windows").alias("windows")).collect():
        counts[row["level"]] = row["windows"]
    rank = np.empty(LEVELS, np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    rank[LAST_USEFUL_LEVEL + 1:] = NEVER
    return rank


def feature_places(data: np.ndarray, ends: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Where the features of all texts in a row start, ascending.

    Each window position elects the rarest of the 16 windows from there on, the leftmost of equal
    ones. Windows with enough votes are features, and so is the first one elected in a text.
    """
    found = [np.zeros(0, np.int64)]
    text_starts = ends[:-1][np.diff(ends) >= WINDOW]
    for core, stop, first, levels, whole in slabs(data, ends):
        key = np.where(whole, rarity[levels], NEVER) << 32 | np.arange(len(levels))
        step = 1
        while step < WINDOW:
            key[:-step] = np.minimum(key[:-step], key[step:])
            step *= 2
        elected = np.where(key >> 32 < NEVER, key & 0xFFFFFFFF, len(levels))
        votes = np.bincount(elected[whole], minlength=len(levels) + 1)
        opening = text_starts[(text_starts >= first) & (text_starts < first + len(levels))] - first
        votes[elected[opening]] = LEAST_WINS
        places = np.flatnonzero(votes[:-1] >= LEAST_WINS) + first
        found.append(places[(places >= core) & (places < stop)])
    return np.concatenate(found)


def feature_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the window at each place."""
    words = np.ascontiguousarray(data[places[:, None] + np.arange(WINDOW)]).view(np.uint64)
    mixed = np.zeros(len(places), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def digests(texts: pa.Array, rarity: np.ndarray) -> list[str]:
    """The fingerprint of each text: its Bloom filters in base 64."""
    data, ends = joined(texts)
    places = feature_places(data, ends, rarity)
    text = np.searchsorted(ends, places, "right") - 1
    hashes = feature_hashes(data, places)
    plain = np.setdiff1d(np.flatnonzero(np.diff(ends)), text)
    whole = [int.from_bytes(hashlib.blake2b(data[ends[i]:ends[i + 1]].tobytes(), digest_size=8).digest())
             for i in plain]
    text, hashes = np.append(text, plain), np.append(hashes, np.array(whole, np.uint64))
    order = np.lexsort((np.arange(len(text)), hashes, text))
    again = np.zeros(len(text), bool)
    again[order[1:]] = (np.diff(text[order]) == 0) & (np.diff(hashes[order]) == 0)
    text, hashes = text[~again], hashes[~again]
    order = np.argsort(text, kind="stable")
    text, hashes = text[order], hashes[order]
    features = np.bincount(text, minlength=len(texts))
    filters = -(-features // FILTER_FEATURES)
    first_filter = np.cumsum(filters) - filters
    nth = np.arange(len(text)) - (np.cumsum(features) - features)[text]
    row = first_filter[text] + nth // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for i in range(FILTER_HASHES):
        bits[row, (hashes >> np.uint64(11 * i) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:a + n].tobytes()).decode("ascii")
            for a, n in zip(first_filter.tolist(), filters.tolist())]


def fingerprint(text: Column, rarity: np.ndarray) -> Column:
    """Fingerprint of ``text`` by the :func:`window_rarity` of its corpus.

    Equal texts have equal fingerprints. Null and empty texts have an empty one. A text without
    features, such as one of less than 16 bytes, has itself as its only feature.
    """
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([digest for _, part in chunks(texts, CHUNK_BYTES)
                         for digest in digests(part, rarity)], pa.string())

    return F.arrow_udf(of, "string")(text.cast("string"))


def shared_bits(one: str, other: str) -> float:
    """Likeness of two fingerprints, from 0 to 1.

    Each filter of the shorter one is compared with all of the other and the best match counts.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    few, many = (np.frombuffer(base64.b64decode(f), np.uint64).reshape(-1, FILTER_BITS // 64)
                 for f in sorted((one, other), key=lambda f: (len(f), f)))
    size = np.bitwise_count(many).sum(axis=1, dtype=np.int64)
    matches = []
    for row in few:
        own = int(np.bitwise_count(row).sum())
        chance = own * size / FILTER_BITS
        most = np.minimum(own, size)
        same = np.bitwise_count(many & row).sum(axis=1, dtype=np.int64)
        matches.append(float(((same - chance) / np.maximum(most - chance, 1e-9)).max()))
    return min(1.0, max(0.0, float(np.mean(matches))))


def likeness(one: Column, other: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; null counts as empty.

    Equal ones give 1, an empty one gives 0 with any other.
    """
    def of(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([shared_bits(a or "", b or "")
                         for a, b in zip(ones.to_pylist(), others.to_pylist())], pa.float64())

    return F.arrow_udf(of, "double")(one, other)
