"""Fingerprints of improbable features: entropy against its definition, and likeness of edits."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sextant.llm import digests as d


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def rarity():
    return np.arange(d.LEVELS)[::-1].copy()


def test_levels_follow_the_entropy():
    data = np.frombuffer((prose(random.Random(1), 60) + "a" * 40).encode(), np.uint8)
    levels = d.entropy_levels(data)
    assert len(levels) == len(data) - d.WINDOW + 1
    for i, level in enumerate(levels.tolist()):
        counts = collections.Counter(data[i:i + d.WINDOW].tolist()).values()
        entropy = math.log2(d.WINDOW) - sum(c * math.log2(c) for c in counts) / d.WINDOW
        assert abs(level - 4 * d.WINDOW * (math.log2(d.WINDOW) - entropy)) <= 2


def test_same_fingerprint_alone_among_others_and_in_small_slabs(rarity, monkeypatch):
    rng = random.Random(2)
    texts = [prose(rng, n) for n in (3, 400, 0, 1, 90, 700)] + ["", "x", "same " * 300]
    together = d.digests(pa.array(texts), rarity)
    assert together == [d.digests(pa.array([t]), rarity)[0] for t in texts]
    monkeypatch.setattr(d, "SLAB_BYTES", 100)
    assert together == d.digests(pa.array(texts), rarity)
    assert [bool(f) for f in together] == [bool(t) for t in texts]


def test_likeness_falls_with_the_edit(rarity):
    rng = random.Random(3)
    text, other = prose(rng, 2000), prose(rng, 2000)
    own, *edited = d.digests(pa.array(
        [text] + [text[:int(len(text) * (1 - s))] + other[:int(len(text) * s)] for s in (0, .1, .3, .6, 1)]),
        rarity)
    near = [d.shared_bits(own, e) for e in edited]
    assert near[0] == 1 and near == sorted(near, reverse=True)
    assert near[2] > 0.5 and near[4] < 0.1
    assert d.shared_bits(own, edited[2]) == d.shared_bits(edited[2], own)
    assert d.shared_bits("", own) == 0 and d.shared_bits("", "") == 1


def test_columns_with_nulls_ties_and_clashing_names(spark):
    rows = [(1, None, "a"), (1, "", "b"), (2, "some text that is long enough to have features", "c"),
            (2, "some text that is long enough to have features", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    rank = d.window_rarity(docs)
    got = docs.withColumn("made", d.fingerprint(F.col("text"), rank)).withColumn(
        "near", d.likeness(F.col("made"), F.lit(None).cast("string"))).collect()
    made = {r.text: r.made for r in got}
    assert made[None] == made[""] == "" and len(made) == 3
    assert [r.near for r in sorted(got, key=lambda r: r.text or "")] == [1, 1, 0, 0]
    assert d.window_rarity(docs.limit(0)).shape == (d.LEVELS,)
