"""Revisits, stored slot maps and short benchmark items against plain Python, on made-up rows."""

from __future__ import annotations

import collections
import random
import zlib

import pytest
from pyspark.sql import functions as F

from sextant.llm import decontamination, revisits, sharding


@pytest.fixture()
def many_ranges(spark):
    """Keeps small tables in several partitions, so that responses are carried between ranges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("parts", [1000, 5])
def test_revisits_of_a_busy_page(spark, many_ranges, monkeypatch, parts):
    """Ties in time, repeated rows, and few responses that answer most revisits."""
    monkeypatch.setattr(revisits, "REVISIT_PARTS", parts)
    rng = random.Random(6)
    rows = []
    for i in range(1200):
        kind = "response" if rng.random() < 0.05 else "revisit"
        rows.append((i, kind, rng.choice(["a.org/hot", "a.org/hot", f"b.org/{i % 7}", None]),
                     rng.randrange(400), rng.choice(["1", "1", "1", "2", None]),
                     f"payload {i}" if kind == "response" else None, "clash"))
    rows += rng.sample(rows, 50)
    records = spark.createDataFrame(rows, "record_id long, record_type string, url string, at long, "
                                    "tag string, payload string, copies string").select(
        "*", F.timestamp_seconds("at").alias("captured_at"), F.create_map(F.lit("ETag"), "tag").alias("headers"),
        F.lit(None).cast("string").alias("payload_digest"))
    want = collections.Counter()
    for i, kind, url, at, tag, *_ in rows:
        if kind == "revisit":
            earlier = [r for r in rows if r[1] == "response" and r[2] == url and r[3] <= at]
            near = max(earlier, key=lambda r: (r[3], r[0]), default=None)
            same = near and (tag is None or near[4] is None or tag == near[4])
            want[i, near and near[0], "resolved" if same else "changed" if near else "no_response",
                 near[5] if same else None] += 1
    found = revisits.resolve_revisits(records)
    assert revisits._order_in_ranges(records).select("range").distinct().count() > 1
    assert collections.Counter(
        (r.record_id, r.response_id, r.status, r.payload) for r in found.collect()) == want


def test_stored_slot_map_is_rebalanced(spark, tmp_path):
    rng = random.Random(2)
    texts = {i: rng.choice([None, "", "é" * rng.randrange(50), "x" * rng.randrange(300)]) for i in range(4000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    path = f"{tmp_path}/map"
    shard_of = {}
    for version, shards in ((1, 4), (2, 5)):
        placed = sharding.shard_documents(docs, shards, 512, path).collect()
        assert {r.doc_id: (r.size, r.text_crc32) for r in placed} == {
            i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
        slots = {r.virtual_slot: r.shard for r in sharding.read_slot_map(spark, path, version).collect()}
        assert all(slots[r.virtual_slot] == r.shard for r in placed)
        loads, places = collections.Counter(), collections.defaultdict(list)
        for r in placed:
            loads[r.shard] += r.size
            places[r.shard].append(r.slot)
        assert len(loads) == shards and max(loads.values()) * shards <= (1 + sharding.SLACK) * sum(loads.values())
        assert all(sorted(p) == list(range(len(p))) for p in places.values())
        shard_of[version] = {r.doc_id: r.shard for r in placed}
    # Slots move by bytes, the smallest first, so more than a fifth of the rows may move.
    moved = sum(r.size for r in placed if shard_of[1][r.doc_id] != r.shard)
    assert moved < 0.23 * sum(r.size for r in placed)
    assert {r.version for r in sharding.read_slot_map(spark, path).collect()} == {2}


def test_short_benchmark_items_are_found_word_for_word(spark):
    rng = random.Random(9)
    words = ["who", "was", "here", "Then", "seven", "kings"]
    texts = {i: " ".join(rng.choices(words, k=rng.randrange(60))) for i in range(80)}
    items = {i: rng.choices(words, k=1 + i) for i in range(10)}
    items[7] = texts[0].split()[:8] or ["who"]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w) + "?") for i, w in items.items()] + [(99, " ")],
                              "item_id long, text string"))
    want = {(d, i) for d, text in texts.items() for i, item in items.items()
            if f" {' '.join(item)} ".lower() in f" {text} ".lower()}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 50
