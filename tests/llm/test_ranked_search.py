"""Ranked search against the same scores stated in SQL, and on made-up rows."""

from __future__ import annotations

import random

import pytest

import oracle
from sextant.llm import ranked_search as rs

DOCS = "doc_id long, text string, score long"


@pytest.mark.parametrize("size", [rs.SEGMENT_BYTES, 20_000])
def test_matches_reference_sql(spark, any_data, monkeypatch, size):
    monkeypatch.setattr(rs, "SEGMENT_BYTES", size)
    oracle.assert_matches(rs.ranked_documents(spark, any_data), any_data, rs.RANKED_DOCUMENTS_SQL)


def test_terms():
    import pyarrow as pa
    texts = pa.array(["skip", "A-b ÉcÉ\x00d9_", "", " b "]).slice(1)
    words, codes, counts = rs.distinct_words(rs.plain(texts))
    assert [words[c] for c in codes] == ["a", "b", "ÉcÉ", "d9", "b"] and counts.tolist() == [4, 0, 1]


def test_ties_nulls_and_repeated_rows(spark):
    docs = spark.createDataFrame(
        [(i, "common word", 0) for i in range(30)]
        + [(40, None, 0), (41, "", 0), (42, "  !", 0), (None, "word rare", 0), (7, "rare", 0), (7, "rare", 0)],
        DOCS)
    items = spark.createDataFrame([(1, "WORD"), (2, "rare rare"), (3, None), (4, "unknown"), (2, None),
                                   (None, "rare")], "item_id long, text string")
    got = rs.search(rs.build_index(docs), items).collect()
    by_item = {i: sorted((r.rank, r.doc_id) for r in got if r.item_id == i) for i in (1, 2, 3, 4, None)}
    assert by_item == {1: [(i + 1, i) for i in range(10)], 2: [(1, 7), (2, 7)], 3: [], 4: [],
                       None: [(1, 7), (2, 7)]}


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a", 0)], DOCS), spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.search(rs.build_index(none), items).collect() == []
    assert rs.search(rs.build_index(docs), items.limit(0)).collect() == []


def test_long_text_among_many(spark):
    rng = random.Random(1)
    long = " ".join(f"w{rng.randrange(50_000)}" for _ in range(300_000))
    docs = spark.createDataFrame([(0, long, 0)] + [(i, f"w{i} x", 0) for i in range(1, 50)], DOCS)
    items = spark.createDataFrame([(i, f"w{i}") for i in range(1, 50)], "item_id long, text string")
    got = rs.search(rs.build_index(docs), items).where("rank = 1").collect()
    assert all(r.doc_id == r.item_id for r in got) and len(got) == 49
