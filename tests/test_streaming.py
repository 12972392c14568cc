"""Streams equal batch results however the input is batched, across stops and restarts."""

from __future__ import annotations

import datetime
import random

from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

from sextant.jobs import mobility, streams
from sextant.operators import words as word_ops
from sextant.streaming import core, dwell
from sextant.streaming import words as swords

SCHEMA = StructType([StructField("line_id", LongType()), StructField("feed", StringType()),
                     StructField("received_at", TimestampType()),
                     StructField("value", StringType())])


def _land(spark, folder, rows):
    now = datetime.datetime(2026, 10, 1)
    df = spark.createDataFrame([(i, "feed-a", now, v) for i, v in rows], SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_restart_resumes_without_loss_or_double_counting(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    _land(spark, source, [(1, "a b a")])
    q = swords.start_word_count(core.folder_stream(spark, source, SCHEMA), out)
    core.run_until_drained(q)
    assert dict(swords.current_counts(spark, out).collect()) == {"a": 2, "b": 1}
    _land(spark, source, [(2, "b c"), (1, "a b a")])
    q = swords.start_word_count(core.folder_stream(spark, source, SCHEMA), out)
    core.run_until_drained(q)
    assert dict(swords.current_counts(spark, out).collect()) == {"a": 2, "b": 2, "c": 1}
    q = swords.start_word_count(core.folder_stream(spark, source, SCHEMA), out)
    core.run_until_drained(q)
    assert dict(swords.current_counts(spark, out).collect()) == {"a": 2, "b": 2, "c": 1}


def test_stream_equals_batch_however_batched(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    lines = [(i, " ".join(["w%d" % (i % 5), "x", "" if i % 3 else " "]))
             for i in range(40)] + [(7, "w2 x  ")]
    for start in range(0, len(lines), 9):
        _land(spark, source, lines[start:start + 9])
    q = swords.start_word_count(core.folder_stream(spark, source, SCHEMA, 2), out)
    core.run_until_drained(q)
    batch = spark.createDataFrame([(i, v) for i, v in dict(lines).items()],
                                  "line_id bigint, value string")
    want = dict(word_ops.word_count(batch).collect())
    assert dict(swords.current_counts(spark, out).collect()) == want


def test_service_emits_complete_state(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    _land(spark, source, [(1, "a b a")])
    _land(spark, source, [(2, "b c")])
    q = swords.start_word_count_service(core.folder_stream(spark, source, SCHEMA), out,
                                        trigger=core.DRAIN_TRIGGER, display_rows=0)
    core.run_until_drained(q)
    assert dict(swords.latest_emitted_counts(spark, out).collect()) == \
        {"a": 2, "b": 2, "c": 1}


def test_compacted_change_log_reads_the_same(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    batches = [[(1, "a b a")], [(2, "b c")], [(3, "c c d")], [(1, "a b a"), (4, "a")]]
    for rows in batches:
        _land(spark, source, rows)
    q = swords.start_word_count(core.folder_stream(spark, source, SCHEMA, 1), out,
                                compact_every=2)
    core.run_until_drained(q)
    assert spark.read.parquet(f"{out}/compactions").count() == 2
    assert dict(swords.current_counts(spark, out).collect()) == \
        {"a": 3, "b": 2, "c": 3, "d": 1}


def test_tables_stream_whether_file_or_folder(spark, scratch):
    _land(spark, f"{scratch}/text_lines.parquet", [(1, "a b a")])
    _land(spark, f"{scratch}/text_lines.parquet", [(2, "b c")])
    q = swords.start_word_count(core.table_stream(spark, scratch, "text_lines"),
                                f"{scratch}/out")
    core.run_until_drained(q)
    assert dict(swords.current_counts(spark, f"{scratch}/out").collect()) == \
        {"a": 2, "b": 2, "c": 1}


def test_dwell_streams_resume_and_an_emptied_result_replaces_the_old(spark, scratch):
    def land(table, rows):
        df = spark.createDataFrame(rows, "line_id bigint, file_name string, value string")
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/{table}.parquet")

    def run():
        return ([tuple(r) for r in streams.run_dwell_stream(spark, scratch, f"{scratch}/dwell")
                 .orderBy("station_id").collect()],
                [tuple(r) for r in streams.run_longest_stay_stream(
                    spark, scratch, f"{scratch}/stay").collect()])

    land("cell_sites", [(1, "", "A,1,2")])
    land("cell_log", [(1, "f", "p,10,A,1"), (2, "f", "p,30,A,0")])
    assert run() == ([("p", "A", 20)], [("p", 20, "A", "1", "2")])
    # The phone's longest stay moves to a station that is not listed.
    land("cell_log", [(2, "f", "p,30,A,0"), (3, "f", "p,99,Z,0")])
    assert run() == ([("p", "A", 20), ("p", "Z", 99)], [])


def test_longest_stays_follow_totals_that_fall_and_keep_exact_sums(spark, scratch):
    """One file per batch; every batch's result equals the batch computation over all so far."""
    rng = random.Random(4)
    rows = [(i, "f", f"p{min(rng.randrange(9), 3)},{rng.choice([5, 70, 2**62, -2**63, 2**63 - 1])},"
                     f"{rng.choice('ABCé')},{rng.randrange(2)}") for i in range(120)]
    sites = [(1, "", "A,1,2"), (2, "", "A,1,3"), (3, "", "B,4,5"), (4, "", "é,6,7")]
    schema = "line_id bigint, file_name string, value string"
    spark.createDataFrame(sites, schema).write.parquet(f"{scratch}/cell_sites.parquet")
    for upto in (40, 80, 120):
        spark.createDataFrame(rows[max(0, upto - 45):upto], schema).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/cell_log.parquet")
        found = streams.run_longest_stay_stream(spark, scratch, f"{scratch}/stay")
        assert found.count() > 1
        assert sorted(found.collect()) == sorted(mobility.longest_stay_job(spark, scratch).select(
            found.columns).collect())


def test_many_phones_share_a_state_and_only_changed_ones_are_emitted(spark, scratch, monkeypatch):
    monkeypatch.setattr(dwell, "PHONE_GROUPS", 3)
    lines, out = f"{scratch}/in", f"{scratch}/out"
    schema = "line_id bigint, file_name string, value string"
    sites = spark.createDataFrame([(1, "A", "1", "2"), (2, "B", "3", "4")],
                                  "line_id bigint, station_id string, lon string, lat string")

    def run(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(lines)
        log = core.folder_stream(spark, lines, spark.read.parquet(lines).schema)
        query = dwell.start_longest_stay(log, sites, out)
        core.run_until_drained(query)
        return [op for op in query.lastProgress["stateOperators"] if "WithState" in op["operatorName"]
                or "GroupsWith" in op["operatorName"]]

    first = run([(i, "f", f"p{i},{i + 5},A,0") for i in range(40)])
    assert [op["numRowsTotal"] for op in first] == [3]
    run([(50, "f", "p7,90,B,0"), (51, "f", "p8,1,B,0")])
    changes = spark.read.parquet(f"{out}/changes").where("batch = 1")
    assert sorted(tuple(r) for r in changes.select("phone", "station_id", "dwell").collect()) == [
        ("p7", "B", 90), ("p8", "A", 13)]
    assert dwell.current_longest_stay(spark, out).count() == 40


def test_top_words_are_revised_from_the_changed_ones(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    for rows in ([(1, "a a a b b c")], [(2, "c c d")], [(3, "d"), (1, "a a a b b c")], [(4, "b b")]):
        _land(spark, source, rows)
        core.run_until_drained(swords.start_top_words(
            core.folder_stream(spark, source, SCHEMA, 1), out, 2, core.DRAIN_TRIGGER))
        batch = spark.read.parquet(source).distinct()
        want = word_ops.top_words(word_ops.word_count(batch), 2)
        assert sorted(swords.latest_top_words(spark, out).collect()) == sorted(want.collect())
