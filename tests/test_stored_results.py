"""Jobs whose stored results are used again: word lookups, resumed streams and saved models."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

import oracle
from sextant.jobs import clustering, streams, text_index, traffic, trees
from sextant.operators.text_index import find_word
from sextant.streaming import core, feeds, logs


def test_index_matches_reference_sql(spark, any_data):
    oracle.assert_matches(text_index.text_index_job(spark, any_data), any_data, text_index.TEXT_INDEX_SQL)


def test_a_lookup_reads_few_files(spark, sf001, scratch):
    index = text_index.run_text_index(spark, f"{sf001}/text_lines.parquet", scratch).cache()
    word = index.groupBy("word").count().orderBy(F.desc("count"), "word").first()["word"]
    for asked in (word, "no such word"):
        found = find_word(spark, f"{scratch}/index", asked)
        assert sorted(found.collect()) == sorted(index.where(F.col("word") == asked).collect())
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^]]*\(folder#\d+ = \d+\)", plan)
        assert re.search(r"PushedFilters: \[[^]]*EqualTo\(word,", plan)


def test_log_files_count_once_across_restarts(spark, scratch):
    def land(*lines):
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.mode(
            "append").text(f"{scratch}/in")

    land("p,+5,A,1", "p,+5,A,1", "p,x,A,1")
    land("p,+5,A,1", "q,6,B, 1")
    for _ in range(2):
        got = streams.run_log_files_stream(spark, f"{scratch}/in", f"{scratch}/out")
        assert [tuple(r) for r in got.collect()] == [("p", 5, "A", 1)] * 3
    land("p,+5,A,1", "short")
    assert streams.run_log_files_stream(spark, f"{scratch}/in", f"{scratch}/out").count() == 4
    failed = sorted(r.reason for r in logs.failed_lines(spark, f"{scratch}/out").collect())
    assert failed == ["bad_flag", "bad_time", "short"]


def test_feed_hours_match_reference_sql(spark, any_data):
    oracle.assert_matches(streams.stream_feed_hours_job(spark, any_data), any_data, streams.STREAM_FEED_HOURS_SQL)


def test_late_lines_correct_their_hour_and_write_no_other(spark, scratch):
    schema = "line_id long, feed string, received_at timestamp, value string"
    at = datetime.datetime(2026, 10, 1, 5, 30)

    def land(*rows):
        spark.createDataFrame([(i, "f", at + datetime.timedelta(hours=h), v) for i, h, v in rows],
                              schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = core.folder_stream(spark, f"{scratch}/in", spark.createDataFrame([], schema).schema)
        core.run_until_drained(feeds.start_feed_hours(source, f"{scratch}/out"))
        return {r.hour.hour: (r.lines, r.words) for r in feeds.current_feed_hours(spark, f"{scratch}/out").collect()}

    assert land((1, 0, "a b"), (2, 1, None), (3, 1, "")) == {5: (1, 2), 6: (2, 1)}
    assert land((4, 0, "late one"), (1, 0, "a b")) == {5: (2, 4), 6: (2, 1)}
    changes = spark.read.parquet(f"{scratch}/out/changes")
    assert changes.count() == 3


def test_chosen_tree_is_judged_and_stored(spark, sf001, scratch):
    path = f"{sf001}/cover_rows.parquet"
    got = trees.run_tree_final(spark, path, scratch).collect()
    assert len({(r.label, r.prediction) for r in got}) == len(got) == 49
    setting = spark.read.parquet(f"{scratch}/setting").first()
    right = sum(r.test_rows for r in got if r.label == r.prediction)
    assert setting.test_accuracy == right / sum(r.test_rows for r in got)
    again = trees.classify_cover_rows(spark, path, f"{scratch}/model")
    test = spark.read.parquet(f"{scratch}/scored")
    assert again.join(test, ["line_id", "label", "prediction"]).count() == test.count() > 0


def test_farthest_connections_are_flagged_and_the_model_scores_again(spark, sf001, scratch):
    path = f"{sf001}/connection_records.parquet"
    rows = clustering.run_connection_anomalies(spark, path, scratch).collect()
    flagged = sorted((r.distance for r in rows if r.anomaly), reverse=True)
    assert len(flagged) >= 100 and flagged[99] == flagged[-1]
    assert flagged[-1] > max(r.distance for r in rows if not r.anomaly)
    assert {r.cluster for r in rows} == set(range(22))
    assert spark.read.parquet(f"{scratch}/alerts").count() == len(flagged)
    again = clustering.score_connections(spark, path, f"{scratch}/model").collect()
    assert sorted(again) == sorted(rows)


def test_traffic_labels_are_found_and_the_model_scores_again(spark, sf001, scratch):
    path = f"{sf001}/connection_records.parquet"
    rows = {r.label: r for r in traffic.run_traffic_classifier(spark, path, scratch).collect()}
    scored = spark.read.parquet(f"{scratch}/scored").collect()
    for label, row in rows.items():
        hits = sum(r.label == r.prediction == label for r in scored)
        named, own = (sum(getattr(r, c) == label for r in scored) for c in ("prediction", "label"))
        assert (row.test_rows, row.precision, row.recall) == (
            own, hits / named if named else 0.0, hits / own if own else 0.0)
    common = max(rows.values(), key=lambda r: r.train_rows)
    right = sum(r.label == r.prediction for r in scored)
    assert right / len(scored) >= common.test_rows / len(scored) - 0.05
    again = traffic.classify_traffic(spark, path, f"{scratch}/model")
    assert again.join(spark.read.parquet(f"{scratch}/scored"),
                      ["line_id", "label", "prediction"]).count() == len(scored)


def test_unseen_categories_are_scored_too(spark, scratch):
    numbers = ",".join(["1"] * 13)
    def write(name, *rows):
        spark.createDataFrame([(f"{i},{kind},http,ok,{numbers},{label}",) for i, (kind, label) in enumerate(rows)],
                              "value string").write.text(f"{scratch}/{name}")
        return f"{scratch}/{name}"
    known = write("known", *[("tcp", "a"), ("udp", "b")] * 40)
    traffic.run_traffic_classifier(spark, known, f"{scratch}/out")
    got = traffic.classify_traffic(spark, write("new", ("icmp", "a"), ("udp", "new label")), f"{scratch}/out/model")
    assert {r.label: r.prediction in ("a", "b") for r in got.collect()} == {"a": True, "new label": True}
