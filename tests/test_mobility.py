"""Dwell, top station and longest stay on small hand-built logs, plus skew and plan checks."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import oracle
from sextant.jobs import bayes, clustering, mobility, people, regression, trees
from sextant.operators import mobility as ops
from sextant.operators.merge import DwellStore
from sextant.sources import cell

SITES = [(1, "A,10.50,50.1,extra"), (2, "B,11.0,51.2")]

# (case, log lines, expected (phone, dwell, station_id, lon, lat) rows)
STAY_CASES = [
    ("visits add up", ["p1,100,A,1", "p1,130,A,0", "p1,200,B,1", "p1,250,B,0", "p1,300,A,1",
                       "p1,340,A,0"], [("p1", 70, "A", "10.50", "50.1")]),
    ("tie goes to the smaller station", ["p2,0,B,1", "p2,10,B,0", "p2,20,A,1", "p2,30,A,0"],
     [("p2", 10, "A", "10.50", "50.1")]),
    ("unknown best station drops the phone", ["p3,0,Z,1", "p3,99,Z,0", "p3,100,A,1",
                                              "p3,105,A,0"], []),
    ("unmatched entry", ["p4,500,B,1"], [("p4", -500, "B", "11.0", "51.2")]),
    ("other flags act as exits", ["p5,10,B,1", "p5,25,B,2"], [("p5", 15, "B", "11.0", "51.2")]),
]


def _log(spark, lines, file_name="pings_20261001_c01.log"):
    return spark.createDataFrame([(i, file_name, v) for i, v in enumerate(lines)],
                                 "line_id bigint, file_name string, value string")


def _sites(spark):
    return spark.createDataFrame(SITES, "line_id bigint, value string")


def test_longest_stay_cases(spark):
    for name, lines, expected in STAY_CASES:
        top = ops.top_station(ops.dwell_time(cell.cell_events(_log(spark, lines))))
        got = ops.longest_stay(top, cell.load_cell_sites(_sites(spark))).collect()
        assert sorted(tuple(r) for r in got) == sorted(expected), name


def test_redelivered_line_counts_once_and_resent_text_counts_again(spark):
    log = spark.createDataFrame(
        [(1, "f", "p,100,A,1"), (1, "f", "p,100,A,1"), (2, "f", "p,300,A,0"),
         (3, "f", "p,300,A,0")], "line_id bigint, file_name string, value string")
    rows = ops.dwell_time(cell.cell_events(log)).collect()
    assert [tuple(r) for r in rows] == [("p", "A", 500)]


def test_quarantine_reasons(spark):
    lines = ["", " ", "p,1,A", "p,x,A,1", "p,1.5,A,1", "p,1,A,Y", "p,1,A, 1", "p,1,A,1.0",
             "p,99999999999999999999,A,1", "p,1,A,99999999999", "p,+5,A,-1,extra,,"]
    got = {r["value"]: r["reason"] for r in
           cell.cell_log_quarantine(_log(spark, lines)).collect()}
    assert got == {"": "short", " ": "short", "p,1,A": "short", "p,x,A,1": "bad_time",
                   "p,1.5,A,1": "bad_time", "p,1,A,Y": "bad_flag", "p,1,A, 1": "bad_flag",
                   "p,1,A,1.0": "bad_flag", "p,99999999999999999999,A,1": "bad_time",
                   "p,1,A,99999999999": "bad_flag"}
    typed = cell.load_cell_log(_log(spark, lines)).collect()
    assert [(r["t"], r["flag"]) for r in typed] == [(5, -1)]


def test_hot_phone_matches_brute_force(spark):
    # One phone sends nearly all lines; results must equal a plain Python computation.
    lines = [f"hot,{i},S{i % 50},{i % 3}" for i in range(3000)] + ["cold,5,S1,0"]
    top = ops.top_station(ops.dwell_time(cell.cell_events(_log(spark, lines))))
    got = {r["phone"]: (r["station_id"], r["dwell"]) for r in top.collect()}
    sums: dict[str, int] = {}
    for i in range(3000):
        sums[f"S{i % 50}"] = sums.get(f"S{i % 50}", 0) + (-i if i % 3 == 1 else i)
    best = min(sums.items(), key=lambda kv: (-kv[1], kv[0]))
    assert got == {"hot": best, "cold": ("S1", 5)}


def test_top_station_groups_sums_not_events(spark, sf001):
    plan = mobility.top_station(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Events are summed per (phone, station) before anything is grouped per phone alone.
    assert re.search(r"hashpartitioning\(phone#\d+, station_id#\d+", plan)
    assert re.search(r"hashpartitioning\(phone#\d+, \d+\)", plan)
    assert "Window" not in plan


def test_approx_phones_within_five_percent(spark, any_data):
    est = {r["station_id"]: r["phones"]
           for r in mobility.approx_phones_per_station(spark, any_data).collect()}
    _, exact = oracle.duck_rows(any_data, "WITH " + mobility._LOG_CTE.strip() +
                                " SELECT station_id, count(DISTINCT phone) FROM events GROUP BY 1")
    assert set(est) == {s for s, _ in exact}
    for station, n in exact:
        assert abs(est[station] - n) <= 0.05 * n


def test_dwell_merge_is_idempotent_and_order_free(spark, scratch):
    log = _log(spark, ["p,10,A,1", "p,30,A,0"], "pings_20261001_c01.log").unionByName(
        _log(spark, ["p,50,A,1", "q,70,B,0"], "pings_20261002_c01.log")
        .withColumn("line_id", F.col("line_id") + 10))
    events = cell.cell_events(log, with_day=True)
    results = []
    for order in (["20261001", "20261002"], ["20261002", "20261001"]):
        store = DwellStore(spark, f"{scratch}/{'-'.join(order)}")
        for day in order:
            assert store.merge_day(day, events.where(F.col("day") == day))
        assert not store.merge_day(order[0], events.where(F.col("day") == order[0]))
        reopened = DwellStore(spark, f"{scratch}/{'-'.join(order)}")
        assert not reopened.merge_day(order[1], events.where(F.col("day") == order[1]))
        results.append(sorted(tuple(r) for r in reopened.table().collect()))
    assert results[0] == results[1] == [("p", "A", -30, 2), ("q", "B", 70, 1)]


def test_an_interrupted_merge_can_be_repeated(spark, scratch):
    day = cell.cell_events(_log(spark, ["p,10,A,1", "p,30,A,0"]))
    # Made up for the test: a part that was half written, and a merge log without entries.
    (Path(scratch) / "parts/half").mkdir(parents=True)
    (Path(scratch) / "parts/half/part-0.parquet").write_bytes(b"PAR1")
    (Path(scratch) / "merged").mkdir()
    store = DwellStore(spark, scratch)
    assert store.merge_day("20261001", day)
    first = store.parts()
    store.merge_day("20261002", day)
    assert set(first) < set(store.parts())
    store.compact()
    reopened = DwellStore(spark, scratch)
    assert len(reopened.parts()) == 1 and not reopened.merge_day("20261001", day)
    assert [tuple(r) for r in reopened.table().collect()] == [("p", "A", 40, 2)]


def test_times_near_the_64_bit_limits(spark):
    top, low = 2**63 - 1, -2**63
    lines = [f"p,{top},A,0", "p,5,A,0", "p,-10,A,0", f"q,{low},A,1", f"r,{top},A,0", f"r,{top},A,0",
             f"s,{low},A,0", "s,1,A,1"]
    got = {r["phone"]: r["dwell"] for r in
           ops.dwell_time(cell.cell_events(_log(spark, lines))).collect()}
    assert got == {"p": top - 5, "q": top, "r": top, "s": low}


def test_a_busy_station_and_an_empty_phone_are_estimated(spark):
    busy = spark.range(50_000).select(F.lit("A").alias("station_id"),
                                      F.col("id").cast("string").alias("phone"))
    events = busy.unionByName(spark.createDataFrame([("B", "")], "station_id string, phone string"))
    got = dict(ops.approx_phones_per_station(events).collect())
    assert abs(got["A"] - 50_000) <= 2_500 and got["B"] == 1


LOADS = [(mobility.run_load_cell_log, "cell_log"), (mobility.run_load_cell_sites, "cell_sites"),
         (people.run_load_people_strings, "people_lines"),
         (people.run_load_people_typed, "people_lines"), (bayes.run_load_bayes_rows, "bayes_rows"),
         (regression.run_load_regression_rows, "regression_rows"),
         (clustering.run_load_points, "point_lines"),
         (clustering.run_load_connection_features, "connection_records"),
         (trees.run_load_cover_rows, "cover_rows")]


@pytest.mark.parametrize("load,table", LOADS, ids=[load.__name__ for load, _ in LOADS])
def test_every_line_is_loaded_or_quarantined(spark, sf001, scratch, load, table):
    typed = load(spark, f"{sf001}/{table}.parquet", scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.where("reason IS NULL").count() == 0
    ids = typed.select("line_id").unionByName(bad.select("line_id"))
    landed = spark.read.parquet(f"{sf001}/{table}.parquet").select("line_id").distinct()
    assert ids.count() == ids.distinct().count() == landed.count()


def test_longest_stay_reads_text_folders(spark, scratch):
    for name, lines in [("log", ["p,100,A,1", "p,130,A,0", "broken"]), ("sites", ["A,1,2"])]:
        spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{scratch}/{name}")
    got = mobility.run_longest_stay(spark, f"{scratch}/log", f"{scratch}/sites", f"{scratch}/out")
    assert [tuple(r) for r in got.collect()] == [("p", 30, "A", "1", "2")]
    assert spark.read.parquet(f"{scratch}/out/log_quarantine").first()["value"] == "broken"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = mobility.dwell_time(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_site_table_is_broadcast_after_size_check(spark, sf001):
    df = mobility.longest_stay(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_longest_stay_job_writes_quarantines_and_result(spark, odd, scratch):
    result = mobility.run_longest_stay(spark, f"{odd}/cell_log.parquet",
                                       f"{odd}/cell_sites.parquet", scratch)
    assert result.count() == mobility.longest_stay(spark, odd).count()
    _, bad_log = oracle.duck_rows(odd, mobility.CELL_LOG_QUARANTINE_SQL)
    assert spark.read.parquet(f"{scratch}/log_quarantine").count() == len(bad_log)
    _, bad_sites = oracle.duck_rows(odd, mobility.CELL_SITES_QUARANTINE_SQL)
    assert spark.read.parquet(f"{scratch}/site_quarantine").count() == len(bad_sites)
    _, sites = oracle.duck_rows(odd, mobility.LOAD_CELL_SITES_SQL)
    assert spark.read.parquet(f"{scratch}/sites").count() == len(sites)


def test_a_third_of_rows_copies_of_one_log_line(spark):
    # One log line landed 2000 times among 4000 other lines; its time counts once.
    lines = ["hot,100,A,0"] * 2000
    log = spark.createDataFrame(
        [(0, "f", v) for v in lines] + [(i, "f", f"p{i % 9},{i},S{i % 4},{i % 2}")
                                        for i in range(1, 4001)],
        "line_id bigint, file_name string, value string").repartition(16)
    got = {(r["phone"], r["station_id"]): r["dwell"]
           for r in ops.dwell_time(cell.cell_events(log)).collect()}
    want: dict[tuple[str, str], int] = {("hot", "A"): 100}
    for i in range(1, 4001):
        key = (f"p{i % 9}", f"S{i % 4}")
        want[key] = want.get(key, 0) + (-i if i % 2 == 1 else i)
    assert got == want


def test_fast_validity_matches_field_checks_on_random_lines(spark):
    # Random lines over a hostile alphabet: the one-pattern event path and the field-by-field
    # parse must accept the same lines with the same values.
    rnd = random.Random(7)
    alphabet = [",", ",", ",", "1", "0", "9", "+", "-", " ", "\n", "x", ".", "", "12"]
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14)))
              for _ in range(5000)]
    tokens = ["", "1", "+5", "-0", "007", "1.0", " 1", "x", "1\n", "99999999999"]
    values += [",".join(rnd.choice(tokens) for _ in range(4)) + rnd.choice(["", ",", ",,", ",5G"])
               for _ in range(2000)]
    values += ["p,5,A,1,,,", "p,5,A,1\n", "p,5\n,A,1", ",+5,,-1", "p,99999999999999999999,A,1",
               "p,5,A,2147483648", "p,5,A,,x", "p,5,A"]
    log = _log(spark, values)
    fast = {r["line_id"]: (r["phone"], r["station_id"], r["signed_t"])
            for r in cell.cell_events(log, dedupe=False).collect()}
    slow = {r["line_id"]: (r["phone"], r["station_id"],
                           -r["t"] if r["flag"] == 1 else r["t"])
            for r in cell.parse_cell_log(log).where(F.col("reason").isNull()).collect()}
    assert fast == slow
    assert len(fast) > 200
