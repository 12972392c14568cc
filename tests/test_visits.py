"""Visits, moves and peak loads against plain Python, with groups that span several ranges."""

from __future__ import annotations

import collections
import os
import random

import pytest

import oracle
from sextant.jobs import visits as jobs
from sextant.operators import visits as ops
from sextant.plans.ranges import with_neighbours

EVENTS = "phone string, station_id string, t bigint, flag int"


@pytest.mark.parametrize("job,sql", [
    (jobs.station_visits_job, jobs.STATION_VISITS_SQL),
    (jobs.station_flows_job, jobs.STATION_FLOWS_SQL),
    (jobs.station_peak_load_job, jobs.STATION_PEAK_LOAD_SQL)],
    ids=["visits", "flows", "peak_load"])
def test_matches_reference_sql(spark, any_data, job, sql):
    oracle.assert_matches(job(spark, any_data), any_data, sql)


@pytest.fixture(scope="module")
def busy(spark):
    """Random events of which one phone sends more than half, many at equal times."""
    rng = random.Random(7)
    rows = [(rng.choice(["busy", "busy", "busy", "a", "b"]), rng.choice("XXXYZ"),
             rng.randrange(400), rng.choice([1, 1, 0, 2])) for _ in range(2000)]
    rows += [("edge", "X", -2 ** 63, 1), ("edge", "X", 2 ** 63 - 1, 0)]
    return rows, spark.createDataFrame(rows, EVENTS)


def plain_visits(rows):
    """Visits and the events left over, by walking through each phone and station in order."""
    groups, found, left = collections.defaultdict(list), [], collections.Counter()
    for phone, station, t, flag in rows:
        groups[phone, station].append((t, flag == 1))
    for key, events in groups.items():
        events.sort()
        i = 0
        while i < len(events):
            t, entry = events[i]
            if entry and i + 1 < len(events) and not events[i + 1][1]:
                found.append((*key, t, events[i + 1][0]))
                i += 2
            else:
                left[*key, t, entry] += 1
                i += 1
    return found, left


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_visits_and_unpaired_events(busy, parts):
    rows, events = busy
    paired = ops.pair_moments(ops.moments(events), parts)
    found, left = plain_visits(rows)
    got = ops.visits(paired).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(found)
    assert all(r.stay == (None if r.phone == "edge" else r.left_at - r.entered_at) for r in got)
    rest = collections.Counter()
    for r in ops.unpaired_events(paired).collect():
        rest[r.phone, r.station_id, r.t, True] = r.entries
        rest[r.phone, r.station_id, r.t, False] = r.exits
    assert +rest == left


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_flows(busy, parts):
    rows, events = busy
    entries = events.where("flag = 1").select("phone", "t", "station_id").distinct()
    want, last = collections.defaultdict(list), {}
    for t, station, phone in sorted((r[2], r[1], r[0]) for r in rows if r[3] == 1):
        if last.get(phone, station) != station:
            want[last[phone], station].append(phone)
        last[phone] = station
    got = {(r.from_station, r.to_station): (r.moves, r.phones)
           for r in ops.station_flows(entries, parts).collect()}
    assert got == {key: (len(v), len(set(v))) for key, v in want.items()}


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_peak_load_of_a_busy_station(spark, parts):
    rng = random.Random(3)
    stays = [(rng.choice("XXXXY"), a, a + rng.randrange(1, 90))
             for a in (rng.randrange(500) for _ in range(900))]
    table = spark.createDataFrame(stays, "station_id string, entered_at bigint, left_at bigint")
    want = {}
    for station in "XY":
        loads = {t: sum(s == station and a <= t < b for s, a, b in stays) for t in range(600)}
        peak = max(loads.values())
        want[station] = (peak, min(t for t in loads if loads[t] == peak))
    got = ops.peak_load(ops.load_changes(table), parts).collect()
    assert {r.station_id: (r.peak, r.peak_at) for r in got} == want


def test_text_folder_and_quarantine(spark, scratch):
    lines = ["p,10,A,1", "p,30,A,0", "p,30,A,0", "p,x,A,1", "p,1"]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{scratch}/in")
    got = jobs.run_station_visits(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [tuple(r) for r in got] == [("p", "A", 10, 30, 20)]
    left = spark.read.parquet(f"{scratch}/out/unpaired").collect()
    assert [tuple(r) for r in left] == [("p", "A", 30, 0, 1)]
    bad = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert {(r.value, r.reason) for r in bad} == {("p,x,A,1", "bad_time"), ("p,1", "short")}


def test_peak_load_stores_no_pairs_and_reads_long_integers(spark, scratch):
    lines = ["p,00000000000000000000010,A,00000000001", "p,30,A,0", "p,9223372036854775808,A,1",
             "p,20,A,2147483648", "q,20,A,1", "q,25,A,0,more"]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{scratch}/in")
    got = jobs.run_station_peak_load(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [tuple(r) for r in got] == [("A", 2, 20)]
    bad = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert {(r.value, r.reason) for r in bad} == {(lines[2], "bad_time"), (lines[3], "bad_flag")}
    assert sorted(os.listdir(f"{scratch}/out")) == ["changes", "moments", "peaks", "quarantine"]


def test_neighbours_with_null_keys_and_order(spark):
    rows = spark.createDataFrame([(None, None), (None, 1), (None, 2), ("k", 5)],
                                 "k string, t bigint")
    for parts in (1, 3):
        got = with_neighbours(rows, ["k"], ["t"], parts=parts).collect()
        assert {(r.k, r.t): (r.previous and r.previous.t, r.next and r.next.t) for r in got} == {
            (None, None): (None, 1), (None, 1): (None, 2), (None, 2): (1, None),
            ("k", 5): (None, None)}
