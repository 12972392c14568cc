"""Travel, station weeks, person records, phrases and feature profiles against plain Python."""

from __future__ import annotations

import collections
import datetime
import math
import random
import statistics

import pytest

import oracle
from sextant.jobs import people, phrases, profiles, travel, visits
from sextant.ml import profile as ml
from sextant.operators import people as people_ops
from sextant.operators import phrases as phrase_ops
from sextant.operators import travel as travel_ops
from sextant.operators import visits as visit_ops
from sextant.plans.joins import broadcast_if_small


@pytest.mark.parametrize("job,sql", [
    (travel.phone_travel_job, travel.PHONE_TRAVEL_SQL),
    (visits.station_week_job, visits.STATION_WEEK_SQL),
    (people.people_master_job, people.PEOPLE_MASTER_SQL),
    (phrases.text_phrases_job, phrases.TEXT_PHRASES_SQL),
    (profiles.feature_profile_job, profiles.FEATURE_PROFILE_SQL)],
    ids=["travel", "week", "people", "phrases", "profile"])
def test_matches_reference_sql(spark, any_data, job, sql):
    oracle.assert_matches(job(spark, any_data), any_data, sql)


def test_quarter_of_the_globe(spark):
    places = spark.createDataFrame([(0.0, 0.0, 90.0, 0.0), (10.0, 90.0, 55.0, -90.0)],
                                   "a double, b double, c double, d double")
    got = [r[0] for r in places.select(travel_ops.great_circle_km(*[places[c] for c in "abcd"])).collect()]
    assert got == pytest.approx([6371 * math.pi / 2, 6371 * math.pi])


@pytest.mark.parametrize("parts", [1, 16])
def test_travel_of_a_phone_with_most_entries(spark, parts):
    rng = random.Random(5)
    sites = {s: (rng.uniform(-180, 180), rng.uniform(-90, 90)) for s in "ABC"}
    seen = collections.Counter((rng.choice(["busy", "busy", "x"]), rng.randrange(300), rng.choice("ABC"))
                               for _ in range(900))
    rows = [(*key, *sites[key[2]], n) for key, n in seen.items()]
    placed = spark.createDataFrame(
        rows, "phone string, t bigint, station_id string, lon double, lat double, entries bigint")
    got = {r.phone: r for r in travel_ops.travel(placed, parts).collect()}
    for phone in ("busy", "x"):
        path = [s for p, _, s in sorted(seen) if p == phone]
        legs = [_km(sites[a], sites[b]) for a, b in zip(path, path[1:]) if a != b]
        assert got[phone].entries == sum(n for key, n in seen.items() if key[0] == phone)
        assert got[phone].moves == len(legs)
        assert (got[phone].km, got[phone].longest_km) == pytest.approx((sum(legs), max(legs)))


def _km(a, b):
    """Distance by the angle between the two places' unit vectors."""
    (x1, y1), (x2, y2) = [tuple(map(math.radians, p)) for p in (a, b)]
    cosine = math.sin(y1) * math.sin(y2) + math.cos(y1) * math.cos(y2) * math.cos(x1 - x2)
    return 6371 * math.acos(max(-1, min(1, cosine)))


def test_travel_tables(spark, scratch):
    log = ["p,1,A,1", "p,2,B,1", "p,3,gone,1", "p,4,far,1", "p,5,A,0", "q,1,B,1", "r,1,gone,1", "p,x,A,1"]
    sites = ["A,0,0", "A,0,10", "B,0,11,more", "far,181,0", "text,a,b", "short,1"]
    for name, lines in (("log", log), ("sites", sites)):
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(f"{scratch}/{name}")
    got = travel.run_phone_travel(spark, f"{scratch}/log", f"{scratch}/sites", f"{scratch}/out").collect()
    degree = 6371 * math.pi / 180
    assert sorted((r.phone, r.entries, r.moves) for r in got) == [("p", 2, 1), ("q", 1, 0)]
    assert sorted(r.km for r in got) == pytest.approx([0.0, degree])

    def table(name):
        return {tuple(r) for r in spark.read.parquet(f"{scratch}/out/{name}").drop("line_id", "file_name").collect()}
    assert table("unplaced") == {("gone", 2), ("far", 1)}
    assert table("log_quarantine") == {("p,x,A,1", "bad_time")}
    assert table("sites_quarantine") == {
        ("far,181,0", "off_the_globe"), ("text,a,b", "not_a_number"), ("short,1", "short")}


def test_week_hours_second_by_second(spark):
    rng = random.Random(2)
    starts = [rng.randrange(-10 ** 6, 10 ** 6) for _ in range(12)]
    stays = [(rng.choice("pq"), rng.choice("AB"), t, rng.choice([1, 3600, 5000, 86400, 86401])) for t in starts]
    want, phones = collections.Counter(), collections.defaultdict(set)
    for phone, station, entered, stay in stays:
        for t in range(entered, entered + stay if stay <= 86400 else entered):
            at = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=t)
            want[station, at.isoweekday(), at.hour] += 1
            phones[station, at.isoweekday(), at.hour].add(phone)
    edges = [("p", "edge", -2 ** 63, 10), ("p", "edge", 2 ** 63 - 20, 10), ("p", "edge", 0, None)]
    table = spark.createDataFrame(stays + edges, "phone string, station_id string, entered_at bigint, stay bigint")
    got = visit_ops.week_hours(table).collect()
    assert sum(r.seconds for r in got if r.station_id == "edge") == 20
    assert {tuple(r)[:3]: (r.seconds, r.phones) for r in got if r.station_id != "edge"} == {
        key: (n, len(phones[key])) for key, n in want.items()}


def test_people_with_conflicts(spark, scratch):
    # Person records made up for the test.
    lines = ["7 Ann 30", "007 Ann 31", "+7 Ann 30", "8 Bob 20", "8 Bob 20 more", "9 Cy", "x Di 4", "8  4"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    rows.write.parquet(f"{scratch}/in.parquet")
    got = people.run_people_master(spark, f"{scratch}/in.parquet", f"{scratch}/out").collect()
    assert {tuple(r) for r in got} == {(7, "Ann", 30, 3, 2), (8, "", 4, 3, 2)}
    conflicts = spark.read.parquet(f"{scratch}/out/conflicts").select("id", "name", "age", "lines").collect()
    assert {tuple(r) for r in conflicts} == {(7, "Ann", 30, 2), (7, "Ann", 31, 1), (8, "Bob", 20, 2), (8, "", 4, 1)}
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 2


def test_conflicts_of_a_person_with_most_versions(spark):
    rows = [(i, 1 if i % 3 else i, f"n{i}", 5) for i in range(3000)] + [(5000, 3, "other", 5)]
    found = people_ops.versions(spark.createDataFrame(rows, "line_id bigint, id int, name string, age int"))
    got = people_ops.conflicts(found, people_ops.current_records(found))
    assert {r.id: r["count"] for r in got.groupBy("id").count().collect()} == {1: 2000, 3: 2}


def test_phrases(spark, scratch):
    landings = [[(1, "a a  a"), (2, None), (3, "new york"), (3, "new york")],
                [(3, "ignored words"), (4, " new york is"), (5, "")], [(4, "late"), (6, "a\tb a")]]
    paths = []
    for i, rows in enumerate(landings):
        paths.append(f"{scratch}/{i}.parquet")
        spark.createDataFrame(rows, "line_id bigint, value string").write.parquet(paths[-1])
    got = phrases.run_text_phrases(spark, paths, f"{scratch}/out").collect()
    pairs = {("a", "a"): 2, ("new", "york"): 2, ("york", "is"): 1, ("a\tb", "a"): 1}
    want = {}
    for (first, second), n in pairs.items():
        expected = (sum(m for p, m in pairs.items() if p[0] == first)
                    * sum(m for p, m in pairs.items() if p[1] == second) / 6)
        want[first, second] = (n, expected, (n - expected) / math.sqrt(n))
    assert {(r.first_word, r.second_word): pytest.approx(tuple(r)[2:]) for r in got} == want
    assert [r.score for r in got] == sorted((r.score for r in got), reverse=True)


def test_phrases_with_busy_words(spark):
    rng = random.Random(1)
    words = [rng.choice(["the", f"w{rng.randrange(3000)}"]) for _ in range(20000)]
    lines = spark.createDataFrame([(" ".join(words),)], "value string")
    pairs = phrase_ops.word_pairs(lines)
    got = phrase_ops.scored_pairs(pairs, phrase_ops.word_totals(pairs, "first_word", "starting"),
                                  phrase_ops.word_totals(pairs, "second_word", "ending")).collect()
    counts = collections.Counter(zip(words, words[1:]))
    starts, ends = collections.Counter(words[:-1]), collections.Counter(words[1:])
    assert {(r.first_word, r.second_word): r.occurrences for r in got} == {
        (a, b): n for (a, b), n in counts.items() if n > starts[a] * ends[b] / (len(words) - 1)}


@pytest.mark.parametrize("parts", [1, 13])
def test_quartiles_and_class_share(spark, scratch, parts):
    rng = random.Random(4)
    rows = [(float(rng.randrange(3)), [rng.gauss(1e6, 1), float(rng.randrange(4)), 7.0, None])
            for _ in range(501)]
    values = ml.feature_values(spark.createDataFrame(rows, "label double, features array<double>"))
    ml.value_counts(values, parts).write.parquet(f"{scratch}/counts")
    got = ml.profile(ml.spreads(values), ml.quartiles(spark.read.parquet(f"{scratch}/counts")), 5).collect()
    for r in sorted(got)[:3]:
        x = sorted(row[1][r.feature] for row in rows)
        assert (r.lower_quartile, r.median, r.upper_quartile) == tuple(
            x[math.ceil(len(x) * q / 4) - 1] for q in (1, 2, 3))
        mean = statistics.fmean(x)
        groups = [[row[1][r.feature] for row in rows if row[0] == c] for c in range(3)]
        between = sum(len(g) * (statistics.fmean(g) - mean) ** 2 for g in groups)
        share = None if x[0] == x[-1] else between / sum((v - mean) ** 2 for v in x)
        assert r.class_share == (share if share is None else pytest.approx(share, rel=1e-6))
    assert [tuple(r)[1:] for r in sorted(got)[3:]] == [(0, 501, 0, *[None] * 7), (0, 0, 0, *[None] * 7)]


def test_broadcast_is_bounded_in_bytes(spark):
    sites = spark.createDataFrame([("x" * 1000,)] * 20, "station_id string")
    for most, hinted in ((19_999, False), (20_000, True)):
        plan = broadcast_if_small(sites, max_bytes=most)._jdf.queryExecution().logical().toString()
        assert ("Hint broadcast" in plan) == hinted
