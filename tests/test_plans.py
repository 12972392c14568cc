"""Physical plans: built-in expressions only, and no window that gathers all rows in one task."""

from __future__ import annotations

import re

import pytest

from sextant.functions import parse
from sextant.jobs import bayes, mobility, people, regression, trees, words
from sextant.ml import kmeans, standard
from sextant.operators import mobility as ops
from sextant.plans.joins import broadcast_if_small
from sextant.sources import cell, vectors

JVM_ONLY = [
    (mobility, "load_cell_log"), (mobility, "cell_log_quarantine"), (mobility, "dwell_time"),
    (mobility, "top_station"), (mobility, "top_stations_per_phone"), (mobility, "longest_stay"),
    (mobility, "unplaced_phones"), (mobility, "station_home_counts"), (mobility, "open_visits"),
    (mobility, "approx_phones_per_station"), (words, "tokenize"), (words, "word_count"),
    (words, "top_words"), (words, "approx_distinct_words"), (people, "load_people_typed"),
    (people, "global_sum"), (people, "scale_by_broadcast"), (people, "tag_partition"),
    (bayes, "nb_predict"), (bayes, "nb_accuracy"), (regression, "linreg_predict"),
    (trees, "random_split"),
]


def _bracket_groups(line: str) -> int:
    """Top-level ``[...]`` groups of a Window node: expressions, partition keys, order.

    An unpartitioned window prints without the partition group.
    """
    text = line[line.index("Window ["):]
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            groups += depth == 0
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JVM_ONLY, ids=[n for _, n in JVM_ONLY])
def test_no_python_and_no_global_window(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "EvalPython" not in plan and "MapInArrow" not in plan and "PythonUDF" not in plan
    unpartitioned = [line for line in plan.splitlines()
                     if re.search(r"\bWindow \[", line) and _bracket_groups(line) < 3]
    if name == "top_words":
        # The ranking window only sees the ten rows kept by the preceding top-n.
        assert "TakeOrderedAndProject" in plan
    else:
        assert not unpartitioned, unpartitioned


def test_slices_need_no_window_and_no_sort(spark, sf001):
    plan = _plan(people.tag_partition(spark, sf001))
    assert "Window" not in plan and "Sort" not in plan
    assert "Window" not in _plan(people.sum_of_partition_max(spark, sf001))


def test_phones_per_station_shuffle_sketches_once(spark, sf001):
    events = cell.cell_events(spark.read.parquet(f"{sf001}/cell_log.parquet"), dedupe=False)
    assert _plan(ops.approx_phones_per_station(events)).count("Exchange") == 1


def test_broadcast_only_within_the_checked_bound(spark):
    small = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small, 10), "k"))
        beyond = _plan(big.join(broadcast_if_small(small, 4), "k"))
        assert "BroadcastHashJoin" not in beyond and "SortMergeJoin" in beyond
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("load", [
    vectors.load_connection_features, vectors.connection_features_quarantine,
    vectors.load_cover_rows, vectors.cover_rows_quarantine])
def test_numbers_of_a_line_are_read_once(spark, load):
    lines = spark.range(1).selectExpr("id AS line_id", "string(id) AS value")
    plan = load(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(parse.DECIMAL_PATTERN) == 1


def test_distances_come_from_the_kernel_and_equal_the_column_expression(spark):
    rows = spark.range(300).selectExpr(
        "id AS line_id", "string(id % 3) AS label", "array(double(id % 17), id / 7D) AS features").repartition(3)
    scale = standard.fit(rows)
    # The second and third centre are equally far from every point: the lower number counts.
    centres = kmeans.Centres(4, [[-1.0, 0.1], [0.3, 0.7], [0.3, 0.7], [1.1, -0.4]])
    found = standard.distances(rows, scale, centres)
    assert "MapInArrow" in _plan(found)
    near = rows.select("line_id", "label", centres.nearest(scale.apply(rows.features)).alias("near"))
    want = near.selectExpr("line_id", "label", "near.cluster", "sqrt(near.d) AS distance")
    assert sorted(found.collect()) == sorted(want.collect())


def test_only_doubtful_connections_are_read_for_the_quarantine(spark):
    numbers = ",".join(["1.5"] * 13)
    lines = [f"1,a,b,c,{numbers},x", f"1e3,a,b,c,{numbers},x", f"1,a,b,c,{numbers},", f"1,a,b,c,{numbers},x,y",
             f"1 ,a,b,c,{numbers},x", f"1,a,b,c,{numbers},x,", None]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    bad = vectors.connection_features_quarantine(table)
    assert vectors.PLAIN_CONNECTION in bad._jdf.queryExecution().optimizedPlan().toString()
    good = {r.line_id for r in vectors.load_connection_features(table).collect()}
    assert good == {0, 1, 5}
    assert {r.line_id for r in bad.collect()} == set(range(len(lines))) - good
