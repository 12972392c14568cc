"""Dwell-time analysis of phone/base-station events.

Dwell is a signed sum, not a pairing of visits: an entry (flag 1) subtracts its time and any
other flag adds it, so a balanced entry/exit pair contributes the time spent, an unmatched
entry a large negative amount and an unmatched exit a large positive one.

Plans are shaped for skew: the busiest phone may send a third of all lines, so nothing groups
raw events by phone alone. Events are summed per ``(phone, station_id)`` (partial aggregation
before the shuffle), and only those sums, at most one per station a phone visited, are then
grouped per phone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sextant.plans.joins import broadcast_if_small
from sextant.sources.cell import MAX_LONG, MIN_LONG


#: 2^14 registers: a standard error under 1%.
SKETCH_BITS = 14


def exact_total(signed_t: str = "signed_t") -> Column:
    """Sum of 64-bit times as a decimal, exact also where a 64-bit sum would overflow.

    The upper and lower 32 bits are summed apart, as plain integers, and joined per group.
    """
    high = F.sum(F.expr(f"{signed_t} div {2 ** 32}"))
    low = F.sum(F.col(signed_t) % F.lit(2 ** 32))
    return (high.cast("decimal(20,0)") * F.lit(2 ** 32) + low).cast("decimal(32,0)")


def as_long(total: Column) -> Column:
    """``total`` as a 64-bit integer; one beyond 64 bits is held at the nearest such integer."""
    low, high = (F.lit(str(bound)).cast("decimal(32,0)") for bound in (MIN_LONG, MAX_LONG))
    return F.greatest(F.least(total, high), low).cast("bigint")


def dwell_time(events: DataFrame) -> DataFrame:
    """Signed stay total per phone and station: ``phone, station_id, dwell``."""
    return (events.groupBy("phone", "station_id")
                  .agg(as_long(exact_total()).alias("dwell")))


def top_station(dwell: DataFrame) -> DataFrame:
    """Each phone's station of largest dwell, ties to the smallest station id.

    One aggregate per phone over ``min(struct(~dwell, station_id))``: bitwise NOT reverses
    the order of a 64-bit integer without the overflow of negation, so the minimum is the
    largest dwell and, among equal dwells, the smallest station id. Partial aggregation keeps
    one candidate per phone per task before the shuffle.
    Output: ``phone, station_id, dwell``.
    """
    best = (dwell.groupBy("phone")
                 .agg(F.min(F.struct(F.bitwise_not("dwell").alias("k"), "station_id"))
                      .alias("best")))
    return best.select("phone", F.col("best.station_id").alias("station_id"),
                       F.bitwise_not("best.k").alias("dwell"))


def top_stations(dwell: DataFrame, n: int = 3) -> DataFrame:
    """Each phone's ``n`` stations of largest dwell, ranked 1..n (ties by station id).

    The rank filter lets Spark apply a per-task group limit before the shuffle.
    Output: ``phone, rank, station_id, dwell``.
    """
    w = Window.partitionBy("phone").orderBy(F.desc("dwell"), F.asc("station_id"))
    ranked = dwell.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= n)
                  .select("phone", F.col("rank").cast("int").alias("rank"), "station_id",
                          "dwell"))


def longest_stay(top: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach coordinates to each phone's top station.

    A top station missing from ``sites`` drops the phone (there is no fall back to its second
    station); a station listed twice gives two rows. The station list is broadcast after a
    row-count check. Output: ``phone, dwell, station_id, lon, lat``.
    """
    coords = broadcast_if_small(sites.select("station_id", "lon", "lat"))
    return top.join(coords, "station_id", "inner").select(
        "phone", "dwell", "station_id", "lon", "lat")


def unplaced_phones(top: DataFrame, sites: DataFrame) -> DataFrame:
    """Phones whose top station has no valid station line: ``phone, station_id, dwell``."""
    ids = broadcast_if_small(sites.select("station_id").distinct())
    return top.join(ids, "station_id", "left_anti").select("phone", "station_id", "dwell")


def station_home_counts(top: DataFrame, sites: DataFrame) -> DataFrame:
    """Per top station: how many phones it is home to and whether it is listed.

    Output: ``station_id, phones, listed``.
    """
    homes = top.groupBy("station_id").agg(F.count(F.lit(1)).alias("phones"))
    ids = broadcast_if_small(
        sites.select("station_id").distinct().withColumn("listed", F.lit(True)))
    return (homes.join(ids, "station_id", "left")
                 .select("station_id", "phones",
                         F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))


def open_visits(events: DataFrame) -> DataFrame:
    """Phone/station pairs whose entry and exit counts differ.

    ``events`` needs ``flag``. Output: ``phone, station_id, entries, exits, dwell``.
    """
    is_entry = F.col("flag") == 1
    pairs = (events.groupBy("phone", "station_id")
                   .agg(F.count(F.when(is_entry, 1)).alias("entries"),
                        F.count(F.when(~is_entry, 1)).alias("exits"),
                        as_long(exact_total()).alias("dwell")))
    return pairs.where(F.col("entries") != F.col("exits"))


def approx_phones_per_station(events: DataFrame) -> DataFrame:
    """Estimated distinct phones per station, within 5%: ``station_id, phones``.

    Each task keeps one HyperLogLog sketch per station and only sketches are shuffled, so a busy
    station costs no more than a quiet one. Sketches of few phones hold them exactly. Repeated
    lines change no estimate, so ``events`` need not be deduplicated by landing id. Sketches
    skip empty strings; the prefix makes an empty phone count like any other.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("p"), "phone"), SKETCH_BITS)
    return events.groupBy("station_id").agg(F.hll_sketch_estimate(sketch).alias("phones"))


def arrival_day_summary(events: DataFrame) -> DataFrame:
    """Per arrival day: ``day, lines, phones, stations, dwell``.

    ``events`` carry ``day`` (the collector file's date), one row per landing id. Days are
    few and each holds a large share of the rows, so every figure is a partial aggregate:
    sums and counts combine per task, and the two distinct counts are planned in two phases
    keyed by ``(day, phone)`` and ``(day, station_id)``.
    """
    return events.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("phone").alias("phones"),
        F.count_distinct("station_id").alias("stations"),
        as_long(exact_total()).alias("dwell"))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per arrival day: ``day, lines, late, max_delay_days, undated``.

    ``events`` carry ``day`` (the collector file's date, ``YYYYMMDD``) and the time ``t`` in
    epoch seconds. A line is late when its file's date is after the UTC date of its time;
    ``max_delay_days`` is the largest such gap (0 when no line is late). Times that are no
    epoch seconds of a four-digit year (for instance milliseconds) have no date: those lines are
    ``undated``, neither late nor on time.
    """
    event_day = F.to_date(F.timestamp_seconds(
        F.when(F.abs(F.col("t")) < F.lit(253402300800), F.col("t"))))
    arrival = F.to_date(F.col("day"), "yyyyMMdd")
    delay = F.datediff(arrival, event_day)
    return (events.where(F.col("day") != "")
                  .groupBy("day")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.count(F.when(delay > 0, 1)).alias("late"),
                       F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0))
                        .cast("int").alias("max_delay_days"),
                       F.count(F.when(delay.isNull(), 1)).alias("undated")))
