"""Single visits, moves between stations and station loads from phone/base-station events.

An entry directly followed by an exit, in time order per phone and station, is a visit. Events of
one phone at one station at the same time are counted together first: of equal events any one may
be the paired one, so a moment with its number of entries and exits says all that pairing needs,
and a resent or stuck device costs one row per moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sextant.plans.ranges import cut_long_groups, with_neighbours

ENTRY_FLAG = 1
HOUR, DAY = 3_600, 86_400


def moments(events: DataFrame) -> DataFrame:
    """Events counted per phone, station and time: ``phone, station_id, t, entries, exits``."""
    is_entry = F.col("flag") == ENTRY_FLAG
    return events.groupBy("phone", "station_id", "t").agg(
        F.count(F.when(is_entry, 1)).alias("entries"),
        F.count(F.when(~is_entry, 1)).alias("exits"))


def pair_moments(counted: DataFrame, parts: int | None = None) -> DataFrame:
    """Moments with ``entered_at`` and ``left_at``: the visits that end and begin there, or null.

    At one moment exits come before entries, so only its first exit can end a visit and only its
    last entry can begin one.
    """
    beside = with_neighbours(counted, ["phone", "station_id"], ["t"], ["entries", "exits"], parts)
    ends = (F.col("exits") > 0) & (F.col("previous.entries") > 0)
    begins = (F.col("entries") > 0) & (F.col("next.exits") > 0)
    return beside.select("phone", "station_id", "t", "entries", "exits",
                         F.when(ends, F.col("previous.t")).alias("entered_at"),
                         F.when(begins, F.col("next.t")).alias("left_at"))


def visits(paired: DataFrame) -> DataFrame:
    """One row per visit: ``phone, station_id, entered_at, left_at, stay``.

    ``stay`` is null where the two times are further apart than 64 bits can tell.
    """
    return paired.where("entered_at IS NOT NULL").select(
        "phone", "station_id", "entered_at", F.col("t").alias("left_at"),
        F.try_subtract("t", "entered_at").alias("stay"))


def unpaired_events(paired: DataFrame) -> DataFrame:
    """Events that belong to no visit: ``phone, station_id, t, entries, exits`` (their numbers)."""
    left = paired.select(
        "phone", "station_id", "t",
        (F.col("entries") - F.col("left_at").isNotNull().cast("int")).alias("entries"),
        (F.col("exits") - F.col("entered_at").isNotNull().cast("int")).alias("exits"))
    return left.where("entries > 0 OR exits > 0")


def station_flows(entries: DataFrame, parts: int | None = None) -> DataFrame:
    """Moves between stations: ``from_station, to_station, moves, phones``.

    ``entries`` are distinct ``phone, t, station_id``. A phone's entries are ordered by time, then
    station; two in a row at different stations are a move. Moves are summed per phone first, so
    counting phones needs no second look at single moves.
    """
    beside = with_neighbours(entries, ["phone"], ["t", "station_id"], parts=parts)
    moved = beside.where(F.col("previous.station_id") != F.col("station_id")).select(
        F.col("previous.station_id").alias("from_station"),
        F.col("station_id").alias("to_station"), "phone")
    per_phone = moved.groupBy("from_station", "to_station", "phone").agg(F.count("*").alias("n"))
    return per_phone.groupBy("from_station", "to_station").agg(
        F.sum("n").alias("moves"), F.count("*").alias("phones"))


def week_hours(stays: DataFrame) -> DataFrame:
    """Phone time per station and hour of the week: ``station_id, weekday, hour, seconds, phones``.

    Every hour that a stay touches gets the seconds spent in it. Stays longer than a day are
    faulty and left out, so one stay touches 25 hours at most. Hours are UTC, Monday is day 1.
    """
    # Second 0 of the epoch is a Thursday, the fourth day of the week.
    into_week = F.pmod("entered_at", F.lit(7 * DAY))
    usable = stays.where(F.col("stay") <= DAY).select(
        "phone", "station_id", "stay", (into_week % HOUR).alias("into_hour"),
        F.floor(into_week / HOUR).alias("first_hour"))
    touched = F.floor((F.col("into_hour") + F.col("stay") - 1) / HOUR)
    hours = usable.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), touched)).alias("i"))
    begin = F.col("i") * HOUR - F.col("into_hour")
    spent = F.least(F.col("stay"), begin + HOUR) - F.greatest(begin, F.lit(0))
    week_hour = F.pmod(F.col("first_hour") + F.col("i") + 3 * 24, F.lit(7 * 24))
    per_phone = hours.groupBy("station_id", week_hour.alias("week_hour"), "phone").agg(
        F.sum(spent).alias("seconds"))
    totals = per_phone.groupBy("station_id", "week_hour").agg(
        F.sum("seconds").alias("seconds"), F.count("*").alias("phones"))
    return totals.select("station_id", (F.floor(F.col("week_hour") / 24) + 1).cast("int").alias("weekday"),
                         (F.col("week_hour") % 24).cast("int").alias("hour"), "seconds", "phones")


def load_changes(stays: DataFrame) -> DataFrame:
    """By how many phones a station's load changes, and when: ``station_id, t, change``."""
    steps = stays.select("station_id", F.explode(F.array(
        F.struct(F.col("entered_at").alias("t"), F.lit(1).alias("step")),
        F.struct(F.col("left_at").alias("t"), F.lit(-1).alias("step")))).alias("s"))
    return steps.groupBy("station_id", "s.t").agg(F.sum("s.step").alias("change"))


def peak_load(changes: DataFrame, parts: int | None = None) -> DataFrame:
    """Most phones at a station at once, and since when: ``station_id, peak, peak_at``.

    A running sum within each time range gives the range's own peak and total. The totals of the
    ranges before it then lift each peak to its true height.
    """
    cut = cut_long_groups(changes, ["station_id"], "t", parts)
    running = F.sum("change").over(Window.partitionBy("station_id", "part").orderBy("t"))
    highest = F.min(F.struct((-F.col("load")).alias("below"), "t"))
    ranges = cut.withColumn("load", running).groupBy("station_id", "part").agg(
        highest.alias("top"), F.sum("change").alias("total"))
    before = F.sum("total").over(Window.partitionBy("station_id").orderBy("part")) - F.col("total")
    tops = ranges.select("station_id", (F.col("top.below") - before).alias("below"), "top.t")
    return tops.groupBy("station_id").agg(F.min(F.struct("below", "t")).alias("top")).select(
        "station_id", (-F.col("top.below")).alias("peak"), F.col("top.t").alias("peak_at"))
