"""How far phones travel between the base stations that they enter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.plans.joins import broadcast_if_small
from sextant.plans.ranges import with_neighbours

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance of two places given in degrees, by the haversine formula."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + (
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def placed_entries(entries: DataFrame, places: DataFrame) -> DataFrame:
    """``entries`` at stations whose place is known, with its ``lon`` and ``lat``."""
    return entries.join(broadcast_if_small(places), "station_id")


def unplaced_stations(entries: DataFrame, places: DataFrame) -> DataFrame:
    """Entered stations without a known place: ``station_id, entries``."""
    per_station = entries.groupBy("station_id").agg(F.sum("entries").alias("entries"))
    return per_station.join(places, "station_id", "left_anti")


def travel(placed: DataFrame, parts: int | None = None) -> DataFrame:
    """Distance per phone: ``phone, entries, moves, km, longest_km``.

    ``placed`` holds ``phone, t, station_id, lon, lat`` once, with the number of ``entries`` that
    are equal in them: entries at the same station and time add no distance. A phone's entries are
    ordered by time, then station; two in a row at different stations are a move.
    """
    beside = with_neighbours(placed, ["phone"], ["t", "station_id"], ["lon", "lat"], parts)
    before = F.col("previous")
    km = F.when(before.station_id != F.col("station_id"),
                great_circle_km(before.lon, before.lat, F.col("lon"), F.col("lat")))
    steps = beside.select("phone", "entries", km.alias("km"))
    return steps.groupBy("phone").agg(
        F.sum("entries").alias("entries"), F.count("km").alias("moves"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"),
        F.coalesce(F.max("km"), F.lit(0.0)).alias("longest_km"))
