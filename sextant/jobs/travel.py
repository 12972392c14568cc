"""The travel job over the landed ``cell_log`` and ``cell_sites`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sextant.jobs import duck
from sextant.jobs.mobility import EVENTS_CTE
from sextant.operators import travel as ops
from sextant.operators.visits import moments
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources import cell
from sextant.sources.tables import read_landing, stored, table_path


def run_phone_travel(spark: SparkSession, log_path: str, sites_path: str, out_dir: str) -> DataFrame:
    """Write the distance each phone travelled to ``out_dir/travel`` and return it.

    ``log_quarantine`` and ``sites_quarantine`` hold the lines that can't be used, with a reason,
    and ``unplaced`` the stations that were entered but have no usable coordinates.
    """
    log, sites = spread(read_landing(spark, log_path), "line_id"), read_landing(spark, sites_path)
    stored(cell.cell_log_quarantine(log), f"{out_dir}/log_quarantine")
    stored(cell.station_places_quarantine(sites), f"{out_dir}/sites_quarantine")
    places = stored(cell.load_station_places(sites), f"{out_dir}/places")
    events = cell.cell_events(log, with_flag=True, with_time=True)
    entries = stored(moments(events).where("entries > 0").drop("exits"), f"{out_dir}/entries")
    stored(ops.unplaced_stations(entries, places), f"{out_dir}/unplaced")
    placed = stored(ops.placed_entries(entries, places), f"{out_dir}/placed")
    return stored(ops.travel(placed), f"{out_dir}/travel")


def phone_travel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far phones travelled between stations: ``phone, entries, moves, km, longest_km``."""
    return run_phone_travel(spark, table_path(data_dir, "cell_log"),
                            table_path(data_dir, "cell_sites"), work_dir(spark, "phone_travel"))


PHONE_TRAVEL_SQL = f"""WITH {EVENTS_CTE},
site_split AS (SELECT line_id, {duck.split('value', ',')} AS f FROM cell_sites),
site_typed AS (SELECT line_id, f[1] AS station_id, {duck.as_double('f[2]')} AS lon,
                      {duck.as_double('f[3]')} AS lat FROM site_split WHERE len(f) >= 3),
places AS (SELECT station_id, arg_max(lon, line_id) AS lon, arg_max(lat, line_id) AS lat
           FROM site_typed WHERE abs(lon) <= 180 AND abs(lat) <= 90 GROUP BY station_id),
steps AS (
  SELECT phone, station_id, lon, lat, lag(station_id) OVER w AS station_0, lag(lon) OVER w AS lon_0,
         lag(lat) OVER w AS lat_0
  FROM events JOIN places USING (station_id) WHERE flag = 1
  WINDOW w AS (PARTITION BY phone ORDER BY t, station_id)),
lengths AS (
  SELECT phone, CASE WHEN station_0 <> station_id THEN 2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(lat - lat_0) / 2), 2)
           + cos(radians(lat)) * cos(radians(lat_0)) * pow(sin(radians(lon - lon_0) / 2), 2)))) END AS km
  FROM steps)
SELECT phone, count(*) AS entries, count(km) AS moves, coalesce(sum(km), 0) AS km,
       coalesce(max(km), 0) AS longest_km
FROM lengths GROUP BY phone"""
