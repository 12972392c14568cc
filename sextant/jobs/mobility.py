"""Phone/base-station jobs: typing the log, dwell totals, longest stays and their gaps.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the landed tables
``cell_log`` (``line_id, file_name, value``) and ``cell_sites`` (``line_id, value``).
The ``*_SQL`` constants restate each result for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.jobs import duck
from sextant.operators import mobility as ops
from sextant.operators.merge import DwellStore
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources import cell
from sextant.sources.tables import read_landing, read_table, table_path, write_load


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_log", key="line_id")


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_sites", spread_rows=False)


def _dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dwell_time(cell.cell_events(_log(spark, data_dir)))


def run_load_cell_log(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the lines at ``lines_path`` into ``out_dir``: ``typed`` rows and a ``quarantine``.

    Every line id is in exactly one of the two; the quarantine gives the reason.
    """
    lines = spread(read_landing(spark, lines_path), "line_id")
    return write_load(cell.load_cell_log(lines), cell.cell_log_quarantine(lines), out_dir)


def load_cell_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log: ``line_id, file_name, phone, t, station_id, flag``, one row per valid id."""
    return run_load_cell_log(spark, table_path(data_dir, "cell_log"),
                             work_dir(spark, "load_cell_log"))


def cell_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that fail to parse: ``line_id, file_name, value, reason``."""
    return cell.cell_log_quarantine(_log(spark, data_dir))


def run_load_cell_sites(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the lines at ``lines_path`` into ``out_dir``: ``typed`` rows and a ``quarantine``.

    Every line id is in exactly one of the two; the quarantine gives the reason.
    """
    lines = spread(read_landing(spark, lines_path))
    return write_load(cell.load_cell_sites(lines), cell.cell_sites_quarantine(lines), out_dir)


def load_cell_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station table: ``line_id, station_id, lon, lat`` as written."""
    return run_load_cell_sites(spark, table_path(data_dir, "cell_sites"),
                               work_dir(spark, "load_cell_sites"))


def cell_sites_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station lines that cannot be loaded (fewer than three fields): ``line_id, value, reason``."""
    return cell.cell_sites_quarantine(_sites(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing log and station lines per reason: ``source, reason, lines, files``.

    ``files`` counts the collector files the failing log lines arrived in (null for the
    station list, which has none).
    """
    log = (cell.cell_log_quarantine(_log(spark, data_dir)).groupBy("reason")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count_distinct("file_name").alias("files"))
           .select(F.lit("cell_log").alias("source"), "reason", "lines", "files"))
    sites = (cell.cell_sites_quarantine(_sites(spark, data_dir)).groupBy("reason")
             .agg(F.count(F.lit(1)).alias("lines"))
             .select(F.lit("cell_sites").alias("source"), "reason", "lines",
                     F.lit(None).cast("bigint").alias("files")))
    return log.unionByName(sites)


def dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed stay total per phone and station: ``phone, station_id, dwell``."""
    return _dwell(spark, data_dir)


def top_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's station of largest dwell: ``phone, station_id, dwell``."""
    return ops.top_station(_dwell(spark, data_dir))


def top_stations_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's three stations of largest dwell: ``phone, rank, station_id, dwell``."""
    return ops.top_stations(_dwell(spark, data_dir), 3)


def longest_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's longest-stay station with coordinates, computed without writing."""
    top = ops.top_station(_dwell(spark, data_dir))
    return ops.longest_stay(top, cell.load_cell_sites(_sites(spark, data_dir)))


def run_longest_stay(spark: SparkSession, log_path: str, sites_path: str,
                     out_dir: str) -> DataFrame:
    """The longest-stay job with its outputs written under ``out_dir``.

    Writes ``log_quarantine`` (``line_id, file_name, value, reason``, one row per failing
    landing id), ``site_quarantine`` (``line_id, value, reason``), ``sites`` (the typed
    station table) and ``result`` (``phone, dwell, station_id, lon, lat``), and returns the
    written result. The log is read twice, once filtered to the few failing lines and once
    for the result, rather than written out typed in between: a second scan of the raw log
    costs less than writing and re-reading a typed copy of it.
    """
    log = spread(read_landing(spark, log_path), "line_id")
    cell.cell_log_quarantine(log).write.mode("errorifexists").parquet(
        f"{out_dir}/log_quarantine")

    site_lines = read_landing(spark, sites_path)
    cell.cell_sites_quarantine(site_lines).write.mode("errorifexists").parquet(
        f"{out_dir}/site_quarantine")
    cell.load_cell_sites(site_lines).write.mode("errorifexists").parquet(f"{out_dir}/sites")
    sites = spark.read.parquet(f"{out_dir}/sites")

    top = ops.top_station(ops.dwell_time(cell.cell_events(log)))
    ops.longest_stay(top, sites).write.mode("errorifexists").parquet(f"{out_dir}/result")
    return spark.read.parquet(f"{out_dir}/result")


def longest_stay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_longest_stay` on the landed tables into a fresh work folder."""
    return run_longest_stay(spark, table_path(data_dir, "cell_log"),
                            table_path(data_dir, "cell_sites"),
                            work_dir(spark, "longest_stay"))


def unplaced_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones dropped from the longest-stay result: ``phone, station_id, dwell``."""
    top = ops.top_station(_dwell(spark, data_dir))
    return ops.unplaced_phones(top, cell.load_cell_sites(_sites(spark, data_dir)))


def station_home_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top station: ``station_id, phones, listed``."""
    top = ops.top_station(_dwell(spark, data_dir))
    return ops.station_home_counts(top, cell.load_cell_sites(_sites(spark, data_dir)))


def open_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with unbalanced entries and exits: ``phone, station_id, entries, exits, dwell``."""
    return ops.open_visits(cell.cell_events(_log(spark, data_dir), with_flag=True))


def approx_phones_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct phones per station, within 5%: ``station_id, phones``."""
    events = cell.cell_events(_log(spark, data_dir), dedupe=False)
    return ops.approx_phones_per_station(events)


def dwell_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector-file date: ``day, lines, phones, stations, dwell`` of valid lines.

    Late lines count under the day they arrived, which shows how they shift daily totals.
    """
    return ops.arrival_day_summary(cell.cell_events(_log(spark, data_dir), with_day=True))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: ``day, lines, late, max_delay_days`` of valid log lines.

    Late lines count in the day their file arrived (as in the daily merge), so this shows how
    far such totals drift from event-time days.
    """
    events = cell.cell_events(_log(spark, data_dir), with_day=True, with_time=True)
    return ops.late_arrivals(events)


def run_dwell_merge(spark: SparkSession, log_path: str, store_dir: str,
                    staging_dir: str) -> DataFrame:
    """Merge the log into the dwell store at ``store_dir`` one arrival day at a time.

    The log is scanned and deduplicated once; per-day partial sums are staged in
    ``staging_dir`` partitioned by arrival day, so each merge reads only its own day.
    Days already recorded in the store are skipped. Returns the store's current table.
    """
    events = cell.cell_events(spread(read_landing(spark, log_path), "line_id"), with_day=True)
    (events.groupBy("day", "phone", "station_id").agg(ops.exact_total().alias("signed_t"))
           .hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(staging_dir))
    daily = spark.read.parquet(staging_dir).withColumn(
        "day", F.coalesce(F.col("day").cast("string"), F.lit("")))
    days = [r["day"] for r in daily.select("day").distinct().orderBy("day").collect()]
    store = DwellStore(spark, store_dir)
    for day in days:
        store.merge_day(day, daily.where(F.col("day") == day)
                                  .select("phone", "station_id", "signed_t"))
    return store.table()


def dwell_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell table built by daily merges: ``phone, station_id, dwell, days``.

    After all arrival days are merged, the first day is merged again to confirm that a
    repeated merge leaves the table unchanged.
    """
    root = work_dir(spark, "dwell_merge")
    table = run_dwell_merge(spark, table_path(data_dir, "cell_log"), f"{root}/store",
                            f"{root}/staging")
    store = DwellStore(spark, f"{root}/store")
    merged = sorted(store.merged_days())
    if merged:
        repeat = spark.read.parquet(f"{root}/staging").withColumn(
            "day", F.coalesce(F.col("day").cast("string"), F.lit("")))
        if store.merge_day(merged[0], repeat.where(F.col("day") == merged[0])
                                            .select("phone", "station_id", "signed_t")):
            raise RuntimeError("a repeated merge was applied twice")
    return table


# ---------------------------------------------------------------------------------------
# DuckDB reference queries.

EVENTS_CTE = f"""
log_lines AS (SELECT DISTINCT line_id, file_name, value FROM cell_log),
log_split AS (SELECT line_id, file_name, value, {duck.split('value', ',')} AS f FROM log_lines),
log_typed AS (
  SELECT line_id, file_name, value, len(f) AS n, f[1] AS phone, f[3] AS station_id,
         {duck.as_long('f[2]')} AS t, {duck.as_int('f[4]')} AS flag
  FROM log_split),
events AS (
  SELECT line_id, file_name, phone, station_id, t, flag,
         CASE WHEN flag = 1 THEN -t ELSE t END AS signed_t
  FROM log_typed WHERE n >= 4 AND t IS NOT NULL AND flag IS NOT NULL)"""

_LOG_CTE = f"""{EVENTS_CTE},
dwell AS (
  SELECT phone, station_id, CAST(sum(signed_t) AS BIGINT) AS dwell
  FROM events GROUP BY phone, station_id),
top AS (
  SELECT phone, station_id, dwell FROM (
    SELECT *, row_number() OVER (PARTITION BY phone ORDER BY dwell DESC, station_id) AS rn
    FROM dwell) WHERE rn = 1)
"""

_SITES_CTE = f"""
site_split AS (SELECT line_id, value, {duck.split('value', ',')} AS f FROM cell_sites),
sites AS (SELECT line_id, f[1] AS station_id, f[2] AS lon, f[3] AS lat
          FROM site_split WHERE len(f) >= 3)
"""

LOAD_CELL_LOG_SQL = f"""WITH {_LOG_CTE}
SELECT line_id, file_name, phone, t, station_id, flag FROM events"""

CELL_LOG_QUARANTINE_SQL = f"""WITH {_LOG_CTE}
SELECT line_id, file_name, value,
       CASE WHEN n < 4 THEN 'short' WHEN t IS NULL THEN 'bad_time' ELSE 'bad_flag' END AS reason
FROM log_typed WHERE n < 4 OR t IS NULL OR flag IS NULL"""

LOAD_CELL_SITES_SQL = f"""WITH {_SITES_CTE}
SELECT line_id, station_id, lon, lat FROM sites"""

CELL_SITES_QUARANTINE_SQL = f"""WITH {_SITES_CTE}
SELECT line_id, value, 'short' AS reason FROM site_split WHERE len(f) < 3"""

DWELL_TIME_SQL = f"""WITH {_LOG_CTE}
SELECT phone, station_id, dwell FROM dwell"""

TOP_STATION_SQL = f"""WITH {_LOG_CTE}
SELECT phone, station_id, dwell FROM top"""

TOP_STATIONS_PER_PHONE_SQL = f"""WITH {_LOG_CTE}
SELECT phone, CAST(rn AS INTEGER) AS rank, station_id, dwell FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY dwell DESC, station_id) AS rn
  FROM dwell) WHERE rn <= 3"""

LONGEST_STAY_SQL = f"""WITH {_LOG_CTE}, {_SITES_CTE}
SELECT top.phone, top.dwell, top.station_id, sites.lon, sites.lat
FROM top JOIN sites ON top.station_id = sites.station_id"""

UNPLACED_PHONES_SQL = f"""WITH {_LOG_CTE}, {_SITES_CTE}
SELECT phone, station_id, dwell FROM top
WHERE station_id NOT IN (SELECT station_id FROM sites)"""

STATION_HOME_COUNTS_SQL = f"""WITH {_LOG_CTE}, {_SITES_CTE}
SELECT station_id, count(*) AS phones,
       station_id IN (SELECT station_id FROM sites) AS listed
FROM top GROUP BY station_id"""

OPEN_VISITS_SQL = f"""WITH {_LOG_CTE}
SELECT phone, station_id, count(*) FILTER (WHERE flag = 1) AS entries,
       count(*) FILTER (WHERE flag <> 1) AS exits, CAST(sum(signed_t) AS BIGINT) AS dwell
FROM events GROUP BY phone, station_id HAVING entries <> exits"""

DWELL_MERGE_SQL = f"""WITH {_LOG_CTE}
SELECT phone, station_id, CAST(sum(signed_t) AS BIGINT) AS dwell,
       CAST(count(DISTINCT regexp_extract(file_name, 'pings_([0-9]{{8}})_', 1)) AS INTEGER) AS days
FROM events GROUP BY phone, station_id"""

DWELL_BY_ARRIVAL_DAY_SQL = f"""WITH {_LOG_CTE}
SELECT regexp_extract(file_name, 'pings_([0-9]{{8}})_', 1) AS day, count(*) AS lines,
       count(DISTINCT phone) AS phones, count(DISTINCT station_id) AS stations,
       CAST(sum(signed_t) AS BIGINT) AS dwell
FROM events GROUP BY 1"""

QUARANTINE_SUMMARY_SQL = f"""WITH {_LOG_CTE}, {_SITES_CTE}
SELECT 'cell_log' AS source,
       CASE WHEN n < 4 THEN 'short' WHEN t IS NULL THEN 'bad_time' ELSE 'bad_flag' END AS reason,
       count(*) AS lines, count(DISTINCT file_name) AS files
FROM log_typed WHERE n < 4 OR t IS NULL OR flag IS NULL GROUP BY 2
UNION ALL
SELECT 'cell_sites' AS source, 'short' AS reason, count(*) AS lines, CAST(NULL AS BIGINT) AS files
FROM site_split WHERE len(f) < 3 HAVING count(*) > 0"""

LATE_ARRIVALS_SQL = f"""WITH {_LOG_CTE},
dated AS (
  SELECT regexp_extract(file_name, 'pings_([0-9]{{8}})_', 1) AS day,
         date_diff('day',
                   CAST(CASE WHEN abs(t) < 253402300800 THEN to_timestamp(t) END AT TIME ZONE 'UTC'
                        AS DATE),
                   strptime(regexp_extract(file_name, 'pings_([0-9]{{8}})_', 1), '%Y%m%d')::DATE)
           AS delay
  FROM events)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE delay > 0) AS late,
       CAST(coalesce(max(delay) FILTER (WHERE delay > 0), 0) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE delay IS NULL) AS undated
FROM dated WHERE day <> '' GROUP BY day"""
