"""Jobs on single visits: stays, moves between stations and the peak load of each station.

Every job writes the log lines that it cannot read to ``quarantine``, with a reason, and its
tables beside it. The ``run_*`` functions take a landed table or a folder of text files.
The ``*_SQL`` constants restate each result for DuckDB over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sextant.jobs.mobility import EVENTS_CTE
from sextant.operators import visits as ops
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources import cell
from sextant.sources.tables import read_landing, stored, table_path


def _events(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Valid events of the log; lines that fail go to ``out_dir/quarantine``."""
    lines = spread(read_landing(spark, log_path), "line_id")
    stored(cell.cell_log_quarantine(lines), f"{out_dir}/quarantine")
    events = cell.cell_events(lines, with_flag=True, with_time=True, dedupe=False)
    return events.drop("signed_t").distinct()


def _paired(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    counted = stored(ops.moments(_events(spark, log_path, out_dir)), f"{out_dir}/moments")
    return ops.pair_moments(counted)


def run_station_visits(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Write ``visits`` and ``unpaired`` events under ``out_dir``; return the visits."""
    paired = stored(_paired(spark, log_path, out_dir), f"{out_dir}/paired")
    stored(ops.unpaired_events(paired), f"{out_dir}/unpaired")
    return stored(ops.visits(paired), f"{out_dir}/visits")


def station_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay at a station: ``phone, station_id, entered_at, left_at, stay``."""
    return run_station_visits(spark, table_path(data_dir, "cell_log"),
                              work_dir(spark, "station_visits"))


def run_station_flows(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Write the moves between stations to ``out_dir/flows`` and return them."""
    events = _events(spark, log_path, out_dir)
    entries = events.where(events.flag == ops.ENTRY_FLAG).select("phone", "t", "station_id")
    entries = stored(entries.distinct(), f"{out_dir}/entries")
    return stored(ops.station_flows(entries), f"{out_dir}/flows")


def station_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from station to station: ``from_station, to_station, moves, phones``."""
    return run_station_flows(spark, table_path(data_dir, "cell_log"),
                             work_dir(spark, "station_flows"))


def run_station_peak_load(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Write each station's largest number of phones at once to ``out_dir/peaks``; return it."""
    changes = ops.load_changes(ops.visits(_paired(spark, log_path, out_dir)))
    return stored(ops.peak_load(stored(changes, f"{out_dir}/changes")), f"{out_dir}/peaks")


def station_peak_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest number of phones at each station at once: ``station_id, peak, peak_at``."""
    return run_station_peak_load(spark, table_path(data_dir, "cell_log"),
                                 work_dir(spark, "station_peak_load"))


def run_station_week(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Write each station's phone time per hour of the week to ``out_dir/week``; return it."""
    stays = ops.visits(_paired(spark, log_path, out_dir))
    return stored(ops.week_hours(stays), f"{out_dir}/week")


def station_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When stations are busy: ``station_id, weekday, hour, seconds, phones``."""
    return run_station_week(spark, table_path(data_dir, "cell_log"), work_dir(spark, "station_week"))


_VISITS_CTE = f"""{EVENTS_CTE},
ordered AS (
  SELECT phone, station_id, t, flag = 1 AS entry,
         lead(t) OVER w AS next_t, lead(flag) OVER w <> 1 AS next_exit
  FROM events WINDOW w AS (PARTITION BY phone, station_id ORDER BY t, flag = 1)),
visits AS (SELECT phone, station_id, t AS entered_at, next_t AS left_at
           FROM ordered WHERE entry AND next_exit)
"""

STATION_VISITS_SQL = f"""WITH {_VISITS_CTE}
SELECT *, TRY_CAST(left_at::HUGEINT - entered_at AS BIGINT) AS stay FROM visits"""

STATION_FLOWS_SQL = f"""WITH {EVENTS_CTE},
steps AS (
  SELECT phone, station_id AS to_station,
         lag(station_id) OVER (PARTITION BY phone ORDER BY t, station_id) AS from_station
  FROM events WHERE flag = 1)
SELECT from_station, to_station, count(*) AS moves, count(DISTINCT phone) AS phones
FROM steps WHERE from_station <> to_station GROUP BY ALL"""

STATION_WEEK_SQL = f"""WITH {_VISITS_CTE},
hours AS (SELECT *, unnest(range(entered_at // 3600, (left_at - 1) // 3600 + 1)) AS h
          FROM visits WHERE left_at - entered_at <= 86400),
spent AS (SELECT station_id, phone, make_timestamp(h * 3600000000) AS began,
                 least(left_at, (h + 1) * 3600) - greatest(entered_at, h * 3600) AS seconds FROM hours)
SELECT station_id, CAST(isodow(began) AS INTEGER) AS weekday, CAST(hour(began) AS INTEGER) AS hour,
       CAST(sum(seconds) AS BIGINT) AS seconds, count(DISTINCT phone) AS phones
FROM spent GROUP BY ALL"""

STATION_PEAK_LOAD_SQL = f"""WITH {_VISITS_CTE},
changes AS (SELECT station_id, t, CAST(sum(step) AS BIGINT) AS change FROM (
    SELECT station_id, entered_at AS t, 1 AS step FROM visits
    UNION ALL SELECT station_id, left_at, -1 FROM visits) GROUP BY ALL),
loads AS (SELECT station_id, t, sum(change) OVER (PARTITION BY station_id ORDER BY t) AS load
          FROM changes)
SELECT station_id, CAST(load AS BIGINT) AS peak, t AS peak_at FROM loads
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY load DESC, t) = 1"""
