"""Phone/base-station log and station list loaders.

Log lines read ``phone,time,station_id,flag``. A line is valid when, after splitting on commas
and dropping trailing empty fields, it has at least four fields, the time is a base-10 64-bit
integer and the flag a base-10 32-bit integer; surplus fields are ignored. Station lines read
``station_id,lon,lat[,more]`` and need three fields; coordinates stay text.

A landing id names one line and its redelivered copies are identical rows, so one row per id
is kept with ``distinct()`` over the narrow projected columns (``line_id`` included): a hash
aggregate with no per-row buffers, whose shuffle is on the uniform landing id and which reuses
an existing hash partitioning on ``line_id`` (see :func:`sextant.plans.partitioning.spread`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.functions.parse import parse_double, parse_int, parse_long
from sextant.functions.text import field, field_count, split_fields

MIN_LONG, MAX_LONG = -2 ** 63, 2 ** 63 - 1
_DAY_PATTERN = r"pings_([0-9]{8})_"
# A valid log line in one test: four comma fields (more may follow), the second and fourth
# base-10 integers. Equivalent to the field-by-field checks of reason_expr for valid lines
# (a valid flag is never empty, so dropping trailing empty fields cannot shorten such a line)
# and about twice as fast as splitting the line for every check.
VALID_LOG_LINE = r"(?s)^[^,]*,[+-]?[0-9]+,[^,]*,[+-]?[0-9]+(,.*)?\z"
# The same with integers too short to be out of range: nearly all lines, which then need no other check.
SHORT_LOG_LINE = r"(?s)^[^,]*,[+-]?[0-9]{1,18},[^,]*,[+-]?[0-9]{1,9}(,.*)?\z"


def parse_cell_log(lines: DataFrame) -> DataFrame:
    """Type every log line and give the first failing check, or null when it parses.

    Output: ``line_id, file_name, value, phone, t, station_id, flag, reason``.
    """
    f = split_fields(F.col("value"), ",")
    return (lines.select("line_id", "file_name", "value", f.alias("__f"))
                 .select("line_id", "file_name", "value",
                         field(F.col("__f"), 0).alias("phone"),
                         parse_long(field(F.col("__f"), 1)).alias("t"),
                         field(F.col("__f"), 2).alias("station_id"),
                         parse_int(field(F.col("__f"), 3)).alias("flag"),
                         reason_expr(F.col("__f")).alias("reason")))


def reason_expr(f: F.Column) -> F.Column:
    """First failing check of a split log line, null when the line is valid."""
    n = field_count(f)
    return (F.when(n < 4, F.lit("short"))
             .when(parse_long(field(f, 1)).isNull(), F.lit("bad_time"))
             .when(parse_int(field(f, 3)).isNull(), F.lit("bad_flag")))


def load_cell_log(lines: DataFrame) -> DataFrame:
    """Valid log lines, one row per landing id.

    Output: ``line_id, file_name, phone, t, station_id, flag``.
    """
    f = F.split(F.col("value"), ",", 5)
    base = (lines.where(F.col("value").rlike(VALID_LOG_LINE))
                 .select("line_id", "file_name", f.alias("__f")))
    t = field(F.col("__f"), 1).try_cast("bigint")
    flag = field(F.col("__f"), 3).try_cast("int")
    typed = base.select("line_id", "file_name", field(F.col("__f"), 0).alias("phone"),
                        t.alias("t"), field(F.col("__f"), 2).alias("station_id"),
                        flag.alias("flag"))
    return typed.where(F.col("t").isNotNull() & F.col("flag").isNotNull()).distinct()


def cell_log_quarantine(lines: DataFrame) -> DataFrame:
    """Log lines that fail to parse, one row per landing id.

    Output: ``line_id, file_name, value, reason``.
    """
    doubtful = lines.where(~F.coalesce(F.col("value").rlike(SHORT_LOG_LINE), F.lit(False)))
    parsed = parse_cell_log(doubtful).where(F.col("reason").isNotNull())
    return parsed.select("line_id", "file_name", "value", "reason").distinct()


def cell_events(lines: DataFrame, with_flag: bool = False, with_day: bool = False,
                dedupe: bool = True, with_time: bool = False) -> DataFrame:
    """Narrow valid events for aggregation: ``phone, station_id, signed_t`` (+ options).

    ``signed_t`` is minus the time for an entry (flag 1) and plus the time for any other flag.
    Minus the smallest 64-bit time, which has no 64-bit value, is held at the largest one.
    ``with_day`` adds ``day``, the arrival date ``YYYYMMDD`` from the collector file name.
    ``dedupe=False`` skips the landing-id shuffle for jobs that only need distinct values.
    ``with_time`` adds the unsigned time ``t``. Validity is one pattern test, and for long integers also their 64/32-bit
    range checks.
    """
    f = F.split(F.col("value"), ",", 5)
    in_range = field(f, 1).try_cast("bigint").isNotNull() & field(f, 3).try_cast("int").isNotNull()
    value = F.col("value")
    cols = [F.col("line_id"), f.alias("__f")]
    if with_day:
        cols.append(F.regexp_extract("file_name", _DAY_PATTERN, 1).alias("day"))
    base = lines.where(value.rlike(SHORT_LOG_LINE) | (value.rlike(VALID_LOG_LINE) & in_range)).select(*cols)
    t = field(F.col("__f"), 1).try_cast("bigint")
    flag = field(F.col("__f"), 3).try_cast("int")
    out = [F.col("line_id"), field(F.col("__f"), 0).alias("phone"),
           field(F.col("__f"), 2).alias("station_id"),
           F.when(flag != 1, t).when(t == MIN_LONG, F.lit(MAX_LONG)).otherwise(-t).alias("signed_t")]
    if with_flag:
        out.append(flag.alias("flag"))
    if with_day:
        out.append(F.col("day"))
    if with_time:
        out.append(t.alias("t"))
    events = base.select(*out)
    if dedupe:
        events = events.distinct()
    return events


def parse_cell_sites(lines: DataFrame) -> DataFrame:
    """Split station lines: ``line_id, value, station_id, lon, lat, reason``."""
    f = split_fields(F.col("value"), ",")
    return (lines.select("line_id", "value", f.alias("__f"))
                 .select("line_id", "value",
                         field(F.col("__f"), 0).alias("station_id"),
                         field(F.col("__f"), 1).alias("lon"),
                         field(F.col("__f"), 2).alias("lat"),
                         F.when(field_count(F.col("__f")) < 3, F.lit("short")).alias("reason")))


def load_cell_sites(lines: DataFrame) -> DataFrame:
    """Valid station lines: ``line_id, station_id, lon, lat`` as written, one row per line."""
    return (parse_cell_sites(lines).where(F.col("reason").isNull())
                                   .select("line_id", "station_id", "lon", "lat"))


def cell_sites_quarantine(lines: DataFrame) -> DataFrame:
    """Station lines with fewer than three fields: ``line_id, value, reason``."""
    return (parse_cell_sites(lines).where(F.col("reason").isNotNull())
                                   .select("line_id", "value", "reason"))


def _placed_sites(lines: DataFrame) -> DataFrame:
    sites = parse_cell_sites(lines)
    lon, lat = (parse_double(F.col(name)) for name in ("lon", "lat"))
    return sites.select("line_id", "value", "station_id", lon.alias("lon"), lat.alias("lat"), F.coalesce(
        "reason", F.when(lon.isNull() | lat.isNull(), "not_a_number")
                   .when((F.abs(lon) > 180) | (F.abs(lat) > 90), "off_the_globe")).alias("reason"))


def load_station_places(lines: DataFrame) -> DataFrame:
    """Stations with usable coordinates: ``station_id, lon, lat`` as numbers, one row each.

    Of several usable lines of a station, the one with the largest id counts.
    """
    latest = F.max(F.struct("line_id", "lon", "lat")).alias("latest")
    places = _placed_sites(lines).where("reason IS NULL").groupBy("station_id").agg(latest)
    return places.select("station_id", "latest.lon", "latest.lat")


def station_places_quarantine(lines: DataFrame) -> DataFrame:
    """Station lines without usable coordinates: ``line_id, value, reason``."""
    return _placed_sites(lines).where("reason IS NOT NULL").select("line_id", "value", "reason")
