"""Streaming dwell totals and longest stays over a phone-log stream.

Log lines are deduplicated by landing id, parsed as in the batch jobs, and summed per
``(phone, station_id)`` in Spark's state store with no expiry (late lines count normally).
A total can fall, so a phone's longest stay depends on all its stations: that query keeps them
together, many phones in one state, and emits the longest stay of those phones only that a batch
changed. Each is stored with the coordinates of its station.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sextant.operators import mobility as ops
from sextant.plans.joins import broadcast_if_small
from sextant.sources import cell
from sextant.streaming import core

DWELL_SCHEMA = StructType([StructField("phone", StringType()),
                           StructField("station_id", StringType()),
                           StructField("dwell", LongType())])
STAY_SCHEMA = StructType([
    StructField("phone", StringType()), StructField("dwell", LongType()),
    StructField("station_id", StringType()),
    StructField("sites", ArrayType(StructType([StructField("lon", StringType()),
                                               StructField("lat", StringType())])))])


def running_dwell(log_lines: DataFrame) -> DataFrame:
    """Streaming ``phone, station_id, dwell`` over deduplicated valid log lines."""
    events = cell.cell_events(log_lines, dedupe=False)
    return ops.dwell_time(events.dropDuplicates(["line_id"]))


# Batches between compactions of the dwell change log.
COMPACT_EVERY = 100


def start_dwell(log_lines: DataFrame, out_dir: str, trigger: dict | None = None,
                compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep running dwell totals in ``out_dir`` (change log, compactions and checkpoint)."""
    return core.start_change_log(running_dwell(log_lines), out_dir, trigger,
                                 compact_every=compact_every, keys=["phone", "station_id"],
                                 schema=DWELL_SCHEMA)


def current_dwell(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``phone, station_id, dwell`` of a query started by :func:`start_dwell`."""
    return core.read_current(spark, out_dir, ["phone", "station_id"], DWELL_SCHEMA)


# Phones share a state by hash, since calling Python for each phone costs far more than adding its times. A
# checkpoint keeps the number it started with.
PHONE_GROUPS = 8_192
# Log lines that a task adds up together before the shuffle.
COMBINED_ROWS = 500_000


def running_longest_stay(log_lines: DataFrame) -> DataFrame:
    """Streaming ``phone, station_id, dwell``: the longest stay of each phone a batch changed.

    Times are split into high and low 32 bits, whose sums can't overflow, and added up within
    each task before the shuffle, so a busy phone sends few rows per station. Each group of phones
    has one state with a total per phone and station, as text, since totals can exceed 64 bits.
    """
    keys = ["phones", "phone", "station_id"]

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def added(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            sums = pa.Table.from_batches(held).group_by(keys).aggregate([("high", "sum"), ("low", "sum")])
            return sums.select([*keys, "high_sum", "low_sum"]).rename_columns([*keys, "high", "low"]).to_batches()

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= COMBINED_ROWS:
                yield from added(held)
                held, size = [], 0
        if held:
            yield from added(held)

    def updated(key: tuple, parts: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
        totals: dict[str, dict[str, int]] = {}
        for phone, station, total in zip(*state.get) if state.exists else ():
            totals.setdefault(phone, {})[station] = int(total)
        changed = {}
        for part in parts:
            for phone, station, high, low in zip(*[part[c].tolist() for c in ("phone", "station_id", "high", "low")]):
                own = changed[phone] = totals.setdefault(phone, {})
                own[station] = own.get(station, 0) + (high << 32) + low
        rows = [(phone, station, str(v)) for phone, own in totals.items() for station, v in own.items()]
        state.update(tuple(list(column) for column in zip(*rows)))
        tops = []
        for phone, own in changed.items():
            held = {k: max(-1 << 63, min(v, (1 << 63) - 1)) for k, v in own.items()}
            top = min(held, key=lambda k: (-held[k], k.encode()))
            tops.append((phone, top, held[top]))
        yield pd.DataFrame(tops, columns=["phone", "station_id", "dwell"])

    events = cell.cell_events(log_lines, dedupe=False).dropDuplicates(["line_id"]).select(
        F.pmod(F.xxhash64("phone"), F.lit(PHONE_GROUPS)).alias("phones"),
        "phone", "station_id", F.shiftright("signed_t", 32).alias("high"),
        F.col("signed_t").bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"))
    return events.mapInArrow(combined, events.schema).groupBy("phones").applyInPandasWithState(
        updated, "phone string, station_id string, dwell long",
        "phones array<string>, stations array<string>, totals array<string>", "append", "NoTimeout")


def start_longest_stay(log_lines: DataFrame, sites: DataFrame, out_dir: str,
                       trigger: dict | None = None,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep each phone's longest-stay station with coordinates current after every batch.

    ``sites`` is the static station table (``line_id, station_id, lon, lat``); its size is
    checked once, before the query starts, to decide whether it is broadcast.
    """
    coords = broadcast_if_small(sites.groupBy("station_id").agg(
        F.collect_list(F.struct("lon", "lat")).alias("sites")))
    return core.start_change_log(
        running_longest_stay(log_lines), out_dir, trigger, compact_every=compact_every,
        keys=["phone"], schema=STAY_SCHEMA, mode="append",
        derive=lambda changed: changed.join(coords, "station_id", "left"))


def current_longest_stay(spark: SparkSession, out_dir: str) -> DataFrame:
    """``phone, dwell, station_id, lon, lat`` as of the newest batch.

    A phone whose longest stay is at an unlisted station has no row, one at a station listed
    several times has a row for each.
    """
    stays = core.read_current(spark, out_dir, ["phone"], STAY_SCHEMA)
    return stays.select("phone", "dwell", "station_id", F.inline("sites"))
