"""An upserted dwell table, merged one arrival day at a time.

The store is a folder on shared storage:

* ``parts/<id>``   sums per phone and station of one day, or of several days after compaction
* ``merged``       the merge log: one row per finished merge, ``seq, part, days``

A merge writes that day's sums to a part folder of its own and only then adds a row to the log.
So a day costs what the day holds, not what the table holds. An interrupted merge leaves a part
that no row names; the next attempt writes to a new folder. A day that is in the log is skipped.
The current table adds up the parts. :meth:`DwellStore.compact` joins them into one, with a log
row that takes the place of all earlier ones. Nothing is overwritten or deleted, and the order of
merges does not matter.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators.mobility import as_long

KEYS = ["phone", "station_id"]
TABLE_SCHEMA = "phone string, station_id string, dwell bigint, days int"


class DwellStore:
    """Dwell table under ``root``.

    The merge log is read once, when the store is opened; one writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: The part that holds each merged day.
        self._part_of: dict[str, str] = {}
        self._seq = 0
        for entry in self._read_log():
            self._part_of.update(dict.fromkeys(entry["days"], entry["part"]))
            self._seq = entry["seq"]

    def _read_log(self) -> list:
        try:
            return self.spark.read.parquet(f"{self.root}/merged").orderBy("seq").collect()
        except AnalysisException as err:
            # The folder is absent before the first merge, and empty if that was interrupted.
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return []
            raise

    def merged_days(self) -> set[str]:
        return set(self._part_of)

    def parts(self) -> list[str]:
        """Names of the parts that make up the current table."""
        return sorted(set(self._part_of.values()))

    def _sums(self) -> DataFrame:
        stored = self.spark.read.parquet(*[f"{self.root}/parts/{part}" for part in self.parts()])
        return stored.groupBy(*KEYS).agg(F.sum("total").cast("decimal(32,0)").alias("total"),
                                         F.sum("days").cast("int").alias("days"))

    def table(self) -> DataFrame:
        """The current table: ``phone, station_id, dwell, days``."""
        if not self._part_of:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        return self._sums().select(*KEYS, as_long(F.col("total")).alias("dwell"), "days")

    def merge_day(self, day: str, day_events: DataFrame) -> bool:
        """Add one arrival day's events (``phone, station_id, signed_t``).

        Returns False when the day was already merged (nothing is written).
        """
        if day in self._part_of:
            return False
        total = F.sum(F.col("signed_t").cast("decimal(28,0)")).cast("decimal(32,0)")
        self._add(day_events.groupBy(*KEYS).agg(total.alias("total"), F.lit(1).alias("days")),
                  [day])
        return True

    def compact(self) -> None:
        """Join all parts into one, so that reading the table opens few files."""
        if len(self.parts()) > 1:
            self._add(self._sums(), sorted(self._part_of))

    def _add(self, sums: DataFrame, days: list[str]) -> None:
        part = uuid.uuid4().hex
        sums.write.parquet(f"{self.root}/parts/{part}")
        entry = [(self._seq + 1, part, days)]
        (self.spark.createDataFrame(entry, "seq bigint, part string, days array<string>")
             .coalesce(1).write.mode("append").parquet(f"{self.root}/merged"))
        self._part_of.update(dict.fromkeys(days, part))
        self._seq += 1
