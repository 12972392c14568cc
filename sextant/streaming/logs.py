"""Phone log text files that keep arriving, loaded into a typed table and a quarantine.

Each table is written by Spark's file sink, which lists the files of finished batches in the table
itself: what an interrupted batch left behind is never read, so every line of every file counts
exactly once across restarts. Equal lines are separate lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sextant.sources.cell import parse_cell_log
from sextant.streaming import core

TYPED_SCHEMA = "phone string, t bigint, station_id string, flag int, file_name string"
QUARANTINE_SCHEMA = "value string, reason string, file_name string"
#: Files count however old they are; by default Spark skips those a week older than the newest.
ANY_AGE = "36500d"


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that land in ``folder``: ``value, file_name``."""
    source = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    return source.text(folder).select("value", F.col("_metadata.file_name").alias("file_name"))


def start_log_load(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Load ``lines`` into ``out_dir/typed``, and those that fail into ``out_dir/quarantine``.

    Started again with the same folder, both go on after the last files that they finished.
    """
    parsed = parse_cell_log(lines.withColumn("line_id", F.lit(None).cast("bigint")))
    tables = {"typed": parsed.where("reason is null").select("phone", "t", "station_id", "flag", "file_name"),
              "quarantine": parsed.where("reason is not null").select("value", "reason", "file_name")}
    return [table.writeStream.format("parquet").outputMode("append")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{out_dir}/checkpoints/{name}")
            .trigger(**(trigger or core.DRAIN_TRIGGER)).start() for name, table in tables.items()]


def loaded_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed log lines loaded so far: ``phone, t, station_id, flag, file_name``."""
    return spark.read.schema(TYPED_SCHEMA).parquet(f"{out_dir}/typed")


def failed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that could not be read so far: ``value, reason, file_name``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir}/quarantine")
