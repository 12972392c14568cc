"""Reading landed line tables and plain text folders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.plans.partitioning import spread


def table_path(data_dir: str, name: str) -> str:
    """Path of the landed Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, key: str | None = None,
               spread_rows: bool = True) -> DataFrame:
    """Read the landed Parquet table ``name`` from ``data_dir``.

    Reading is lazy: column pruning and filters of the calling job reach the Parquet scan.
    With ``spread_rows`` a thinly split scan is redistributed over the cluster (hash
    partitioned on ``key`` when given; see :func:`sextant.plans.partitioning.spread`).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df, key) if spread_rows else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines to count, as ``(line_id, value)``.

    A ``.parquet`` path is a landed table whose ``line_id`` names a line (redelivered copies
    share it). Any other path is a folder of text files, one line per row; each physical line
    then counts on its own and ``line_id`` is null.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line_id", "value")
    return spark.read.text(path).select(F.lit(None).cast("bigint").alias("line_id"), "value")


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines to parse, at least ``line_id`` and ``value``.

    A ``.parquet`` path is a landed table. Any other path is a folder of text files: every
    physical line gets an id of its own, and ``file_name`` is the name of its file.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"),
                                        F.col("_metadata.file_name").alias("file_name"), "value")


def write_load(typed: DataFrame, quarantine: DataFrame, out_dir: str) -> DataFrame:
    """Write a load's two tables, ``typed`` and ``quarantine``, under ``out_dir``.

    Fails when either exists. Returns the written typed table.
    """
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    typed.write.mode("errorifexists").parquet(f"{out_dir}/typed")
    return typed.sparkSession.read.parquet(f"{out_dir}/typed")


def stored(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to the new folder ``path`` and read back; fails when it exists."""
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.parquet(path)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one copy per ``line_id`` of a landed table.

    Copies under one id are identical rows, so ``distinct()`` over ``(line_id, value)`` keeps
    exactly one: a hash aggregate with a map-side partial step, shuffled on the uniform
    landing id (or reusing a hash partitioning on it). Lines read from plain text files have
    no landing id and are not passed through here: each physical line counts.
    """
    return lines.select("line_id", "value").distinct()


def read_landings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``line_id, value`` of several landings of one feed, the earliest first in ``paths``.

    A line id counts once, as in the earliest landing that holds it.
    """
    landed = [spark.read.parquet(path).select("line_id", "value", F.lit(i).alias("landing"))
              for i, path in enumerate(paths)]
    return reduce(DataFrame.unionByName, landed).groupBy("line_id").agg(
        F.min_by("value", "landing").alias("value"))
