"""Relational operations on person records: SQL views, rendering, sums and slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.plans.joins import join_facts
from sextant.plans.ordering import contiguous_slice

# View name under which person tables are registered for SQL.
PEOPLE_VIEW = "People"
# Multiplier shared by every row of scale_by_constant.
SCALE_FACTOR = 10
# Number of contiguous slices for the slice reports.
SLICES = 2


def register_people(people: DataFrame, view: str = PEOPLE_VIEW) -> str:
    """Register ``people`` as a session temporary view and return its name."""
    people.createOrReplaceTempView(view)
    return view


def run_sql(spark: SparkSession, statement: str) -> DataFrame:
    """Run a SQL statement in the session (views registered by this module are visible)."""
    return spark.sql(statement)


def render_names(names: DataFrame) -> DataFrame:
    """``line = 'name: ' + name``."""
    return names.select(F.concat(F.lit("name: "), F.col("name")).alias("line"))


def render_records(records: DataFrame) -> DataFrame:
    """``line = 'id: I name: N age: A'`` with integers in plain decimal."""
    return records.select(F.concat(
        F.lit("id: "), F.col("id").cast("string"), F.lit(" name: "), F.col("name"),
        F.lit(" age: "), F.col("age").cast("string")).alias("line"))


def versions(people: DataFrame) -> DataFrame:
    """The different records of each person: ``id, name, age, lines, last_line``.

    ``lines`` counts the lines that say the same, ``last_line`` is the largest of their ids.
    """
    return people.groupBy("id", "name", "age").agg(
        F.count("*").alias("lines"), F.max("line_id").alias("last_line"))


def current_records(found: DataFrame) -> DataFrame:
    """The latest record per person from :func:`versions`: ``id, name, age, lines, versions``."""
    latest = F.max(F.struct("last_line", "name", "age"))
    return found.groupBy("id").agg(
        latest.alias("latest"), F.sum("lines").alias("lines"), F.count("*").alias("versions")
    ).select("id", "latest.name", "latest.age", "lines", "versions")


def conflicts(found: DataFrame, records: DataFrame) -> DataFrame:
    """All :func:`versions` of the persons that have more than one.

    Persons with more than a thousandth of all versions are fewer than a thousand; their ids are
    sent to every task, so none of them is a task of its own.
    """
    several = records.where("versions > 1").select("id", "versions")
    busy = F.col("versions") * 1000 > found.count()
    return join_facts(found, several, "id", busy).drop("versions")


def global_sum(people: DataFrame) -> DataFrame:
    """One pass: ``total`` (sum of ages, 0 when empty) and ``rows``."""
    return people.agg(F.coalesce(F.sum(F.col("age").cast("bigint")), F.lit(0))
                       .cast("bigint").alias("total"),
                      F.count(F.lit(1)).alias("rows"))


def scale_by_constant(people: DataFrame, factor: int = SCALE_FACTOR) -> DataFrame:
    """``line_id, age, scaled = age * factor`` as a 64-bit integer.

    The factor is one literal in the plan, so every task gets it with the task itself; no
    shuffle or join is involved.
    """
    return people.select("line_id", "age",
                         (F.col("age").cast("bigint") * F.lit(factor)).alias("scaled"))


def with_slice(people: DataFrame, slices: int = SLICES, order_col: str = "line_id"
               ) -> DataFrame:
    """Add ``slice``: rows in ``order_col`` order cut into ``slices`` equal contiguous runs."""
    return people.withColumn("slice", contiguous_slice(people, order_col, slices))


def tag_slices(people: DataFrame, slices: int = SLICES) -> DataFrame:
    """``line_id, slice, tag = 'PartId = S,val = AGE'``."""
    sliced = with_slice(people, slices)
    return sliced.select("line_id", "slice", F.concat(
        F.lit("PartId = "), F.col("slice").cast("string"), F.lit(",val = "),
        F.col("age").cast("string")).alias("tag"))


def sum_of_slice_max(people: DataFrame, slices: int = SLICES) -> DataFrame:
    """Sum over slices of ``max(0, largest age in the slice)``; empty slices add 0."""
    per_slice = (with_slice(people, slices).groupBy("slice")
                 .agg(F.greatest(F.max("age").cast("bigint"), F.lit(0)).alias("m")))
    return per_slice.agg(F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("total"))
