"""Person-record jobs over the landed ``people_lines`` table (``line_id, value``).

Covers loading under a run-time text schema or as typed records, querying through a SQL view
named ``People``, and small one-pass reports (sum, scaling, contiguous slices).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sextant.jobs import duck
from sextant.operators import people as ops
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources import people as src
from sextant.sources.tables import read_landing, read_table, stored, table_path, write_load

# Statement run by people_sql_query when the caller gives none: people per age.
DEFAULT_PEOPLE_SQL = ("SELECT age, count(*) AS people, min(name) AS first_name "
                      "FROM People GROUP BY age")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people_lines")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.load_people_typed(_lines(spark, data_dir))


def run_load_people_strings(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the lines at ``lines_path`` into ``out_dir``: ``typed`` rows and a ``quarantine``.

    Every line id is in exactly one of the two; the quarantine gives the reason.
    """
    lines = spread(read_landing(spark, lines_path))
    return write_load(src.load_people_strings(lines), src.people_short_lines(lines), out_dir)


def load_people_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, id, name, age`` as text, for lines with at least three fields."""
    return run_load_people_strings(spark, table_path(data_dir, "people_lines"),
                                   work_dir(spark, "load_people_strings"))


def run_load_people_typed(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the lines at ``lines_path`` into ``out_dir``: ``typed`` rows and a ``quarantine``.

    Every line id is in exactly one of the two; the quarantine gives the reason.
    """
    lines = spread(read_landing(spark, lines_path))
    return write_load(src.load_people_typed(lines), src.people_quarantine(lines), out_dir)


def load_people_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records ``line_id, id, name, age``."""
    return run_load_people_typed(spark, table_path(data_dir, "people_lines"),
                                 work_dir(spark, "load_people_typed"))


def people_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail typing: ``line_id, value, reason``."""
    return src.people_quarantine(_lines(spark, data_dir))


def run_people_names(spark: SparkSession, lines_path: str, quarantine_dir: str | None = None
                     ) -> DataFrame:
    """Load person lines under a run-time text schema, register ``People``, list names.

    Short lines go to ``quarantine_dir`` when one is given. Returns ``line``.
    """
    lines = spread(read_landing(spark, lines_path))
    if quarantine_dir:
        src.people_short_lines(lines).write.mode("errorifexists").parquet(quarantine_dir)
    ops.register_people(src.load_people_strings(lines, src.DEFAULT_FIELDS))
    return ops.render_names(ops.run_sql(spark, f"SELECT name FROM {ops.PEOPLE_VIEW}"))


def people_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line = 'name: ' + name`` for every loaded line, through SQL on ``People``."""
    return run_people_names(spark, table_path(data_dir, "people_lines"),
                            f"{work_dir(spark, 'people_names')}/quarantine")


def run_people_records(spark: SparkSession, lines_path: str,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Load typed person records, register ``People``, select all columns, render as text.

    Lines that fail typing go to ``quarantine_dir`` when one is given. Returns ``line``.
    """
    lines = spread(read_landing(spark, lines_path))
    if quarantine_dir:
        src.people_quarantine(lines).write.mode("errorifexists").parquet(quarantine_dir)
    ops.register_people(src.load_people_typed(lines).select("id", "name", "age"))
    return ops.render_records(ops.run_sql(spark, f"SELECT * FROM {ops.PEOPLE_VIEW}"))


def people_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line = 'id: I name: N age: A'`` for every typed record, through SQL on ``People``."""
    return run_people_records(spark, table_path(data_dir, "people_lines"),
                              f"{work_dir(spark, 'people_records')}/quarantine")


def run_people_master(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Write one current record per person to ``out_dir/people`` and return them.

    ``out_dir/conflicts`` lists every version of the persons that have more than one, and
    ``out_dir/quarantine`` the lines that fail typing.
    """
    lines = spread(read_landing(spark, lines_path))
    stored(src.people_quarantine(lines), f"{out_dir}/quarantine")
    versions = stored(ops.versions(src.load_people_typed(lines)), f"{out_dir}/versions")
    records = stored(ops.current_records(versions), f"{out_dir}/people")
    stored(ops.conflicts(versions, records), f"{out_dir}/conflicts")
    return records


def people_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record of each person: ``id, name, age, lines, versions``."""
    return run_people_master(spark, table_path(data_dir, "people_lines"),
                             work_dir(spark, "people_master"))


def people_sql_query(spark: SparkSession, data_dir: str,
                     statement: str = DEFAULT_PEOPLE_SQL) -> DataFrame:
    """Run a user's SQL statement against the typed records registered as ``People``."""
    ops.register_people(_typed(spark, data_dir).select("id", "name", "age"))
    return ops.run_sql(spark, statement)


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """``total`` of all ages and ``rows`` of typed records, in one pass."""
    return ops.global_sum(_typed(spark, data_dir))


def scale_by_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, age, scaled`` with every age multiplied by the shared factor 10."""
    return ops.scale_by_constant(_typed(spark, data_dir), ops.SCALE_FACTOR)


def tag_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, slice, tag`` for typed records cut into two contiguous slices by id."""
    return ops.tag_slices(_typed(spark, data_dir), ops.SLICES)


def sum_of_partition_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum over the two slices of each slice's largest age, floored at zero."""
    return ops.sum_of_slice_max(_typed(spark, data_dir), ops.SLICES)


# ---------------------------------------------------------------------------------------
# DuckDB reference queries.

_PEOPLE_CTE = f"""
split_lines AS (SELECT line_id, value, {duck.split('value', ' ')} AS f FROM people_lines),
parsed AS (
  SELECT line_id, value, coalesce(len(f), 0) AS n, f[1] AS id_text, f[2] AS name,
         f[3] AS age_text, {duck.as_int('f[1]')} AS id, {duck.as_int('f[3]')} AS age
  FROM split_lines),
typed AS (SELECT line_id, id, name, age FROM parsed WHERE n >= 3 AND id IS NOT NULL
          AND age IS NOT NULL),
sliced AS (
  SELECT line_id, age,
         CAST(floor((2 * (row_number() OVER (ORDER BY line_id)) - 1)
                    / count(*) OVER ()) AS INTEGER) AS slice
  FROM typed)
"""

LOAD_PEOPLE_STRINGS_SQL = f"""WITH {_PEOPLE_CTE}
SELECT line_id, id_text AS id, name, age_text AS age FROM parsed WHERE n >= 3"""

LOAD_PEOPLE_TYPED_SQL = f"""WITH {_PEOPLE_CTE}
SELECT line_id, id, name, age FROM typed"""

PEOPLE_QUARANTINE_SQL = f"""WITH {_PEOPLE_CTE}
SELECT line_id, value,
       CASE WHEN n < 3 THEN 'short' WHEN id IS NULL THEN 'bad_id' ELSE 'bad_age' END AS reason
FROM parsed WHERE n < 3 OR id IS NULL OR age IS NULL"""

PEOPLE_NAMES_SQL = f"""WITH {_PEOPLE_CTE}
SELECT 'name: ' || name AS line FROM parsed WHERE n >= 3"""

PEOPLE_RECORDS_SQL = f"""WITH {_PEOPLE_CTE}
SELECT 'id: ' || id || ' name: ' || name || ' age: ' || age AS line FROM typed"""

PEOPLE_MASTER_SQL = f"""WITH {_PEOPLE_CTE}
SELECT id, arg_max(name, line_id) AS name, arg_max(age, line_id) AS age, count(*) AS lines,
       count(DISTINCT (name, age)) AS versions
FROM typed GROUP BY id"""

GLOBAL_SUM_SQL = f"""WITH {_PEOPLE_CTE}
SELECT CAST(coalesce(sum(age), 0) AS BIGINT) AS total, count(*) AS rows FROM typed"""

SCALE_BY_BROADCAST_SQL = f"""WITH {_PEOPLE_CTE}
SELECT line_id, age, CAST(age AS BIGINT) * 10 AS scaled FROM typed"""

TAG_PARTITION_SQL = f"""WITH {_PEOPLE_CTE}
SELECT line_id, slice, 'PartId = ' || slice || ',val = ' || age AS tag FROM sliced"""

SUM_OF_PARTITION_MAX_SQL = f"""WITH {_PEOPLE_CTE}
SELECT CAST(coalesce(sum(m), 0) AS BIGINT) AS total
FROM (SELECT greatest(max(age), 0) AS m FROM sliced GROUP BY slice)"""
