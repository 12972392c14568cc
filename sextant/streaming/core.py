"""Structured Streaming plumbing shared by the streaming jobs.

Sources
    :func:`table_stream` reads a landed Parquet table as a file stream: new files in the
    folder become new micro-batches, and read offsets live in the query's checkpoint.

Sinks
    Results go to folders under an output directory on shared storage, next to the query's
    checkpoint, and nothing is ever deleted or overwritten, so a batch that is replayed after
    a failure only appends identical rows again.

    * :func:`start_change_log` runs an aggregation in ``update`` mode and appends each
      batch's changed keys with the batch id; :func:`read_current` folds the log into the
      current state (the newest value per key). A batch writes only what changed.
    * :func:`start_revisions` runs an aggregation in ``update`` mode and appends per batch a
      small table revised from the one before and the changed keys.
    * :func:`start_snapshots` runs a query in ``complete`` mode and appends a derived table
      per batch (for results, such as a top-1 per group, that need the whole state);
      :func:`read_latest_snapshot` returns the newest one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sextant.sources.tables import table_path

BATCH_COL = "batch"
# The service cadence: one micro-batch every five seconds.
SERVICE_TRIGGER = {"processingTime": "5 seconds"}
# Process everything available now, in as many batches as the rate limit asks, then stop.
DRAIN_TRIGGER = {"availableNow": True}


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed table ``name`` from ``data_dir``.

    A table is a folder of Parquet files, where new files become new micro-batches, or a single
    file. All files that have landed go into one batch unless ``max_files_per_trigger`` is set.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory():
        return folder_stream(spark, path, schema, max_files_per_trigger)
    return (_file_source(spark, schema, max_files_per_trigger)
            .option("pathGlobFilter", f"{name}.parquet").parquet(data_dir))


def folder_stream(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``."""
    return _file_source(spark, schema, max_files_per_trigger).parquet(folder)


def _file_source(spark: SparkSession, schema: StructType, max_files: int | None):
    source = spark.readStream.schema(schema)
    return source if max_files is None else source.option("maxFilesPerTrigger", max_files)


def start_change_log(df: DataFrame, out_dir: str, trigger: dict | None = None,
                     name: str | None = None, compact_every: int = 0,
                     keys: Sequence[str] = (), schema: StructType | None = None,
                     mode: str = "update", derive: Callable[[DataFrame], DataFrame] | None = None
                     ) -> StreamingQuery:
    """Run aggregation ``df`` in update mode, appending changed rows to ``out_dir/changes``.

    A stateful ``df`` that itself emits the changed rows runs in ``mode`` "append". ``derive``
    turns each batch's changed rows into those that are stored.

    With ``compact_every`` > 0 (and the result ``keys`` and ``schema``), every that many
    batches the current state is also written as a compaction, so readers fold only the
    changes made since (see :func:`read_current`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = derive(batch) if derive else batch
        (changed.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
                .write.mode("append").partitionBy(BATCH_COL).parquet(f"{out_dir}/changes"))
        if compact_every and schema is not None and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, out_dir, keys, schema, batch_id)

    writer = (df.writeStream.outputMode(mode).foreachBatch(write)
                .option("checkpointLocation", f"{out_dir}/checkpoint")
                .trigger(**(trigger or DRAIN_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _latest_compaction(spark: SparkSession, out_dir: str) -> tuple[DataFrame, int] | None:
    marks = _read_or_empty(spark, f"{out_dir}/compactions", StructType([]))
    if marks is None:
        return None
    upto = marks.agg(F.max("upto")).first()[0]
    if upto is None:
        return None
    return spark.read.parquet(f"{out_dir}/compacted/upto={upto}"), upto


def read_current(spark: SparkSession, out_dir: str, keys: Sequence[str],
                 schema: StructType) -> DataFrame:
    """Newest value per key from a change log; ``schema`` describes the result rows.

    Starts from the newest compaction, if any, and folds in the changes after it.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    parts = []
    base = _latest_compaction(spark, out_dir)
    upto = -1
    if base is not None:
        state, upto = base
        parts.append(state.select(*keys, *values, F.lit(upto).cast("long").alias(BATCH_COL)))
    log = _read_or_empty(spark, f"{out_dir}/changes", schema)
    if log is not None:
        parts.append(log.where(F.col(BATCH_COL) > upto).select(*keys, *values, BATCH_COL))
    if not parts:
        return spark.createDataFrame([], schema)
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    newest = (merged.groupBy(*keys)
                    .agg(F.max_by(F.struct(*values), BATCH_COL).alias("__v")))
    return newest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values]) \
                 .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def compact(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: StructType,
            upto: int) -> None:
    """Write the state as of batch ``upto`` to ``compacted/upto=<upto>``, then record it.

    The state is written before its mark, so a reader never sees a partial compaction; a
    replayed batch writes a second copy of the same state next to the first.
    """
    state = read_current(spark, out_dir, keys, schema)
    state.write.mode("append").parquet(f"{out_dir}/compacted/upto={upto}")
    spark.range(1).select(F.lit(upto).cast("long").alias("upto")) \
         .write.mode("append").parquet(f"{out_dir}/compactions")


def start_revisions(df: DataFrame, out_dir: str, keys: Sequence[str], schema: StructType,
                    revise: Callable[[DataFrame, DataFrame], DataFrame],
                    trigger: dict | None = None) -> StreamingQuery:
    """Run aggregation ``df`` in update mode; per batch append ``revise(previous, changed)``.

    ``previous`` is the snapshot before the batch, empty at first, and ``changed`` holds the keys
    that the batch changed, so a batch never reads the complete state.
    :func:`read_latest_snapshot` returns the newest snapshot.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        previous = read_latest_snapshot(changed.sparkSession, out_dir, keys, schema, batch_id)
        _append_snapshot(revise(previous, changed), out_dir, batch_id)

    return (df.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{out_dir}/checkpoint")
              .trigger(**(trigger or DRAIN_TRIGGER)).start())


def _append_snapshot(out: DataFrame, out_dir: str, batch_id: int) -> None:
    (out.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("append").partitionBy(BATCH_COL).parquet(f"{out_dir}/snapshots"))
    # An empty snapshot has no rows to show which batch made it, so finished ones are listed.
    (out.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias(BATCH_COL))
        .write.mode("append").parquet(f"{out_dir}/finished"))


def start_snapshots(df: DataFrame, out_dir: str,
                    derive: Callable[[DataFrame], DataFrame] | None = None,
                    trigger: dict | None = None, display_rows: int = 0,
                    name: str | None = None) -> StreamingQuery:
    """Run ``df`` in complete mode; after each batch append ``derive(state)`` as a snapshot.

    ``display_rows`` > 0 also prints that many rows of each snapshot on the driver.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        state = batch.persist()
        out = derive(state) if derive else state
        _append_snapshot(out, out_dir, batch_id)
        if display_rows:
            out.show(display_rows, truncate=False)
        state.unpersist()

    writer = (df.writeStream.outputMode("complete").foreachBatch(write)
                .option("checkpointLocation", f"{out_dir}/checkpoint")
                .trigger(**(trigger or DRAIN_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_latest_snapshot(spark: SparkSession, out_dir: str, keys: Sequence[str],
                         schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of the newest snapshot; a replayed batch's repeated rows are dropped by ``keys``.

    With ``before``, only snapshots of earlier batches count.
    """
    finished = _read_or_empty(spark, f"{out_dir}/finished", schema)
    snaps = _read_or_empty(spark, f"{out_dir}/snapshots", schema)
    if finished is None or snaps is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        finished = finished.where(F.col(BATCH_COL) < before)
    last = finished.agg(F.max(BATCH_COL)).first()[0]
    latest = snaps.where(F.col(BATCH_COL) == last).dropDuplicates(list(keys))
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Let a running query process everything available now, then stop it; re-raise errors."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for a query started with :data:`DRAIN_TRIGGER` to finish; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
