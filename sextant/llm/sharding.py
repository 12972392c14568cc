"""Sharding over fixed virtual slots.

Every record hashes into one of a fixed number of slots; a small versioned table maps slots to
shards. Rebalancing edits that map, so data moves slot by slot and most slots stay put. Shards
are balanced by bytes: slots are handed out largest first, each to the lightest shard.

Everything here is DataFrame and SQL work. Only the slot table (one row per slot, a number set
by the caller) is ever handled in one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.llm.common import read_documents, saved

SLOTS = 4096
SHARDS = 8
SLACK = 0.01


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus one."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot)`` per row; the text is read once.

    The slot hashes id, checksum and size, so records that share an id but not a text spread
    out. A null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), record_size(text).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32")).withColumn(
        "virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slots)))


def slot_sizes(records: DataFrame) -> DataFrame:
    """``(virtual_slot, bytes, records)`` for each slot that has records."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"),
                                               F.count("*").alias("records"))


def edit_slot_map(sizes: DataFrame, shards: int, version: int = 1,
                  current: DataFrame | None = None, slack: float = SLACK) -> DataFrame:
    """The next version of the slot map: ``(version, virtual_slot, shard)``.

    A slot keeps its shard in ``current`` as long as that shard, filled largest slot first,
    stays within ``1 + slack`` of the mean; the other slots, new ones and those of shards that
    no longer exist go, largest first, to the lightest shard. Without ``current`` all slots are
    dealt out. Equal sizes are ordered by slot number, so the map is reproducible.
    """
    placed = sizes.select("virtual_slot", "bytes")
    if current is None:
        placed = placed.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = placed.join(current.where(F.col("shard") < shards)
                             .select("virtual_slot", "shard"), "virtual_slot", "left")
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    mean = placed.agg((F.sum("bytes") / shards).alias("mean"))
    placed = placed.withColumn("filled", F.sum("bytes").over(largest_first)).join(
        F.broadcast(mean)).withColumn("stays", F.col("shard").isNotNull()
                                      & (F.col("filled") <= F.col("mean") * (1 + slack)))
    state = placed.agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == i),
                                          F.col("bytes"))), F.lit(0)) for i in range(shards)])
        .alias("loads"),
        F.array_sort(F.collect_list(F.when(~F.col("stays"), F.struct(
            (-F.col("bytes")).alias("less"), "virtual_slot")))).alias("free"))
    # One fold over the free slots: the lightest shard takes the next slot.
    dealt = state.select("free", F.expr("""
        aggregate(free,
          named_struct('loads', loads, 'shards', cast(array() as array<int>)),
          (s, slot) -> named_struct(
            'loads', transform(s.loads, (x, i) ->
               if(i = array_position(s.loads, array_min(s.loads)) - 1, x - slot.less, x)),
            'shards', concat(s.shards, array(cast(
               array_position(s.loads, array_min(s.loads)) - 1 as int)))),
          s -> s.shards)""").alias("shards")).select(F.explode(F.arrays_zip(
              F.col("free.virtual_slot").alias("virtual_slot"), F.col("shards").alias("shard")))
              .alias("x")).select("x.*")
    kept = placed.where("stays").select("virtual_slot", "shard")
    return kept.unionByName(dealt).select(F.lit(version).alias("version"), "virtual_slot", "shard")


def write_slot_map(slot_map: DataFrame, path: str) -> None:
    """Append a version of the map to the map table at ``path``; earlier versions stay."""
    slot_map.write.mode("append").partitionBy("version").parquet(path)


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, the latest by default."""
    maps = spark.read.parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version)


def place_records(records: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Each record with its ``shard`` and its place ``slot`` there, gapless from 0.

    A shard stores its virtual slots one after another, so a record's place is the number of
    records in earlier slots plus its rank within its own slot: no task handles a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.join(slot_map, "virtual_slot").select("virtual_slot", "shard", F.coalesce(
        F.sum("records").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(
        "doc_id", "text_crc32", "size"))
    return records.withColumn("rank", rank).join(F.broadcast(starts), "virtual_slot").withColumn(
        "slot", F.col("start") + F.col("rank") - 1).drop("start", "rank")


def shard_documents(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS,
                    map_path: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, virtual_slot, shard, slot``.

    With ``map_path`` the stored map is rebalanced and its new version appended there, else the
    map is made anew. Every row is placed: null ids and null texts hash like any value, and
    equal rows share a slot. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    records = saved(sized_records(docs, slots), "shard-records")
    sizes = saved(slot_sizes(records), "slot-sizes")
    current, version = None, 1
    if map_path is not None and _has_map(spark, map_path):
        current = read_slot_map(spark, map_path)
        version = current.agg(F.max("version")).first()[0] + 1
    slot_map = saved(edit_slot_map(sizes, shards, version, current), "slot-map")
    if map_path is not None:
        write_slot_map(slot_map, map_path)
    return place_records(records, sizes, slot_map.select("virtual_slot", "shard"))


def _has_map(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def shard_by_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with each one's place there."""
    placed = shard_documents(read_documents(spark, data_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
