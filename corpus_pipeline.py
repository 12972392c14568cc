"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the stage before it wrote. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm import decontamination, lines, packing, simhash, toxicity
from sextant.llm.common import read_documents, saved
from sextant.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below a half; learns from the labels table."""
    model = toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity.without_toxic(docs, model)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier, and with their new length."""
    cut = lines.remove_repeats(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontamination.without_benchmark(
        docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with the training sequence and offset of each."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` through all stages, each stored before the next reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
