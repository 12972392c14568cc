"""Session construction for command-line use and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job here assumes: UTC wall clock, adaptive execution (runtime coalescing of
# shuffle partitions, skew-join splitting, runtime broadcast decisions), no web UI, and
# streaming state kept in RocksDB (on local disk, snapshotted to the checkpoint) rather than
# on the JVM heap, since deduplication and running-count state grow with the data. A stream's
# checkpoint remembers its state store, so a query keeps the provider it started with.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sextant",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` applied.

    ``master`` is left to ``spark-submit`` when omitted. ``shuffle_partitions`` should be
    sized so one shuffle partition holds roughly 100-200 MB at the target data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
