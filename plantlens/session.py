"""Session settings the library relies on, and the shared folder it writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the operators are designed around.  AQE re-plans joins from runtime
# sizes (a small side becomes a broadcast, a skewed partition is split) and
# coalesces small shuffle partitions; UTC keeps dates and batch times stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Marts, supplier history, stream progress and lineage checkpoints live
    under it, so every executor and a restarted job see the same files.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that all executors share"
        )
    return found.rstrip("/")


def default_store_root(spark: SparkSession) -> str:
    """Where jobs keep their marts and history unless told otherwise."""
    return f"{shared_dir(spark)}/plantlens"
