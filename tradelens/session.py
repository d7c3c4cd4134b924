"""Session settings and the storage locations a job writes to.

Jobs never create their own session; the caller owns it. `build_session` is a
convenience for scripts and tests with settings suited to these jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Our own setting naming the root folder for the stored fact tables and
# landed members. Falls back to a folder inside the session's warehouse.
STORE_ROOT_CONF = "spark.tradelens.storeRoot"


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings for a cluster run over `input_bytes` of input on
    `cores` executor cores.

    Scan splits of 512 MB keep the task count of a 100 TB scan near 200,000.
    The initial shuffle width is one reducer per GB of input, and at least 2
    per core, so a task's share stays the same at every size, also where a
    shuffle moves whole lines. Adaptive execution then merges small
    reducer partitions, splits skewed join partitions and turns joins with
    small sides into broadcasts at run time. Stream state lives in RocksDB,
    off the JVM heap.
    """
    split = 512 * 1024 * 1024
    reducers = max(2 * cores, input_bytes // (1024 * 1024 * 1024))
    return {
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(int(reducers)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName("tradelens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Root of the stored fact tables: our setting, else under the warehouse."""
    configured = spark.conf.get(STORE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{warehouse_root(spark)}/tradelens_store"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as the cluster names it.

    Uses the context's checkpoint directory when one is set, else the
    `spark.checkpoint.dir` setting; only when neither exists is a folder
    under the warehouse chosen and set as the context's directory.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = f"{warehouse_root(spark)}/tradelens_checkpoints"
    context.setCheckpointDir(configured)
    return configured.rstrip("/")
