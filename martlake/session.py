"""Spark session settings and the shared working folder.

Jobs that write (loads, star builds, streams, checkpoints) work inside the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Settings for large clusters (hundreds of executors, tens of terabytes). Shuffle
# partitions start high and adaptive execution coalesces them towards the
# advisory size; with much more than some tens of terabytes, raise them; skewed
# partitions of joins (a hot product, a hot customer) are split; the broadcast
# threshold is the measured-size check every broadcast join passes through;
# scans split files into 256 MB tasks; streaming state lives in RocksDB.
CLUSTER_CONF = {
    **DEFAULT_CONF,
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_cluster_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Adds ``CLUSTER_CONF`` to a session builder (``spark.checkpoint.dir`` stays the caller's)."""
    for k, v in CLUSTER_CONF.items():
        builder = builder.config(k, v)
    return builder


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "martlake") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; a local-mode session without it gets a
    new temporary folder, set as its checkpoint folder. A cluster session
    without it is an error, since executors cannot see a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="martlake-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path inside the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/martlake/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str = "stage"):
    """Writes ``df`` as a Parquet table in a new folder of the shared folder and
    returns it read back: a lineage cut that survives lost executors and costs
    one job (a reliable RDD checkpoint would compute its input twice)."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
