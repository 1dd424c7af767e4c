"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins with runtime sizes and
# splits skewed partitions; the session time zone is pinned so date parts of
# timestamps are UTC; co-partitioning on a subset of join keys lets the
# transaction fact keep one shuffle by order_id across its joins.  A task holds
# several times its compressed input in sorts and hash tables, so shuffle
# partitions are merged only up to a small size, and files are read in small
# pieces: larger tables then mean more tasks, not larger ones.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen ids, latest versions) lives in RocksDB on local
    # disk rather than executor heap, and is checkpointed to shared storage.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage.  Only a local
    session without the setting gets a fresh scratch folder of its own, which
    is then recorded in the session so every later job uses the same one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="tillroll-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def few_tasks(spark: SparkSession) -> int:
    """How many tasks write a table that is small beside the one it was made from.

    Every task that writes makes folders and files of its own, for which Hadoop
    may start a process each.  So small tables get a sixteenth of the shuffle
    partitions, which still follow the size of the data.
    """
    return 1 + int(spark.conf.get("spark.sql.shuffle.partitions")) // 16


def materialize(df):
    """Write df as a reliable checkpoint in the shared checkpoint folder.

    Cuts the lineage of a table that later steps read many times: they read
    the checkpoint files, and a lost executor re-reads files instead of
    recomputing the whole upstream plan.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def stored(df):
    """Write df as a Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage like ``materialize``; later steps also read only the
    columns they need.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
