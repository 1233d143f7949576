"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Partitions that a shuffle of a log starts with.
SHUFFLE_PARTITIONS = 1000
#: Shuffled bytes that one task takes in.
TASK_BYTES = "8m"
#: Bytes of log files that one task reads. Its rows are all held until they are shuffled, and take up to 30 times the room.
READ_BYTES = "4m"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rivulet", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume.

    The session time zone is UTC so that window bounds and day buckets are
    computed on instants, and AQE is on so that shuffle partition counts and
    join strategies adapt to measured sizes at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def size_tasks(spark: SparkSession) -> None:
    """Let the number of tasks, not their memory, grow with the input.

    Shuffles start with many partitions, which adaptive execution puts together up to a size that a task
    holds easily: log rows take ten times the room in memory that they take in a shuffle.
    """
    if int(spark.conf.get(PARTITIONS_CONF, None) or 0) < SHUFFLE_PARTITIONS:
        spark.conf.set(PARTITIONS_CONF, SHUFFLE_PARTITIONS)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", READ_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, streaming checkpoints and job outputs that have no caller
    given path live under it. When the setting is missing and the session runs
    in local mode (tests, a laptop), a fresh folder under the system temp dir is
    registered; on a cluster a missing setting is an error, since executors
    cannot share a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="rivulet-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = root.rstrip("/") + f"/rivulet/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
