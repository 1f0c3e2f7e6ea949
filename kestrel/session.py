"""Session helpers: building a session and locating shared scratch storage.

Jobs that cut lineage (iterative ranking, id assignment) or keep state
(streams, upserts) write to the shared folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at storage every executor can reach
(HDFS, S3, ...). Only a local-mode session without the setting gets a fresh
folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "kestrel",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution (and skew-join splitting) on, the web UI off,
    and streaming state kept in RocksDB so it can outgrow executor memory.

    Master and shuffle partitions are those of the submitted application unless given here.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # streaming state on local disk in RocksDB, checkpointed as changelogs
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir``, or from a checkpoint dir set on the
    context. A local-mode session with neither gets one fresh temp folder per
    application. A cluster session without the setting is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # the context appends a per-application folder; its parent is the root
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage before running this job"
            )
        root = tempfile.mkdtemp(prefix="kestrel-ckpt-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/"))
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage and return it with a short plan.

    Uses ``checkpoint``, which writes to the shared checkpoint folder and so
    survives executor loss; the returned frame keeps the input's partitioning.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def parse_partitions(spark: SparkSession) -> int | None:
    """Partitions that costly parsing is dealt over, from ``spark.kestrel.parsePartitions``.

    Unset, rows stay in their input splits, which suits inputs of many splits.
    """
    value = spark.conf.get("spark.kestrel.parsePartitions", None)
    return int(value) if value else None
