"""Session helpers: building a session and locating the shared work folder.

Jobs that write intermediate or result tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir`` (or under
``spark.custodia.workRoot`` when that is set).  On a local master with no
such folder configured, a fresh scratch folder is created and registered as
the checkpoint folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_ROOT_CONF = "spark.custodia.workRoot"

# Session settings the jobs are tuned for: adaptive execution (coalescing,
# skew-join splitting, runtime broadcast), UTC session time and Arrow batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    # Streaming state (seen objects and notices) lives in RocksDB, off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "custodia", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def settings_for_input(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                       max_split_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and split sizes for a job reading about ``input_bytes``.

    Shuffles start with one partition per ``partition_bytes`` of input, so a
    partition fits comfortably in an executor's memory share, and adaptive
    execution coalesces them towards the same advisory size; scans split
    files at ``max_split_bytes``.  E.g. 100 TB of input gives about 400,000
    initial shuffle partitions, coalesced at run time to what the shuffled
    data (usually far less than the input) needs.
    """
    parts = max(1, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(max_split_bytes),
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Order: ``spark.custodia.workRoot``, then ``spark.checkpoint.dir``.  Only on
    a local master, when neither is set, a fresh scratch folder is created and
    registered as the session's checkpoint folder.
    """
    root = spark.conf.get(WORK_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/custodia"
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.custodia.workRoot) to a shared "
            "folder; a cluster job cannot use a machine-local scratch folder")
    ckpt = tempfile.mkdtemp(prefix="custodia-")
    spark.conf.set("spark.checkpoint.dir", ckpt)
    spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt + "/custodia"


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder as the checkpoint folder if none is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")
