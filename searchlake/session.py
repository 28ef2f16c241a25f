"""Session helpers: building a session and finding a shared folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (dedup keys, open days) lives in RocksDB on local disk, not on the JVM heap,
    # and is checkpointed as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
INPUT_BYTES_PER_SHUFFLE_PARTITION = 512 * 1024 * 1024


def sizing_conf(input_bytes: int, total_cores: int) -> dict:
    """Shuffle and scan sizing for a given input size and cluster.

    Shuffled bytes are usually well below input bytes (columns are pruned and aggregations
    are partial before the shuffle), so shuffle partitions start at one per 512 MB of input
    and at least three waves of tasks; adaptive execution then coalesces partitions towards
    128 MB and splits skewed ones.
    """
    partitions = max(3 * total_cores, -(-input_bytes // INPUT_BYTES_PER_SHUFFLE_PARTITION))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * TARGET_PARTITION_BYTES),
    }


def build_session(app_name: str = "searchlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume; ``conf`` overrides them
    (for example with :func:`sizing_conf` on a cluster)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and stream checkpoints.

    It is ``spark.checkpoint.dir`` when set. Only a local session may fall back to a
    fresh temporary folder, which it then registers as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="searchlake-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds a data file. Every error other than absence stops the caller."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop_path):
        return False
    found = files.listFiles(hadoop_path, True)
    while found.hasNext():
        if not found.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has written a table there to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/searchlake/{label}-{uuid.uuid4().hex[:12]}"


def spread_for_python(df, *cols):
    """Hash-repartition rows headed for a Python (Arrow) UDF over the shuffle partitions, and at least two tasks per core.

    A small shuffle output is otherwise coalesced into one or two partitions, which would
    run the per-row Python work in as many tasks. Hashing on ``cols`` keeps the layout
    deterministic, so a retried task sees the same rows.
    """
    spark = df.sparkSession
    n = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *cols)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where an expensive intermediate (for example Python-parsed cards) feeds several branches. The shuffle files behind it
    are no longer needed then and are removed at once, so a job of many steps takes the disk of its largest step only.
    """
    spark = df.sparkSession
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/searchlake/checkpoints")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new query, planned under this setting
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
