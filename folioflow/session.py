"""Session settings and the shared work folder.

The settings below are the ones the jobs are tuned for: adaptive execution
(runtime broadcast decisions from measured sizes, skew splitting, partition
coalescing) and UTC session time, so that trading dates are UTC dates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Broadcast decisions are made from runtime sizes; a per-ticker table that
    # outgrows this bound falls back to a shuffled (and skew-split) join.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    # Shuffle partitions start at the configured count and are merged at run
    # time toward this size, so one setting serves small and large inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 128 * 1024 ** 2,
                           minimum: int = 8) -> int:
    """A starting shuffle-partition count for an input of ``input_bytes``.

    Adaptive execution merges small partitions, so erring high is cheap; erring
    low makes partitions spill.
    """
    return max(minimum, -(-input_bytes // partition_bytes))


def build_session(master: str | None = None, app_name: str = "folioflow",
                  shuffle_partitions: int | None = None, input_bytes: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied.

    ``shuffle_partitions`` sets the starting shuffle width directly;
    otherwise ``input_bytes``, the size of the largest input, sizes it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    # No web UI unless asked for through ``extra``.
    conf["spark.ui.enabled"] = "false"
    if not shuffle_partitions and input_bytes:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is a shared file system every executor can reach.  A
    session without it (a unit test, a laptop) gets a fresh local folder,
    which is then also set as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        import tempfile

        root = tempfile.mkdtemp(prefix="folioflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the work root, unique to this call."""
    return f"{work_root(spark)}/folioflow/{name}-{uuid.uuid4().hex[:12]}"
