"""Spark session settings the jobs are tuned for, and where jobs keep their state."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins at run time: it turns
# a join into a broadcast only when the measured side is under the threshold, splits
# skewed partitions, and coalesces small shuffle partitions.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
}

# Settings fixed when the session starts. Python call-site capture for error messages
# costs JVM round trips on every DataFrame call while plans are built; jobs build large
# plans, so it is off.
SESSION_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "strata", **conf: str) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark, keep=set(conf))
    return spark


def apply_job_conf(spark: SparkSession, keep: set[str] | None = None) -> None:
    """Apply the runtime-settable job settings (adaptive execution and partition sizes)
    to an existing session, except the keys in ``keep``; its time zone and other
    settings are left alone."""
    for key, value in JOB_CONF.items():
        if key not in (keep or set()):
            spark.conf.set(key, value)


#: Shuffled bytes that one task reads at most, as compressed on disk. Sorted and hashed, narrow rows take some 40 times that.
TASK_BYTES = 8 * 1024 * 1024


def bound_tasks(spark: SparkSession, most: int = TASK_BYTES) -> None:
    """Have adaptive execution merge shuffle partitions up to ``most`` bytes only, so that more input
    means more tasks. By default tasks grow with the input to 64 MB each, and so does their memory."""
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(most))


def size_shuffles(spark: SparkSession, input_bytes: int, per_partition: int = 256 * 1024 * 1024) -> int:
    """Set the shuffle partition count for an input of ``input_bytes`` and return it.

    Shuffles start with about one partition per ``per_partition`` bytes of input (at
    least the default parallelism), so partitions fit in executor memory at any scale;
    adaptive execution then coalesces the ones that turn out small.
    """
    floor = spark.sparkContext.defaultParallelism
    n = max(floor, min(200_000, -(-input_bytes // per_partition)))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs keep their tables and stream checkpoints there"
        )
    return root.rstrip("/")


def workspace_for(spark: SparkSession, source_dir: str) -> str:
    """A stable workspace folder for jobs over one source folder, under the checkpoint root."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/strata/{tag}"
