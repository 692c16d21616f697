"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job in this library expects: ANSI arithmetic (overflow and
# bad casts raise instead of producing wrong numbers), UTC session time, and
# adaptive execution for partition coalescing and skew-join splitting.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Feeds take only a few bytes per row in files and shuffles, but far more while Spark groups them. So a task
# gets this much at most, and a larger feed means more tasks, not larger ones.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


# A shuffle is first cut into this many pieces for each shuffle partition of the session. Adaptive execution
# joins small ones again, but never splits one for its size alone. Some plans keep all pieces, so more would cost time.
SHUFFLE_PIECES = 2


def limit_tasks(spark: SparkSession) -> None:
    """Apply :data:`TASK_BYTES` to a running session, and cut its shuffles finely enough for them."""
    for key, value in TASK_BYTES.items():
        spark.conf.set(key, value)
    pieces = SHUFFLE_PIECES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", pieces)


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to a running session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyspark") -> SparkSession:
    """A local session for development and tests, with the UI off.

    If no checkpoint folder is configured, a fresh one is made under the
    system temporary folder; a cluster sets ``spark.checkpoint.dir`` to a
    shared folder instead.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return spark


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set: configure a shared folder for checkpoints")


def shared_work_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, where jobs keep their own tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = require_checkpoint_dir(spark)
    return current.rsplit("/", 1)[0]
