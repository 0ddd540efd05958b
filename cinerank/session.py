"""Session construction and shared-storage helpers.

Jobs never pick a machine-local folder on a cluster: anything that must outlive a task
(checkpoints, staged text, snapshot versions) goes under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a private
temporary folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import gc
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "cinerank",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time, adaptive execution with skew-join splitting, checkpoint files removed
    once nothing references them, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When neither is
    set and the session runs in local mode, a fresh temporary folder is created and
    registered; on a cluster a missing setting is an error, since a local folder would not
    be visible to other machines.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="cinerank-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete shuffle files and cached blocks that nothing uses any more.

    Spark deletes them once the driver's JVM has collected the objects that refer to them, and a
    driver with memory to spare may not collect for a long time.  Python's own garbage goes first:
    models and tables in reference cycles keep their JVM objects, and the JVM hears of their end
    up to a second later.  Call it between large fits.
    """
    gc.collect()
    time.sleep(1.5)
    spark.sparkContext._jvm.System.gc()
